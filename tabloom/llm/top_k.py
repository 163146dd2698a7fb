"""Exact top-k search by inner product, with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Each dimension of an integer vector is treated as a term. Documents are sorted so that similar ones are adjacent.
A block is a short range of that order and stores its documents' weights (the forward index) and each term's maximum
and minimum weight. Summing those extremes, multiplied by the query weights, gives an upper bound on every score in
the block. A query scores blocks in descending order of bound and stops once the bound falls below its k-th score.

A shard is a long range of that order, and a directory stores the same extremes for each shard's superblocks (groups
of consecutive blocks). A query first searches the shard with the highest bound, and is then routed only to shards
that can match the k-th score found there. Unclustered vectors give loose bounds, so every query searches every shard.

Rows with a null id, a null vector or a null vector element are dropped, and other columns are ignored. Rows are
deduplicated by id, keeping the greatest vector. Shorter vectors are treated as zero-padded. Vector lengths within a
shard differ by at most a factor of two, so a very long vector is scored in full without adding padding to the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import ColumnLike, column, with_pushdown_barrier
from tabloom.llm import block_max
from tabloom.llm.columns import deterministic_uniform
from tabloom.operators.ranking import top_k_per_group
from tabloom.plans.lineage import materialize
from tabloom.plans.skew import lookup_join

DIRECTORY_SCHEMA = "shard bigint, maxima array<bigint>, minima array<bigint>"
BLOCK_SCHEMA = (
    "shard bigint, superblock bigint, ids array<bigint>, forward array<bigint>, "
    "maxima array<bigint>, minima array<bigint>"
)
HIT_SCHEMA = "query_id bigint, doc_id bigint, score bigint"
# A task holds one index shard and one query batch, each with roughly this many weights.
WEIGHTS_PER_TASK = 1 << 22
SHARDS_PER_PAGE = 128
QUERIES_PER_PAGE = 1 << 16
LANDMARKS_PER_SHARD = 32
MAX_LANDMARKS = 8192
LANDMARK_TERMS = 256


@dataclass(frozen=True)
class BlockIndex:
    """A block-max index: the materialized ``blocks``, their superblock ``directory``, and the number of ``shards``."""

    blocks: DataFrame
    directory: DataFrame
    shards: int


def quantize(vector: ColumnLike, scale: int) -> Column:
    """Quantize each element as ``floor(scale * x)``; null and non-finite elements become null."""
    return F.transform(
        column(vector).cast("array<double>"),
        lambda x: F.when(x - x == 0, F.floor(x * scale)),
    )


def build_block_index(
    docs: DataFrame,
    id_column: ColumnLike,
    weights: ColumnLike,
    block_size: int = 32,
    weights_per_task: int = WEIGHTS_PER_TASK,
    max_landmarks: int = MAX_LANDMARKS,
) -> BlockIndex:
    """Index the valid rows of ``docs`` in blocks of ``block_size`` documents.

    Documents are clustered by nearest landmark, and large clusters are split across shards by id. The landmarks are
    a sample of at most ``max_landmarks`` vectors. They affect only how much is pruned, never the results.
    """
    length_class = F.pow(
        2, F.ceil(F.log2(F.greatest(F.size("weights"), F.lit(1))))
    ).cast("long")
    vectors = materialize(
        _deduplicate_by_id(_select_valid_vectors(docs, id_column, weights)).withColumn(
            "length_class", length_class
        )
    )
    num_docs, num_weights = vectors.agg(
        F.count("*"), F.zeroifnull(F.sum("length_class"))
    ).first()
    num_partitions = max(
        num_weights // weights_per_task + 1,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    landmark = _nearest_landmark(
        vectors, num_docs, min(num_partitions * LANDMARKS_PER_SHARD, max_landmarks)
    )
    sort_keys = ["length_class", "landmark", "id"]
    sorted_df = (
        vectors.withColumn("landmark", landmark)
        .repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split_batches = block_max.split_batches_by_column(batches, "length_class")
        for length, group in groupby(
            split_batches, lambda batch: batch["length_class"][0].as_py()
        ):
            yield from block_max.build_block_shards(
                group, block_size, max(weights_per_task // length, 1)
            )

    blocks = materialize(sorted_df.mapInArrow(build_blocks, BLOCK_SCHEMA))
    directory = materialize(
        blocks.drop("ids", "forward").mapInArrow(
            block_max.summarize_superblocks, DIRECTORY_SCHEMA
        )
    )
    return BlockIndex(blocks, directory, directory.select("shard").distinct().count())


def search_top_k(
    index: BlockIndex,
    queries: DataFrame,
    id_column: ColumnLike,
    weights: ColumnLike,
    k: int,
    skip_own_id: bool = False,
    weights_per_task: int = WEIGHTS_PER_TASK,
) -> DataFrame:
    """Return ``query_id``, ``doc_id``, ``score`` and ``rank`` for each query's top ``k`` documents, or all if fewer.

    Ties go to the smaller id, and scores that overflow a long are clamped. The result is empty if there are no
    queries or no documents. The query set can be as large as the corpus: a hot shard is searched by several tasks,
    and a shard that receives no queries is not shuffled.
    """
    query_vectors = materialize(
        _deduplicate_by_id(_select_valid_vectors(queries, id_column, weights))
    )
    num_queries, num_weights = query_vectors.agg(
        F.count("*"), F.zeroifnull(F.sum(F.size("weights")))
    ).first()
    num_batches = (
        max(num_weights // weights_per_task, num_queries // QUERIES_PER_PAGE) + 1
    )

    shard_bounds = _route_queries(
        index,
        query_vectors,
        num_batches,
        block_max.most_promising_shards,
        "id bigint, shard bigint, bound double",
    )
    seed_shards = materialize(
        shard_bounds.groupBy("id").agg(
            F.max_by("shard", F.struct("bound", "shard")).alias("shard")
        )
    )
    min_score = F.lit(int(block_max.INT64_INFO.min))
    seed_hits = materialize(
        _visit(
            index,
            query_vectors.withColumn("to_beat", min_score),
            seed_shards,
            k,
            skip_own_id,
            weights_per_task,
        )
    )

    # Set the threshold one below the k-th score, since an equal score can still win the tie-break on id.
    kth_scores = seed_hits.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count("*") == k, F.min("score")).alias("kth")
    )
    seeded_queries = query_vectors.join(kth_scores, "id", "left").select(
        "id", "weights", F.ifnull(F.col("kth") - 1, min_score).alias("to_beat")
    )
    candidate_shards = _route_queries(
        index,
        seeded_queries,
        num_batches,
        block_max.shards_within_reach,
        "shard bigint, ids array<bigint>",
    )
    remaining_shards = materialize(
        candidate_shards.select(F.explode("ids").alias("id"), "shard").join(
            seed_shards, ["id", "shard"], "anti"
        )
    )
    hits = seed_hits.union(
        _visit(
            index, seeded_queries, remaining_shards, k, skip_own_id, weights_per_task
        )
    )
    return top_k_per_group(
        hits, ["query_id"], [F.desc("score"), "doc_id"], k, rank="rank"
    )


def _nearest_landmark(vectors: DataFrame, num_vectors: int, landmarks: int) -> Column:
    """Return the index of each row's nearest sampled landmark, comparing only the leading terms.

    Similar landmarks have nearby indices.
    """
    sampled_df = vectors.filter(
        deterministic_uniform(0, "id") * num_vectors < landmarks
    ).limit(landmarks)
    sample = (
        sampled_df.select(F.slice("weights", 1, LANDMARK_TERMS)).toArrow().column(0)
    )
    if not len(sample):
        return F.lit(0)
    points = block_max.pad_vectors(sample, block_max.get_max_vector_length(sample))
    points_broadcast = vectors.sparkSession.sparkContext.broadcast(
        points[block_max.compute_bisection_order(points, 1)].astype(float)
    )

    @F.arrow_udf("bigint")
    def find_nearest(weights: pa.Array) -> pa.Array:
        points = points_broadcast.value
        nearest_indices = np.zeros(len(weights), np.int64)
        half_squared_norms = (points**2).sum(axis=1) / 2
        for rows, matrix in block_max.iter_padded_chunks(
            weights, points.shape[1], len(points)
        ):
            nearest_indices[rows] = (
                matrix.astype(float) @ points.T - half_squared_norms
            ).argmax(axis=1)
        return pa.array(nearest_indices)

    return find_nearest("weights")


def _route_queries(
    index: BlockIndex,
    asked: DataFrame,
    num_batches: int,
    select_shards: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``select_shards`` to every combination of query batch and directory page."""
    num_pages = index.shards // SHARDS_PER_PAGE + 1
    asked = asked.withColumn("batch", F.pmod(F.xxhash64("id"), num_batches)).withColumn(
        "page", _explode_range(num_pages)
    )
    directory = index.directory.withColumn(
        "page", F.pmod(F.xxhash64("shard"), num_pages)
    )
    sides = (asked, directory.withColumn("batch", _explode_range(num_batches)))
    asked, directory = (
        side.repartition(num_pages * num_batches, "page", "batch").groupBy(
            "page", "batch"
        )
        for side in sides
    )
    return asked.cogroup(directory).applyInArrow(select_shards, schema)


def _visit(
    index: BlockIndex,
    asked: DataFrame,
    visits: DataFrame,
    k: int,
    skip_own_id: bool,
    weights_per_task: int,
) -> DataFrame:
    """Search the materialized (query id, shard) pairs in ``visits`` and return the hits.

    Each shard's queries are salted into task-sized groups, and the shard is replicated once per group.
    """
    shard_widths = index.directory.groupBy("shard").agg(
        F.max(F.size("maxima")).alias("width")
    )
    num_salts = F.least(
        "count", F.ceil(F.col("count") * F.col("width") / weights_per_task)
    ).alias("parts")
    shard_loads = materialize(
        visits.groupBy("shard")
        .count()
        .join(shard_widths, "shard")
        .select("shard", "width", num_salts)
    )
    num_partitions = shard_loads.agg(F.sum("parts")).first()[0] or 1

    routed_queries = lookup_join(visits, shard_loads, "shard", "inner").join(
        asked, "id"
    )
    salt = F.pmod(F.xxhash64("id"), "parts")
    weights = F.slice("weights", 1, "width")
    routed_queries = routed_queries.select(
        "shard", salt.alias("part"), "id", weights.alias("weights"), "to_beat"
    )
    blocks = index.blocks.join(shard_loads, "shard").select(
        *index.blocks.columns, _explode_range(F.col("parts")).alias("part")
    )

    def search(queries: pa.Table, blocks: pa.Table) -> pa.Table:
        return block_max.search_shard(queries, blocks, k, skip_own_id)

    left, right = (
        side.repartition(num_partitions, "shard", "part").groupBy("shard", "part")
        for side in (routed_queries, blocks)
    )
    return left.cogroup(right).applyInArrow(search, HIT_SCHEMA)


def _explode_range(count: int | Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count) - 1))


def _select_valid_vectors(
    df: DataFrame, id_column: ColumnLike, weights: ColumnLike
) -> DataFrame:
    weights = with_pushdown_barrier(column(weights).cast("array<bigint>"))
    vectors = df.select(
        column(id_column).cast("long").alias("id"), weights.alias("weights")
    )
    return vectors.filter(F.col("id").isNotNull() & F.forall("weights", F.isnotnull))


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("id").agg(F.max("weights").alias("weights"))
