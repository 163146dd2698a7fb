"""Near-duplicate detection using HyperMinHash LSH banding, with every edge verified on the full shingle sets.

1. Documents with identical shingle sets are deduplicated first, leaving one representative per set.
2. Sets with equal registers in a band share a bucket. Each set is first compared with a single leader, the most
   frequent hub among its buckets. This connects a cluster of near duplicates of any size in linear work.
3. In buckets that still span multiple components, each member outside the hub's component is compared with all
   other members, in tiles. Bucket size is not capped: every pair in a bucket is already connected or is compared.

In both passes, candidate pairs are filtered on their sketches before the texts are joined in, and tasks emit only
edges that merge distinct components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.functions.columns import ColumnLike, column
from tabloom.llm import hyperminhash
from tabloom.llm.batches import iter_text_chunks, unflatten_bytes, flatten_to_bytes
from tabloom.llm.columns import sanitize_text
from tabloom.llm.joins import with_shuffle_hash_hint
from tabloom.llm.tiles import TILE_KEY_COLUMNS, TileBatch, assign_tiles, group_by_tile
from tabloom.operators.components import connected_components
from tabloom.plans.arrays import as_lists
from tabloom.plans.lineage import materialize
from tabloom.plans.skew import lookup_join

# A document's weight in a tile is its shingle count plus this overhead, which bounds both bytes and pairs per tile.
DOCUMENT_WEIGHT = 512


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    A text's shingle set holds its distinct n-grams of ``shingle_words`` words, split on ASCII whitespace and with
    A-Z lowercased; a shorter text is a single shingle. Two sets match if their Jaccard similarity is at least
    ``threshold``. With the default bands, the false negative rate is about 5 in a million at a similarity of exactly
    0.8, and 1 in 100 million at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_width: int = 5
    block_weight: int = 1 << 17


def find_near_duplicate_components(
    docs: DataFrame,
    rule: NearDuplicateConfig = NearDuplicateConfig(),
    id_column: ColumnLike = "doc_id",
    text: ColumnLike = "text",
) -> DataFrame:
    """Return one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in its connected
    component) and ``kept`` (whether ``doc_id`` equals ``component_id``).

    Texts are never truncated. A text that is null or has no words has no shingles and matches nothing. A row with a
    null id also matches nothing, and is kept with a null component. Rows that share an id are treated as one
    document with the edges of all their texts. Other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(*_get_id_and_text_columns(id_column, text))
    sketches = materialize(
        texts.select("doc_id", _sketch_column(rule).alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    )
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    grouped_by_set = sketches.filter(is_eligible).groupBy(
        "digest", "n_shingles", "registers"
    )
    distinct_sets = materialize(grouped_by_set.agg(F.min("doc_id").alias("doc_id")))

    components = _cluster_shingle_sets(distinct_sets, texts, rule)
    roots = _with_component(
        distinct_sets.select("digest", "doc_id"), components, "doc_id", "root"
    )
    docs_with_root = lookup_join(
        sketches.drop("registers"), materialize(roots.drop("doc_id")), "digest"
    )
    component_id = F.when(is_eligible, F.col("root")).otherwise(F.col("doc_id"))
    is_kept = component_id.eqNullSafe(F.col("doc_id"))
    return docs_with_root.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    rule: NearDuplicateConfig = NearDuplicateConfig(),
    id_column: ColumnLike = "doc_id",
    text: ColumnLike = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_components`` marks as kept, preserving all columns.

    If several rows share a kept id, the one whose text sorts last is retained. All rows with a null id are retained.
    """
    components = find_near_duplicate_components(docs, rule, id_column, text).filter(
        F.col("doc_id").isNotNull()
    )
    duplicate_ids = materialize(
        components.groupBy("doc_id", "kept")
        .count()
        .filter(~F.col("kept") | (F.col("count") > 1))
    )
    rows = docs.select(
        F.struct("*").alias("row"), *_get_id_and_text_columns(id_column, text)
    )
    kept_rows = rows.join(
        with_shuffle_hash_hint(duplicate_ids.select("doc_id")), "doc_id", "anti"
    ).select("row")
    repeated_ids = duplicate_ids.filter("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        deduplicated = (
            rows.join(with_shuffle_hash_hint(repeated_ids), "doc_id", "semi")
            .groupBy("doc_id")
            .agg(F.max_by("row", "text"))
        )
        kept_rows = kept_rows.union(deduplicated.drop("doc_id"))
    return kept_rows.select("row.*")


def _get_id_and_text_columns(id_column: ColumnLike, text: ColumnLike) -> list[Column]:
    return [
        column(id_column).cast("long").alias("doc_id"),
        sanitize_text(text).alias("text"),
    ]


def _cluster_shingle_sets(
    shingle_sets: DataFrame, texts: DataFrame, rule: NearDuplicateConfig
) -> DataFrame:
    """Return the connected components of the distinct shingle sets, each identified by its lowest document id."""
    members = _find_shared_buckets(shingle_sets, rule)
    candidates = materialize(
        members.groupBy("doc_id", "n_shingles").agg(F.mode("hub", True).alias("leader"))
    )
    candidate_ids = with_shuffle_hash_hint(candidates.select("doc_id"))
    registers = materialize(
        shingle_sets.drop("digest").join(candidate_ids, "doc_id", "semi")
    )
    texts = materialize(texts.join(candidate_ids, "doc_id", "semi").distinct())

    def find_edges(groups: DataFrame, by_bucket: bool) -> DataFrame:
        tiled = assign_tiles(
            materialize(groups),
            "doc_id",
            F.col("n_shingles") + DOCUMENT_WEIGHT,
            rule.block_weight,
        )
        tiled = tiled.select(*TILE_KEY_COLUMNS, "is_row", "doc_id", "node")
        sketch_tiles = group_by_tile(
            tiled.join(with_shuffle_hash_hint(registers), "doc_id"),
            ["node", *registers.columns],
        )
        filtered = materialize(
            sketch_tiles.mapInArrow(
                partial(_filter_candidates, rule=rule, by_bucket=by_bucket),
                tiled.schema,
            )
        )
        text_tiles = group_by_tile(
            texts.join(with_shuffle_hash_hint(filtered), "doc_id"), ["node", "text"]
        )
        return text_tiles.mapInArrow(
            partial(_verify_candidates, rule=rule, by_bucket=by_bucket),
            "node bigint, component bigint",
        )

    followers = candidates.filter(F.col("leader") != F.col("doc_id"))
    leaders = (
        followers.select("leader")
        .distinct()
        .withColumns({"doc_id": F.col("leader"), "n_shingles": F.lit(0)})
    )
    leader_groups = followers.unionByName(leaders).withColumnRenamed("leader", "group")
    leader_groups = leader_groups.withColumns(
        {"node": F.col("doc_id"), "is_probe": F.col("group") == F.col("doc_id")}
    )
    initial_components = connected_components(
        find_edges(leader_groups, by_bucket=False), "node", "component"
    )

    labelled_members = _with_component(
        _with_component(members, initial_components, "hub", "hub_node"),
        initial_components,
        "doc_id",
        "node",
    )
    bucket_groups = labelled_members.selectExpr(
        "group", "doc_id", "n_shingles", "node", "node != hub_node as is_probe"
    )
    return connected_components(
        find_edges(bucket_groups, by_bucket=True).union(initial_components),
        "node",
        "component",
    )


def _find_shared_buckets(
    shingle_sets: DataFrame, rule: NearDuplicateConfig
) -> DataFrame:
    """Return the members of each LSH bucket (``group``) that has more than one, along with the bucket's ``hub``.

    The hub is the member whose shared buckets have the largest total size. In a cluster of edited copies this is the
    original, the one text that is similar to all the others.
    """

    @F.arrow_udf("array<bigint>")
    def compute_bucket_keys(registers: pa.Array) -> pa.Array:
        return as_lists(
            hyperminhash.compute_band_keys(
                _unpack_registers(registers, rule), rule.bands
            )
        )

    # Skip sets so small that one extra shingle puts them below the threshold: they cannot match any other set.
    comparable_sets = shingle_sets.filter(
        F.col("n_shingles") >= rule.threshold * (F.col("n_shingles") + 1) - 1e-9
    )
    members = comparable_sets.select(
        "doc_id",
        "n_shingles",
        F.explode(compute_bucket_keys("registers")).alias("group"),
    )
    bucket_sizes = materialize(
        members.groupBy("group").count().filter(F.col("count") > 1)
    )
    total_bucket_size = F.sum("count").over(Window.partitionBy("doc_id"))
    members = materialize(
        lookup_join(members, bucket_sizes, "group", "inner").withColumn(
            "count", total_bucket_size
        )
    )
    hubs = members.groupBy("group").agg(
        F.min(F.struct(-F.col("count"), "doc_id"))["doc_id"].alias("hub")
    )
    return materialize(
        lookup_join(members.drop("count"), materialize(hubs), "group", "inner")
    )


def _with_component(
    df: DataFrame, components: DataFrame, join_key: str, output_column: str
) -> DataFrame:
    return lookup_join(
        df, components.toDF(join_key, output_column), join_key
    ).withColumn(output_column, F.coalesce(output_column, join_key))


def _sketch_column(rule: NearDuplicateConfig) -> Column:
    @F.arrow_udf("struct<n_shingles: bigint, digest: binary, registers: binary>")
    def sketch(texts: pa.Array) -> pa.Array:
        shingle_sets, registers = _compute_sets_and_registers(texts, rule)
        fields = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(
                [
                    hashlib.blake2b(hashes, digest_size=16).digest()
                    for hashes in shingle_sets
                ],
                pa.binary(),
            ),
            "registers": unflatten_bytes(
                registers, np.arange(len(shingle_sets) + 1) * registers.strides[0]
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    return sketch("text")


def _compute_sets_and_registers(
    texts: pa.Array, rule: NearDuplicateConfig
) -> tuple[list[np.ndarray], np.ndarray]:
    parts = [
        hyperminhash.build_shingle_sets(chunk, rule.shingle_words)
        for chunk in iter_text_chunks(texts)
    ]
    shingle_sets = [
        part.of(row) for part in parts for row in range(len(part.offsets) - 1)
    ]
    return shingle_sets, np.vstack(
        [hyperminhash.sketch(part, rule.bands * rule.band_width) for part in parts]
    )


def _unpack_registers(packed: pa.Array, rule: NearDuplicateConfig) -> np.ndarray:
    return (
        flatten_to_bytes(packed)[0]
        .view(np.uint16)
        .reshape(len(packed), rule.bands * rule.band_width)
    )


def _generate_candidate_pairs(
    tiles: TileBatch,
    registers: np.ndarray,
    set_sizes: np.ndarray,
    rule: NearDuplicateConfig,
    by_bucket: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs the sketches cannot rule out. With ``by_bucket``, only a pair's first shared bucket emits it."""
    nodes = tiles.members["node"].to_numpy()
    groups = tiles.tiles["group"].to_numpy()
    bucket_keys = hyperminhash.compute_band_keys(registers, rule.bands)
    for left, right in tiles.meetings():
        is_unconnected = nodes[left] != nodes[right]
        left = left[is_unconnected]
        right = right[is_unconnected]
        estimate = hyperminhash.estimate_jaccard(
            registers[left], registers[right], set_sizes[left], set_sizes[right]
        )
        is_candidate = hyperminhash.may_reach_threshold(rule.threshold, *estimate)
        left = left[is_candidate]
        right = right[is_candidate]
        if by_bucket:
            is_first_bucket = (
                bucket_keys[
                    left, (bucket_keys[left] == bucket_keys[right]).argmax(axis=1)
                ]
                == groups[left]
            )
            left = left[is_first_bucket]
            right = right[is_first_bucket]
        yield left, right


def _filter_candidates(
    batches: Iterator[pa.RecordBatch], rule: NearDuplicateConfig, by_bucket: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the members of each tile that belong to at least one candidate pair in that tile."""
    for tiles in map(TileBatch, batches):
        registers = _unpack_registers(tiles.members["registers"], rule)
        set_sizes = tiles.members["n_shingles"].to_numpy()
        has_candidate = np.zeros(len(set_sizes), bool)
        for left, right in _generate_candidate_pairs(
            tiles, registers, set_sizes, rule, by_bucket
        ):
            has_candidate[left] = has_candidate[right] = True
        columns = [
            *tiles.tiles.columns,
            pa.array(tiles.is_row),
            tiles.members["doc_id"],
            tiles.members["node"],
        ]
        yield pa.RecordBatch.from_arrays(
            columns, [*TILE_KEY_COLUMNS, "is_row", "doc_id", "node"]
        ).filter(has_candidate)


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], rule: NearDuplicateConfig, by_bucket: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the edges verified by exact Jaccard similarity, skipping pairs already connected within the batch."""
    numerator, denominator = Fraction(str(rule.threshold)).as_integer_ratio()
    for tiles in map(TileBatch, batches):
        shingle_sets, registers = _compute_sets_and_registers(
            tiles.members["text"], rule
        )
        nodes, node_indices = np.unique(
            tiles.members["node"].to_numpy(), return_inverse=True
        )
        roots = np.arange(len(nodes))
        for left, right in _generate_candidate_pairs(
            tiles, registers, np.array([*map(len, shingle_sets)]), rule, by_bucket
        ):
            is_unconnected = roots[node_indices[left]] != roots[node_indices[right]]
            for i, j in zip(left[is_unconnected], right[is_unconnected]):
                min_root, max_root = sorted(
                    (roots[node_indices[i]], roots[node_indices[j]])
                )
                if min_root == max_root:
                    continue
                n_shared = len(
                    np.intersect1d(shingle_sets[i], shingle_sets[j], assume_unique=True)
                )
                if denominator * n_shared >= numerator * (
                    len(shingle_sets[i]) + len(shingle_sets[j]) - n_shared
                ):
                    roots[roots == max_root] = min_root
        is_merged = nodes != nodes[roots]
        yield pa.RecordBatch.from_pydict(
            {"node": nodes[is_merged], "component": nodes[roots][is_merged]}
        )
