"""Near-duplicate text detection using Jaccard similarity over three-character shingles.

Exact duplicates are merged first. MinHash LSH then generates candidate pairs, and each is verified exactly,
so there are no false positives. With the default banding, a pair becomes a candidate with probability
0.989 at similarity 0.8, 0.9998 at 0.85, and 0.000004 for unrelated texts at 0.2.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import with_pushdown_barrier
from tabloom.functions.text import collapse_whitespace, digest
from tabloom.operators.components import connected_components
from tabloom.plans.arrays import as_lists
from tabloom.plans.lineage import materialize
from tabloom.plans.sizing import ensure_parallelism
from tabloom.plans.skew import lookup_join

SHINGLE_LENGTH = 3
TEXT_BATCH_SIZE = 128
MEMBERS_PER_TILE = 256


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters. Two texts are a candidate pair if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int = 40
    rows: int = 10
    seed: int = 42


def find_near_duplicate_pairs(
    df: DataFrame,
    text_col: str,
    id_col: str = "id",
    threshold: float = 0.8,
    banding: LshBanding = LshBanding(),
) -> DataFrame:
    """Return pairs ``id_a`` < ``id_b`` with their exact ``similarity``. Identical texts are merged under their lowest id."""
    texts_df = _deduplicate_texts(df, text_col, id_col)
    members_df = _find_shared_buckets(texts_df, banding)
    candidates_df = (
        _generate_candidate_pairs(members_df, members_df)
        .filter(F.col("id") < F.col("mate_id"))
        .select("id", "mate_id")
    )
    return _verify_candidates(candidates_df, texts_df, threshold)


def find_near_duplicate_groups(
    df: DataFrame,
    text_col: str,
    id_col: str = "id",
    threshold: float = 0.85,
    banding: LshBanding = LshBanding(),
) -> DataFrame:
    """Return each row's ``group_id``, the lowest id in its connected component of near duplicates, and ``group_size``.

    The first pass compares each bucket member only with the bucket's lowest id, which links a large cluster of
    duplicates in linear time. The second pass compares only the members outside a bucket's largest group with
    the rest of that bucket.
    """
    texts_df = _deduplicate_texts(df, text_col, id_col)
    members_df = _find_shared_buckets(texts_df, banding)
    initial_pairs_df = members_df.filter(F.col("id") != F.col("lowest")).select(
        "lowest", "id"
    )
    components_df = connected_components(
        _verify_candidates(initial_pairs_df, texts_df, threshold), "id_a", "id_b"
    )

    assigned_df = materialize(_with_group_id(members_df, components_df))
    group_counts_df = assigned_df.groupBy("bucket", "group_id").count()
    largest_groups_df = group_counts_df.groupBy("bucket").agg(
        F.max_by("group_id", F.struct("count", "group_id")).alias("group_id")
    )
    remaining_df = lookup_join(
        assigned_df, materialize(largest_groups_df), ["bucket", "group_id"], "anti"
    )
    cross_group_df = _generate_candidate_pairs(remaining_df, assigned_df).filter(
        F.col("group_id") != F.col("mate_group_id")
    )
    new_edges_df = _verify_candidates(
        cross_group_df.select(F.least("id", "mate_id"), F.greatest("id", "mate_id")),
        texts_df,
        threshold,
    )
    components_df = connected_components(
        new_edges_df.select("id_a", "id_b").union(components_df), "id_a", "id_b"
    )

    grouped_df = materialize(
        _with_group_id(
            texts_df.select("id", "copies", digest("text").alias("digest")),
            components_df,
        )
    )
    group_sizes_df = grouped_df.groupBy("group_id").agg(
        F.sum("copies").alias("group_size")
    )
    group_lookup_df = materialize(
        lookup_join(grouped_df, group_sizes_df, "group_id").select(
            "digest", "group_id", "group_size"
        )
    )
    row_digests_df = ensure_parallelism(df.select(id_col, text_col)).select(
        id_col, digest(_normalize_text(text_col)).alias("digest")
    )
    return lookup_join(row_digests_df, group_lookup_df, "digest").drop("digest")


def _normalize_text(text_col: str) -> Column:
    return F.coalesce(collapse_whitespace(text_col), F.lit(""))


def _deduplicate_texts(df: DataFrame, text_col: str, id_col: str) -> DataFrame:
    grouped_by_text = ensure_parallelism(df.select(id_col, text_col)).groupBy(
        _normalize_text(text_col).alias("text")
    )
    return materialize(
        grouped_by_text.agg(F.min(id_col).alias("id"), F.count("*").alias("copies"))
    )


def _with_group_id(df: DataFrame, components_df: DataFrame) -> DataFrame:
    joined_df = df.join(components_df.withColumnRenamed("node", "id"), "id", "left")
    return joined_df.withColumn("group_id", F.coalesce("component", "id")).drop(
        "component"
    )


def _find_shared_buckets(texts_df: DataFrame, banding: LshBanding) -> DataFrame:
    """Return ``id`` and ``bucket`` for buckets with at least two members, plus the bucket's ``size`` and ``lowest`` id."""
    eligible_df = ensure_parallelism(
        texts_df.filter(F.length("text") >= SHINGLE_LENGTH)
    )
    members_df = materialize(
        eligible_df.select("id", F.explode_outer(_lsh_buckets(banding)).alias("bucket"))
    )
    bucket_stats_df = members_df.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("id").alias("lowest")
    )
    return materialize(
        lookup_join(
            members_df,
            materialize(bucket_stats_df.filter(F.col("size") > 1)),
            "bucket",
            "inner",
        )
    )


def _generate_candidate_pairs(probe_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Pair each probe row with the members of its bucket. Large buckets are salted by ``tile`` to spread them across tasks."""
    num_tiles = F.ceil(F.col("size") / MEMBERS_PER_TILE)
    salted_df = members_df.select(
        "bucket",
        F.pmod(F.xxhash64("id"), num_tiles).alias("tile"),
        *[F.col(name).alias(f"mate_{name}") for name in members_df.columns],
    )
    return probe_df.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    ).join(salted_df, ["bucket", "tile"])


def _verify_candidates(
    candidates_df: DataFrame, texts_df: DataFrame, threshold: float
) -> DataFrame:
    """Return the candidate pairs that meet the threshold. Shingles are recomputed only for texts that appear in a pair."""
    pairs_df = materialize(candidates_df.toDF("id_a", "id_b").distinct())
    candidate_ids_df = pairs_df.select(
        F.explode(F.array("id_a", "id_b")).alias("id")
    ).distinct()
    shingles_df = materialize(
        ensure_parallelism(texts_df.join(candidate_ids_df, "id", "semi")).select(
            "id", _shingle_hashes().alias("shingles")
        )
    )

    joined_df = ensure_parallelism(pairs_df)
    for side in "ab":
        joined_df = lookup_join(
            joined_df, shingles_df.toDF(f"id_{side}", side), f"id_{side}"
        )
    intersection_size = F.col("shared")
    return (
        joined_df.withColumn(
            "shared", with_pushdown_barrier(F.size(F.array_intersect("a", "b")))
        )
        .select(
            "id_a",
            "id_b",
            (intersection_size / (F.size("a") + F.size("b") - intersection_size)).alias(
                "similarity"
            ),
        )
        .filter(F.col("similarity") >= threshold)
    )


def _shingle_hashes() -> Column:
    """Return the 64-bit hashes of the distinct three-character shingles of ``text``."""
    shingles = F.regexp_extract_all("text", F.lit(f"(?s)(?=(.{{{SHINGLE_LENGTH}}}))."))
    return F.array_distinct(F.transform(shingles, lambda shingle: F.xxhash64(shingle)))


def _lsh_buckets(banding: LshBanding) -> Column:
    rng = np.random.default_rng(banding.seed)
    multipliers, offsets = (
        rng.integers(0, 2**32, (2, banding.bands * banding.rows), np.uint32) | 1
    )
    band_weights = rng.integers(0, 2**64, (banding.bands, banding.rows), np.uint64) | 1

    def compute_signatures(shingle_sets: pa.Array) -> np.ndarray:
        hashes = shingle_sets.flatten().to_numpy().astype(np.uint32)
        bounds = shingle_sets.offsets.to_numpy()
        starts = bounds[:-1] - bounds[0]
        permuted = (
            hashes * multiplier + offset
            for multiplier, offset in zip(multipliers, offsets)
        )
        return np.transpose(
            [np.minimum.reduceat(values, starts) for values in permuted]
        )

    @F.arrow_udf("array<bigint>")
    def compute_buckets(shingle_sets: pa.Array) -> pa.Array:
        batches = (
            shingle_sets.slice(start, TEXT_BATCH_SIZE)
            for start in range(0, len(shingle_sets), TEXT_BATCH_SIZE)
        )
        signatures = np.vstack([compute_signatures(batch) for batch in batches])
        return as_lists(
            (signatures.reshape(-1, *band_weights.shape) * band_weights)
            .sum(axis=2)
            .view(np.int64)
        )

    return compute_buckets(_shingle_hashes())
