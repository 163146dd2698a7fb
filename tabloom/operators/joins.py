"""Join helpers for lookups, existence checks and enrichment. All tolerate skewed join keys on the left side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.plans.sizing import ensure_parallelism
from tabloom.plans.skew import join_group_stats, lookup_join


def join_with_pair_counts(features: DataFrame, labels: DataFrame, on: str) -> DataFrame:
    """Inner join the deduplicated inputs, adding ``pairs``, the number of rows a plain join would give for each match.

    Duplicate rows on both sides multiply this count instead of causing a row explosion.
    """
    left_df = features.groupBy(*features.columns).agg(F.count("*").alias("_left"))
    right_df = labels.groupBy(*labels.columns).agg(F.count("*").alias("_right"))
    joined_df = lookup_join(ensure_parallelism(left_df), right_df, on, "inner")
    return joined_df.withColumn("pairs", F.col("_left") * F.col("_right")).drop(
        "_left", "_right"
    )


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Left join ``columns`` from ``lookup_df`` onto ``df``. They are null for unmatched keys."""
    return lookup_join(df, lookup_df.select(*_normalize_join_keys(on), *columns), on)


def flag_existing_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    flag_col: str = "found",
) -> DataFrame:
    """Flag the rows whose simple or composite key exists in ``lookup_df``."""
    existing_keys_df = (
        lookup_df.select(*_normalize_join_keys(on))
        .distinct()
        .withColumn(flag_col, F.lit(True))
    )
    return lookup_join(df, existing_keys_df, on).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def attach_columns(df: DataFrame, derived_df: DataFrame, key: str) -> DataFrame:
    """Left join the new columns of ``derived_df`` back onto ``df`` using their unique ``key``."""
    existing_cols = set(df.columns)
    return df.join(
        derived_df.select(
            key, *[name for name in derived_df.columns if name not in existing_cols]
        ),
        key,
        "left",
    )


def enrich_with_statistics(
    df: DataFrame,
    stats_df: DataFrame,
    on: str,
    fill_cols: Sequence[str],
    weight_col: str,
) -> DataFrame:
    """Join per-key means. For unmatched keys, impute ``fill_cols`` with their global mean weighted by ``weight_col``."""
    global_means_df = stats_df.agg(
        *[
            (F.sum(F.col(name) * F.col(weight_col)) / F.sum(weight_col)).alias(
                f"_overall_{name}"
            )
            for name in fill_cols
        ]
    )
    return (
        join_group_stats(lookup_join(df, stats_df, on), global_means_df, ())
        .withColumns({name: F.coalesce(name, f"_overall_{name}") for name in fill_cols})
        .drop(*global_means_df.columns)
    )


def _normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
