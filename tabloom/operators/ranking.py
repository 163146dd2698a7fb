"""Top-N selection and sampling. Each task applies the limit locally before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    df: DataFrame, order_by: Sequence[str | Column], n: int, rank: str | None = None
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, with an optional 1-based row number column named ``rank``."""
    top_df = df.orderBy(*order_by).limit(n)
    return (
        top_df
        if rank is None
        else top_df.withColumn(rank, F.row_number().over(Window.orderBy(*order_by)))
    )


def get_latest_rows(df: DataFrame, key: str, n: int) -> DataFrame:
    """Return the ``n`` rows with the highest keys, in descending order."""
    return top_n(df, [F.desc(key)], n)


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str | Column],
    k: int,
    rank: str = "result_rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number column named ``rank``."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(F.col(rank) <= k)


def shuffled_order(key_cols: Sequence[str], seed: int) -> list[str | Column]:
    """Return a pseudo-random sort order that depends only on the keys and seed, not on partitioning."""
    return [F.xxhash64(F.lit(seed), *key_cols), *key_cols]


def sample_n(df: DataFrame, key: str, n: int, seed: int = 42) -> DataFrame:
    """Draw a deterministic uniform sample of exactly ``n`` rows (all, if fewer) without replacement."""
    return top_n(df, shuffled_order([key], seed), n)
