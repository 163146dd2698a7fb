"""Pivot tables and cross-tabulations over the levels of one column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.numbers import rounded_quotient


def pivot_table(
    df: DataFrame,
    index: Sequence[str],
    pivot_col: str,
    levels: Mapping[str | int, str],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Return one row per ``index``, with a ``<level name>_<aggregate name>`` column per level and aggregate.

    ``levels`` maps each value of ``pivot_col`` to its name. Listing the values saves Spark a pass to find them.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    pivoted_df = df.groupBy(*index).pivot(pivot_col, list(levels)).agg(*agg_exprs)
    return pivoted_df.toDF(
        *index, *[f"{level}_{name}" for level in levels.values() for name in aggregates]
    )


def outcome_rate(
    df: DataFrame, by: Sequence[str], outcome_col: str, levels: Sequence[str]
) -> DataFrame:
    """Count the ``rows`` per group with an outcome in ``levels``, and compute each ``<level>_pct`` to one decimal."""
    row_count = F.count("*")
    percentages = [
        rounded_quotient(
            F.count_if(F.col(outcome_col) == level) * 100, row_count, 1
        ).alias(f"{level}_pct")
        for level in levels
    ]
    return (
        df.filter(F.col(outcome_col).isin(*levels))
        .groupBy(*by)
        .agg(row_count.alias("rows"), *percentages)
    )
