"""Interquartile range (IQR) outlier detection: values outside ``[Q1 - factor * IQR, Q3 + factor * IQR]``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import any_of, count_true_conditions
from tabloom.functions.numbers import finite_or_null
from tabloom.operators.cleaning import get_columns_by_kind
from tabloom.operators.summaries import (
    QUARTILES,
    column_summaries,
    add_missing_features,
    unpivot_numeric,
    summarize_counts,
    value_counts,
)
from tabloom.plans.lineage import materialize
from tabloom.plans.skew import join_group_stats, lookup_join

Fences = Mapping[str, tuple[float, float]]


def fences_around(q1, q3, factor: float = 1.5) -> tuple:
    """Return the lower and upper fences for quartiles given as numbers or columns."""
    return q1 - factor * (q3 - q1), q3 + factor * (q3 - q1)


def iqr_fences(
    df: DataFrame, columns: Sequence[str] | None = None, factor: float = 1.5
) -> Fences:
    """Compute fences from exact quartiles for each column with finite values. Defaults to all numeric columns."""
    summaries = column_summaries(
        df, get_columns_by_kind(df, "numeric") if columns is None else columns
    )
    return {
        name: fences_around(summary["q1"], summary["q3"], factor)
        for name, summary in summaries.items()
    }


def outlier_conditions(fences: Fences, tolerance: float = 0.0) -> dict[str, Column]:
    """Build a predicate per column that is true outside its fences. Missing values are never outliers."""
    return {
        name: F.coalesce(
            ~finite_or_null(name).between(low - tolerance, high + tolerance),
            F.lit(False),
        )
        for name, (low, high) in fences.items()
    }


def remove_outliers_iqr(
    df: DataFrame, columns: Sequence[str] | None = None, factor: float = 1.5
) -> DataFrame:
    """Drop rows with an outlier in any column. All fences are computed before filtering."""
    return df.filter(
        ~any_of(outlier_conditions(iqr_fences(df, columns, factor)).values())
    )


def mask_outliers_iqr(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    factor: float = 1.5,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Replace outliers and non-finite values with null, and add each row's outlier count as ``masked``."""
    columns = get_columns_by_kind(df, "numeric") if columns is None else columns
    is_outlier = outlier_conditions(iqr_fences(df, columns, factor), tolerance)
    masked_cols = {
        name: F.when(~is_outlier.get(name, F.lit(False)), finite_or_null(name))
        for name in columns
    }
    return df.withColumns(
        {**masked_cols, "masked": count_true_conditions(is_outlier.values())}
    )


def box_plot_stats(
    df: DataFrame, value_col: str, by: Sequence[str], factor: float = 1.5
) -> DataFrame:
    """Compute box plot statistics per group: exact quartiles, whiskers and the outlier count."""
    counts = materialize(value_counts(df, value_col, by))
    quartiles = summarize_counts(counts, by).select(*by, "n", *QUARTILES)
    is_inlier = F.col("value").between(*fences_around(F.col("q1"), F.col("q3"), factor))
    return (
        join_group_stats(counts, quartiles, by)
        .groupBy(*by, "n", *QUARTILES)
        .agg(
            F.min(F.when(is_inlier, F.col("value"))).alias("low_whisker"),
            F.max(F.when(is_inlier, F.col("value"))).alias("high_whisker"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("copies"))).alias("outliers"),
        )
    )


def approximate_fences(
    df: DataFrame, columns: Sequence[str], factor: float = 1.5, accuracy: int = 10_000
) -> DataFrame:
    """Compute approximate quartiles and fences per column, with the exact count of values outside those fences.

    Scans the input twice without shuffling the values. Each quartile's rank error is at most ``n / accuracy``.
    """
    values = unpivot_numeric(df, columns)
    approx_quartiles = F.percentile_approx("value", list(QUARTILES.values()), accuracy)
    low, high = fences_around(F.col("q1"), F.col("q3"), factor)
    fences = materialize(
        values.groupBy("feature")
        .agg(
            F.count("value").alias("n"),
            *[approx_quartiles[i].alias(name) for i, name in enumerate(QUARTILES)],
        )
        .withColumns({"low_fence": low, "high_fence": high})
    )
    outlier_counts = (
        lookup_join(
            values, fences.select("feature", "low_fence", "high_fence"), "feature"
        )
        .groupBy("feature")
        .agg(
            F.count_if(
                ~F.col("value").between(F.col("low_fence"), F.col("high_fence"))
            ).alias("outliers")
        )
    )
    return add_missing_features(
        outlier_counts.join(fences, "feature"), columns, ["n", "outliers"]
    ).select(*fences.columns, "outliers")
