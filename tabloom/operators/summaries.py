"""Exact summary statistics for numeric columns.

Spark's ``percentile`` and ``mode`` hold all distinct values of a group in a single task's memory. This module
aggregates value counts first and ranks them across tasks, so it scales to groups of any size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import ColumnLike, column
from tabloom.functions.numbers import finite_or_null
from tabloom.plans.ordering import with_running_totals
from tabloom.plans.sizing import create_local_df

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

Summary = Mapping[str, float]


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns into ``feature`` and double ``value`` rows, replacing non-finite values with null."""
    long_df = df.unpivot(
        list(keep), [column(name) for name in columns], "feature", "value"
    )
    return long_df.withColumn("value", finite_or_null("value"))


def add_missing_features(
    results: DataFrame, columns: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Add a row for each feature missing from ``results``, with ``count_cols`` set to 0 and the rest null."""
    features = create_local_df(
        results.sparkSession, [(name,) for name in columns], "feature string"
    )
    return features.join(results, "feature", "left").fillna(0, list(count_cols))


def value_counts(
    df: DataFrame,
    value: ColumnLike,
    by: Sequence[str] = (),
    weight_col: str | None = None,
) -> DataFrame:
    """Count each non-null ``value`` per group as ``copies``, optionally weighting rows by ``weight_col``."""
    non_null_df = df.filter(column(value).isNotNull())
    frequency = F.sum(weight_col) if weight_col else F.count("*")
    return non_null_df.groupBy(*by, column(value).alias("value")).agg(
        frequency.alias("copies")
    )


def summarize(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the count, mean, sample and population std, minimum, quartiles, maximum and mode per group.

    Quartiles use linear interpolation. Ties for the mode resolve to the smallest value.
    """
    return summarize_counts(value_counts(df, value_col, by), by)


def summarize_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the same statistics as ``summarize`` from the output of ``value_counts``."""
    value = F.col("value").cast("double")
    frequency = F.col("copies")
    cumulative_df = with_running_totals(
        counts, ["value"], {"seen": frequency, "mass": value * frequency}, by
    )

    # Center on the group mean to avoid the catastrophic cancellation of a naive sum of squares.
    mean = F.col("mass_total") / F.col("seen_total")
    is_constant = F.min(value) == F.max(value)
    sum_of_squares = F.when(is_constant, 0.0).otherwise(
        F.sum(frequency * (value - mean) ** 2)
    )
    n = F.coalesce(F.sum(frequency), F.lit(0))
    return cumulative_df.groupBy(*by).agg(
        n.alias("n"),
        F.when(is_constant, F.min(value)).otherwise(F.max(mean)).alias("mean"),
        F.sqrt(F.try_divide(sum_of_squares, n - 1)).alias("std"),
        F.sqrt(F.try_divide(sum_of_squares, n)).alias("std_pop"),
        F.min(value).alias("minimum"),
        *[
            _quantile(value, probability).alias(name)
            for name, probability in QUARTILES.items()
        ],
        F.max(value).alias("maximum"),
        F.min_by(value, F.struct(-frequency, value)).alias("mode"),
    )


def column_summaries(df: DataFrame, columns: Sequence[str]) -> dict[str, Summary]:
    """Collect summary statistics for each column with at least one finite value, for use in fitting."""
    if not columns:
        return {}
    return _collect_by_feature(
        summarize(unpivot_numeric(df, columns), "value", ["feature"])
    )


def column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Summary]:
    """Collect the mean, population std, minimum and maximum per column, without the sort in ``column_summaries``."""
    values = unpivot_numeric(df, columns).dropna()
    minimum = F.min("value")
    maximum = F.max("value")
    moments = values.groupBy("feature").agg(
        F.when(minimum == maximum, minimum).otherwise(F.avg("value")).alias("mean"),
        F.when(minimum == maximum, 0.0)
        .otherwise(F.stddev_pop("value"))
        .alias("std_pop"),
        minimum.alias("minimum"),
        maximum.alias("maximum"),
    )
    return _collect_by_feature(moments)


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the count, mean, sample std, minimum, maximum and exact quartiles per group and ``feature``."""
    summary = summarize(unpivot_numeric(df, columns, by), "value", [*by, "feature"])
    return summary.drop("std_pop", "mode")


def group_stats(
    df: DataFrame, by: Sequence[str], statistics: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Compute named statistics per group, such as ``{"typical_pay": ("salary", "median")}``. See ``summarize``."""
    columns = list(dict.fromkeys(name for name, _ in statistics.values()))
    summary = summarize(unpivot_numeric(df, columns, by), "value", [*by, "feature"])
    return summary.groupBy(*by).agg(
        *[
            F.max(F.when(F.col("feature") == name, F.col(statistic))).alias(alias)
            for alias, (name, statistic) in statistics.items()
        ]
    )


def _collect_by_feature(summaries: DataFrame) -> dict[str, Summary]:
    return {
        feature: dict(zip(summaries.columns[1:], values))
        for feature, *values in summaries.collect()
    }


def _quantile(value: Column, probability: float) -> Column:
    position = (F.col("seen_total") - 1) * probability
    lower, upper = (
        F.min(F.when(F.col("seen") > rank, value))
        for rank in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * F.max(position % 1)
