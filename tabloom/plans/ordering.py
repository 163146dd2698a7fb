"""Running totals and row numbers over groups too large for one task.

A regular window sends each group to a single task. This module range-partitions and sorts the rows, totals
each partition, and offsets the results within a partition by the total of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.plans.lineage import materialize
from tabloom.plans.sizing import list_input_files
from tabloom.plans.skew import join_group_stats

HELPER_COLUMNS = ("_group", "_range", "_place")


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str | Column],
    measures: Mapping[str, str | Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each measure's running total within the group as ``<name>`` and its group total as ``<name>_total``.

    The running total includes the current row. ``order_by`` must be unique within a group, and measures must
    not be null.
    """
    sorted_df = _partition_by_range(df, order_by, by)
    range_window = Window.partitionBy("_group", "_range")
    running_window = range_window.orderBy("_place").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        name: F.sum(expr).over(running_window) for name, expr in measures.items()
    }

    if len(list_input_files(sorted_df)) <= 1:
        # Adaptive query execution coalesced the data into a single partition, so no offsets are needed.
        totals = {
            f"{name}_total": F.sum(expr).over(range_window)
            for name, expr in measures.items()
        }
        return sorted_df.withColumns({**running_totals, **totals}).drop(*HELPER_COLUMNS)

    subtotals = sorted_df.groupBy("_group", "_range").agg(
        *[F.sum(expr).alias(name) for name, expr in measures.items()]
    )
    return (
        sorted_df.join(
            _compute_partition_offsets(subtotals, list(measures)),
            ["_group", "_range"],
            "left",
        )
        .withColumns(
            {name: F.col(name) + total for name, total in running_totals.items()}
        )
        .drop(*HELPER_COLUMNS)
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[str | Column], name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group as ``name`` and the group size as ``<name>_total``.

    The sort already gives each row's position in its partition, so unlike running totals this needs no second shuffle.
    """
    sorted_df = _partition_by_range(df, order_by, by)
    subtotals = sorted_df.groupBy("_group", "_range").agg(
        F.count("*").alias(name), F.min("_place").alias("_first")
    )
    return (
        join_group_stats(
            sorted_df,
            _compute_partition_offsets(subtotals, [name]),
            ["_group", "_range"],
        )
        .withColumn(name, F.col(name) + F.col("_place") - F.col("_first") + 1)
        .drop("_first", *HELPER_COLUMNS)
    )


def _partition_by_range(
    df: DataFrame, order_by: Sequence[str | Column], by: Sequence[str]
) -> DataFrame:
    """Range-partition and sort ``df``, tagging each row with its group, partition and position.

    Range boundaries are sampled, so the result is materialized to give all downstream steps the same partitions.
    """
    helper_cols = {
        "_group": F.lit(0),
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    materialized_df = materialize(sorted_df.withColumns(helper_cols))
    return (
        materialized_df.withColumn("_group", F.struct(*by)) if by else materialized_df
    )


def _compute_partition_offsets(subtotals: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace each partition's subtotals with the sum over the group's preceding partitions, and add group totals."""
    group_window = Window.partitionBy("_group")
    prior = group_window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = {f"{name}_total": F.sum(name).over(group_window) for name in names}
    return subtotals.withColumns(totals).withColumns(
        {name: F.zeroifnull(F.sum(name).over(prior)) for name in names}
    )
