"""User-defined Python aggregates per group or pivot cell, without collecting a whole group in one task.

Value counts are computed first. Each group's distinct values are then sorted and split into runs, which are
partially aggregated in parallel. The partial results are merged in ascending order and finalised. Because runs are
ordered and disjoint, even rank statistics and modes need only a fixed-size partial result.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import column
from tabloom.operators.sets import union_all

MAX_COUNTED_VALUES = 1_000_000


@dataclass(frozen=True)
class CustomAggregate:
    """Three Python functions that reduce a group's non-null values to one result of the SQL type ``result_type``.

    ``partial(values, counts)`` aggregates a run of ascending distinct values and their row counts.
    ``merge(lower, higher)`` combines the partial results of adjacent runs, and ``finish(state)`` returns the result.
    """

    result_type: str
    partial: Callable[[list, list[int]], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any]

    @classmethod
    def of_counts(
        cls, function: Callable[[Counter], Any], result_type: str
    ) -> CustomAggregate:
        """Build a categorical aggregate from a function of value counts. Fails above a million distinct values."""

        def merge(lower: Counter, higher: Counter) -> Counter:
            if len(lower) + len(higher) > MAX_COUNTED_VALUES:
                raise ValueError(
                    "Too many distinct values for one task; give partial, merge and finish instead"
                )
            lower.update(higher)
            return lower

        return cls(
            result_type,
            lambda values, counts: Counter(dict(zip(values, counts))),
            merge,
            function,
        )


# Maps each output name to its input column and aggregate.
AggregateSpecs = Mapping[str, tuple[str, CustomAggregate]]


def aggregate_groups(
    df: DataFrame, by: Sequence[str], specs: AggregateSpecs
) -> DataFrame:
    """Return one row of aggregates per group, including null keys. A result is null if the group has no values."""
    results_df = _compute_aggregates(
        df, F.struct(*map(column, by)) if by else F.struct(F.lit(0)), specs
    )
    return results_df.select(
        *_group_key_columns(by),
        *[F.col(f"_{i}").alias(name) for i, name in enumerate(specs)],
    )


def pivot_with_aggregates(
    df: DataFrame,
    index: Sequence[str],
    pivot_col: str,
    levels: Sequence[str | int],
    specs: AggregateSpecs,
    margin: str | None = "all",
) -> DataFrame:
    """Return one row per ``index``, with a ``<level>_<result>`` column for each aggregate and level of ``pivot_col``.

    ``margin`` names an extra level that aggregates all rows, including those with null or unlisted levels.
    """
    level_names = [*levels, *([] if margin is None else [margin])]
    level_cases = [
        F.when(column(pivot_col) == level, idx) for idx, level in enumerate(levels)
    ]
    # Assign unlisted levels to the margin even when it is not output, so that their index still gets a row.
    level_id = F.coalesce(*level_cases, F.lit(len(levels)))
    level_ids = (
        F.array(level_id)
        if margin is None
        else F.array_distinct(F.array(level_id, F.lit(len(levels))))
    )
    group_key = F.struct(F.struct(*map(column, index)).alias("index"), "_place")
    results_df = _compute_aggregates(
        df.withColumn("_place", F.explode(level_ids)), group_key, specs
    )
    pivot_exprs = {
        f"{level}_{name}": F.first(
            F.when(F.col("_group._place") == idx, F.col(f"_{i}")), ignorenulls=True
        )
        for i, name in enumerate(specs)
        for idx, level in enumerate(level_names)
    }
    pivoted_df = results_df.groupBy(F.col("_group.index").alias("_group")).agg(
        *[v.alias(k) for k, v in pivot_exprs.items()]
    )
    return pivoted_df.select(*_group_key_columns(index), *map(column, pivot_exprs))


def _group_key_columns(names: Sequence[str]) -> list[Column]:
    return [F.col("_group")[name].alias(name) for name in names]


def _compute_aggregates(
    df: DataFrame, group_key: Column, specs: AggregateSpecs
) -> DataFrame:
    """Compute results ``_0``, ``_1``, ... per ``_group``. Aggregates of the same column share one count and sort."""
    aggregates_by_col: dict[str, dict[str, CustomAggregate]] = {}
    for i, (value_col, aggregate) in enumerate(specs.values()):
        aggregates_by_col.setdefault(value_col, {})[f"_{i}"] = aggregate
    result_dfs = [
        _reduce_value_counts(
            df.groupBy(
                group_key.alias("_group"), column(value_col).alias("value")
            ).count(),
            aggregates,
        )
        for value_col, aggregates in aggregates_by_col.items()
    ]
    agg_exprs = [
        F.first(f"_{i}", ignorenulls=True).alias(f"_{i}") for i in range(len(specs))
    ]
    return union_all(result_dfs).groupBy("_group").agg(*agg_exprs)


def _reduce_value_counts(
    counts_df: DataFrame, aggregates: Mapping[str, CustomAggregate]
) -> DataFrame:
    """Aggregate value counts per group. Nulls form a run with no partial result, so all-null groups still get a row."""

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, counts = batch["value"].to_pylist(), batch["count"].to_pylist()
            bounds = [0, *pc.run_end_encode(batch["run"]).run_ends.to_pylist()]
            runs = [
                (values[start:end], counts[start:end])
                for start, end in pairwise(bounds)
            ]
            output_batch = batch.select(["_group", "value"]).take(bounds[:-1])
            for name, aggregate in aggregates.items():
                partials = [
                    (
                        None
                        if run[0][0] is None
                        else cloudpickle.dumps(aggregate.partial(*run))
                    )
                    for run in runs
                ]
                output_batch = output_batch.append_column(
                    name, pa.array(partials, pa.binary())
                )
            yield output_batch

    def build_result_column(name: str, aggregate: CustomAggregate) -> Column:
        @F.udf(aggregate.result_type, useArrow=True)
        def finish(partials: list[bytes]) -> Any:
            return (
                aggregate.finish(reduce(aggregate.merge, map(pickle.loads, partials)))
                if len(partials)
                else None
            )

        return finish(F.array_compact(F.col("runs")[name])).alias(name)

    schema = counts_df.select(
        "_group",
        "value",
        *[F.lit(None).cast("binary").alias(name) for name in aggregates],
    ).schema
    sorted_df = counts_df.repartitionByRange("_group", "value").sortWithinPartitions(
        "_group", "value"
    )
    runs_df = sorted_df.withColumn(
        "run", F.to_json(F.struct("_group", F.isnull("value")))
    ).mapInArrow(compute_partials, schema)
    grouped_df = runs_df.groupBy("_group").agg(
        F.sort_array(F.collect_list(F.struct("value", *aggregates))).alias("runs")
    )
    return grouped_df.select(
        "_group",
        *[
            build_result_column(name, aggregate)
            for name, aggregate in aggregates.items()
        ],
    )
