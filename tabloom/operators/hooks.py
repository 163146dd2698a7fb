"""Apply user-defined functions to values, rows and groups. For aggregates written in Python, see ``aggregates``."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import batched
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from tabloom.functions.columns import column
from tabloom.operators.summaries import value_counts
from tabloom.plans.ordering import with_running_totals

Values = Mapping[str, Any]
RowAnalyser = Callable[[Values], Values]
# Returns one result per input row, with None for rows that fail.
BatchAnalyser = Callable[[Sequence[Values]], Sequence[Values | None]]


class OutputSpec(NamedTuple):
    """The SQL type of an analyser's output column, and the default used when the analyser is missing or fails."""

    data_type: str
    default: Any = None


class SortedValues(NamedTuple):
    """Columns describing a group's sorted values, with one row per distinct value.

    ``copies`` is the frequency of ``value``, ``below`` the count of smaller values, and ``size`` the group's total.
    """

    value: Column
    copies: Column
    below: Column
    size: Column


GroupAggregate = Callable[[SortedValues], Column]


def apply_function(
    df: DataFrame,
    columns: Sequence[str],
    function: Callable[[Any], Any],
    data_type: str | None = None,
) -> DataFrame:
    """Apply a function element-wise to the given columns, skipping missing ones. Errors include the column name.

    By default the function takes and returns a Column, so it runs in the JVM. To run it as a UDF on Python values,
    pass its return type as ``data_type``.
    """

    def apply_to_column(name: str) -> Column:
        def call_with_error_context(value: Any) -> Any:
            try:
                return function(value)
            except Exception as error:
                raise ValueError(
                    f"The cell function failed in column {name!r}: {error}"
                ) from error

        return (
            call_with_error_context
            if data_type is None
            else F.udf(call_with_error_context, data_type, useArrow=True)
        )(column(name))

    return df.withColumns(
        {name: apply_to_column(name) for name in columns if name in df.columns}
    )


def apply_rows(
    df: DataFrame,
    analyser: RowAnalyser | None,
    inputs: Sequence[str],
    outputs: Mapping[str, OutputSpec | float],
    failed: str | None = None,
) -> DataFrame:
    """Add ``outputs`` by applying ``analyser`` to each row's ``inputs``. See ``apply_batches`` for details."""

    def try_analyse(row: Values) -> Values | None:
        try:
            return analyser(row)
        except Exception:
            # User code may raise any exception, and one row's failure must not affect the others.
            return None

    def load_analyser() -> BatchAnalyser:
        return lambda rows: [try_analyse(row) for row in rows]

    return apply_batches(df, analyser and load_analyser, inputs, outputs, failed)


def apply_batches(
    df: DataFrame,
    load_analyser: Callable[[], BatchAnalyser] | None,
    inputs: Sequence[str],
    outputs: Mapping[str, OutputSpec | float],
    failed: str | None = None,
    batch_size: int = 256,
) -> DataFrame:
    """Add typed ``outputs`` from an analyser that is loaded once per task and called on ``batch_size`` rows at a time.

    A plain number in ``outputs`` is shorthand for a double with that default. Outputs overwrite columns of the same
    name. If the analyser raises, the batch is bisected to isolate the failing rows. Only those rows, and rows whose
    results do not match the output types, get the defaults; without an analyser, all rows do. ``failed`` names an
    optional column that flags these rows. An error while loading the analyser fails the job.
    """
    outputs = {
        name: spec if isinstance(spec, OutputSpec) else OutputSpec("double", spec)
        for name, spec in outputs.items()
    }
    schema = StructType(
        [
            StructField(name, DataType.fromDDL(spec.data_type))
            for name, spec in outputs.items()
        ]
    )
    arrow_type = to_arrow_type(schema)
    defaults = pa.array([tuple(spec.default for spec in outputs.values())], arrow_type)[
        0
    ]

    def to_arrow(results: Sequence[Values | None]) -> pa.Array:
        records = [
            None if row is None else tuple(row[name] for name in outputs)
            for row in results
        ]
        return pa.array(records, arrow_type)

    def bisect_on_error(
        func: Callable[[Sequence], pa.Array], items: Sequence
    ) -> pa.Array:
        try:
            if len(results := func(items)) == len(items):
                return results
        except Exception:
            # The function runs user code or converts its results, so it may raise any exception.
            pass
        if len(items) == 1:
            return pa.nulls(1, arrow_type)
        return pa.concat_arrays(
            [
                bisect_on_error(func, half)
                for half in batched(items, (len(items) + 1) // 2)
            ]
        )

    @F.arrow_udf(StructType().add("values", schema).add("failed", "boolean"))
    def analyse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        analyser = load_analyser()
        for batch in batches:
            chunks = batched(batch.to_pylist(), batch_size)
            results = pa.concat_arrays(
                [
                    bisect_on_error(
                        lambda rows: bisect_on_error(to_arrow, analyser(rows)), chunk
                    )
                    for chunk in chunks
                ]
            )
            yield pa.StructArray.from_arrays(
                [results.fill_null(defaults), results.is_null()], ["values", "failed"]
            )

    if load_analyser is None:
        output_cols = {
            name: F.lit(spec.default).cast(spec.data_type)
            for name, spec in outputs.items()
        }
        return df.withColumns(
            {**output_cols, failed: F.lit(True)} if failed else output_cols
        )
    result = F.col("_analysed")
    output_cols = {name: result["values"][name] for name in outputs}
    analysed_df = df.withColumn("_analysed", analyse(F.struct(*map(column, inputs))))
    return analysed_df.withColumns(
        {**output_cols, failed: result["failed"]} if failed else output_cols
    ).drop("_analysed")


def aggregate_sorted_values(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    aggregates: Mapping[str, GroupAggregate],
) -> DataFrame:
    """Aggregate each group's non-null values with user-defined functions.

    Each function receives the values and their ranks within the group, and returns a Spark aggregate expression.
    This supports order statistics such as trimmed means without collecting a whole group in one task.
    """
    ranked_df = with_running_totals(
        value_counts(df, value_col, by), ["value"], {"seen": "copies"}, by
    )
    values = SortedValues(
        F.col("value"),
        F.col("copies"),
        F.col("seen") - F.col("copies"),
        F.col("seen_total"),
    )
    return ranked_df.groupBy(*by).agg(
        *[aggregate(values).alias(name) for name, aggregate in aggregates.items()]
    )
