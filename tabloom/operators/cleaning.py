"""Choosing columns and repairing values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

from tabloom.functions.columns import all_of, column
from tabloom.functions.numbers import parse_integer, truncate_to_long

BLANK_VALUES = ("", " ")


def require_columns(
    df: DataFrame, required: Iterable[str], source: str = "the input"
) -> None:
    """Fail, before any job starts, if a required column is absent."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise ValueError(f"Missing required columns in {source}: {', '.join(missing)}")


def project(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Keep the available ones of ``keep`` in that order, less ``drop``, under their new names."""
    present = df.columns
    kept = [
        name
        for name in (present if keep is None else keep)
        if name in present and name not in drop
    ]
    return df.select(
        *[column(name).alias((rename or {}).get(name, name)) for name in kept]
    )


def get_columns_by_kind(df: DataFrame, kind: str) -> list[str]:
    """The names of the ``numeric``, ``non-numeric`` or ``text`` columns."""
    matches = {
        "numeric": lambda data_type: isinstance(data_type, NumericType),
        "non-numeric": lambda data_type: not isinstance(data_type, NumericType),
        "text": lambda data_type: isinstance(data_type, StringType),
    }[kind]
    return [field.name for field in df.schema if matches(field.dataType)]


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Only the ``numeric``, ``non-numeric`` or ``text`` columns."""
    return project(df, keep=get_columns_by_kind(df, kind))


def validate_records(
    df: DataFrame, checks: Mapping[str, str | Column], required: Sequence[str] = ()
) -> DataFrame:
    """Add ``errors``, the names of the columns whose non-null value fails its check; absent columns are skipped.

    A check is the type that the value must be readable as, or a condition that it must meet.
    """
    require_columns(df, required)

    def failure(name: str, check: str | Column) -> Column:
        passes = (
            column(name).try_cast(check).isNotNull()
            if isinstance(check, str)
            else check
        )
        return F.when(column(name).isNotNull() & ~passes, name)

    failures = [
        failure(name, check) for name, check in checks.items() if name in df.columns
    ]
    return df.withColumn(
        "errors", F.array_compact(F.array(*failures).cast("array<string>"))
    )


def is_present(df: DataFrame, name: str) -> Column:
    """Whether a cell holds a value: not null, not empty or a single space, not NaN or infinite."""
    value = column(name)
    data_type = df.schema[name].dataType
    if isinstance(data_type, StringType):
        return value.isNotNull() & ~value.isin(*BLANK_VALUES)
    if is_floating(data_type):
        return value.isNotNull() & (F.abs(value) < float("inf"))
    return value.isNotNull()


def is_floating(data_type: DataType) -> bool:
    """Whether the type can hold NaN."""
    return isinstance(data_type, (DoubleType, FloatType))


def blanks_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Make null the only way a value is missing."""
    names = df.columns if columns is None else columns
    return df.withColumns(
        {name: F.when(is_present(df, name), column(name)) for name in names}
    )


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop the rows with a null, blank or non-finite value in any of the columns."""
    return df.filter(
        all_of(
            is_present(df, name)
            for name in (df.columns if columns is None else columns)
        )
    )


def correct_values(
    df: DataFrame, columns: Sequence[str], corrections: Mapping[Any, Any]
) -> DataFrame:
    """Replace whole values, such as known misspellings; absent columns are skipped."""
    present = [name for name in columns if name in df.columns]
    return df.replace(dict(corrections), subset=present) if present else df


def coerce_with_default(
    df: DataFrame, name: str, data_type: str, default: Any
) -> DataFrame:
    """Convert a column, giving null and unreadable values the default. ``'17.0'`` reads as bigint 17."""
    is_identifier = data_type == "bigint" and isinstance(
        df.schema[name].dataType, StringType
    )
    value = parse_integer(name) if is_identifier else column(name).try_cast(data_type)
    return df.withColumn(name, F.coalesce(value, F.lit(default).cast(data_type)))


def float_to_int(
    df: DataFrame, columns: Sequence[str], strategy: str = "simple"
) -> DataFrame:
    """Truncate to whole numbers; the ``multiply`` strategy first turns fractions into percent."""
    factor = {"simple": 1, "multiply": 100}[strategy]
    return df.withColumns(
        {
            name: truncate_to_long(column(name) * factor)
            for name in columns
            if name in df.columns
        }
    )


def drop_duplicates(
    df: DataFrame, subset: Sequence[str] | None = None, order_by: str | None = None
) -> DataFrame:
    """Keep one of each set of equal rows; with a ``subset``, the first by the unique ``order_by``."""
    if subset is None:
        return df.distinct()
    if order_by is None:
        raise ValueError(
            "order_by is needed to choose among rows that are equal only in a subset"
        )
    others = [name for name in df.columns if name not in (*subset, order_by)]
    firsts = [F.min_by(column(name), column(order_by)).alias(name) for name in others]
    kept = df.groupBy(*map(column, subset)).agg(
        F.min(column(order_by)).alias(order_by), *firsts
    )
    return kept.select(*map(column, df.columns))
