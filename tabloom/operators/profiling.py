"""Data profiling: completeness, distinct values, value frequencies and duplicate counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from tabloom.functions.columns import column, constant
from tabloom.operators.cleaning import BLANK_VALUES, get_columns_by_kind, is_floating
from tabloom.plans.lineage import materialize
from tabloom.plans.skew import join_group_stats

# Duplicate keys are broadcast as hashes of this width, which caps the broadcast at about a million values.
SHORT_HASH_BITS = 20


def profile(df: DataFrame) -> DataFrame:
    """Return each column's type and its non-missing, missing (null or NaN) and blank counts, in a single scan."""
    fields = df.schema.fields
    column_metadata = constant(
        [
            {
                "column_name": field.name,
                "column_no": position,
                "data_type": field.dataType.simpleString(),
                "is_numeric": isinstance(field.dataType, NumericType),
            }
            for position, field in enumerate(fields, 1)
        ],
        "array<struct<column_name: string, column_no: int, data_type: string, is_numeric: boolean>>",
    )
    counts = df.agg(
        F.count("*").alias("total_rows"),
        F.array(*map(_non_missing_count, fields)).alias("filled"),
        F.array(*map(_blank_count, fields)).alias("blanks"),
    )
    non_missing = F.element_at("filled", F.col("column_no"))
    return counts.select(F.inline(column_metadata), "*").select(
        "column_name",
        "column_no",
        "data_type",
        "is_numeric",
        "total_rows",
        non_missing.alias("filled"),
        (F.col("total_rows") - non_missing).alias("missing"),
        F.element_at("blanks", F.col("column_no")).alias("blanks"),
    )


def unpivot_categorical(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns into ``feature`` and string ``value`` rows, dropping null values."""
    string_cols = [column(name).cast("string").alias(name) for name in columns]
    return df.unpivot(list(keep), string_cols, "feature", "value").filter(
        F.col("value").isNotNull()
    )


def distinct_values(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return distinct ``feature`` and ``value`` pairs to help spot variants. Defaults to non-numeric columns."""
    return unpivot_categorical(
        df, get_columns_by_kind(df, "non-numeric") if columns is None else columns
    ).distinct()


def with_share(counts: DataFrame, count_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Add ``share``, which is ``count_col`` divided by the group total, or null if the total is 0."""
    counts = materialize(counts)
    totals = counts.groupBy(*by).agg(F.sum(count_col).alias("_total"))
    return (
        join_group_stats(counts, totals, by)
        .withColumn("share", F.try_divide(count_col, "_total"))
        .drop("_total")
    )


def value_frequencies(
    df: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the count (``rows``) and ``share`` of each non-null value, overall or per group."""
    counts = (
        df.filter(column(value_col).isNotNull())
        .groupBy(*by, column(value_col))
        .agg(F.count("*").alias("rows"))
    )
    return with_share(counts, "rows", by)


def count_duplicates(
    df: DataFrame,
    subsets: Mapping[str, Sequence[str]] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``total_rows`` and the duplicate count, excluding first occurrences, for each named column subset.

    Rows that match on a set of columns also match on any subset of it. For example, if the id is its own subset,
    only rows with a potentially duplicated id are shuffled in full. The counts are exact.
    """
    subsets = subsets or {"repeated_rows": df.columns}
    keys = {
        alias: list(dict.fromkeys([*by, *names])) for alias, names in subsets.items()
    }
    aliases_by_width = sorted(keys, key=lambda alias: len(keys[alias]))
    row_count, counts = F.col("_rows"), {}
    for alias in aliases_by_width:
        subkey = next(
            (other for other in counts if set(keys[other]) <= set(keys[alias])), None
        )
        candidates = (
            df
            if subkey is None
            else _prefilter_by_hash(
                df, counts[subkey].filter(row_count > 1), keys[subkey]
            )
        )
        counts[alias] = candidates.groupBy(*map(column, keys[alias])).agg(
            F.count("*").alias("_rows")
        )

    def sum_for_subset(alias: str, value: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(F.col("_subset") == alias, value)))

    # Aggregate each subset before the union; inside it, Spark would assign a narrow subset to very few tasks.
    sums = F.sum(row_count).alias("_rows"), F.sum(
        F.when(row_count > 1, row_count - 1)
    ).alias("_repeats")
    subset_totals = [
        counts[alias].groupBy(*by).agg(*sums, F.lit(alias).alias("_subset"))
        for alias in subsets
    ]
    total_rows = sum_for_subset(aliases_by_width[0], row_count).alias("total_rows")
    duplicate_counts = [
        sum_for_subset(alias, F.col("_repeats")).alias(alias) for alias in subsets
    ]
    return (
        reduce(DataFrame.union, subset_totals)
        .groupBy(*by)
        .agg(total_rows, *duplicate_counts)
    )


def _prefilter_by_hash(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Keep rows that match ``keys_df`` on ``key_cols`` (null-safe), plus false positives from hash collisions."""
    dtypes = df.select(*map(column, key_cols)).dtypes
    # Spark cannot hash maps, and strings that are equal under a collation may hash differently.
    hashable_cols = [
        column(name)
        for name, dtype in dtypes
        if "map<" not in dtype and " collate " not in dtype
    ]
    if not hashable_cols:
        return df
    short_hash = F.shiftrightunsigned(F.xxhash64(*hashable_cols), 64 - SHORT_HASH_BITS)
    hashes = keys_df.select(short_hash.alias("_hash")).distinct()
    return (
        df.withColumn("_hash", short_hash)
        .join(F.broadcast(hashes), "_hash", "semi")
        .drop("_hash")
    )


def _non_missing_count(field: StructField) -> Column:
    value = column(field.name)
    return (
        F.count_if(value.isNotNull() & ~F.isnan(value))
        if is_floating(field.dataType)
        else F.count(value)
    )


def _blank_count(field: StructField) -> Column:
    is_string = isinstance(field.dataType, StringType)
    return (
        F.count_if(column(field.name).isin(*BLANK_VALUES))
        if is_string
        else F.lit(0).cast("bigint")
    )
