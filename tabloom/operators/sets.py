"""Union datasets and compare splits by value distribution, key overlap and schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabloom.functions.columns import column
from tabloom.operators.profiling import unpivot_categorical, with_share
from tabloom.operators.ranking import top_k_per_group
from tabloom.plans.skew import join_group_stats


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_splits(splits: Mapping[str, DataFrame], split_col: str) -> DataFrame:
    """Union named DataFrames, recording each row's split name in ``split_col``."""
    return union_all(
        df.select(F.lit(name).alias(split_col), "*") for name, df in splits.items()
    )


def common_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys present in both DataFrames."""
    return left.select(key).distinct().join(right.select(key).distinct(), key, "semi")


def compare_splits(
    df: DataFrame, split_col: str, splits: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the count (``rows``) and ``share`` of each ``feature`` and ``value`` per split, including zeros."""
    per_split = F.array(
        *[
            F.struct(
                F.lit(name).alias(split_col),
                F.count_if(F.col(split_col) == name).alias("rows"),
            )
            for name in splits
        ]
    )
    counts = (
        unpivot_categorical(
            df.filter(F.col(split_col).isin(*splits)), columns, [split_col]
        )
        .groupBy("feature", "value")
        .agg(per_split.alias("per_split"))
        .select("feature", "value", F.inline("per_split"))
    )
    return with_share(counts, "rows", ["feature", split_col])


def leakage_report(
    df: DataFrame,
    split_col: str,
    test_split: str,
    key: str = "id",
    max_examples: int = 5,
) -> DataFrame:
    """Report the key overlap between ``test_split`` and each other split.

    Counts the distinct keys on each side, in their intersection and in their union, and lists the lowest shared keys.
    """
    is_test = F.col(split_col) == test_split
    keys = (
        df.select(split_col, key)
        .distinct()
        .withColumn("in_test", F.max(is_test).over(Window.partitionBy(key)))
    )
    leaked_keys = top_k_per_group(
        keys.filter(F.col("in_test") & ~is_test), [split_col], [key], max_examples
    )
    examples = leaked_keys.groupBy(split_col).agg(
        F.sort_array(F.collect_list(key)).alias("examples")
    )
    counts = (
        keys.filter(~is_test)
        .groupBy(split_col)
        .agg(F.count("*").alias("own_ids"), F.count_if("in_test").alias("common_ids"))
    )
    test_size = df.filter(is_test).agg(F.count_distinct(key).alias("test_ids"))
    union_size = F.col("own_ids") + F.col("test_ids") - F.col("common_ids")
    return join_group_stats(
        counts.join(examples, split_col, "left"), test_size, ()
    ).select(
        split_col,
        "own_ids",
        "test_ids",
        "common_ids",
        union_size.alias("all_ids"),
        (F.col("own_ids") / union_size).alias("own_share"),
        (F.col("test_ids") / union_size).alias("test_share"),
        F.coalesce("examples", F.array()).alias("examples"),
    )


def schema_diff(df: DataFrame, split_col: str, test_split: str) -> DataFrame:
    """Compare each other split with ``test_split``, listing the columns that have non-null values on only one side."""
    names = [F.when(F.count(column(name)) > 0, name) for name in sorted(df.columns)]
    populated_cols = F.array_compact(F.array(*names))
    split_schemas = (
        df.filter(F.col(split_col) != test_split)
        .groupBy(split_col)
        .agg(populated_cols.alias("own"))
    )
    test_schema = df.filter(F.col(split_col) == test_split).agg(
        populated_cols.alias("test")
    )
    return join_group_stats(split_schemas, test_schema, ()).select(
        split_col,
        F.array_except("own", "test").alias("only_own"),
        F.array_except("test", "own").alias("only_test"),
    )
