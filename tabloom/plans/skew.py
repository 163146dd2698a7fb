"""Skew-aware joins that keep tasks balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import constant, isin_integers
from tabloom.plans.lineage import materialize
from tabloom.plans.sizing import fits_broadcast

MAX_HOT_KEYS = 1000


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    may_broadcast: bool = True,
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, to a ``dimension`` with few rows per key.

    A dimension under the broadcast threshold is broadcast. Otherwise, a fixed-size sketch detects hot keys (those
    with more fact rows than one task should process). Each is salted in proportion to its frequency, and only their
    dimension rows are replicated. ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. A broadcast stays in driver
    memory for the lifetime of its plan; set ``may_broadcast=False`` to use the salted join regardless of size.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"Unsupported join type: {how}")
    join_keys = [on] if isinstance(on, str) else list(on)
    use_broadcast = may_broadcast and fits_broadcast(dimension)
    if not use_broadcast:
        facts, dimension = _salt_hot_keys(facts, dimension, join_keys)
        join_keys.append("_salt")
    if how == "inner" or not may_broadcast:
        # Spark underestimates the size of exploded rows, so without a hint it might broadcast the fact table.
        dimension = dimension.hint("broadcast" if use_broadcast else "merge")
    return facts.join(dimension, join_keys, how).drop("_salt")


def join_group_stats(
    df: DataFrame, stats_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join one row of statistics per group to ``df``, using null-safe matching on the group keys.

    If ``by`` is empty, the single row of statistics is attached as a scalar subquery.
    """
    if not by:
        global_stats = stats_df.select(F.struct(*stats_df.columns)).scalar()
        return df.withColumn("_overall", global_stats).select(*df.columns, "_overall.*")
    keyed_stats = stats_df.withColumn("_key", F.struct(*by)).drop(*by)
    # Spark estimates an aggregate to be as large as its input; materializing it exposes its actual size.
    lookup_df = keyed_stats if fits_broadcast(keyed_stats) else materialize(keyed_stats)
    return lookup_join(df.withColumn("_key", F.struct(*by)), lookup_df, "_key").drop(
        "_key"
    )


def _salt_hot_keys(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    # Equal keys only produce the same hash if they have the same data type.
    fact_types = dict(facts.dtypes)
    dim_types = dict(dimension.dtypes)
    cast_keys = [
        (
            F.col(key)
            if dim_types[key] == fact_types[key]
            else F.col(key).try_cast(fact_types[key])
        )
        for key in keys
    ]
    facts = facts.withColumn("_salt", F.xxhash64(*keys))
    dimension = dimension.withColumn("_salt", F.xxhash64(*cast_keys))
    num_salts = _salt_counts(facts, "_salt")
    # Salt by source partition ID: it is stable across task retries and also spreads out duplicate rows.
    return (
        facts.withColumn("_salt", F.spark_partition_id() % num_salts),
        dimension.withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))),
    )


def _salt_counts(facts: DataFrame, key: str) -> Column:
    """Return the salt count per key, targeting half a task's rows per salt (under two salts per task in total)."""
    num_tasks = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top_keys = F.call_function("approx_top_k", F.col(key), F.lit(MAX_HOT_KEYS))
    total, top_keys = facts.agg(F.count("*"), top_keys).first()
    salts = {
        item: 2 * num_tasks * count // total
        for item, count in top_keys
        if count > 1 and count * num_tasks >= total
    }
    return F.when(
        isin_integers(key, salts),
        constant(salts, "map<string, int>")[F.col(key).cast("string")],
    ).otherwise(1)
