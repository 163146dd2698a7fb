import random
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabloom.plans.concurrency import map_concurrently
from tabloom.plans.lineage import materialize, get_shared_dir
from tabloom.plans.ordering import with_row_number, with_running_totals
from tabloom.plans.sizing import collect_bounded
from tabloom.plans.skew import join_group_stats, lookup_join
from tests.support import assert_same_rows, get_physical_plan


def max_partition_fraction(df) -> float:
    sizes = df.rdd.glom().map(len).collect()
    return max(sizes) / sum(sizes)


def test_materialize_writes_to_shared_dir(spark):
    materialized = materialize(spark.range(5))
    assert all(
        get_shared_dir(spark).removeprefix("file:") in path
        for path in materialized.inputFiles()
    )
    assert materialized.count() == 5


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_bounded(spark.range(4), 3, "things")


def test_running_totals_accumulate_across_range_partitions(table, as_if_large):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 6 + ["a", "b", None]), step, rng.randint(-5, 9))
        for step in range(600)
    ]
    df = table("key string, step int, amount int", rows)
    result = with_running_totals(df, [F.desc("step")], {"seen": "amount"}, by=["key"])

    amounts = pd.DataFrame(rows[::-1]).groupby(0, dropna=False)[2]
    expected = zip(
        rows[::-1], amounts.cumsum().tolist(), amounts.transform("sum").tolist()
    )
    assert_same_rows(
        result, [(*row, running_total, total) for row, running_total, total in expected]
    )


def test_row_number_distributes_single_group_across_partitions(spark, as_if_large):
    numbered = with_row_number(spark.range(2000), ["id"], "place")
    assert_same_rows(numbered, [(n, n + 1, 2000) for n in range(2000)])
    assert max_partition_fraction(numbered) < 0.6


def test_row_number_handles_empty_input(spark):
    assert with_row_number(spark.range(0), ["id"], "place").collect() == []


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_regular_join(spark, table, as_if_large, how):
    facts = spark.range(900).selectExpr(
        "case id % 3 when 0 then 7 when 1 then null else id end as key", "id"
    )
    dimension = table(
        "key int, name string", [(7, "a"), (7, "b"), (8, "c"), (None, "d"), (-1, "e")]
    )
    assert_same_rows(
        lookup_join(facts, dimension, "key", how), facts.join(dimension, "key", how)
    )


def test_salting_spreads_identical_hot_key_rows_across_partitions(spark, as_if_large):
    facts = spark.range(0, 8000, 1, 8).selectExpr("least(id, 5) as key")
    joined = lookup_join(facts, spark.range(100).toDF("key"), "key")
    assert max_partition_fraction(joined) < 0.6
    assert "Broadcast" not in get_physical_plan(joined)


def test_partitioning_is_deterministic_after_shuffle_output_loss(spark, as_if_large):
    facts = (
        spark.range(0, 800, 1, 8).repartition(5).selectExpr("id", "least(id, 5) as key")
    )
    partitions = (
        lookup_join(facts, spark.range(100).toDF("key"), "key").rdd.glom().map(sorted)
    )
    before = partitions.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert partitions.collect() == before


def test_join_group_stats_is_null_safe(table):
    df = table("key string, value int", [("a", 1), (None, 2), (None, 3)])
    totals = df.groupBy("key").agg(F.sum("value").alias("total"))
    assert_same_rows(
        join_group_stats(df, totals, ["key"]), [("a", 1, 1), (None, 2, 5), (None, 3, 5)]
    )


def test_map_concurrently_preserves_order_and_local_properties(spark):
    spark.sparkContext.setLocalProperty("origin", "caller")
    results = map_concurrently(
        spark, lambda n: (n, spark.sparkContext.getLocalProperty("origin")), range(20)
    )
    assert results == [(n, "caller") for n in range(20)]
