import math
import uuid
from datetime import date

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from tabloom.jobs.staff.pivots import GINI, MOST_FREQUENT
from tabloom.operators.aggregates import (
    CustomAggregate,
    aggregate_groups,
    pivot_with_aggregates,
)
from tabloom.operators.hooks import OutputSpec, apply_batches, apply_rows
from tests.support import assert_same_rows

OUTPUTS = {
    "text": OutputSpec("string", "none"),
    "power": OutputSpec("int"),
    "digits": OutputSpec("array<string>", []),
    "day": OutputSpec("date", date(2000, 1, 1)),
}
DEFAULTS = ("none", None, [], date(2000, 1, 1))


def test_only_rows_with_errors_or_invalid_output_fall_back_to_defaults(table):
    def analyse(row):
        return {
            "text": "x" * row["n.o"],
            "power": 10 ** row["n.o"],
            "digits": ["1"],
            "day": date(2024, 1, row["n.o"]),
        }

    df = table(
        "`n.o` int, text string",
        [(2, "own"), (0, "own"), (None, "own"), (10, "own"), (1, "own")],
    ).coalesce(1)
    valid_rows = [(n, "x" * n, 10**n, ["1"], date(2024, 1, n), False) for n in (1, 2)]
    failed_rows = [(n, *DEFAULTS, True) for n in (0, None, 10)]
    assert_same_rows(
        apply_rows(df, analyse, ["n.o"], OUTPUTS, failed="failed"),
        valid_rows + failed_rows,
    )
    assert_same_rows(apply_rows(df.limit(1), None, ["n.o"], OUTPUTS), [(2, *DEFAULTS)])
    assert_same_rows(
        apply_rows(df.limit(1), lambda row: {"text": "only"}, ["n.o"], OUTPUTS),
        [(2, *DEFAULTS)],
    )
    assert apply_rows(df.limit(0), analyse, ["n.o"], OUTPUTS).collect() == []


def test_batch_analyser_loads_once_per_task_and_isolates_failed_rows(spark):
    def load_analyser():
        instance_id = uuid.uuid4().hex
        return lambda rows: [
            {
                "instance": instance_id,
                "size": len(rows),
                "inverse": 1 / (row["id"] % 70),
            }
            for row in rows
        ]

    outputs = {
        "instance": OutputSpec("string"),
        "size": OutputSpec("int"),
        "inverse": -1.0,
    }
    result = apply_batches(
        spark.range(100, numPartitions=2),
        load_analyser,
        ["id"],
        outputs,
        "failed",
        batch_size=16,
    ).toPandas()
    assert list(result.id[result.failed]) == [0, 70] and (
        result.instance.nunique(),
        result["size"].max(),
    ) == (2, 16)
    assert list(result.inverse) == [1 / (n % 70) if n % 70 else -1 for n in range(100)]
    with pytest.raises(PySparkException, match="ZeroDivisionError"):
        apply_batches(spark.range(1), lambda: 1 / 0, ["id"], outputs).collect()


def test_skewed_group_is_split_across_tasks_and_merged_in_order(spark, as_if_large):
    task_count = CustomAggregate(
        "int", lambda *_: {TaskContext.get().partitionId()}, set.union, len
    )
    collect_values = CustomAggregate(
        "array<bigint>", lambda values, _: values, list.__add__, list
    )
    df = spark.range(3000).selectExpr(
        "if(id < 2990, 'hot', null) as key", "id * id % 1009 as pay"
    )
    aggregates = {
        "gini": ("pay", GINI),
        "tasks": ("pay", task_count),
        "listed": ("pay", collect_values),
    }
    rows_by_key = {
        row.key: row for row in aggregate_groups(df, ["key"], aggregates).collect()
    }
    for key, pay in zip(("hot", None), np.split(np.arange(3000) ** 2 % 1009, [2990])):
        assert rows_by_key[key].gini == pytest.approx(
            abs(pay - pay[:, None]).sum() / (2 * len(pay) * pay.sum())
        )
        assert rows_by_key[key].listed == sorted(set(pay))
    assert rows_by_key["hot"].tasks >= 6


def test_custom_aggregates_support_group_by_and_pivot(table):
    rows = [(1.0, "x", pay, value) for pay, value in zip((1, 2, 3, 4), "bZbZ")] + [
        (1.0, None, None, "b")
    ]
    rows += [
        (math.nan, "y", 0, None),
        (math.nan, "y", 0, "é"),
        (None, "other", None, None),
    ]
    df = table("key double, level string, pay int, value string", rows)
    distinct_count = CustomAggregate.of_counts(len, "int")
    aggregates = {
        "gini": ("pay", GINI),
        "usual": ("value", MOST_FREQUENT),
        "kinds": ("value", distinct_count),
    }
    grouped = aggregate_groups(df, ["key"], aggregates).replace(math.nan, -1.0)
    assert_same_rows(
        grouped, [(1.0, 0.25, "b", 2), (-1.0, None, "é", 1), (None, None, None, None)]
    )
    assert_same_rows(aggregate_groups(df, [], {"kinds": aggregates["kinds"]}), [(3,)])

    pivoted = pivot_with_aggregates(
        df, ["key"], "level", ["x", "y"], {"usual": aggregates["usual"]}
    ).replace(math.nan, -1.0)
    assert pivoted.columns == ["key", "x_usual", "y_usual", "all_usual"]
    assert_same_rows(
        pivoted,
        [(1.0, "Z|b", None, "b"), (-1.0, None, "é", "é"), (None, None, None, None)],
    )
    assert (
        pivot_with_aggregates(
            df.limit(0), ["key"], "level", ["x"], aggregates, margin=None
        ).collect()
        == []
    )
