import math
import random

import pytest

from tabloom.operators.profiling import count_duplicates
from tests.support import assert_same_rows, sum_stage_metric

SUBSETS = {
    "whole": ["file", "id", "text", "rate"],
    "without_id": ["file", "text", "rate"],
    "ids": ["id"],
}
SCHEMA = "file string, id bigint, text string, rate double"


def test_unique_ids_skip_full_row_shuffle(spark):
    df = spark.range(10_000).selectExpr(
        "'a' as file", "id % 9990 as id", "string(id % 9990) as text", "0.5d as rate"
    )
    counts = count_duplicates(df, SUBSETS, ["file"])
    # The id and non-id subsets are each shuffled once; also shuffling every full row would write 30,000 records.
    assert sum_stage_metric(spark, "shuffleWriteRecords", counts.collect) < 21_000
    assert_same_rows(counts, [("a", 10_000, 10, 10, 10)])


@pytest.mark.parametrize("bits", [1, 20])
def test_edge_case_values_are_compared_exactly_despite_hash_collisions(
    table, as_if_large, monkeypatch, bits
):
    monkeypatch.setattr("tabloom.operators.profiling.SHORT_HASH_BITS", bits)
    values = (
        ["a", "b", None],
        [*[None, 7] * 50, *range(150)],
        ["x", "X", "x ", "", None],
        [1.0, math.nan, None],
    )
    rng = random.Random(0)
    rows = [tuple(map(rng.choice, values)) for _ in range(600)] + [
        ("lone", 7, None, None)
    ]
    expected = []
    for file in {row[0] for row in rows}:
        file_rows = [
            (key, text, repr(rate)) for name, key, text, rate in rows if name == file
        ]
        distinct_sets = (
            set(file_rows),
            {row[1:] for row in file_rows},
            {row[0] for row in file_rows},
        )
        expected.append(
            (
                file,
                len(file_rows),
                *(len(file_rows) - len(distinct) for distinct in distinct_sets),
            )
        )
    assert_same_rows(count_duplicates(table(SCHEMA, rows), SUBSETS, ["file"]), expected)


def test_empty_and_unique_tables_have_zero_duplicates(table):
    empty_df = table(SCHEMA, [])
    unique_df = table(SCHEMA, [("a", 1, "x", None), ("a", 2, "y", None)])
    assert count_duplicates(empty_df, SUBSETS, ["file"]).isEmpty()
    assert_same_rows(
        count_duplicates(empty_df, {**SUBSETS, "no_columns": []}), [(0, 0, 0, 0, 0)]
    )
    assert_same_rows(
        count_duplicates(unique_df, SUBSETS, ["file"]), [("a", 2, 0, 0, 0)]
    )
    assert count_duplicates(unique_df).first().asDict() == {
        "total_rows": 2,
        "repeated_rows": 0,
    }


@pytest.mark.parametrize(
    "key",
    ["double(if(id = 0, '0', '-0'))", "collate(if(id = 0, 'a', 'A'), 'UTF8_LCASE')"],
)
def test_equal_keys_with_different_representations_are_duplicates(spark, key):
    df = spark.range(2).selectExpr(f"{key} as `the.key`", "1 as count")
    assert_same_rows(
        count_duplicates(df, {"whole": df.columns, "keys": ["the.key"]}), [(2, 1, 1)]
    )
