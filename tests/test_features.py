import numpy as np
import pytest

from tabloom.jobs.risk.records import INTERACTION_INPUTS, INTERACTIONS
from tabloom.ml import preparation, splitting
from tabloom.ml.steps import load_pipeline
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("strategy", "fills"), [("median", (2.5, None, None)), ("mode", (1.0, 0.0, "a"))]
)
def test_imputer_fills_nulls_with_exact_statistics(table, strategy, fills):
    df = table(
        "x int, none double, text string",
        [*[(n, None, "ba"[n % 2]) for n in (1, 2, 3, 4)], (None, None, None)],
    )
    assert_same_rows(
        preparation.fit_imputer(df, strategy).transform(df.filter("x is null")), [fills]
    )


@pytest.mark.parametrize(
    ("method", "expected"),
    [
        ("standard", (-(1.8**0.5), 0.0)),
        ("robust", (-1.0, 0.0)),
        ("minmax", (0.0, 0.0)),
        ("maxabs", (0.25, -1.0)),
    ],
)
def test_scalers_use_population_statistics_and_handle_constant_columns(
    table, method, expected
):
    df = table("x int, same double", [(n, -0.1) for n in (1, 2, 3, 4)])
    assert_same_rows(
        preparation.fit_scaler(df, df.columns, method).transform(df.filter("x = 1")),
        [expected],
    )


def test_decimal_reader_selects_only_numeric_columns_with_decimal_commas(table):
    rows = [("0,5", "yes, 1", "007"), ("2", "1,5", "1"), (" ", None, None)]
    df = table("rate string, prose string, code string", rows)
    assert preparation.fit_decimal_reader(df).columns == ["rate"]


def test_interaction_features_are_skipped_when_input_column_is_missing(table):
    df = table("bmi double, diabetes double", [(0.7, 1.0)])
    assert (
        preparation.add_interaction_features(
            df, INTERACTIONS, INTERACTION_INPUTS
        ).columns
        == df.columns
    )


def test_loading_missing_pipeline_raises(spark, out_dir):
    with pytest.raises(FileNotFoundError):
        load_pipeline(spark, out_dir)


def test_stratified_split_is_independent_of_partitioning(spark, as_if_large):
    df = spark.range(500).selectExpr("id", "id % 3 = 0 as label")
    first, second = (
        splitting.stratified_split(
            partitioned_df, ["id"], "label", {"validation": 0.2, "test": 0.2}
        )
        for partitioned_df in (df.coalesce(1), df.repartition(7))
    )
    assert_same_rows(first, second)
    assert dict(first.groupBy("split_name").count().collect()) == {
        "train": 300,
        "validation": 100,
        "test": 100,
    }
