import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tabloom.ml.preparation import fit_imputer
from tabloom.ml.steps import FunctionEstimator, build_cleaning_pipeline
from tabloom.operators import cleaning, hooks, outliers
from tests.support import assert_same_rows


def test_projection_skips_missing_columns(table):
    df = table("`CK-MB` double, `Unnamed: 0` int, name string", [(0.5, 1, "a")])
    projected = cleaning.project(
        df,
        ["name", "absent", "CK-MB", "Unnamed: 0"],
        ["Unnamed: 0"],
        {"CK-MB": "ck_mb"},
    )
    assert projected.columns == ["name", "ck_mb"]
    assert cleaning.select_by_type(df, "numeric").columns == ["CK-MB", "Unnamed: 0"]


def test_validation_reports_type_errors_and_missing_columns(table):
    df = table("age string, diet string", [("0.5", "1"), ("old", "1.5"), (None, None)])
    validated = cleaning.validate_records(
        df, {"age": "double", "diet": "int", "absent": "int"}
    )
    assert [row.errors for row in validated.collect()] == [[], ["age", "diet"], []]
    with pytest.raises(ValueError, match="bmi"):
        cleaning.validate_records(df, {}, required=["age", "bmi"])


def test_blanks_and_non_finite_numbers_are_treated_as_missing(table):
    df = table(
        "text string, number double",
        [("", 1.0), (" ", 1.0), ("a", math.nan), ("a", math.inf), ("  ", 1.0)],
    )
    assert_same_rows(
        cleaning.blanks_to_null(df),
        [(None, 1.0)] * 2 + [("a", None)] * 2 + [("  ", 1.0)],
    )
    assert_same_rows(cleaning.drop_missing(df), [("  ", 1.0)])


def test_corrections_replace_exact_matches_only(table):
    df = table("level string", [("sinior",), ("sinior ",), (None,)])
    corrected = cleaning.correct_values(df, ["level", "absent"], {"sinior": "senior"})
    assert_same_rows(corrected, [("senior",), ("sinior ",), (None,)])


def test_deduplication_by_subset_keeps_entire_first_row(table):
    df = table(
        "id int, key string, note string",
        [(2, None, "b"), (1, None, None), (3, "k", "c")],
    )
    assert_same_rows(
        cleaning.drop_duplicates(df, ["key"], order_by="id"),
        [(1, None, None), (3, "k", "c")],
    )


def test_iqr_filter_removes_outliers_and_keeps_nulls(table):
    df = table(
        "x int, unfilled double", [(value, None) for value in (1, 2, 3, 4, 100, None)]
    )
    assert outliers.iqr_fences(df) == {"x": (-1, 7)}
    assert_same_rows(
        outliers.remove_outliers_iqr(df).select("x"), [(1,), (2,), (3,), (4,), (None,)]
    )


def test_each_pipeline_step_is_fitted_on_previous_output(table):
    df = table("x double", [(1.0,), (3.0,), (100.0,), (None,)])
    steps = {
        "drop large": lambda data: data.filter("x is null or x < 50"),
        "fill": FunctionEstimator(fit_imputer, strategy="mean"),
    }
    assert_same_rows(
        build_cleaning_pipeline(steps).fit(df).transform(df), [(1.0,), (3.0,), (2.0,)]
    )


def test_error_messages_include_step_and_column(table):
    df = table("x string", [("a",)])
    with pytest.raises(ZeroDivisionError, match="In the step 'divide'"):
        build_cleaning_pipeline({"divide": lambda data: 1 / 0}).fit(df).transform(df)
    with pytest.raises(PySparkException, match="failed in column 'x'"):
        hooks.apply_function(df, ["absent", "x"], int, "int").collect()


def test_udf_failure_affects_only_failing_row(table):
    df = table("x int", [(4,), (0,), (None,)])
    scored = hooks.apply_rows(
        df, lambda row: {"inverse": 1 / row["x"]}, ["x"], {"inverse": 0.5}
    )
    assert_same_rows(scored, [(4, 0.25), (0, 0.5), (None, 0.5)])


def test_custom_aggregate_receives_sorted_group(table, as_if_large):
    df = table("key string, x int", [("a", x // 3) for x in range(300)] + [(None, 5)])
    aggregates = {
        "tenth": lambda values: F.max(F.when(values.below < 10, values.value))
    }
    assert_same_rows(
        hooks.aggregate_sorted_values(df, ["key"], "x", aggregates),
        [("a", 3), (None, 5)],
    )
