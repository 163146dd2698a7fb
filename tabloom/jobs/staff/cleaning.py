"""Clean the raw staff files into training and test datasets."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.columns import all_of, any_of
from tabloom.jobs import job
from tabloom.jobs.staff.records import (
    FEATURES,
    FILE_COLUMNS,
    LEVEL_MISSPELLINGS,
    NUMERIC_FEATURES,
    QUIT,
    RATE,
    filter_datasets,
    load_staff,
    read_staff_files,
)
from tabloom.ml.preparation import fit_decimal_reader
from tabloom.ml.steps import FunctionEstimator, TableFunction, build_cleaning_pipeline
from tabloom.operators.cleaning import (
    correct_values,
    drop_duplicates,
    drop_missing,
    is_present,
    project,
    require_columns,
)
from tabloom.operators.hooks import (
    GroupAggregate,
    SortedValues,
    aggregate_sorted_values,
    apply_function,
)
from tabloom.operators.joins import join_with_pair_counts
from tabloom.operators.outliers import (
    iqr_fences,
    outlier_conditions,
    remove_outliers_iqr,
)
from tabloom.operators.sets import union_splits, union_all
from tabloom.plans.concurrency import map_concurrently, run_concurrently
from tabloom.plans.lineage import materialize, make_run_path
from tabloom.plans.sizing import create_local_df
from tabloom.sources.snapshots import write_tables

# Columns checked for outliers in each training set. Outliers must not be removed from the test sets.
TRAINING_SETS = {
    "train_satisfaction": (*NUMERIC_FEATURES, RATE),
    "train_quit": NUMERIC_FEATURES,
}
TEST_SETS = ("test_satisfaction", "test_quit")
CLEAN_SETS = (*TRAINING_SETS, *TEST_SETS)
CLEAN_COLUMNS = ("dataset", "id", *FEATURES, RATE, QUIT)


@job
def clean_staff_files(
    spark: SparkSession,
    folder: str,
    fallback_folder: str | None = None,
    out_dir: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read the five staff CSV files and clean them into the four datasets used by the models.

    Set ``multi_line`` for files with line breaks inside values. Such files cannot be split across tasks.
    """
    staff = read_staff_files(spark, folder, fallback_folder, multi_line)
    return clean_staff_sets(staff, out_dir or make_run_path(spark, "staff-sets"))


def clean_staff_sets(staff: DataFrame, out_dir: str) -> DataFrame:
    """Drop incomplete and duplicate rows from every dataset, and outliers from the training sets.

    Writes each dataset under its own name, along with the ``removed_rows`` and ``outlier_bounds`` reports.
    """
    require_columns(staff, CLEAN_COLUMNS)
    spark = staff.sparkSession
    staff = materialize(correct_values(staff, ["job_level"], LEVEL_MISSPELLINGS))
    deduped_df = _get_distinct_complete_rows(staff)
    # Materialize each dataset separately: in a union, Spark allocates tasks by input size, too few for a fan-out join.
    complete_df = union_all(
        map_concurrently(
            spark,
            materialize,
            [filter_datasets(deduped_df, name) for name in CLEAN_SETS],
        )
    )
    fence_tasks = [
        partial(iqr_fences, filter_datasets(complete_df, name), columns)
        for name, columns in TRAINING_SETS.items()
    ]
    fences_by_dataset = dict(zip(TRAINING_SETS, run_concurrently(spark, *fence_tasks)))

    is_outlier = any_of(
        (F.col("dataset") == name) & any_of(outlier_conditions(fences).values())
        for name, fences in fences_by_dataset.items()
    )
    clean_df = complete_df.filter(~is_outlier).select(*CLEAN_COLUMNS)
    datasets = {name: filter_datasets(clean_df, name) for name in CLEAN_SETS}
    bound_rows = [
        (name, feature, *bounds)
        for name, fences in fences_by_dataset.items()
        for feature, bounds in fences.items()
    ]
    reports = {
        "removed_rows": _build_removal_report(staff, complete_df, is_outlier),
        "outlier_bounds": create_local_df(
            spark, bound_rows, "dataset string, feature string, low double, high double"
        ),
    }
    written_tables = write_tables(out_dir, {**datasets, **reports})
    return union_all(written_tables[name] for name in datasets)


@job
def hr_standard_cleaning(
    spark: SparkSession, data_dir: str, dataset: str = "train_satisfaction"
) -> DataFrame:
    """Run the standard cleaning pipeline on one training file, dropping incomplete, duplicate and outlier rows."""
    steps = {
        "drop the id": partial(project, keep=FILE_COLUMNS[dataset]),
        "correct misspellings": partial(
            correct_values, columns=["job_level"], corrections=LEVEL_MISSPELLINGS
        ),
        "read decimal commas": FunctionEstimator(fit_decimal_reader),
        "drop incomplete rows": drop_missing,
        "drop repeated rows": drop_duplicates,
        "drop outliers": remove_outliers_iqr,
    }
    df = filter_datasets(load_staff(spark, data_dir), dataset)
    return build_cleaning_pipeline(steps).fit(df).transform(df)


def paid_churn_rows(staff: DataFrame) -> DataFrame:
    """Return the churn training rows with a non-null salary."""
    return filter_datasets(staff, "train_quit").filter(F.col("salary").isNotNull())


def fold_text(value: Column) -> Column:
    """Trim and lowercase a string column, converting empty strings to null."""
    return F.nullif(F.lower(F.trim(value)), F.lit(""))


def trimmed_mean(values: SortedValues) -> Column:
    """Compute the mean, excluding the lowest and highest 10% of values."""
    trim_count = F.floor(values.size / 10)
    start = F.greatest(values.below, trim_count)
    end = F.least(values.below + values.copies, values.size - trim_count)
    weight = F.greatest(end - start, F.lit(0))
    return F.sum(values.value.cast("double") * weight) / F.sum(weight)


@job
def hr_custom_functions(
    spark: SparkSession,
    data_dir: str,
    table_step: TableFunction = paid_churn_rows,
    cell_function: Callable = fold_text,
    aggregate: GroupAggregate = trimmed_mean,
    cell_type: str | None = None,
) -> DataFrame:
    """Aggregate salary by department and level with a user-defined row filter, text normalizer and aggregate.

    ``cell_function`` operates on Columns, or on Python values if its return type is given as ``cell_type``.
    """
    group_columns = ["dept", "job_level"]
    normalize_text = partial(
        apply_function,
        columns=group_columns,
        function=cell_function,
        data_type=cell_type,
    )
    steps = {"choose rows": table_step, "repair text": normalize_text}
    staff = load_staff(spark, data_dir)
    prepared_df = build_cleaning_pipeline(steps).fit(staff).transform(staff)
    aggregates = {
        "headcount": lambda values: F.sum(values.copies),
        "trimmed_salary": aggregate,
    }
    return aggregate_sorted_values(prepared_df, group_columns, "salary", aggregates)


def _get_distinct_complete_rows(staff: DataFrame) -> DataFrame:
    """Deduplicate the four datasets, with row counts in ``copies``. Incomplete rows are dropped before the join."""
    file_dfs = {}
    for name, columns in FILE_COLUMNS.items():
        is_complete = all_of(is_present(staff, column) for column in ("id", *columns))
        file_dfs[name] = (
            filter_datasets(staff, name).filter(is_complete).select("id", *columns)
        )
    datasets = {
        name: file_dfs[name]
        .groupBy(*file_dfs[name].columns)
        .agg(F.count("*").alias("copies"))
        for name in TRAINING_SETS
    }
    for name in TEST_SETS:
        datasets[name] = join_with_pair_counts(
            file_dfs["test_features"], file_dfs[name], "id"
        ).withColumnRenamed("pairs", "copies")
    return union_splits(datasets, "dataset")


def _build_removal_report(
    staff: DataFrame, complete_df: DataFrame, is_outlier: Column
) -> DataFrame:
    """Count removed rows by dataset and reason. A test set's join size is derived from its two files' per-id counts."""
    counts_by_id = staff.groupBy("id").agg(
        *[F.count_if(F.col("dataset") == name).alias(name) for name in FILE_COLUMNS]
    )
    match_count = F.when(F.col("id").isNotNull(), F.col("test_features"))
    totals = [
        F.sum(F.col(name) * match_count if name in TEST_SETS else F.col(name)).alias(
            name
        )
        for name in CLEAN_SETS
    ]
    input_counts = counts_by_id.agg(*totals).unpivot(
        [], list(CLEAN_SETS), "dataset", "input_rows"
    )
    outcome_counts = complete_df.groupBy("dataset").agg(
        F.sum(F.col("copies") - 1).alias("repeated"),
        F.count_if(is_outlier).alias("outliers"),
        F.count_if(~is_outlier).alias("kept"),
    )
    incomplete_count = (
        F.col("input_rows") - F.col("repeated") - F.col("outliers") - F.col("kept")
    )
    report = (
        input_counts.join(outcome_counts, "dataset", "left")
        .fillna(0)
        .withColumn("incomplete", incomplete_count)
    )
    return report.select(
        "dataset", "input_rows", "incomplete", "repeated", "outliers", "kept"
    )
