"""Column definitions, readers and shared transformations for the five staff files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabloom.functions.numbers import finite_or_null
from tabloom.operators.cleaning import blanks_to_null, correct_values
from tabloom.operators.joins import join_with_pair_counts
from tabloom.operators.sets import union_splits
from tabloom.plans.concurrency import map_concurrently
from tabloom.sources.catalog import SCHEMAS, load_table
from tabloom.sources.delimited import read_csv

RATE, QUIT = "job_satisfaction_rate", "quit"
FEATURES = (
    "dept",
    "job_level",
    "workload",
    "employment_years",
    "last_year_promo",
    "last_year_violations",
    "supervisor_evaluation",
    "salary",
)
NUMERIC_FEATURES = ("employment_years", "supervisor_evaluation", "salary")
TEXT_FEATURES = tuple(name for name in FEATURES if name not in NUMERIC_FEATURES)
LEVEL_MISSPELLINGS = {"sinior": "senior"}

# The columns of each file, excluding the employee id.
FILE_COLUMNS = {
    "train_satisfaction": (*FEATURES, RATE),
    "train_quit": (*FEATURES, QUIT),
    "test_features": FEATURES,
    "test_satisfaction": (RATE,),
    "test_quit": (QUIT,),
}


def load_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the union of all five files, with each row's source file in ``dataset``."""
    return load_table(spark, data_dir, "employees")


def read_staff_files(
    spark: SparkSession,
    folder: str,
    fallback_folder: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read and union the five ``<dataset>.csv`` files, using ``fallback_folder`` for any missing from ``folder``."""
    full_schema = StructType.fromDDL(SCHEMAS["employees"])

    def read_dataset(name: str) -> DataFrame:
        schema = StructType(
            [full_schema[column] for column in ("id", *FILE_COLUMNS[name])]
        )
        fallback_path = f"{fallback_folder}/{name}.csv" if fallback_folder else None
        return read_csv(
            spark,
            f"{folder}/{name}.csv",
            schema=schema,
            fallback=fallback_path,
            multi_line=multi_line,
        )

    return union_splits(
        dict(zip(FILE_COLUMNS, map_concurrently(spark, read_dataset, FILE_COLUMNS))),
        "dataset",
    )


def filter_datasets(staff: DataFrame, *names: str) -> DataFrame:
    """Return the rows that belong to the named datasets."""
    return staff.filter(F.col("dataset").isin(*names))


def clean_text_columns(staff: DataFrame) -> DataFrame:
    """Correct the known ``job_level`` misspelling and convert blank strings to null."""
    return blanks_to_null(
        correct_values(staff, ["job_level"], LEVEL_MISSPELLINGS), TEXT_FEATURES
    )


def with_rate_label(staff: DataFrame) -> DataFrame:
    """Keep rows with a finite satisfaction rate and copy the rate to ``label``."""
    return staff.filter(finite_or_null(RATE).isNotNull()).withColumn(
        "label", F.col(RATE)
    )


def with_quit_label(staff: DataFrame) -> DataFrame:
    """Keep rows where ``quit`` is yes or no and add a binary ``label``, 1 for employees who quit."""
    return staff.filter(F.col(QUIT).isin("yes", "no")).withColumn(
        "label", (F.col(QUIT) == "yes").cast("int")
    )


def join_rates_with_quit_labels(staff: DataFrame) -> DataFrame:
    """Join test satisfaction rates to ``quit`` and its ``label`` on id, with each row's multiplicity in ``pairs``."""
    rates_df = with_rate_label(filter_datasets(staff, "test_satisfaction")).select(
        "id", RATE
    )
    return join_with_pair_counts(
        rates_df,
        with_quit_label(filter_datasets(staff, "test_quit")).select(
            "id", QUIT, "label"
        ),
        "id",
    )
