"""Data quality checks to run on the staff datasets before modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabloom.jobs import job
from tabloom.jobs.staff.records import FEATURES, load_staff
from tabloom.operators.cleaning import select_by_type
from tabloom.operators.profiling import distinct_values, count_duplicates
from tabloom.operators.sets import compare_splits, leakage_report, schema_diff


@job
def hr_duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows per dataset: by all columns, by all columns except the employee id, and by id only."""
    staff_df = load_staff(spark, data_dir)
    column_subsets = {
        "repeated_rows": staff_df.columns,
        "repeated_without_id": staff_df.drop("id").columns,
        "repeated_ids": ["id"],
    }
    return count_duplicates(staff_df, column_subsets, by=["dataset"])


@job
def hr_leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report employee id overlap and schema differences between each dataset and the test features."""
    staff_df = load_staff(spark, data_dir)
    id_overlap_df = leakage_report(staff_df, "dataset", "test_features")
    return id_overlap_df.join(
        schema_diff(staff_df, "dataset", "test_features"), "dataset"
    )


@job
def hr_compare_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts of the discrete features per split to detect misspellings and distribution shift."""
    discrete_features = [name for name in FEATURES if name != "salary"]
    splits = ["train_satisfaction", "train_quit", "test_features"]
    counts_df = compare_splits(
        load_staff(spark, data_dir), "dataset", splits, discrete_features
    )
    return counts_df.toDF(
        "feature", "feature_value", "dataset", "headcount", "value_share"
    )


@job
def hr_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List text values that differ only in case or leading/trailing spaces and therefore split one category."""
    values_df = distinct_values(select_by_type(load_staff(spark, data_dir), "text"))
    spellings_df = values_df.select(
        "feature",
        F.lower(F.trim("value")).alias("folded"),
        F.col("value").alias("spelling"),
    )
    variant_count = F.count("*").over(Window.partitionBy("feature", "folded"))
    return spellings_df.withColumn("spellings", variant_count).filter(
        F.col("spellings") > 1
    )
