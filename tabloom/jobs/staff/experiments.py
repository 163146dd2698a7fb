"""Training and evaluation helpers shared by the satisfaction and churn models."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.jobs.staff.records import FEATURES, filter_datasets, clean_text_columns
from tabloom.ml.learners import baseline
from tabloom.ml.tuning import Candidate, score_models
from tabloom.operators.joins import join_with_pair_counts
from tabloom.operators.sets import common_keys, union_splits
from tabloom.sources.snapshots import write_table

BASELINE = Candidate("baseline", baseline)
EXAMPLE_KEY = (*FEATURES, "label")


def report_shared_ids(staff: DataFrame, train_dataset: str, out_dir: str) -> None:
    """Write the ``shared_ids`` report of test employee ids that also appear in the training dataset."""
    shared_ids = common_keys(
        filter_datasets(staff, train_dataset),
        filter_datasets(staff, "test_features"),
        "id",
    )
    write_table(shared_ids, f"{out_dir}/shared_ids")


def deduplicate_examples(labelled_df: DataFrame) -> DataFrame:
    """Return the distinct combinations of features and label, so that duplicates cannot leak across folds."""
    return clean_text_columns(labelled_df).select(*EXAMPLE_KEY).distinct()


def get_test_features(staff: DataFrame) -> DataFrame:
    """Return the id and feature columns of the ``test_features`` dataset."""
    return filter_datasets(staff, "test_features").select("id", *FEATURES)


def score_train_and_test(
    models: Mapping[Any, PipelineModel],
    train_df: DataFrame,
    test_df: DataFrame,
    labels_df: DataFrame,
) -> DataFrame:
    """Score the training and test rows with every model, joining the test scores to their labels on id."""
    scores = {
        "train": score_models(models, train_df, ["label"]).withColumn(
            "pairs", F.lit(1)
        ),
        "test": join_with_pair_counts(
            score_models(models, clean_text_columns(test_df), ["id"]),
            labels_df.select("id", "label"),
            "id",
        ),
    }
    return union_splits(scores, "split_name")
