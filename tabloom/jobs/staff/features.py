"""Feature encoding and scaling for staff records, fitted on training rows only."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.jobs import job
from tabloom.jobs.staff.records import (
    NUMERIC_FEATURES,
    filter_datasets,
    load_staff,
    clean_text_columns,
)
from tabloom.ml.encoding import FeatureEncoder, fit_feature_encoder, fit_fold_encoders
from tabloom.ml.preparation import Scaler
from tabloom.ml.selection import VectorStatistics
from tabloom.ml.steps import Step, load_pipeline, save_pipeline
from tabloom.ml.tuning import Experiment, Preparation
from tabloom.operators.summaries import column_summaries
from tabloom.plans.concurrency import map_concurrently
from tabloom.plans.lineage import make_run_path
from tabloom.plans.sizing import create_local_df
from tabloom.sources.snapshots import write_table

PREDICTED_RATE = "predicted_rate"
NOMINAL_FEATURES = ("dept",)
ORDINAL_FEATURES = {
    "workload": ("low", "medium", "high"),
    "job_level": ("junior", "middle", "senior"),
    "last_year_promo": ("no", "yes"),
    "last_year_violations": ("yes", "no"),
}
SCALED_COLUMNS = {
    "z_score": "standard",
    "minmax": "minmax",
    "robust": "robust",
    "maxabs": "maxabs",
}


@dataclass
class StaffCleaningTransformer(Step):
    """Clean text columns as the first stage of a saved pipeline, so that it accepts raw staff records."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return clean_text_columns(dataset)


def build_staff_experiment(df: DataFrame, classes: int | None = None) -> Experiment:
    """Build a tuning experiment on the eight encoded features. Candidates may set ``scaling``."""
    return _build_encoded_experiment(
        df, NUMERIC_FEATURES, _with_scaling_options, classes
    )


def build_churn_experiment(df: DataFrame) -> Experiment:
    """Build an experiment that also encodes predicted satisfaction. Candidates may select the top ``k`` features by F-statistic."""
    return _build_encoded_experiment(
        df, (*NUMERIC_FEATURES, PREDICTED_RATE), _with_feature_selection, classes=2
    )


def _build_encoded_experiment(
    df: DataFrame,
    numeric_features: Sequence[str],
    with_options: Callable[[FeatureEncoder, DataFrame], Preparation],
    classes: int | None,
) -> Experiment:
    def fit_features(train: DataFrame) -> Preparation:
        return with_options(
            fit_feature_encoder(
                train, numeric_features, NOMINAL_FEATURES, ORDINAL_FEATURES
            ),
            train,
        )

    def fit_folds(train: DataFrame, folds: Sequence[int]) -> dict[int, Preparation]:
        encoders = fit_fold_encoders(
            train, folds, numeric_features, NOMINAL_FEATURES, ORDINAL_FEATURES
        )

        def fit_excluding_fold(fold: int) -> Preparation:
            return with_options(encoders[fold], train.filter(F.col("fold") != fold))

        return dict(
            zip(folds, map_concurrently(train.sparkSession, fit_excluding_fold, folds))
        )

    return Experiment(df, fit_features, classes, fit_folds)


def _with_scaling_options(encoder: FeatureEncoder, train: DataFrame) -> Preparation:
    return lambda **options: replace(encoder, **options) if options else encoder


def _with_feature_selection(encoder: FeatureEncoder, train: DataFrame) -> Preparation:
    statistics = VectorStatistics.measure(encoder.transform(train))

    def configure_encoder(
        scaling: str = "standard", k: int | None = None
    ) -> FeatureEncoder:
        return replace(
            encoder, scaling=scaling, selected=statistics.best(k) if k else None
        )

    return configure_encoder


@job
def hr_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the numeric features of training and test employees with four methods, one column per method."""
    staff = filter_datasets(
        load_staff(spark, data_dir), "train_satisfaction", "test_features"
    )
    summaries = column_summaries(
        filter_datasets(staff, "train_satisfaction"), NUMERIC_FEATURES
    )
    scalers = {
        name: Scaler.from_summaries(summaries, NUMERIC_FEATURES, method)
        for name, method in SCALED_COLUMNS.items()
    }
    feature_structs = [
        F.struct(
            F.lit(feature).alias("feature"),
            F.col(feature).cast("bigint").alias("raw_value"),
            *[scaler.scaled(feature).alias(name) for name, scaler in scalers.items()],
        )
        for feature in NUMERIC_FEATURES
    ]
    return staff.select("dataset", "id", F.inline(F.array(*feature_structs)))


@job
def hr_encode_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode training and test employees as feature vectors. Saves the ``encoder`` and its feature names (``positions``)."""
    out_dir = out_dir or make_run_path(spark, "staff-encoding")
    staff = load_staff(spark, data_dir)
    train_df = clean_text_columns(filter_datasets(staff, "train_satisfaction"))
    encoder = fit_feature_encoder(
        train_df, NUMERIC_FEATURES, NOMINAL_FEATURES, ORDINAL_FEATURES
    )
    save_pipeline(
        spark,
        PipelineModel([StaffCleaningTransformer(), encoder]),
        f"{out_dir}/encoder",
    )
    write_table(
        create_local_df(spark, enumerate(encoder.names), "position int, name string"),
        f"{out_dir}/positions",
    )
    loaded_pipeline = load_pipeline(spark, f"{out_dir}/encoder")
    encoded_df = loaded_pipeline.transform(
        filter_datasets(staff, "train_satisfaction", "test_features")
    )
    return encoded_df.select(
        "dataset", "id", vector_to_array("features").alias("features")
    )
