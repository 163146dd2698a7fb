"""Training jobs for the gradient-boosted heart risk classifier."""

from __future__ import annotations

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.jobs import job
from tabloom.jobs.risk.features import fit_risk_features, split_usable_records
from tabloom.jobs.risk.records import (
    LABEL,
    NUMBER_STORED_FEATURES,
    filter_labelled,
    load_patients,
)
from tabloom.ml.boosting import Schedule, boost_with_early_stopping
from tabloom.ml.explain import IMPORTANCE_SCHEMA, feature_importance
from tabloom.ml.learners import training_set
from tabloom.ml.metrics import threshold_sweep
from tabloom.ml.preparation import Assembler, fit_imputer
from tabloom.ml.scoring import ThresholdClassifier
from tabloom.ml.splitting import TRAIN, filter_split, stratified_split
from tabloom.ml.steps import FunctionEstimator, build_cleaning_pipeline, save_pipeline
from tabloom.ml.trees import TreeEnsemble
from tabloom.plans.concurrency import run_concurrently
from tabloom.plans.lineage import make_run_path
from tabloom.plans.sizing import create_local_df
from tabloom.sources.snapshots import table_exists, write_table, write_tables

# Slightly below 0.5 because a false negative costs more than a false positive.
DECISION_THRESHOLD = 0.48
CANDIDATE_THRESHOLDS = (0.3, 0.35, 0.4, 0.45, 0.48, 0.5, 0.55, 0.6, 0.7)
BOOSTING_SCHEDULE = Schedule(
    trees=500,
    learning_rate=0.01,
    max_depth=3,
    symmetric=True,
    l2=10,
    balanced=True,
    patience=30,
)
MAX_BINS = 255


@job
def risk_train_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schedule: Schedule = BOOSTING_SCHEDULE,
) -> DataFrame:
    """Train the classifier with early stopping on a 60/20/20 train/validation/test split, and score all splits.

    Writes the ``model`` (including preprocessing and the decision threshold), the ``scores``, and the reports
    ``feature_report``, ``loss_curve``, ``importances``, ``validation_cut_offs`` and ``test_quality``.
    """
    out_dir = out_dir or make_run_path(spark, "risk-model")
    valid_df, _ = split_usable_records(load_patients(spark, data_dir))
    records = stratified_split(
        valid_df, ["row_id"], LABEL, {"validation": 0.2, "test": 0.2}
    )
    features = fit_risk_features(filter_split(records, TRAIN))
    predictor, loss_curve = _fit_boosted_trees(
        features.step, features.records, filter_split(records, "validation"), schedule
    )
    model = ThresholdClassifier(
        PipelineModel([features.step, predictor]), DECISION_THRESHOLD
    )

    scored_df = model.transform(records).select(
        "row_id", LABEL, "split_name", "probability", "prediction"
    )
    scores, _ = run_concurrently(
        spark,
        lambda: write_table(scored_df, f"{out_dir}/scores"),
        lambda: save_pipeline(spark, model, f"{out_dir}/model"),
    )
    reports = {
        "feature_report": features.report,
        "loss_curve": loss_curve,
        "importances": create_local_df(
            spark, feature_importance(predictor, features.step.names), IMPORTANCE_SCHEMA
        ),
        "validation_cut_offs": threshold_sweep(
            filter_split(scores, "validation"),
            LABEL,
            "probability",
            CANDIDATE_THRESHOLDS,
        ),
        "test_quality": threshold_sweep(
            filter_split(scores, "test"), LABEL, "probability", [DECISION_THRESHOLD]
        ).drop("is_best"),
    }
    write_tables(out_dir, reports)
    return scores


@job
def risk_loss_curve(
    spark: SparkSession, data_dir: str, schedule: Schedule = BOOSTING_SCHEDULE
) -> DataFrame:
    """Return the training and validation log loss per boosting iteration, marking the early stopping point."""
    records = filter_labelled(load_patients(spark, data_dir)).select(
        "row_id", *NUMBER_STORED_FEATURES, LABEL
    )
    records = stratified_split(records, ["row_id"], LABEL, {"validation": 0.2})
    train_df = filter_split(records, TRAIN)
    steps = {
        "fill": FunctionEstimator(
            fit_imputer, columns=NUMBER_STORED_FEATURES, default=0.0
        ),
        "gather": Assembler(NUMBER_STORED_FEATURES),
    }
    _, loss_curve = _fit_boosted_trees(
        build_cleaning_pipeline(steps).fit(train_df),
        train_df,
        filter_split(records, "validation"),
        schedule,
    )
    return loss_curve


def get_or_train_default_model(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Return the default model's path under ``out_dir``, running ``risk_train_model`` first if it doesn't exist."""
    training_dir = f"{out_dir}/training"
    if not table_exists(spark, f"{training_dir}/model"):
        risk_train_model(spark, data_dir, training_dir)
    return f"{training_dir}/model"


def _prepare_examples(preprocessor: Transformer, records: DataFrame) -> DataFrame:
    return preprocessor.transform(records).select(
        "row_id", "features", F.col(LABEL).alias("label")
    )


def _fit_boosted_trees(
    preprocessor: Transformer,
    train_df: DataFrame,
    validation_df: DataFrame,
    schedule: Schedule,
) -> tuple[TreeEnsemble, DataFrame]:
    with training_set(
        _prepare_examples(preprocessor, train_df), classes=2
    ) as train_data:
        return boost_with_early_stopping(
            train_data,
            _prepare_examples(preprocessor, validation_df),
            schedule,
            MAX_BINS,
        )
