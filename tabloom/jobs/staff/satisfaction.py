"""Regression jobs that predict employee satisfaction."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.numbers import lookup_value
from tabloom.jobs import job
from tabloom.jobs.staff.experiments import (
    BASELINE,
    EXAMPLE_KEY,
    deduplicate_examples,
    report_shared_ids,
    score_train_and_test,
    get_test_features,
)
from tabloom.jobs.staff.features import (
    PREDICTED_RATE,
    StaffCleaningTransformer,
    build_staff_experiment,
)
from tabloom.jobs.staff.records import (
    NUMERIC_FEATURES,
    filter_datasets,
    load_staff,
    with_rate_label,
)
from tabloom.ml.depths import with_depth_sharing
from tabloom.ml.learners import (
    ConstantPredictor,
    forest_regressor,
    linear_regressor,
    tree_regressor,
)
from tabloom.ml.least_squares import LeastSquares
from tabloom.ml.metrics import SMAPE, compare_models, mae, smape
from tabloom.ml.scoring import StackedPrediction
from tabloom.ml.splitting import assign_folds
from tabloom.ml.steps import save_pipeline
from tabloom.ml.tuning import Candidate, grid
from tabloom.plans.concurrency import run_concurrently
from tabloom.plans.lineage import make_run_path
from tabloom.sources.snapshots import write_tables

SATISFACTION_FOREST = Candidate(
    "forest",
    forest_regressor,
    {"trees": 20, "max_depth": 8, "min_leaf": 2, "max_features": "0.5"},
)

# Tree splits depend only on value order, which scaling preserves, so scaling is tuned for the linear model only.
SATISFACTION_GRID = (
    *grid("linear", linear_regressor, {"scaling": ["standard", "minmax", "robust"]}),
    *grid(
        "tree",
        with_depth_sharing(tree_regressor),
        max_depth=[8, 10, 12],
        min_leaf=[5, 15],
    ),
    *grid(
        "forest",
        with_depth_sharing(forest_regressor),
        trees=[40],
        max_depth=[8, 10],
        min_leaf=[2, 8],
        max_features=["0.5"],
    ),
)
YES_NO_FEATURES = ("last_year_promo", "last_year_violations")
SATISFACTION_DATASETS = ("train_satisfaction", "test_satisfaction")


def build_satisfaction_examples(staff: DataFrame) -> DataFrame:
    """Return the deduplicated training examples for the satisfaction model."""
    return deduplicate_examples(
        with_rate_label(filter_datasets(staff, "train_satisfaction"))
    )


@job
def hr_satisfaction_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    candidates: Sequence[Candidate] = SATISFACTION_GRID,
) -> DataFrame:
    """Select a regressor by cross-validated SMAPE, refit and save it, and score the test employees.

    Writes ``shared_ids``, the ``candidates`` report, ``errors`` compared with the constant baseline, and the ``model``.
    """
    out_dir = out_dir or make_run_path(spark, "satisfaction")
    staff = load_staff(spark, data_dir)
    report_shared_ids(staff, "train_satisfaction", out_dir)

    experiment = build_staff_experiment(
        assign_folds(build_satisfaction_examples(staff), EXAMPLE_KEY)
    )
    search = experiment.grid_search(candidates, SMAPE)
    best_candidate = candidates[search.best()]
    best_model, baseline_model = experiment.fit([best_candidate, BASELINE])
    model = PipelineModel(
        [StaffCleaningTransformer(), StackedPrediction(best_model, PREDICTED_RATE)]
    )

    test_df = get_test_features(staff)
    labels_df = with_rate_label(filter_datasets(staff, "test_satisfaction"))
    scores = score_train_and_test(
        {best_candidate.family: best_model, BASELINE.family: baseline_model},
        experiment.rows,
        test_df,
        labels_df,
    )
    run_concurrently(
        spark,
        lambda: write_tables(
            out_dir,
            {"candidates": search.report(), "errors": compare_models(scores, SMAPE)},
        ),
        lambda: save_pipeline(spark, model, f"{out_dir}/model"),
    )
    return model.transform(test_df).select(
        "id", PREDICTED_RATE, F.lit(best_candidate.family).alias("model_family")
    )


@job
def hr_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE and SMAPE for predicting the mean training satisfaction, the baseline every model must beat."""
    labelled_df = with_rate_label(load_staff(spark, data_dir))
    baseline_model = ConstantPredictor(
        filter_datasets(labelled_df, "train_satisfaction")
        .agg(F.avg("label"))
        .first()[0]
    )
    labels = {
        name: F.when(F.col("dataset") == name, F.col("label"))
        for name in SATISFACTION_DATASETS
    }
    error_structs = [
        F.struct(
            F.lit(name).alias("dataset"),
            F.count(label).alias("n"),
            F.lit(baseline_model.score).cast("double").alias("prediction"),
            mae(label, "score").alias("mae"),
            smape(label, "score").alias("smape"),
        )
        for name, label in labels.items()
    ]
    return (
        baseline_model.transform(labelled_df)
        .agg(F.array(*error_structs).alias("errors"))
        .select(F.inline("errors"))
    )


@job
def hr_linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit least-squares coefficients for satisfaction, with and without an intercept and a non-negativity constraint."""
    features = [*NUMERIC_FEATURES, *YES_NO_FEATURES]
    train_df = (
        with_rate_label(
            filter_datasets(load_staff(spark, data_dir), "train_satisfaction")
        )
        .withColumns(
            {
                name: lookup_value(name, {"yes": 1, "no": 0}, None)
                for name in YES_NO_FEATURES
            }
        )
        .dropna(subset=features)
    )
    moments = LeastSquares.measure(train_df, features, "label")
    fit_structs = []
    for with_intercept, non_negative in product((True, False), repeat=2):
        model = moments.solve(with_intercept, non_negative)
        coefficients = {**model.slopes, "intercept": model.intercept}
        fit_structs.append(
            F.struct(
                F.lit(with_intercept).alias("with_intercept"),
                F.lit(non_negative).alias("non_negative"),
                F.map_from_arrays(
                    F.lit(list(coefficients)), F.lit(list(coefficients.values()))
                ).alias("terms"),
                F.sqrt(F.avg((F.col("label") - model.score) ** 2)).alias("rmse"),
            )
        )
    return (
        train_df.agg(F.array(*fit_structs).alias("fits"))
        .select(F.inline("fits"))
        .select(
            "with_intercept",
            "non_negative",
            F.explode("terms").alias("term", "coefficient"),
            "rmse",
        )
    )
