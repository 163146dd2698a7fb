"""Employee churn prediction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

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
    build_churn_experiment,
    build_staff_experiment,
)
from tabloom.jobs.staff.records import (
    NUMERIC_FEATURES,
    QUIT,
    filter_datasets,
    load_staff,
    clean_text_columns,
    with_quit_label,
)
from tabloom.jobs.staff.satisfaction import (
    SATISFACTION_FOREST,
    build_satisfaction_examples,
)
from tabloom.ml.depths import with_depth_sharing
from tabloom.ml.learners import forest_classifier, neighbour_classifier, tree_classifier
from tabloom.ml.metrics import ROC_AUC, Metric, compare_models, threshold_sweep
from tabloom.ml.neighbours import METRICS, knn_classify
from tabloom.ml.scoring import StackedPrediction, ThresholdClassifier
from tabloom.ml.splitting import TRAIN, assign_folds, filter_split, stratified_split
from tabloom.ml.steps import save_pipeline
from tabloom.ml.tuning import Candidate, grid
from tabloom.operators.ranking import top_n
from tabloom.plans.concurrency import run_concurrently
from tabloom.plans.lineage import materialize, make_run_path
from tabloom.plans.sizing import create_local_df
from tabloom.sources.snapshots import write_table, write_tables

THRESHOLDS = (0.2, 0.25, 0.3, 0.31, 0.35, 0.4, 0.5, 0.6)
SPLIT_CRITERIA = ("gini", "entropy")
SELECT_K_BEST_OPTIONS = {"k": [7, 8, 9]}

CHURN_GRID = (
    *grid(
        "tree",
        with_depth_sharing(tree_classifier),
        SELECT_K_BEST_OPTIONS,
        max_depth=[5, 7],
        min_leaf=[4, 16],
        balanced=[True],
    ),
    *grid(
        "forest",
        with_depth_sharing(forest_classifier),
        SELECT_K_BEST_OPTIONS,
        trees=[50],
        max_depth=[6, 8],
        min_leaf=[2, 8],
    ),
)
# Can be added to either grid. Not a default because a k-NN model stores all its training data and scores with a join.
NEIGHBOUR_GRID = grid(
    "neighbours", neighbour_classifier, neighbours=[12, 14, 16], metric=METRICS
)
COMPARISON_GRID = (
    *grid(
        "tree",
        tree_classifier,
        max_depth=[4, 7],
        criterion=SPLIT_CRITERIA,
        balanced=[True],
    ),
    *grid(
        "forest",
        forest_classifier,
        trees=[50],
        max_depth=[6, 8],
        criterion=SPLIT_CRITERIA,
        min_leaf=[4],
        max_features=["0.5"],
    ),
    BASELINE,
)
CHURN_FOREST = Candidate("forest", forest_classifier, {"trees": 100, "max_depth": 6})


@job
def hr_churn_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    candidates: Sequence[Candidate] = CHURN_GRID,
    satisfaction: Candidate = SATISFACTION_FOREST,
) -> DataFrame:
    """Predict churn with predicted satisfaction as a feature and a decision threshold tuned on out-of-fold scores.

    Writes ``shared_ids``, all ``candidates``, the evaluated ``thresholds``, ``roc_auc`` against the baseline, and
    the ``model`` pipeline, which contains both fitted models and the threshold.
    """
    out_dir = out_dir or make_run_path(spark, "churn")
    staff_df = load_staff(spark, data_dir)
    report_shared_ids(staff_df, "train_quit", out_dir)

    (regressor,), examples_df = run_concurrently(
        spark,
        lambda: build_staff_experiment(
            materialize(build_satisfaction_examples(staff_df))
        ).fit([satisfaction]),
        lambda: _build_churn_examples(staff_df),
    )
    satisfaction_stage = StackedPrediction(regressor, PREDICTED_RATE)
    experiment = build_churn_experiment(
        materialize(satisfaction_stage.transform(examples_df))
    )
    search = experiment.grid_search(candidates, ROC_AUC)
    best_candidate = candidates[search.best()]
    sweep_df = threshold_sweep(
        search.scores.filter(F.col("model") == search.best()),
        "label",
        "score",
        THRESHOLDS,
    )
    (best_model, baseline_model), threshold = run_concurrently(
        spark,
        lambda: experiment.fit([best_candidate, BASELINE]),
        lambda: write_table(sweep_df, f"{out_dir}/thresholds")
        .filter("is_best")
        .first()
        .threshold,
    )
    model = PipelineModel(
        [
            StaffCleaningTransformer(),
            satisfaction_stage,
            ThresholdClassifier(best_model, threshold),
        ]
    )

    models_by_family = {
        best_candidate.family: best_model,
        BASELINE.family: baseline_model,
    }
    test_df = satisfaction_stage.transform(
        clean_text_columns(get_test_features(staff_df))
    )
    scores_df = score_train_and_test(
        models_by_family, experiment.rows, test_df, _get_test_labels(staff_df)
    )
    run_concurrently(
        spark,
        lambda: write_tables(
            out_dir,
            {
                "candidates": search.report(),
                "roc_auc": compare_models(scores_df, ROC_AUC),
            },
        ),
        lambda: save_pipeline(spark, model, f"{out_dir}/model"),
    )
    predictions_df = model.transform(get_test_features(staff_df))
    return predictions_df.select(
        "id",
        PREDICTED_RATE,
        "probability",
        F.lit(threshold).alias("threshold"),
        "prediction",
    )


@job
def hr_churn_grid_search(
    spark: SparkSession,
    data_dir: str,
    candidates: Sequence[Candidate] = COMPARISON_GRID,
    metric: Metric = ROC_AUC,
) -> DataFrame:
    """Cross-validate churn classifiers, then refit each one and evaluate it on the training and test sets."""
    staff_df = load_staff(spark, data_dir)
    experiment = build_staff_experiment(_build_churn_examples(staff_df), classes=2)

    def refit_and_evaluate() -> DataFrame:
        models = dict(enumerate(experiment.fit(candidates)))
        scores_df = score_train_and_test(
            models,
            experiment.rows,
            get_test_features(staff_df),
            _get_test_labels(staff_df),
        )
        metrics_df = metric.measure(scores_df, ["model", "split_name"])
        return (
            metrics_df.groupBy("model")
            .pivot("split_name", ["train", "test"])
            .max(metric.name)
        )

    search, refit_metrics_df = run_concurrently(
        spark, lambda: experiment.grid_search(candidates, metric), refit_and_evaluate
    )
    rows = [
        (
            model_id,
            candidate.family,
            candidate.settings.get("max_depth", 0),
            candidate.settings.get("criterion", "none"),
            cv_score,
        )
        for model_id, (candidate, cv_score) in enumerate(zip(candidates, search.values))
    ]
    return (
        create_local_df(
            spark,
            rows,
            "model int, model_family string, max_depth int, criterion string, cv_auc double",
        )
        .join(refit_metrics_df.toDF("model", "train_auc", "test_auc"), "model", "left")
        .withColumn("is_best", F.col("model") == search.best())
        .drop("model")
    )


@job
def hr_out_of_fold_scores(
    spark: SparkSession, data_dir: str, candidate: Candidate = CHURN_FOREST
) -> DataFrame:
    """Compute out-of-fold churn probabilities for every employee in the training set."""
    staff_df = load_staff(spark, data_dir)
    folds_df = assign_folds(
        with_quit_label(filter_datasets(staff_df, "train_quit")).distinct(),
        staff_df.columns,
        stratify="label",
    )
    scores_df = build_staff_experiment(
        clean_text_columns(folds_df), classes=2
    ).out_of_fold_predict([candidate], ["id", QUIT])
    return scores_df.select("id", QUIT, "fold", F.col("score").alias("probability"))


@job
def hr_knn_churn(spark: SparkSession, data_dir: str, neighbours: int = 14) -> DataFrame:
    """Predict each test employee's churn probability with k-nearest neighbours."""
    staff_df = load_staff(spark, data_dir)
    test_df = filter_datasets(staff_df, "test_features").select("id", *NUMERIC_FEATURES)
    train_df = with_quit_label(filter_datasets(staff_df, "train_quit"))
    predictions_df = knn_classify(
        train_df, test_df, NUMERIC_FEATURES, "label", [neighbours]
    )
    return predictions_df.select(
        "id", "metric", "neighbours", "uniform_probability", "weighted_probability"
    )


@job
def hr_knn_tuning(
    spark: SparkSession, data_dir: str, ks: Sequence[int] = (12, 14, 16)
) -> DataFrame:
    """Rank combinations of k, distance metric and vote weighting by ROC-AUC on a 20% validation split."""
    examples_df = deduplicate_examples(
        with_quit_label(filter_datasets(load_staff(spark, data_dir), "train_quit"))
    )
    split_df = stratified_split(examples_df, EXAMPLE_KEY, "label", {"validation": 0.2})
    validation_df = filter_split(split_df, "validation").select(
        *NUMERIC_FEATURES, "label"
    )
    predictions_df = knn_classify(
        filter_split(split_df, TRAIN), validation_df, NUMERIC_FEATURES, "label", ks
    )
    probability_cols = [
        F.col(f"{weighting}_probability").alias(weighting)
        for weighting in ("uniform", "weighted")
    ]
    param_cols = ["k", "metric", "voting"]
    metrics_df = ROC_AUC.measure(
        predictions_df.unpivot(
            ["k", "metric", "label"], probability_cols, "voting", "score"
        ),
        param_cols,
    )
    grid_size = len(ks) * len(METRICS) * len(probability_cols)
    return top_n(
        metrics_df.select(*param_cols, "roc_auc"),
        [F.desc("roc_auc"), *param_cols],
        grid_size,
        rank="setting_rank",
    )


def _build_churn_examples(staff_df: DataFrame) -> DataFrame:
    examples_df = deduplicate_examples(
        with_quit_label(filter_datasets(staff_df, "train_quit"))
    )
    return assign_folds(examples_df, EXAMPLE_KEY, stratify="label")


def _get_test_labels(staff_df: DataFrame) -> DataFrame:
    return with_quit_label(filter_datasets(staff_df, "test_quit"))
