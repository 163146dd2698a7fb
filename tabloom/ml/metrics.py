"""Model evaluation metrics, computed overall or per group."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.functions.columns import ColumnLike, column, with_pushdown_barrier
from tabloom.functions.numbers import safe_divide
from tabloom.operators.ranking import top_n
from tabloom.plans.ordering import with_running_totals
from tabloom.plans.skew import join_group_stats


def absolute_error(label: ColumnLike, prediction: ColumnLike) -> Column:
    """Return the per-row absolute difference between label and prediction."""
    return F.abs(column(label) - column(prediction))


def mae(label: ColumnLike, prediction: ColumnLike) -> Column:
    """Return the mean absolute error as an aggregate expression."""
    return F.avg(absolute_error(label, prediction))


def symmetric_error(label: ColumnLike, prediction: ColumnLike) -> Column:
    """Return the per-row error as a percentage of the mean magnitude of label and prediction, or 0 if both are 0."""
    label = column(label)
    prediction = column(prediction)
    magnitude = (F.abs(label) + F.abs(prediction)) / 2
    return F.when(magnitude == 0, 0.0).otherwise(
        100 * F.abs(label - prediction) / magnitude
    )


def smape(label: ColumnLike, prediction: ColumnLike) -> Column:
    """Return the symmetric mean absolute percentage error (0 to 200) as an aggregate expression."""
    return F.avg(symmetric_error(label, prediction))


def agreement_pct(error: ColumnLike, scale: float = 2.0) -> Column:
    """Convert a mean absolute error on a ``scale``-point range to an integer agreement percentage."""
    return F.greatest(F.round(100 * (1 - column(error) / scale)), F.lit(0)).cast("int")


def classification_report(
    df: DataFrame, label: str, prediction: str, classes: Sequence[int]
) -> DataFrame:
    """Return per-class counts, precision, recall and F1, along with overall accuracy, weighted F1 and MAE."""
    y_true, y_pred = F.col(label), F.col(prediction)
    class_metrics, weighted_f1_sum = [], F.lit(0.0)
    for class_value in classes:
        support = F.count_if(y_true == class_value)
        predicted_count = F.count_if(y_pred == class_value)
        true_positives = F.count_if((y_true == class_value) & (y_pred == class_value))
        f1 = safe_divide(2 * true_positives, support + predicted_count)
        weighted_f1_sum += f1 * support
        class_metrics.append(
            F.struct(
                F.lit(class_value).alias(label),
                support.alias("support"),
                predicted_count.alias("predicted"),
                true_positives.alias("hits"),
                safe_divide(true_positives, predicted_count).alias("class_precision"),
                safe_divide(true_positives, support).alias("class_recall"),
                f1.alias("f1"),
            )
        )
    return df.agg(
        F.array(*class_metrics).alias("classes"),
        safe_divide(F.count_if(y_true == y_pred), F.count("*")).alias("accuracy"),
        safe_divide(weighted_f1_sum, F.count("*")).alias("weighted_f1"),
        F.coalesce(mae(y_true, y_pred), F.lit(0.0)).alias("mae"),
    ).select(F.inline("classes"), "accuracy", "weighted_f1", "mae")


def threshold_sweep(
    df: DataFrame,
    label: str,
    score: str,
    thresholds: Sequence[float],
    weight: str | None = None,
    metric: str = "f1",
    min_precision: float = 0.0,
    min_recall: float = 0.0,
) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 per threshold, with ``score >= threshold`` as positive.

    ``is_best`` marks the highest ``metric`` among the thresholds that meet ``min_precision`` and ``min_recall``.
    Ties go to the lowest threshold. All thresholds are evaluated in a single scan.
    """
    row_weight = F.lit(1) if weight is None else F.col(weight)
    is_positive = F.col(label) == 1

    def weighted_count_if(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, row_weight)), F.lit(0))

    threshold_counts = [
        F.struct(
            F.lit(index).alias("cut_no"),
            F.lit(float(threshold)).alias("threshold"),
            weighted_count_if(is_positive & (F.col(score) >= threshold)).alias("tp"),
            weighted_count_if(~is_positive & (F.col(score) >= threshold)).alias("fp"),
        )
        for index, threshold in enumerate(thresholds, 1)
    ]
    totals_df = df.agg(
        F.array(*threshold_counts).alias("cuts"),
        weighted_count_if(is_positive).alias("positives"),
        weighted_count_if(~is_positive).alias("negatives"),
    )
    tp = F.col("tp")
    fp = F.col("fp")
    positives = F.col("positives")
    metrics_df = totals_df.select(
        F.inline("cuts"), "positives", "negatives"
    ).withColumns(
        {
            "fn": positives - tp,
            "tn": F.col("negatives") - fp,
            "cut_precision": safe_divide(tp, tp + fp),
            "cut_recall": safe_divide(tp, positives),
            "f1": safe_divide(2 * tp, tp + fp + positives),
        }
    )
    is_eligible = (F.col("cut_precision") >= min_precision) & (
        F.col("cut_recall") >= min_recall
    )
    ranked_df = top_n(
        metrics_df,
        [is_eligible.desc(), F.desc(metric), "threshold"],
        len(thresholds),
        rank="place",
    )
    return ranked_df.withColumn("is_best", is_eligible & (F.col("place") == 1)).drop(
        "positives", "negatives", "place"
    )


def ranking_metrics(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute exact ``roc_auc`` (ties count half) and uninterpolated ``average_precision``; null for a single class."""
    positive_count = F.col("hits")
    row_count = F.col("rows")
    positives = F.sum(positive_count)
    negatives = F.sum(row_count - positive_count)
    concordant_pairs = F.sum(
        (row_count - positive_count) * (F.col("true_positives") - positive_count / 2)
    )
    precision_sum = F.sum(positive_count * (F.col("true_positives") / F.col("flagged")))
    has_both_classes = (positives > 0) & (negatives > 0)
    return (
        _count_by_score(df, label, score, by, weight)
        .groupBy(*by)
        .agg(
            positives.alias("positives"),
            negatives.alias("negatives"),
            F.when(has_both_classes, concordant_pairs / positives / negatives).alias(
                "roc_auc"
            ),
            F.when(has_both_classes, precision_sum / positives).alias(
                "average_precision"
            ),
        )
    )


def pr_curve(
    df: DataFrame,
    label: str,
    score: str,
    min_precision: float = 0.95,
    weight: str | None = None,
) -> DataFrame:
    """Compute precision and recall at every distinct score, numbered in descending score order.

    ``chosen`` marks the first point with the highest recall among those that meet ``min_precision``.
    """
    curve_df = _count_by_score(df, label, score, (), weight).select(
        "point_no",
        "score",
        "flagged",
        "true_positives",
        (F.col("true_positives") / F.col("flagged")).alias("point_precision"),
        F.try_divide("true_positives", "true_positives_total").alias("point_recall"),
    )
    best_df = curve_df.filter(F.col("point_precision") >= min_precision).agg(
        F.min_by("point_no", F.struct(-F.col("true_positives"), "point_no")).alias(
            "best"
        )
    )
    return (
        join_group_stats(curve_df, best_df, ())
        .withColumn("chosen", F.col("point_no").eqNullSafe(F.col("best")))
        .drop("best")
    )


def _count_by_score(
    df: DataFrame, label: str, score: str, by: Sequence[str], weight: str | None
) -> DataFrame:
    """Count rows and positives per distinct score, with running totals in descending score order."""
    row_weight = F.lit(1) if weight is None else F.col(weight)
    counts_df = (
        df.withColumn("score", with_pushdown_barrier(F.col(score)))
        .filter(F.col("score").isNotNull())
        .groupBy(*by, "score")
        .agg(
            F.sum(row_weight).alias("rows"),
            F.sum(F.when(F.col(label) == 1, row_weight).otherwise(0)).alias("hits"),
        )
    )
    running_total_cols = {
        "point_no": F.lit(1),
        "flagged": "rows",
        "true_positives": "hits",
    }
    return with_running_totals(counts_df, [F.desc("score")], running_total_cols, by)


@dataclass(frozen=True)
class Metric:
    """A model selection metric. ``measure`` aggregates ``label`` and ``score`` into a column ``name`` per group."""

    name: str
    larger_is_better: bool
    measure: Callable[[DataFrame, Sequence[str]], DataFrame]


def custom_metric(
    name: str, aggregate: Callable[[Column, Column], Column], larger_is_better: bool
) -> Metric:
    """Create a metric from a user-defined aggregation of the label and score columns."""

    def evaluate(scored: DataFrame, by: Sequence[str]) -> DataFrame:
        return scored.groupBy(*by).agg(
            aggregate(F.col("label"), F.col("score")).alias(name)
        )

    return Metric(name, larger_is_better, evaluate)


def _make_mean_error_metric(
    name: str, error_fn: Callable[[ColumnLike, ColumnLike], Column]
) -> Metric:
    def evaluate(scored: DataFrame, by: Sequence[str]) -> DataFrame:
        row_weight = F.col("pairs") if "pairs" in scored.columns else F.lit(1)
        return scored.groupBy(*by).agg(
            (F.sum(error_fn("label", "score") * row_weight) / F.sum(row_weight)).alias(
                name
            )
        )

    return Metric(name, False, evaluate)


def _compute_ranking_metrics(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    return ranking_metrics(
        scored, "label", "score", by, "pairs" if "pairs" in scored.columns else None
    )


# These metrics weight rows from ``join_with_pair_counts`` by ``pairs``; custom metrics count each row once.
SMAPE = _make_mean_error_metric("smape", symmetric_error)
MAE = _make_mean_error_metric("mae", absolute_error)
ROC_AUC = Metric("roc_auc", True, _compute_ranking_metrics)
AVERAGE_PRECISION = Metric("average_precision", True, _compute_ranking_metrics)


def compare_models(scored: DataFrame, metric: Metric) -> DataFrame:
    """Evaluate the metric per ``model`` and ``split_name``; ``is_best`` marks the best model in each split."""
    metric_order = (
        F.desc_nulls_last(metric.name)
        if metric.larger_is_better
        else F.asc_nulls_last(metric.name)
    )
    rank = F.row_number().over(
        Window.partitionBy("split_name").orderBy(metric_order, "model")
    )
    metrics_df = metric.measure(scored, ["model", "split_name"])
    return metrics_df.select(
        "model", "split_name", metric.name, (rank == 1).alias("is_best")
    )


def prediction_summary(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows whose ``prediction`` is 1, 0 or null."""
    prediction = F.col("prediction")
    return df.groupBy(*by).agg(
        F.count_if(prediction == 1).alias("high_risk"),
        F.count_if(prediction == 0).alias("low_risk"),
        F.count_if(prediction.isNull()).alias("unscored"),
    )
