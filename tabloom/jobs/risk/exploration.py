"""Data profiling and feature selection for the patient table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabloom.jobs import job
from tabloom.jobs.risk.records import (
    LABEL,
    NUMBER_STORED_FEATURES,
    filter_labelled,
    load_patients,
)
from tabloom.ml.metrics import ranking_metrics
from tabloom.ml.selection import (
    VERDICT_SCHEMA,
    Correlations,
    drop_collinear_greedy,
    select_k_best,
)
from tabloom.operators.correlation import correlation_matrix
from tabloom.operators.outliers import approximate_fences
from tabloom.operators.profiling import profile
from tabloom.operators.summaries import add_missing_features, unpivot_numeric
from tabloom.plans.sizing import create_local_df


@job
def patients_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and the populated, missing and blank counts for each column."""
    return profile(load_patients(spark, data_dir))


@job
def patients_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles and outlier fences of numeric features, for when exact ones are too expensive."""
    return approximate_fences(load_patients(spark, data_dir), NUMBER_STORED_FEATURES)


@job
def patients_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the numeric features and the label."""
    return correlation_matrix(
        load_patients(spark, data_dir), [*NUMBER_STORED_FEATURES, LABEL]
    ).drop("mean_a", "std_a")


@job
def patients_greedy_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select features correlated with the label, dropping the weaker feature of each collinear pair."""
    correlations = Correlations.measure(
        filter_labelled(load_patients(spark, data_dir)), NUMBER_STORED_FEATURES, LABEL
    )
    return create_local_df(spark, drop_collinear_greedy(correlations), VERDICT_SCHEMA)


@job
def patients_anova_selection(
    spark: SparkSession, data_dir: str, k: int = 9
) -> DataFrame:
    """Rank the features by ANOVA F-score and select the top ``k``."""
    return select_k_best(
        filter_labelled(load_patients(spark, data_dir)),
        NUMBER_STORED_FEATURES,
        LABEL,
        k,
    )


@job
def patients_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC-AUC and average precision for each feature used as a univariate risk score."""
    scores = unpivot_numeric(
        filter_labelled(load_patients(spark, data_dir)), NUMBER_STORED_FEATURES, [LABEL]
    )
    metrics = ranking_metrics(scores, LABEL, "value", by=["feature"])
    return add_missing_features(
        metrics, NUMBER_STORED_FEATURES, ["positives", "negatives"]
    )
