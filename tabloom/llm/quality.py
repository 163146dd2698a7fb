"""Document quality classifier: kernel ridge regression on document statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so fitting is a single aggregation
of the normal equations over all labelled rows. Isotonic regression then maps ridge scores to the fraction of good
documents. It is fitted on leave-one-out scores, so no separate calibration set is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import ColumnLike, column
from tabloom.llm.gram import compute_gram_matrix
from tabloom.llm.text_statistics import STATISTICS, document_statistics
from tabloom.plans.arrays import as_matrix
from tabloom.plans.lineage import materialize

DEFAULT_QUALITY_THRESHOLD = 0.3
DEFAULT_SCORE = 0.5
# Lower bound on the standard deviation, so standardisation does not amplify near-constant statistics.
MIN_SPREAD = 0.05
# Ridge scores are rounded to this many decimals and clipped to this range to bound the calibration table's size.
CALIBRATION_DECIMALS = 3
CALIBRATION_RANGE = (-0.5, 1.5)


@dataclass(frozen=True, eq=False)
class FourierFeatures:
    """Random Fourier feature map whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, points: np.ndarray) -> np.ndarray:
        return np.cos(points @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Ridge weights, an intercept (``good_share``, the fraction of good documents) and an isotonic calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    good_share: float
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: ColumnLike) -> Column:
        """Return the probability that a document is good, given its ``document_statistics``."""

        @F.arrow_udf("double")
        def quality(rows: pa.Array) -> pa.Array:
            raw_scores = self.good_share + self.features(as_matrix(rows)) @ self.weights
            # Round off floating-point noise, which depends on a row's position in the matrix product.
            return pa.array(
                np.interp(raw_scores, self.ridge_scores, self.probabilities).round(9)
            )

        return quality(column(statistics))


def sample_fourier_features(
    length_scales: np.ndarray, feature_count: int, seed: int
) -> FourierFeatures:
    """Sample random Fourier features for the kernel ``exp(-|(x - y) / length_scales|^2 / 2)``."""
    rng = np.random.default_rng(seed)
    frequencies = (
        rng.standard_normal((len(length_scales), feature_count))
        / length_scales[:, None]
    )
    return FourierFeatures(frequencies, rng.uniform(0, 2 * np.pi, feature_count))


def fit_quality_model(
    examples: DataFrame,
    statistics: ColumnLike,
    label: ColumnLike,
    *,
    feature_count: int = 256,
    bandwidth: float = 4.0,
    penalty: float = 0.1,
    seed: int = 42,
) -> QualityModel:
    """Fit the model on rows labelled 1 (good) or 0. Null and other labels are ignored, and duplicate rows are not
    removed. ``bandwidth`` is the kernel width in standard deviations of the statistics.

    With no labelled rows every score is 0.5; if all labels are equal, every score is that label.
    """
    labelled = examples.select(
        column(statistics).alias("statistics"),
        column(label).cast("double").alias("label"),
    )
    labelled = materialize(labelled.filter(F.col("label").isin(0, 1)))
    stddevs = [
        F.greatest(F.stddev_pop(F.col("statistics")[i]), F.lit(MIN_SPREAD))
        for i in range(len(STATISTICS))
    ]
    positive_rate, *stddevs = labelled.agg(
        F.coalesce(F.avg("label"), F.lit(DEFAULT_SCORE)), *stddevs
    ).first()
    feature_map = sample_fourier_features(
        bandwidth * np.array(stddevs), feature_count, seed
    )

    def build_design_matrix(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield np.column_stack(
            [
                feature_map(as_matrix(batch["statistics"])),
                batch["label"].to_numpy() - positive_rate,
            ]
        )

    gram = compute_gram_matrix(labelled, build_design_matrix, feature_count + 1)
    # Avoid ``inv``: the threaded LU in some OpenBLAS builds hangs in a process that has forked, as PySpark's has.
    inverse = np.linalg.pinv(
        gram[:-1, :-1] + penalty * np.eye(feature_count), hermitian=True
    )
    weights = inverse @ gram[:-1, -1]
    if not weights.any():
        return QualityModel(
            feature_map, weights, positive_rate, np.zeros(1), np.array([positive_rate])
        )

    @F.arrow_udf("double")
    def leave_one_out_score(rows: pa.Array, labels: pa.Array) -> pa.Array:
        features = feature_map(as_matrix(rows))
        leverage = ((features @ inverse) * features).sum(axis=1)
        scores = positive_rate + (
            features @ weights - leverage * (labels.to_numpy() - positive_rate)
        ) / (1 - leverage)
        return pa.array(scores.clip(*CALIBRATION_RANGE).round(CALIBRATION_DECIMALS))

    curve = _fit_calibration_curve(
        labelled.select(
            leave_one_out_score("statistics", "label").alias("score"), "label"
        )
    )
    return QualityModel(feature_map, weights, positive_rate, *curve)


def keep_good_documents(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = DEFAULT_QUALITY_THRESHOLD,
    text: ColumnLike = "text",
) -> DataFrame:
    """Filter to the rows that score at least ``threshold``, preserving all columns and without a shuffle.

    The score depends only on the full text (null is treated as empty), so rows with equal texts get the same result.
    """
    return docs.filter(model.score(document_statistics(text)) >= threshold)


def _fit_calibration_curve(scored: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    score_bins = scored.groupBy("score").agg(
        F.avg("label").alias("label"), F.count("*").alias("rows")
    )
    model = IsotonicRegression(featuresCol="score", weightCol="rows").fit(
        materialize(score_bins.coalesce(1))
    )
    return model.boundaries.toArray(), model.predictions.toArray()
