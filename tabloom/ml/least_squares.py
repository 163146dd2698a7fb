"""Least squares regression, optionally with non-negative coefficients, from a single aggregation.

Spark computes the means and covariances once. Any number of model variants can then be solved on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import column
from tabloom.ml.steps import Step

GRADIENT_TOLERANCE = 1e-12


@dataclass
class LinearModel(Step):
    """Adds ``score``, the intercept plus the sum of each feature times its coefficient."""

    slopes: Mapping[str, float]
    intercept: float = 0.0

    @property
    def score(self) -> Column:
        """The prediction as a column expression."""
        return sum(
            (column(name) * coefficient for name, coefficient in self.slopes.items()),
            F.lit(self.intercept),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("score", self.score)


@dataclass(frozen=True)
class LeastSquares:
    """Sufficient statistics for least squares: means and covariances of the features, with the label last."""

    features: Sequence[str]
    means: np.ndarray
    covariance: np.ndarray

    @classmethod
    def measure(
        cls, train: DataFrame, features: Sequence[str], label: str
    ) -> LeastSquares:
        """Compute the means and covariance matrix. The input must have no missing values."""
        columns = [column(name) for name in (*features, label)]
        covariance_exprs = [
            F.covar_pop(a, b) for a, b in combinations_with_replacement(columns, 2)
        ]
        means, upper_triangle = (
            np.nan_to_num(np.array(values, dtype=float))
            for values in train.agg(
                F.array(*map(F.avg, columns)), F.array(*covariance_exprs)
            ).first()
        )
        covariance = np.zeros((len(columns), len(columns)))
        covariance[np.triu_indices(len(columns))] = upper_triangle
        return cls(features, means, covariance + np.triu(covariance, 1).T)

    def solve(self, fit_intercept: bool = True, positive: bool = False) -> LinearModel:
        """Solve the normal equations. ``positive`` forces non-negative coefficients, except for the intercept."""
        moments = (
            self.covariance
            if fit_intercept
            else self.covariance + np.outer(self.means, self.means)
        )
        # Normalize each column so that mixed scales (e.g. salaries and 0/1 flags) don't make the system ill-conditioned.
        scale = np.sqrt(moments.diagonal())
        scale[scale == 0] = 1
        scaled_moments = moments / np.outer(scale, scale)
        gram = scaled_moments[:-1, :-1]
        target = scaled_moments[:-1, -1]
        solution = (
            _solve_nnls(gram, target)
            if positive
            else _solve_free_variables(gram, target, np.ones(len(target), bool))
        )
        coefficients = solution * scale[-1] / scale[:-1]
        intercept = (
            self.means[-1] - coefficients @ self.means[:-1] if fit_intercept else 0.0
        )
        return LinearModel(
            dict(zip(self.features, coefficients.tolist())), float(intercept)
        )


@dataclass
class LinearVectorModel(Step):
    """Applies a linear model to the elements of the ``features`` vector column."""

    model: LinearModel

    def _transform(self, dataset: DataFrame) -> DataFrame:
        feature_cols = list(self.model.slopes)
        return self.model.transform(_unpack_features(dataset, feature_cols)).drop(
            *feature_cols
        )


def fit_non_negative(train: DataFrame, fit_intercept: bool = True) -> LinearVectorModel:
    """Regress ``label`` on the ``features`` vector with non-negative coefficients."""
    feature_cols = [f"_position_{i}" for i in range(len(train.first().features))]
    moments = LeastSquares.measure(
        _unpack_features(train, feature_cols), feature_cols, "label"
    )
    return LinearVectorModel(moments.solve(fit_intercept, positive=True))


def _unpack_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    element_exprs = {
        name: F.get("_positions", i) for i, name in enumerate(feature_cols)
    }
    return (
        df.withColumn("_positions", vector_to_array("features"))
        .withColumns(element_exprs)
        .drop("_positions")
    )


def _solve_free_variables(
    gram: np.ndarray, target: np.ndarray, free_mask: np.ndarray
) -> np.ndarray:
    solution = np.zeros(len(target))
    solution[free_mask] = np.linalg.lstsq(
        gram[np.ix_(free_mask, free_mask)], target[free_mask]
    )[0]
    return solution


def _solve_nnls(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares with the Lawson-Hanson active-set method on the normal equations."""
    solution = np.zeros(len(target))
    free_mask = np.zeros(len(target), bool)
    for _ in range(10 * len(target)):
        neg_gradient = np.where(free_mask, 0, target - gram @ solution)
        if neg_gradient.max() <= GRADIENT_TOLERANCE:
            break
        free_mask[neg_gradient.argmax()] = True
        candidate = _solve_free_variables(gram, target, free_mask)
        while (candidate < 0).any():
            step_sizes = np.divide(
                solution,
                solution - candidate,
                out=np.full(len(candidate), np.inf),
                where=candidate < 0,
            )
            solution += step_sizes.min() * (candidate - solution)
            free_mask[step_sizes.argmin()] = False
            candidate = _solve_free_variables(gram, target, free_mask)
        solution = candidate
    return solution
