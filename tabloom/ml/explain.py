"""Feature importances and exact SHAP values (Lundberg et al., 2020) for tree ensembles."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.columns import constant
from tabloom.ml.forests import Forest, collected
from tabloom.ml.learners import Predictor
from tabloom.ml.stored_forest import StoredForest
from tabloom.ml.trees import TreeEnsemble
from tabloom.plans.arrays import as_lists, as_matrix
from tabloom.plans.lineage import make_run_path
from tabloom.plans.sizing import ensure_parallelism

IMPORTANCE_SCHEMA = "feature string, importance double, feature_rank int"
EPSILON = 1e-12


class FeatureImportance(NamedTuple):
    """A feature's fraction of an ensemble's total gain, and its 1-based rank."""

    feature: str
    importance: float
    feature_rank: int


class _Leaf(NamedTuple):
    """A leaf value, with the interval ``(low, high]`` and cover (fraction of training rows) of each path feature."""

    value: float
    features: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    shares: np.ndarray


def feature_importance(
    ensemble: Predictor | Forest, feature_names: Sequence[str]
) -> list[FeatureImportance]:
    """Rank the features by descending importance, breaking ties by name."""
    importances = dict(zip(feature_names, ensemble.importances, strict=True))
    ranked_names = sorted(feature_names, key=lambda name: (-importances[name], name))
    return [
        FeatureImportance(name, importances[name], rank)
        for rank, name in enumerate(ranked_names, 1)
    ]


def shap_values(
    predictor: Predictor | Forest,
    features_df: DataFrame,
    key: str,
    feature_names: Sequence[str],
) -> DataFrame:
    """Compute SHAP values, returning one row per input row and ``feature``.

    ``base_value`` plus the sum of an input row's ``shap`` values equals ``model_output``, which is a forest's score
    or a boosted classifier's log-odds. A feature outside the coalition follows both branches of a split, weighted by
    their training row counts.
    """
    spark = features_df.sparkSession
    if isinstance(predictor, StoredForest):
        predictor = collected(predictor)
    if isinstance(predictor, TreeEnsemble):
        leaves, is_boosted = _extract_table_leaves(predictor), predictor.is_boosted
    else:
        leaves, is_boosted = _read_leaves(spark, predictor.model), isinstance(
            predictor.model, GBTClassificationModel
        )
    base_value = float(sum(leaf.value * leaf.shares.prod() for leaf in leaves))
    leaves_broadcast = spark.sparkContext.broadcast(
        [tuple(leaf) for leaf in leaves if len(leaf.features)]
    )

    @F.arrow_udf("array<double>")
    def compute_shap(inputs: pa.Array) -> pa.Array:
        values = np.ascontiguousarray(as_matrix(inputs).T)
        contributions = np.zeros(values.shape)
        for leaf_value, features, lows, highs, covers in leaves_broadcast.value:
            in_interval = (values[features] > lows[:, None]) & (
                values[features] <= highs[:, None]
            )
            contributions[features] += leaf_value * _compute_leaf_shap(
                in_interval, covers
            )
        return as_lists(contributions.T)

    score = F.col("score")
    output = F.log(score / (1 - score)) if is_boosted else score
    scored_df = predictor.transform(
        ensure_parallelism(features_df.select(key, "features"))
    ).select(
        key,
        output.alias("model_output"),
        vector_to_array("features").alias("feature_value"),
    )
    shap_columns = {
        "feature": constant(list(feature_names), "array<string>"),
        "shap": compute_shap("feature_value"),
    }
    shap_df = scored_df.withColumns(shap_columns)
    return shap_df.select(
        key,
        F.inline(F.arrays_zip("feature", "feature_value", "shap")),
        F.lit(base_value).alias("base_value"),
        "model_output",
    )


def select_by_shap(
    shap_df: DataFrame, min_abs: float = 0.001, min_mean: float = -0.01
) -> DataFrame:
    """Label each feature ``useless``, ``harmful`` or ``kept`` based on its mean absolute and mean signed SHAP value."""
    mean = F.avg("shap")
    mean_abs = F.avg(F.abs("shap"))
    verdict = (
        F.when(mean_abs < min_abs, "useless")
        .when(mean < min_mean, "harmful")
        .otherwise("kept")
    )
    return (
        shap_df.groupBy("feature")
        .agg(mean, mean_abs, verdict)
        .toDF("feature", "mean_shap", "mean_abs_shap", "verdict")
    )


def _compute_leaf_shap(in_interval: np.ndarray, covers: np.ndarray) -> np.ndarray:
    """Compute each path feature's SHAP value for a leaf of value 1, given which path conditions each row satisfies.

    A feature's factor is 1 or 0 if it is in the coalition and its cover otherwise; the product of these factors is
    the probability of reaching the leaf. Averaging over all feature permutations is equivalent to integrating over
    the probability ``t`` that each other feature is in the coalition. The integrand is a polynomial, so
    Gauss-Legendre quadrature is exact.
    """
    depth, num_rows = in_interval.shape
    if 2**depth < num_rows:
        bit_positions = np.arange(depth)[:, None]
        all_patterns = (np.arange(2**depth) >> bit_positions & 1).astype(bool)
        return _compute_leaf_shap(all_patterns, covers)[
            :, (in_interval << bit_positions).sum(axis=0)
        ]
    delta = in_interval - covers[:, None]
    integral = np.zeros(delta.shape)
    for point, weight in zip(*np.polynomial.legendre.leggauss((depth + 1) // 2)):
        factors = covers[:, None] + (point + 1) / 2 * delta
        integral += weight / 2 * factors.prod(axis=0) / factors
    return delta * integral


def _read_leaves(spark: SparkSession, model) -> list[_Leaf]:
    """Read the leaves from a saved copy of the model, because PySpark does not expose tree nodes."""
    model_path = make_run_path(spark, "trees")
    model.save(model_path)
    nodes = {
        (row.treeID, row.nodeData.id): row.nodeData
        for row in spark.read.parquet(f"{model_path}/data").collect()
    }
    weights = np.array(model.treeWeights)
    # MLlib's boosting margin is half the log-odds; a forest averages its trees.
    weights = (
        weights * 2
        if isinstance(model, GBTClassificationModel)
        else weights / weights.sum()
    )
    is_forest_classifier = isinstance(model, RandomForestClassificationModel)

    leaves = []
    for tree_id, weight in enumerate(weights):
        for node, path in _iter_leaf_paths(nodes, tree_id, nodes[tree_id, 0], {}):
            value = (
                node.impurityStats[1] / sum(node.impurityStats)
                if is_forest_classifier
                else node.prediction
            )
            leaves.append(_build_leaf(weight * value, path))
    return leaves


def _extract_table_leaves(ensemble: TreeEnsemble) -> list[_Leaf]:
    nodes = ensemble.table.nodes
    weight = 1 if ensemble.is_boosted else 1 / ensemble.trees

    def iter_leaves(node: np.void, path: Mapping[int, tuple]) -> Iterator[_Leaf]:
        if node["feature"] < 0 or node["path"] >> ensemble.depth:
            yield _build_leaf(weight * node["value"], path)
            return
        for is_right, child in enumerate(nodes[node["left"] :][:2]):
            # A symmetric tree can have empty branches; smooth the cover to avoid dividing by zero later.
            cover = (child["rows"] + EPSILON) / (node["rows"] + 2 * EPSILON)
            yield from iter_leaves(
                child,
                _extend_path(
                    path, int(node["feature"]), node["threshold"], is_right, cover
                ),
            )

    return [
        leaf
        for root in ensemble.table.roots[: ensemble.trees]
        for leaf in iter_leaves(nodes[root], {})
    ]


def _iter_leaf_paths(
    nodes: Mapping, tree_id: int, node: Row, path: Mapping[int, tuple]
) -> Iterator[tuple[Row, Mapping]]:
    if node.leftChild < 0:
        yield node, path
        return
    feature = node.split.featureIndex
    threshold = node.split.leftCategoriesOrThreshold[0]
    for is_right, child in enumerate(
        [nodes[tree_id, node.leftChild], nodes[tree_id, node.rightChild]]
    ):
        cover = child.rawCount / node.rawCount
        yield from _iter_leaf_paths(
            nodes,
            tree_id,
            child,
            _extend_path(path, feature, threshold, is_right, cover),
        )


def _extend_path(
    path: Mapping[int, tuple],
    feature: int,
    threshold: float,
    is_right: int,
    cover: float,
) -> dict:
    low, high, cumulative_cover = path.get(feature, (-np.inf, np.inf, 1.0))
    interval = (max(low, threshold), high) if is_right else (low, min(high, threshold))
    return {**path, feature: (*interval, cumulative_cover * cover)}


def _build_leaf(value: float, path: Mapping[int, tuple]) -> _Leaf:
    return _Leaf(
        value, np.array(list(path)), *np.reshape(list(path.values()), (-1, 3)).T
    )
