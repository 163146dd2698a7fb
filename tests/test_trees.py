import math
import pickle

import numpy as np
import pytest

from tabloom.ml import explain
from tabloom.ml.learners import training_set
from tabloom.ml.preparation import Assembler
from tabloom.ml.trees import TreeGrowthParams, Tree
from tests.support import average_precision, roc_auc

FEATURE_NAMES = ["a", "b", "c", "noise", "constant"]
RNG = np.random.default_rng(0)
# Low-cardinality features give each distinct value its own bin, so results are comparable to an exhaustive split search.
X = RNG.integers(-4, 5, size=(900, 5)) * [1, 0.5, 0.25, 1, 0]
Y = (X[:, 0] + 2 * X[:, 1] * X[:, 2] + RNG.normal(size=900) * 1.5 > 1.5).astype(int)
IS_TRAIN = np.arange(900) % 3 > 0


@pytest.fixture(scope="module")
def rows(table):
    schema = (
        f"row_id int, fold int, {' double, '.join(FEATURE_NAMES)} double, label int"
    )
    return (
        Assembler(FEATURE_NAMES)
        .transform(table(schema, [(i, i % 3, *X[i], Y[i]) for i in range(900)]))
        .coalesce(1)
    )


@pytest.fixture(scope="module")
def train(rows):
    with training_set(rows.where("fold > 0"), classes=2) as train_data:
        yield train_data


def scores(model, rows) -> np.ndarray:
    return np.array(
        [
            score
            for _, score in sorted(
                model.transform(rows).select("row_id", "score").collect()
            )
        ]
    )


def assert_shap_additivity(model, rows) -> None:
    shap_by_row = (
        explain.shap_values(model, rows, "row_id", FEATURE_NAMES)
        .toPandas()
        .groupby("row_id")
    )
    assert np.allclose(
        shap_by_row.shap.sum() + shap_by_row.base_value.first(),
        shap_by_row.model_output.first(),
    )


def reference_tree_predictions(
    node_mask, targets, weights, depth, min_leaf, l2
) -> np.ndarray:
    """Predict the rows in ``node_mask`` by exhaustive split search; zero-weight rows are routed but not fitted."""

    def node_score(mask):
        return targets[mask].sum() ** 2 / (weights[mask].sum() + l2)

    splits = [
        (node_mask & (values <= threshold), node_mask & (values > threshold))
        for values in X.T
        for threshold in np.unique(values)
    ]
    splits = [
        split
        for split in splits
        if depth and min((weights[mask] > 0).sum() for mask in split) >= min_leaf
    ]
    best_split = max(
        splits, key=lambda split: round(sum(map(node_score, split)), 9), default=None
    )
    if (
        best_split is None
        or sum(map(node_score, best_split)) <= node_score(node_mask) + 1e-9
    ):
        return node_mask * targets[node_mask].sum() / (weights[node_mask].sum() + l2)
    return sum(
        reference_tree_predictions(mask, targets, weights, depth - 1, min_leaf, l2)
        for mask in best_split
    )


def test_tree_with_weighted_labels_splits_by_gini():
    weights = RNG.poisson(size=900).astype(float)
    bins = np.array([np.unique_inverse(values)[1] for values in X.T])
    tree = Tree(TreeGrowthParams(max_depth=4, min_leaf=5))
    row_stats = np.array([weights * Y, weights])
    while len(open_nodes := tree.open_nodes):
        tree.split(
            open_nodes, tree.histograms(open_nodes, bins, tree.locate(bins), row_stats)
        )
    assert np.allclose(
        tree.nodes["value"][tree.locate(bins)],
        reference_tree_predictions(np.ones(900, bool), *row_stats, 4, 5, 0),
    )
