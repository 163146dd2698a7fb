import math
import re
from itertools import permutations, product

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier

from tabloom.ml import explain, learners, metrics
from tabloom.ml.least_squares import LeastSquares
from tabloom.ml.neighbours import knn_classify
from tabloom.ml.preparation import Assembler
from tests.support import assert_same_rows, average_precision, roc_auc

FEATURE_NAMES = ["a", "b", "c", "unused"]
SCORED_SCHEMA = "label int, score double"


@pytest.fixture(scope="module")
def planted(table):
    """Return synthetic data whose label depends on ``a`` and on the product of ``b`` and ``c``."""
    rng = np.random.default_rng(0)
    x = rng.normal(size=(600, 4)).round(1) * [1, 1, 1, 0]
    y = (x[:, 0] + x[:, 1] * x[:, 2] + rng.normal(size=600) / 2 > 0.5).astype(int)
    rows = [(n, n % 3, *x[n], y[n]) for n in range(600)]
    schema = (
        "row_id int, fold int, a double, b double, c double, unused double, label int"
    )
    return Assembler(FEATURE_NAMES).transform(table(schema, rows))


def test_ranking_metrics_match_known_values(table):
    scored = table(SCORED_SCHEMA, [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)])
    assert_same_rows(
        metrics.ranking_metrics(scored, "label", "score"), [(2, 2, 0.75, 5 / 6)]
    )
    assert_same_rows(
        metrics.ranking_metrics(scored.filter("label = 1"), "label", "score"),
        [(2, 0, None, None)],
    )


def test_ranking_metrics_are_exact_with_ties_across_partitions(table, as_if_large):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 900)
    scores = np.where(np.arange(900) % 3, (rng.random(900) + labels / 3).round(2), 0.5)
    actual = metrics.ranking_metrics(
        table(SCORED_SCHEMA, zip(labels, scores)), "label", "score"
    ).first()
    assert actual[2:] == pytest.approx(
        (roc_auc(labels, scores), average_precision(labels, scores))
    )


def test_pr_curve_selects_best_recall_at_min_precision(table):
    curve = metrics.pr_curve(
        table(SCORED_SCHEMA, [(1, 0.9), (1, 0.8), (0, 0.7), (0, 0.1), (1, 0.1)]),
        "label",
        "score",
        0.65,
    )
    expected = [
        (1, 1.0, 1 / 3, False),
        (2, 1.0, 2 / 3, True),
        (3, 2 / 3, 2 / 3, False),
        (4, 0.6, 1.0, False),
    ]
    assert_same_rows(
        curve.select("point_no", "point_precision", "point_recall", "chosen"), expected
    )


def test_threshold_sweep_breaks_ties_by_lowest_threshold(table):
    sweep = metrics.threshold_sweep(
        table(SCORED_SCHEMA, [(0, 0.1), (1, 0.5)]),
        "label",
        "score",
        [0.1, 0.5, 0.2, 0.9],
    )
    expected = [
        (0.1, 2 / 3, False),
        (0.2, 1.0, True),
        (0.5, 1.0, False),
        (0.9, 0.0, False),
    ]
    assert_same_rows(sweep.select("threshold", "f1", "is_best"), expected)


def test_best_threshold_satisfies_min_precision(table):
    scored = table(SCORED_SCHEMA, [(1, 0.1), (1, 0.2), (0, 0.3), (1, 0.9)])
    sweep = metrics.threshold_sweep(
        scored, "label", "score", [0.1, 0.5], metric="cut_recall", min_precision=0.95
    )
    assert_same_rows(sweep.select("threshold", "is_best"), [(0.1, False), (0.5, True)])


def test_classification_report_scores_missing_classes_as_zero(table):
    predictions = table("truth int, guess int", [(0, 0), (0, 2), (1, 0), (0, 0)])
    report = metrics.classification_report(predictions, "truth", "guess", [0, 1, 2])
    per_class = [
        (0, 3, 3, 2, 2 / 3, 2 / 3, 2 / 3),
        (1, 1, 0, 0, 0.0, 0.0, 0.0),
        (2, 0, 1, 0, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(report, [(*row, 0.5, 0.5, 0.75) for row in per_class])


def test_percentage_error_is_zero_when_label_and_score_are_zero(table):
    metric_exprs = [
        metrics.smape("label", "score"),
        metrics.agreement_pct(metrics.mae("label", "score")),
    ]
    assert_same_rows(
        table(SCORED_SCHEMA, [(0, 0.0), (0, 1.0)]).agg(*metric_exprs), [(100.0, 75)]
    )


def test_least_squares_handles_collinear_and_constant_columns(table):
    rows = [(n, n, 1, n % 3, 2.0 * n - n % 3 + 5) for n in range(30)]
    df = table("a int, copy int, same int, b int, y double", rows)
    moments = LeastSquares.measure(df, ["a", "copy", "same", "b"], "y")
    assert_same_rows(
        moments.solve().transform(df).select("a", "score"), df.select("a", "y")
    )
    assert moments.solve(positive=True).slopes["b"] == 0


@pytest.mark.parametrize("ks", [[1, 5], [500]])
def test_knn_matches_brute_force_in_four_dimensions(table, ks):
    rng = np.random.default_rng(0)
    train = np.vstack(
        [rng.normal(size=(150, 4)).round(1) * [1, 50, 0, 1], np.zeros((80, 4))]
    )
    labels = rng.integers(0, 2, len(train))
    queries = np.vstack([rng.normal(size=(20, 4)), np.zeros(4), [-1e6, 0, 3, 1]])
    schema = "id int, a double, b double, c double, d double"
    predictions = knn_classify(
        table(
            f"{schema}, label int",
            [(0, *row, label) for row, label in zip(train, labels)],
        ),
        table(
            schema,
            [*((n, *row) for n, row in enumerate(queries)), (99, None, 0.0, 0.0, 0.0)],
        ),
        ["a", "b", "c", "d"],
        "label",
        ks,
    )
    expected = []
    stddevs = np.where(train.std(axis=0), train.std(axis=0), 1)
    for k, (metric, norm_order) in product(ks, [("euclidean", 2), ("manhattan", 1)]):
        for n, query in enumerate(queries):
            distance = np.linalg.norm((train - query) / stddevs, norm_order, axis=1)
            is_neighbour = distance <= np.sort(distance)[:k][-1] + 1e-9
            weights = (
                distance[is_neighbour] == 0
                if (distance == 0).any()
                else 1 / distance[is_neighbour]
            )
            probabilities = (
                labels[is_neighbour].mean(),
                np.average(labels[is_neighbour], weights=weights),
            )
            expected.append(
                (n, k, metric, int(is_neighbour.sum()), *map(float, probabilities))
            )
    actual = predictions.select(
        "id", "k", "metric", "neighbours", "uniform_probability", "weighted_probability"
    )
    assert_same_rows(actual, expected)


def test_knn_returns_null_probabilities_for_empty_training_set(table):
    predictions = knn_classify(
        table("x int, label int", []),
        table("x int", [(1,)]),
        ["x"],
        "label",
        [3],
        ["manhattan"],
    )
    assert_same_rows(predictions, [(1, 3, "manhattan", 0, None, None)])


def test_shap_values_match_average_over_all_feature_permutations(planted):
    with learners.training_set(planted, classes=2) as data:
        predictor = data.fit(GBTClassifier(maxIter=3, maxDepth=4, seed=learners.SEED))
    x = np.array(planted.select(FEATURE_NAMES).collect())

    def compute_tree_expectation(nodes, rows: np.ndarray, known_values: dict) -> float:
        feature, threshold, value = next(nodes).groups()
        if value:
            return float(value)
        left_mask = rows[:, int(feature)] <= float(threshold)
        p_left = (
            known_values[int(feature)] <= float(threshold)
            if int(feature) in known_values
            else left_mask.mean()
        )
        left, right = (
            compute_tree_expectation(nodes, rows[mask], known_values)
            for mask in (left_mask, ~left_mask)
        )
        return p_left * left + (1 - p_left) * right

    debug_string = predictor.model.toDebugString
    weights = predictor.model.treeWeights

    def predict_margin(row: np.ndarray, coalition) -> float:
        nodes = re.finditer(
            r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", debug_string
        )
        return sum(
            2
            * weight
            * compute_tree_expectation(nodes, x, {i: row[i] for i in coalition})
            for weight in weights
        )

    orders = list(permutations(range(4)))
    expected = []
    for row_id, row in enumerate(x[:3]):
        for i, name in enumerate(FEATURE_NAMES):
            coalitions = [order[: order.index(i)] for order in orders]
            contributions = [
                predict_margin(row, (*coalition, i)) - predict_margin(row, coalition)
                for coalition in coalitions
            ]
            expected.append(
                (
                    row_id,
                    name,
                    row[i],
                    np.mean(contributions),
                    predict_margin(row, []),
                    predict_margin(row, range(4)),
                )
            )
    assert_same_rows(
        explain.shap_values(predictor, planted, "row_id", FEATURE_NAMES).filter(
            "row_id < 3"
        ),
        expected,
        1e-7,
    )
    assert explain.feature_importance(predictor, FEATURE_NAMES)[-1] == ("unused", 0, 4)
