import numpy as np
import pytest
from pyspark.ml.feature import VectorIndexer
from tabloom.jobs.staff.satisfaction import SATISFACTION_GRID
from tabloom.ml import learners
from tabloom.ml.depths import with_depth_sharing
from tabloom.ml.preparation import Assembler

X = np.random.default_rng(0).normal(size=(400, 4))


@pytest.fixture(scope="module")
def rows(table):
    records = [
        (n, a, b, float(c > 0), int(a * b + c + noise / 2 > 0.5))
        for n, (a, b, c, noise) in enumerate(X)
    ]
    return Assembler(["a", "b", "c"]).transform(
        table("row_id int, a double, b double, c double, label int", records)
    )


@pytest.fixture
def grown_depths(monkeypatch) -> list[int]:
    """Record the ``maxDepth`` of every estimator that MLlib fits."""
    original_fit = learners.TrainingSet.fit
    depths = []

    def spy_fit(data, estimator, *args):
        depths.append(estimator.getMaxDepth())
        return original_fit(data, estimator, *args)

    monkeypatch.setattr(learners.TrainingSet, "fit", spy_fit)
    return depths


def scores(model, df) -> list[float]:
    return [
        score
        for _, score in sorted(model.transform(df).select("row_id", "score").collect())
    ]


@pytest.mark.parametrize(
    ("learner", "classes", "setting"),
    [
        (learners.tree_regressor, None, {"min_leaf": 5}),
        (learners.forest_regressor, None, {"trees": 7, "max_features": "0.5"}),
        (learners.tree_classifier, 2, {"balanced": True}),
        (learners.forest_classifier, 2, {"trees": 7, "min_leaf": 2}),
    ],
)
def test_truncated_deep_model_matches_shallow_model(
    rows, grown_depths, learner, classes, setting
):
    with learners.training_set(rows, classes) as data:
        truncated, _ = with_depth_sharing(learner).fit_all(
            data, [{**setting, "max_depth": depth} for depth in (4, 6)]
        )
        assert grown_depths == [6]
        assert scores(truncated, rows) == pytest.approx(
            scores(learner(data, **setting, max_depth=4), rows), abs=1e-14
        )


def test_trees_with_categorical_splits_are_fitted_separately(rows, grown_depths):
    indexed = (
        VectorIndexer(inputCol="features", outputCol="indexed")
        .fit(rows)
        .transform(rows)
    )
    with learners.training_set(
        indexed.selectExpr("row_id", "label", "indexed as features"), 2
    ) as data:
        with_depth_sharing(learners.tree_classifier).fit_all(
            data, [{"max_depth": 1}, {"max_depth": 2}]
        )
    assert grown_depths == [2, 1]
