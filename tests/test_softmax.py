import tracemalloc

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from tabloom.ml.learners import logistic_regression, training_set

RNG = np.random.default_rng(0)
# 12 nearly collinear numeric features, 60 sparse binary features and one all-zero feature.
NUMERIC_FEATURES = RNG.uniform(1, 9, (600, 1)) + RNG.normal(
    size=(600, 12)
) * np.geomspace(0.01, 1, 12)
X = np.hstack([NUMERIC_FEATURES, RNG.random((600, 60)) < 0.05, np.zeros((600, 1))])
Y = (X[:, 9:12] + 2 * X[:, 12:15] + RNG.normal(size=(600, 3))).argmax(axis=1)


def make_labelled_df(spark, labels):
    vectors = [Vectors.sparse(len(x), x.nonzero()[0], x[x != 0]) for x in X]
    vectors[1::2] = map(Vectors.dense, X[1::2])
    return spark.createDataFrame(
        zip(range(600), vectors, labels.tolist()), ["row_id", "features", "label"]
    )


@pytest.mark.parametrize("labels", [np.array([1]), np.full(20, 2), 2 * (X[:, 0] > 5)])
def test_classes_missing_from_training_data_are_never_predicted(spark, labels):
    df = make_labelled_df(spark, labels)
    with training_set(df, classes=3) as train_data:
        scored = (
            logistic_regression(train_data)
            .transform(df)
            .select("label", "score")
            .toPandas()
        )
    assert (
        set(scored.score) == set(labels)
        and (scored.label == scored.score).mean() > 0.98
    )
