"""A common interface for MLlib learners.

A learner is a function that takes a ``TrainingSet`` and hyperparameters and returns a step that adds a ``score``
column: the probability of class 1 for binary classification, otherwise the predicted class or value. See ``boosting``
and ``forests`` for boosted trees and deep forests.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tabloom.functions.numbers import lookup_value
from tabloom.ml.least_squares import fit_non_negative
from tabloom.ml.neighbours import knn_classify
from tabloom.ml.softmax import fit_softmax
from tabloom.ml.steps import Step
from tabloom.plans.concurrency import map_concurrently
from tabloom.plans.lineage import materialize
from tabloom.plans.sizing import collect_bounded

SEED = 42
MAX_BINS = 32
# MLlib's maximum tree depth, used to mean "no limit".
MAX_DEPTH = 30
UNLIMITED_ITERATIONS = 2**31 - 1
# Learners run many short passes, so scheduling overhead outweighs compute time on small partitions.
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 500_000
MAX_GROUPS = 10_000


@dataclass(frozen=True)
class TrainingSet:
    """Cached training rows with a ``label`` column, and their ``counts`` per fold and class.

    ``classes`` is the number of classes, or None for regression.
    """

    cached: DataFrame
    counts: Sequence[Row]
    classes: int | None

    @property
    def size(self) -> int:
        """The number of rows."""
        return sum(group.rows for group in self.counts)

    @property
    def folds(self) -> list[int]:
        """The sorted ids of the non-empty folds."""
        return sorted({group.fold for group in self.counts})

    @cached_property
    def rows(self) -> DataFrame:
        """The ``features`` and ``label`` columns in the format MLlib expects."""
        # Setting the class count in the metadata saves MLlib a pass and keeps it correct when a fold lacks a class.
        label_metadata = (
            {"ml_attr": {"type": "nominal", "num_vals": self.classes}}
            if self.classes
            else {}
        )
        return self.cached.select(
            "features",
            F.col("label").cast("double").alias("label", metadata=label_metadata),
        )

    @property
    def class_sizes(self) -> Counter:
        """The number of rows in each class."""
        return sum(
            (Counter({group.label: group.rows}) for group in self.counts), Counter()
        )

    @property
    def balanced_weight(self) -> Column:
        """A sample weight column that gives every class the same total weight."""
        return lookup_value(
            "label", dict(enumerate(self.class_weights(balanced=True))), 1.0
        )

    def class_weights(self, balanced: bool) -> list[float]:
        """Return each class's weight: 1 or, if ``balanced``, one that gives all non-empty classes the same total."""
        sizes = self.class_sizes if balanced else {}
        return [
            self.size / (len(sizes) * sizes[label]) if label in sizes else 1.0
            for label in range(self.classes)
        ]

    def without_fold(self, fold: int) -> TrainingSet:
        """Return the training set with ``fold`` held out."""
        remaining_counts = [group for group in self.counts if group.fold != fold]
        return replace(
            self,
            cached=self.cached.filter(F.col("fold") != fold),
            counts=remaining_counts,
        )

    @contextmanager
    def prepared(self, step: Transformer) -> Iterator[TrainingSet]:
        """Yield the training set with ``features`` computed by ``step``, cached for reuse across fits."""
        transformed_df = step.transform(
            self.cached.withColumn("row_id", row_key(self.cached))
        )
        with _cached(
            transformed_df.select("row_id", "features", "label")
        ) as features_df:
            yield replace(self, cached=features_df)

    def fit(self, estimator: Estimator, balanced: bool = False) -> Predictor:
        """Fit any MLlib estimator, optionally with balanced class weights."""
        if balanced:
            model = estimator.setWeightCol("weight").fit(
                self.rows.withColumn("weight", self.balanced_weight)
            )
        else:
            model = estimator.fit(self.rows)
        return Predictor(model, self.classes)


@dataclass(frozen=True)
class MultiFitLearner:
    """A learner that shares work across hyperparameter settings; a search passes it all candidates at once."""

    fit_all: Callable[[TrainingSet, Sequence[Mapping[str, Any]]], Sequence[Transformer]]

    def __call__(self, data: TrainingSet, **settings: Any) -> Transformer:
        return self.fit_all(data, [settings])[0]


def row_key(labelled: DataFrame) -> Column:
    """Return a hash of ``row_id``, or of all columns if there is no ``row_id`` column."""
    return F.xxhash64("row_id" if "row_id" in labelled.columns else "*")


@contextmanager
def training_set(
    labelled: DataFrame, classes: int | None = None
) -> Iterator[TrainingSet]:
    """Cache the rows for repeated fitting. Rows should be distinct, for example by including an id column.

    Rows are partitioned and sorted by a hash of their content, so a learner's seeded sampling is deterministic
    across runs and after executor loss.
    """
    fold = F.col("fold") if "fold" in labelled.columns else F.lit(None)
    groups = labelled.groupBy(
        fold.alias("fold"), (F.col("label") if classes else F.lit(None)).alias("label")
    )
    counts = collect_bounded(
        groups.agg(F.count("*").alias("rows")),
        MAX_GROUPS,
        "combinations of fold and class",
    )
    num_rows = sum(group.rows for group in counts)
    if not num_rows:
        raise ValueError("There are no training rows")

    parallelism = labelled.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(math.ceil(num_rows / MIN_ROWS_PER_TASK), parallelism),
        math.ceil(num_rows / MAX_ROWS_PER_TASK),
    )
    partitioned_df = labelled.withColumn("_place", row_key(labelled)).repartition(
        num_partitions, "_place"
    )
    with _cached(partitioned_df.sortWithinPartitions("_place")) as cached_df:
        yield TrainingSet(cached_df.drop("_place"), counts, classes)


@dataclass
class Predictor(Step):
    """Applies an MLlib model to the ``features`` vector and adds a ``score`` column."""

    model: Model
    classes: int | None

    def __post_init__(self) -> None:
        super().__post_init__()
        self.model.setPredictionCol("" if self.classes == 2 else "score")
        if self.classes:
            self.model.setRawPredictionCol("").setProbabilityCol(
                "score" if self.classes == 2 else ""
            )

    @property
    def importances(self) -> list[float]:
        """Each feature's fraction of the total gain (tree models only)."""
        return self.model.featureImportances.toArray().tolist()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = self.model.transform(dataset)
        return (
            scored_df.withColumn("score", vector_to_array("score")[1])
            if self.classes == 2
            else scored_df
        )


@dataclass
class ConstantPredictor(Step):
    """Adds a constant ``score`` column."""

    score: float | None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("score", F.lit(self.score).cast("double"))


@dataclass
class KnnPredictor(Step):
    """Adds a ``score`` column by k-NN voting over ``examples``, which has one column per feature plus ``label``."""

    examples: DataFrame
    neighbours: int
    metric: str
    voting: str

    def _transform(self, dataset: DataFrame) -> DataFrame:
        feature_names = self.examples.drop("label").columns
        query_df = materialize(
            dataset.select(
                F.struct("*").alias("row"), *_feature_columns(len(feature_names))
            )
        )
        votes_df = knn_classify(
            self.examples,
            query_df,
            feature_names,
            "label",
            [self.neighbours],
            [self.metric],
        )
        return votes_df.select(
            "row.*", F.col(f"{self.voting}_probability").alias("score")
        )


def baseline(data: TrainingSet) -> ConstantPredictor:
    """Fit a baseline that predicts the mean label or the most frequent class."""
    if data.classes:
        return ConstantPredictor(
            float(max(sorted(data.class_sizes), key=data.class_sizes.get))
        )
    return ConstantPredictor(data.rows.agg(F.avg("label")).first()[0])


def linear_regressor(
    data: TrainingSet, fit_intercept: bool = True, positive: bool = False
) -> Step:
    """Fit a least-squares regression; ``positive`` forces non-negative coefficients, which MLlib does not support."""
    if positive:
        return fit_non_negative(data.rows, fit_intercept)
    return data.fit(LinearRegression(fitIntercept=fit_intercept))


@dataclass(frozen=True)
class LogisticSettings:
    """Logistic regression hyperparameters. The ``l1`` or ``l2`` penalty is scaled relative to the summed loss.

    With ``standardise``, the penalty applies as if every feature had a standard deviation of 1.
    """

    inverse_strength: float = 1.0
    penalty: str = "l2"
    iterations: int = UNLIMITED_ITERATIONS
    standardise: bool = False


def fit_logistic_regressions(
    data: TrainingSet, settings: Sequence[Mapping[str, Any]]
) -> list[Predictor]:
    """Fit a binary or multinomial model for each mapping of ``LogisticSettings`` fields.

    Multinomial models with an unstandardised ``l2`` penalty share their passes over the data; see ``softmax``.
    """

    def fit_single(config: LogisticSettings) -> Predictor:
        return data.fit(
            LogisticRegression(
                regParam=1 / (config.inverse_strength * data.size),
                elasticNetParam={"l1": 1.0, "l2": 0.0}[config.penalty],
                standardization=config.standardise,
                maxIter=config.iterations,
            )
        )

    configs, predictors = [LogisticSettings(**setting) for setting in settings], {}
    l2_configs = [
        config
        for config in configs
        if config.penalty == "l2"
        and config.inverse_strength < math.inf
        and not config.standardise
    ]
    if l2_configs and (data.classes or 0) > 2:
        softmax_params = [
            (1 / config.inverse_strength, config.iterations) for config in l2_configs
        ]
        models = fit_softmax(data.rows, data.size, data.classes, softmax_params)
        predictors = {
            config: Predictor(model, data.classes)
            for config, model in zip(l2_configs, models)
        }
    remaining_configs = [config for config in configs if config not in predictors]
    predictors.update(
        zip(
            remaining_configs,
            map_concurrently(data.cached.sparkSession, fit_single, remaining_configs),
        )
    )
    return [predictors[config] for config in configs]


logistic_regression = MultiFitLearner(fit_logistic_regressions)


def tree_regressor(
    data: TrainingSet, max_depth: int | None = None, min_leaf: int = 1
) -> Predictor:
    """Fit a decision tree regressor."""
    return data.fit(DecisionTreeRegressor(**_build_tree_params(max_depth, min_leaf)))


def tree_classifier(
    data: TrainingSet,
    max_depth: int | None = None,
    criterion: str = "gini",
    min_leaf: int = 1,
    balanced: bool = False,
) -> Predictor:
    """Fit a decision tree classifier; ``criterion`` is ``gini`` or ``entropy``."""
    return data.fit(
        DecisionTreeClassifier(
            impurity=criterion, **_build_tree_params(max_depth, min_leaf)
        ),
        balanced,
    )


def forest_regressor(
    data: TrainingSet,
    trees: int = 100,
    max_depth: int | None = None,
    min_leaf: int = 1,
    max_features: str = "all",
) -> Predictor:
    """Fit a random forest regressor; ``max_features`` is ``all``, ``sqrt``, ``log2`` or a fraction like ``"0.5"``."""
    tree_params = _build_tree_params(max_depth, min_leaf)
    return data.fit(
        RandomForestRegressor(
            numTrees=trees, featureSubsetStrategy=max_features, **tree_params
        )
    )


def forest_classifier(
    data: TrainingSet,
    trees: int = 100,
    max_depth: int | None = None,
    criterion: str = "gini",
    min_leaf: int = 1,
    max_features: str = "sqrt",
    balanced: bool = False,
    bootstrap: bool = True,
) -> Predictor:
    """Fit a random forest classifier with class probabilities."""
    forest = RandomForestClassifier(
        numTrees=trees,
        impurity=criterion,
        featureSubsetStrategy=max_features,
        bootstrap=bootstrap,
        **_build_tree_params(max_depth, min_leaf),
    )
    return data.fit(forest, balanced)


def neighbour_classifier(
    data: TrainingSet,
    neighbours: int = 14,
    metric: str = "euclidean",
    voting: str = "uniform",
) -> KnnPredictor:
    """Fit a binary k-NN classifier; ``voting`` is ``uniform`` or ``weighted`` (by inverse distance)."""
    examples = data.rows.select(
        *_feature_columns(len(data.rows.first().features)), "label"
    )
    return KnnPredictor(materialize(examples), neighbours, metric, voting)


@contextmanager
def _cached(df: DataFrame) -> Iterator[DataFrame]:
    # Identical plans share a cache entry in Spark; the unique tag stops a concurrent search from unpersisting this one.
    tagged_df = df.withColumn("_tag", F.lit(uuid.uuid4().hex)).persist()
    try:
        yield tagged_df.drop("_tag")
    finally:
        tagged_df.unpersist()


def _feature_columns(num_features: int) -> list[Column]:
    return [
        vector_to_array("features")[i].alias(f"feature_{i}")
        for i in range(num_features)
    ]


def _build_tree_params(max_depth: int | None, min_leaf: int) -> dict:
    return {
        "maxDepth": MAX_DEPTH if max_depth is None else max_depth,
        "minInstancesPerNode": min_leaf,
        "maxBins": MAX_BINS,
        "seed": SEED,
    }
