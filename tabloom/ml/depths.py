"""Derive MLlib trees and forests of several depths from a single fit.

MLlib grows all trees of a model level by level, and the random sampling at one level does not depend on deeper levels.
Truncating a deep model therefore gives the shallow model without retraining. The only exception is a level that
exceeds MLlib's 256 MB histogram limit: its nodes are processed in a different order and get different feature subsets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tabloom.ml.learners import MAX_DEPTH, MultiFitLearner, Predictor, TrainingSet
from tabloom.ml.steps import Step
from tabloom.ml.trees import LEAF, NODE_DTYPE, TreeEnsemble, TreeTable
from tabloom.plans.concurrency import map_concurrently
from tabloom.plans.lineage import make_run_path

TreeLearner = Callable[..., Predictor]


class _Node(NamedTuple):
    """A tree node. ``children`` holds node ids within the tree; ``threshold`` is None for a categorical split."""

    children: Sequence[int]
    feature: int
    threshold: float | None
    prediction: float
    score: float
    rows: int
    gain: float


def with_depth_sharing(learner: TreeLearner) -> MultiFitLearner:
    """Wrap an MLlib tree or forest learner so that settings differing only in ``max_depth`` share one fit."""
    return MultiFitLearner(partial(_fit_all_settings, learner))


def _fit_all_settings(
    learner: TreeLearner, data: TrainingSet, settings: Sequence[Mapping[str, Any]]
) -> list[Step]:
    group_keys = [
        frozenset(item for item in setting.items() if item[0] != "max_depth")
        for setting in settings
    ]
    depths = [
        MAX_DEPTH if setting.get("max_depth") is None else setting["max_depth"]
        for setting in settings
    ]

    def fit_group(group_key: frozenset) -> tuple[frozenset, dict[int, Step]]:
        group_depths = {
            depth for key, depth in zip(group_keys, depths) if key == group_key
        }
        return group_key, _fit_depths(
            partial(learner, **dict(group_key)), data, sorted(group_depths)
        )

    models_by_group = dict(
        map_concurrently(data.cached.sparkSession, fit_group, dict.fromkeys(group_keys))
    )
    return [
        models_by_group[group_key][depth]
        for group_key, depth in zip(group_keys, depths)
    ]


def _fit_depths(
    learner: TreeLearner, data: TrainingSet, sorted_depths: Sequence[int]
) -> dict[int, Step]:
    """Fit the deepest model and truncate it to each shallower depth.

    A ``TreeTable`` cannot represent multiclass models or categorical splits, so those are fitted once per depth.
    """
    *shallower_depths, max_depth = sorted_depths
    models = {max_depth: learner(data, max_depth=max_depth)}
    if shallower_depths and data.classes in (None, 2):
        nodes = _read_nodes(data.cached.sparkSession, models[max_depth])
        if all(node.threshold is not None for node in nodes.values()):
            return models | {
                depth: _truncate_trees(
                    nodes, depth, models[max_depth].model.numFeatures
                )
                for depth in shallower_depths
            }
    return models | {
        depth: learner(data, max_depth=depth) for depth in shallower_depths
    }


def _read_nodes(
    spark: SparkSession, predictor: Predictor
) -> dict[tuple[int, int], _Node]:
    """Return the nodes keyed by (tree id, node id), read from a saved model because PySpark does not expose them."""
    model_path = make_run_path(spark, "trees")
    predictor.model.save(model_path)
    saved_df = spark.read.parquet(f"{model_path}/data")
    saved_df = (
        saved_df.select("treeID", "nodeData.*")
        if "treeID" in saved_df.columns
        else saved_df.withColumn("treeID", F.lit(0))
    )
    nodes_df = saved_df.selectExpr(
        "treeID",
        "id",
        "array_remove(array(leftChild, rightChild), -1)",
        "split.featureIndex",
        "if(split.numCategories < 0, coalesce(get(split.leftCategoriesOrThreshold, 0), double('inf')), null)",
        "prediction",
        (
            "try_divide(impurityStats[1], impurityStats[0] + impurityStats[1])"
            if predictor.classes
            else "prediction"
        ),
        "rawCount",
        "gain * rawCount",
    )
    columns = nodes_df.toDF("tree", "id", *_Node._fields).toArrow().to_pydict().values()
    return {
        (tree_id, node_id): _Node(*fields)
        for tree_id, node_id, *fields in zip(*columns)
    }


def _truncate_trees(
    nodes: Mapping[tuple[int, int], _Node], depth: int, num_features: int
) -> TreeEnsemble:
    threshold_indices = {
        threshold: i
        for i, threshold in enumerate({node.threshold for node in nodes.values()})
    }

    def flatten_subtree(tree_id: int, node: _Node, path: int) -> list[tuple]:
        if node.children and not path >> depth:
            left, right = (nodes[tree_id, child_id] for child_id in node.children)
            descendants = flatten_subtree(tree_id, left, 2 * path) + flatten_subtree(
                tree_id, right, 2 * path + 1
            )
            # MLlib merges sibling leaves that have the same prediction.
            if len(descendants) > 2 or left.prediction != right.prediction:
                return [
                    (
                        path,
                        node.feature,
                        0,
                        threshold_indices[node.threshold],
                        node.score,
                        node.rows,
                        node.gain,
                    ),
                    *descendants,
                ]
        return [(path, LEAF, 0, math.inf, node.score, node.rows, 0)]

    # A tree with an empty bootstrap sample has no class probabilities, so it is excluded from the vote.
    tree_ids = sorted(
        tree_id
        for (tree_id, node_id), node in nodes.items()
        if node_id == 0 and node.score is not None
    )
    trees = [
        np.array(flatten_subtree(tree_id, nodes[tree_id, 0], 1), NODE_DTYPE)
        for tree_id in tree_ids
    ]
    table = TreeTable.of(
        trees,
        np.broadcast_to(
            list(threshold_indices), (num_features, len(threshold_indices))
        ),
    )
    return TreeEnsemble(table, len(trees), depth, is_boosted=False)
