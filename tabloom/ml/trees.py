"""Histogram-based decision tree training on Spark, shared by random forests and gradient boosting.

MLlib runs several jobs per tree per model, which makes searching over dozens of ensembles with hundreds of trees
impractical. Here the rows are binned once into blocks of bounded size, and one pass over the blocks computes
histograms for the trees of many models. The blocks are stored as an RDD because they are arrays that are scanned
thousands of times and would not benefit from query planning on each scan.

Targets and weights are quantized to multiples of a power of two, so their sums are exact and the trees do not
depend on partitioning or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, SparkContext, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tabloom.ml.learners import MAX_BINS, TrainingSet, row_key
from tabloom.ml.steps import Step
from tabloom.plans.arrays import as_matrix

ROWS_PER_BLOCK = 50_000
# ``path`` is a node's binary heap index: the root is 1, and the children of p are 2p and 2p + 1. ``left`` is the
# array index of the left child, and the right child is at ``left + 1``. Rows above the ``threshold`` go right.
NODE_FIELDS = {
    "path": "i8",
    "feature": "i4",
    "left": "i4",
    "threshold": "f8",
    "value": "f8",
    "rows": "f8",
    "gain": "f8",
}
NODE_DTYPE = np.dtype(list(NODE_FIELDS.items()))
# Sentinel ``feature`` values for a leaf and for a node not yet evaluated for a split.
LEAF, OPEN = -1, -2
# Indices of the histogram statistics: weighted target sum, weight sum and row count.
TARGET, WEIGHT, ROWS = range(3)
QUANTIZATION_STEP = 2.0**-20
MIN_RELATIVE_GAIN = 1e-12
NODE_VISITS_PER_BATCH = 1 << 16

# A block of rows: ``bins`` with shape (features, rows), ``labels``, ``keys`` and ``is_held_out`` flags.
Block = SimpleNamespace
BLOCK_FIELDS = {"labels": np.int8, "keys": np.int64, "is_held_out": np.bool_}


class BinnedRows(NamedTuple):
    """Cached blocks and each feature's ascending bin ``edges``. A value's bin is the number of edges below it."""

    blocks: RDD[Block]
    block_count: int
    edges: np.ndarray


class TreeGrowthParams(NamedTuple):
    """Tree growth hyperparameters. ``l2`` is added to a node's weight, shrinking its value towards 0.

    In a ``symmetric`` tree, all nodes at the same depth use the split with the highest total gain.
    """

    max_depth: int
    min_leaf: int = 1
    min_split: int = 0
    l2: float = 0.0
    symmetric: bool = False
    bins: int = MAX_BINS


@contextmanager
def binned_rows(
    data: TrainingSet, bins: int, rows_per_block: int, held_out: DataFrame | None = None
) -> Iterator[BinnedRows]:
    """Bin features at the training set's quantiles and cache the blocks, including any ``held_out`` rows."""
    if data.classes != 2 or not 2 <= bins <= 256:
        raise ValueError(
            "These trees tell two classes apart, by 2 to 256 bins per feature"
        )

    def select_block_columns(df: DataFrame, is_held_out: bool) -> DataFrame:
        columns = [
            vector_to_array("features"),
            F.col("label").cast("byte"),
            row_key(df),
            F.lit(is_held_out),
        ]
        return df.select(*columns).toDF("values", *BLOCK_FIELDS)

    rows_df = select_block_columns(data.cached, False)
    num_rows = data.size
    edges = _quantile_edges(rows_df, bins)
    if held_out is not None:
        rows_df = rows_df.union(select_block_columns(held_out, True))
        num_rows = num_rows + held_out.count()

    def serialize_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            table = pa.Table.from_batches(batches)
            arrays = [
                to_bins(as_matrix(table["values"]), edges),
                *map(table.column, BLOCK_FIELDS),
            ]
            yield pa.record_batch(
                [[np.asarray(array).tobytes()] for array in arrays],
                names=["bins", *BLOCK_FIELDS],
            )

    def deserialize_block(row: Row) -> Block:
        fields = {
            name: np.frombuffer(row[name], dtype)
            for name, dtype in BLOCK_FIELDS.items()
        }
        return Block(
            bins=np.frombuffer(row.bins, np.uint8).reshape(len(edges), -1), **fields
        )

    num_blocks = math.ceil(num_rows / rows_per_block)
    cores = rows_df.sparkSession.sparkContext.defaultParallelism
    schema = ", ".join(f"{name} binary" for name in ("bins", *BLOCK_FIELDS))
    blocks = (
        rows_df.repartition(num_blocks, "keys")
        .mapInArrow(serialize_block, schema)
        .coalesce(min(num_blocks, cores))
        .rdd.map(deserialize_block)
    )
    try:
        yield BinnedRows(
            blocks.persist(StorageLevel.MEMORY_AND_DISK), num_blocks, edges
        )
    finally:
        blocks.unpersist()


def to_bins(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Convert a (rows, features) matrix to (features, rows) bin indices. NaN maps to the first bin."""
    return np.array(
        [*map(np.searchsorted, edges, np.fmax(values.T, -np.inf))], np.uint8
    )


def quantize_amounts(values: np.ndarray) -> np.ndarray:
    """Round to the nearest multiple of ``QUANTIZATION_STEP`` so that sums are exact."""
    return np.round(values / QUANTIZATION_STEP) * QUANTIZATION_STEP


def linked(nodes: np.ndarray) -> np.ndarray:
    """Sort one tree's nodes by path and set their child pointers. Leaves point to themselves."""
    nodes = nodes[np.argsort(nodes["path"])]
    nodes["left"] = np.searchsorted(
        nodes["path"], nodes["path"] << (nodes["feature"] >= 0)
    )
    return nodes


def feature_gains(nodes: np.ndarray, depth: int, num_features: int) -> np.ndarray:
    """Return the total gain per feature over the splits in the first ``depth`` levels."""
    splits = nodes[(nodes["feature"] >= 0) & (nodes["path"] < 1 << depth)]
    return np.bincount(splits["feature"], splits["gain"], num_features)


def get_scoring_columns(nodes: np.ndarray) -> list[np.ndarray]:
    """Extract the arrays that ``traverse_trees`` needs from linked nodes."""
    return [nodes[name].copy() for name in ("feature", "threshold", "left", "value")]


def traverse_trees(
    columns: Sequence[np.ndarray], roots: np.ndarray, rows: np.ndarray, depth: int
) -> np.ndarray:
    """Return the value of the node each row reaches after ``depth`` steps, with shape (trees, rows)."""
    feature, threshold, left, value = columns
    row_offsets = np.arange(len(rows)) * rows.shape[1]
    node_ids = np.repeat(roots[:, None], len(rows), axis=1)
    for _ in range(depth):
        node_ids = left.take(node_ids) + (
            rows.take(row_offsets + feature.take(node_ids)) > threshold.take(node_ids)
        )
    return value.take(node_ids)


class Tree:
    """A decision tree being trained, with thresholds stored as bin indices.

    A node's value is its target sum divided by its weight sum. A split maximises the sum, over both children, of
    the squared target sum divided by the weight sum. This is the Gini gain when targets are weighted labels, and
    the Newton step gain when targets are gradients and weights are Hessians.
    """

    def __init__(self, limits: TreeGrowthParams) -> None:
        self.limits = limits
        self.nodes = np.array([(1, OPEN, 0, np.inf, 0, 0, 0)], NODE_DTYPE)

    @property
    def open_nodes(self) -> np.ndarray:
        """The indices of the nodes not yet evaluated for a split."""
        return np.flatnonzero(self.nodes["feature"] == OPEN)

    def offered_features(self, node_ids: np.ndarray) -> np.ndarray | None:
        """Return the candidate split features for each given node, or None to use all features."""
        return None

    def locate(
        self, bins: np.ndarray, row_nodes: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the index of each row's terminal node, starting from ``row_nodes`` if given, else from the root."""
        feature, threshold, left = (
            self.nodes[name] for name in ("feature", "threshold", "left")
        )
        rows = np.arange(bins.shape[1])
        row_nodes = np.zeros_like(rows) if row_nodes is None else row_nodes.copy()
        while len(rows := rows[feature[row_nodes[rows]] >= 0]):
            current = row_nodes[rows]
            row_nodes[rows] = left[current] + (
                bins[feature[current], rows] > threshold[current]
            )
        return row_nodes

    def histograms(
        self,
        node_ids: np.ndarray,
        bins: np.ndarray,
        row_nodes: np.ndarray,
        row_stats: np.ndarray,
    ) -> np.ndarray:
        """Build histograms for the given nodes, with shape (nodes, statistics, candidate features, bins).

        ``row_stats`` holds the rows' targets and weights. Rows with zero weight are ignored.
        """
        slots = np.full(len(self.nodes), -1)
        slots[node_ids] = np.arange(len(node_ids))
        rows = np.flatnonzero((slots[row_nodes] >= 0) & (row_stats[WEIGHT] > 0))
        slots = slots[row_nodes[rows]]
        row_stats = row_stats.take(rows, axis=1)
        candidates = self.offered_features(node_ids)
        values = (
            bins.take(rows, axis=1)
            if candidates is None
            else bins[candidates.T.take(slots, axis=1), rows]
        )
        offsets = slots * self.limits.bins
        sums = np.empty((3, len(values), len(node_ids) * self.limits.bins))
        for feature_idx, feature_bins in enumerate(values):
            flat_bins = offsets + feature_bins
            for stat_idx, weights in enumerate([*row_stats, None]):
                sums[stat_idx, feature_idx] = np.bincount(
                    flat_bins, weights, sums.shape[2]
                )
        return sums.reshape(3, len(values), len(node_ids), -1).transpose(2, 0, 1, 3)

    def split(self, node_ids: np.ndarray, histograms: np.ndarray) -> None:
        """Apply the highest-gain split to each given node, or make it a leaf. Ties go to the first candidate."""
        left = histograms.cumsum(axis=3)
        total = left[:, :, :1, -1:]
        right = total - left
        is_allowed = np.minimum(left[:, ROWS], right[:, ROWS]) >= self.limits.min_leaf
        gains = (
            (self._merit(left) + self._merit(right) - self._merit(total)) * is_allowed
        ).reshape(len(node_ids), -1)
        total, nodes = total[:, :, 0, 0], self.nodes
        split_scores = (
            np.broadcast_to(gains.sum(axis=0), gains.shape)
            if self.limits.symmetric
            else gains
        )
        exceeds_min_gain = split_scores.max(axis=1) > MIN_RELATIVE_GAIN * (
            1 + self._merit(total)
        )
        to_split = np.flatnonzero(
            exceeds_min_gain & self._may_split(nodes["path"][node_ids], total)
        )
        feature_idx, bin_idx = np.divmod(
            split_scores.argmax(axis=1)[to_split], self.limits.bins
        )

        parents = node_ids[to_split]
        candidates = self.offered_features(node_ids[to_split])
        nodes["value"][node_ids], nodes["rows"][node_ids] = (
            self._value(total),
            total[:, ROWS],
        )
        nodes["feature"][node_ids] = LEAF
        nodes["feature"][parents] = (
            feature_idx
            if candidates is None
            else candidates[np.arange(len(to_split)), feature_idx]
        )
        nodes["threshold"][parents], nodes["gain"][parents] = (
            bin_idx,
            gains[to_split, feature_idx * self.limits.bins + bin_idx],
        )
        nodes["left"][parents] = len(nodes) + 2 * np.arange(len(parents))
        child_sums = np.stack(
            [side[to_split, :, feature_idx, bin_idx] for side in (left, right)], axis=1
        ).reshape(-1, 3)
        self._add_nodes((2 * nodes["path"][parents, None] + [0, 1]).ravel(), child_sums)

    def prune(self, max_leaves: int) -> None:
        """Prune to ``max_leaves``, matching leaf-wise growth that always takes the highest-gain available split."""
        nodes, leaves, splits = self.nodes, [0], []
        while len(leaves) < max_leaves and (
            candidates := [leaf for leaf in leaves if nodes["feature"][leaf] >= 0]
        ):
            splits.append(max(candidates, key=nodes["gain"].item))
            leaves.remove(splits[-1])
            leaves.extend(nodes["left"][splits[-1]] + [0, 1])
        nodes["feature"][leaves], nodes["threshold"][leaves], nodes["gain"][leaves] = (
            LEAF,
            np.inf,
            0,
        )
        retained_ids = np.sort(splits + leaves)
        nodes["left"] = np.searchsorted(retained_ids, nodes["left"])
        self.nodes = nodes[retained_ids]

    def _add_nodes(self, paths: np.ndarray, sums: np.ndarray) -> None:
        new_nodes = np.zeros(len(paths), NODE_DTYPE)
        new_nodes["path"], new_nodes["threshold"] = paths, np.inf
        new_nodes["value"], new_nodes["rows"] = self._value(sums), sums[:, ROWS]
        new_nodes["feature"] = np.where(self._may_split(paths, sums), OPEN, LEAF)
        self.nodes = np.concatenate([self.nodes, new_nodes])

    def _may_split(self, paths: np.ndarray, sums: np.ndarray) -> np.ndarray:
        min_rows = max(2 * self.limits.min_leaf, self.limits.min_split)
        return (paths < 1 << self.limits.max_depth) & (sums[:, ROWS] >= min_rows)

    def _value(self, sums: np.ndarray) -> np.ndarray:
        return sums[:, TARGET] / np.maximum(
            sums[:, WEIGHT] + self.limits.l2, QUANTIZATION_STEP
        )

    def _merit(self, sums: np.ndarray) -> np.ndarray:
        return sums[:, TARGET] * self._value(sums)


@dataclass(frozen=True, eq=False)
class TreeTable:
    """The concatenated nodes of trained trees, with thresholds as feature values instead of bin indices."""

    nodes: np.ndarray
    width: int

    @classmethod
    def of(cls, trees: Sequence[np.ndarray], edges: np.ndarray) -> TreeTable:
        """Build a table from each tree's nodes, which may be in any order. Leaves point to themselves."""
        linked_trees, offset = [], 0
        for tree in map(linked, trees):
            is_split = tree["feature"] >= 0
            tree["left"] += offset
            tree["threshold"][is_split] = edges[
                tree["feature"][is_split], tree["threshold"][is_split].astype(int)
            ]
            linked_trees.append(tree)
            offset += len(tree)
        return cls(np.concatenate(linked_trees), len(edges))

    @cached_property
    def roots(self) -> np.ndarray:
        """The index of each tree's root node."""
        return np.flatnonzero(self.nodes["path"] == 1)

    @cached_property
    def shared(self) -> Broadcast:
        """The scoring arrays, broadcast once and reused by all ensembles built from this table."""
        return SparkContext.getOrCreate().broadcast(get_scoring_columns(self.nodes))


@dataclass
class TreeEnsemble(Step):
    """Adds ``score``, the probability of class 1 from the first ``trees`` trees of a table, truncated at ``depth``.

    Boosted trees are summed as log-odds; other trees are averaged. NaN is treated as lower than any number.
    """

    table: TreeTable
    trees: int
    depth: int
    is_boosted: bool

    @property
    def importances(self) -> list[float]:
        """Each feature's share of the total gain."""
        nodes = np.split(self.table.nodes, self.table.roots[self.trees :][:1])[0]
        gains = feature_gains(nodes, self.depth, self.table.width)
        return (gains / (gains.sum() or 1)).tolist()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        broadcast_nodes = self.table.shared
        roots = self.table.roots[: self.trees]
        depth, is_boosted = self.depth, self.is_boosted

        @F.arrow_udf("double")
        def score(features: pa.Array) -> pa.Array:
            values = as_matrix(features)
            total = np.zeros(len(features))
            for root_chunk in np.array_split(
                roots,
                min(len(roots), len(roots) * len(values) // NODE_VISITS_PER_BATCH + 1),
            ):
                # Accumulate one tree at a time so that a row's score does not depend on the batch size.
                for leaf_values in traverse_trees(
                    broadcast_nodes.value, root_chunk, values, depth
                ):
                    total += leaf_values
            return pa.array(sigmoid(total) if is_boosted else total / len(roots))

        return dataset.withColumn("score", score(vector_to_array("features")))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


def _quantile_edges(df: DataFrame, bins: int) -> np.ndarray:
    """Compute bin edges per feature. The first is the minimum, so even highly imbalanced binary features can split."""
    quantiles = np.linspace(0, 1, bins)[:-1].tolist()
    exploded_df = df.select(F.posexplode("values").alias("feature", "value"))
    edges_df = exploded_df.groupBy("feature").agg(
        F.percentile_approx(F.nanvl("value", F.lit(-math.inf)), quantiles)
    )
    return np.array([values for _, values in sorted(edges_df.collect())])
