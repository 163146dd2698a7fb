"""Scoring for forests too large to broadcast. Trees stay in a DataFrame and are cross joined with blocks of rows."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.ml.steps import Step
from tabloom.ml.trees import (
    NODE_DTYPE,
    ROWS_PER_BLOCK,
    feature_gains,
    get_scoring_columns,
    to_bins,
    traverse_trees,
)
from tabloom.plans.arrays import as_lists, as_matrix
from tabloom.plans.lineage import materialize
from tabloom.plans.skew import lookup_join

TREE_SCHEMA = "tree int, nodes binary"
# Quantized votes sum without rounding error, so scores do not depend on how trees are partitioned across tasks.
VOTE_QUANTIZATION_STEP = 2.0**-40


@dataclass
class StoredForest(Step):
    """Adds ``score``, the mean vote of the first ``trees`` stored trees, each truncated at ``depth``.

    ``stored`` holds the linked ``nodes`` of each ``tree``. Split thresholds are indices into the bin ``edges``.
    """

    stored: DataFrame
    edges: Sequence[Sequence[float]]
    trees: int
    depth: int

    @property
    def own_trees(self) -> DataFrame:
        """The subset of stored trees used for scoring."""
        return self.stored.filter(F.col("tree") < self.trees)

    @property
    def importances(self) -> list[float]:
        """Feature importances, as each feature's fraction of the total gain."""
        depth, num_features = self.depth, len(self.edges)
        gains = self.own_trees.rdd.map(
            lambda row: feature_gains(
                np.frombuffer(row.nodes, NODE_DTYPE), depth, num_features
            )
        ).sum()
        return (gains / (gains.sum() or 1)).tolist()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        bin_edges = np.array(self.edges)

        @F.arrow_udf("binary")
        def bin_features(features: pa.Array) -> pa.Array:
            return pa.array(
                [row.tobytes() for row in to_bins(as_matrix(features), bin_edges).T],
                pa.binary(),
            )

        binned_df = dataset.withColumn(
            "_bins", bin_features(vector_to_array("features"))
        )
        scores_df = self._scores(materialize(binned_df.select("_bins").distinct()))
        # Don't broadcast: a model search scores dozens of forests at once, and their scores may not all fit in memory.
        scored_df = lookup_join(binned_df, scores_df, "_bins", may_broadcast=False)
        return scored_df.withColumn("score", F.col("_score")).drop("_bins", "_score")

    def _scores(self, distinct_bins_df: DataFrame) -> DataFrame:
        """Compute ``_score`` for each ``_bins`` value. The cross join shuffles neither the trees nor the row blocks."""
        num_trees = self.trees
        depth = self.depth
        num_features = len(self.edges)

        def unpack_bins(bins: pa.Scalar) -> np.ndarray:
            return np.frombuffer(bins.as_buffer(), np.uint8).reshape(-1, num_features)

        def sum_partition_votes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            votes_by_block = defaultdict(float)
            for batch in batches:
                for nodes, block_id, bins in zip(
                    batch["nodes"], batch["block"].to_pylist(), batch["bins"]
                ):
                    columns = get_scoring_columns(
                        np.frombuffer(nodes.as_buffer(), NODE_DTYPE)
                    )
                    votes_by_block[block_id] += np.round(
                        traverse_trees(columns, np.array([0]), unpack_bins(bins), depth)
                        / VOTE_QUANTIZATION_STEP
                    )
            for block_id, block_votes in votes_by_block.items():
                yield pa.record_batch(
                    {"block": [block_id], "votes": as_lists(block_votes)}
                )

        def average_votes(block: pa.Table, votes: pa.Table) -> pa.Table:
            scores = (
                as_matrix(votes["votes"]).sum(axis=0)
                * VOTE_QUANTIZATION_STEP
                / num_trees
            )
            return pa.table(
                {
                    "_bins": [row.tobytes() for row in unpack_bins(block["bins"][0])],
                    "_score": scores,
                }
            )

        block_key = F.pmod(
            F.xxhash64("_bins"),
            max(math.ceil(distinct_bins_df.count() / ROWS_PER_BLOCK), 1),
        )
        blocks_df = materialize(
            distinct_bins_df.groupBy(block_key.alias("block")).agg(
                F.listagg("_bins").alias("bins")
            )
        )
        tree_block_pairs_df = self.own_trees.crossJoin(
            blocks_df.hint("shuffle_replicate_nl")
        )
        grouped_votes = tree_block_pairs_df.mapInArrow(
            sum_partition_votes, "block bigint, votes array<double>"
        ).groupBy("block")
        return materialize(
            blocks_df.groupBy("block")
            .cogroup(grouped_votes)
            .applyInArrow(average_votes, "_bins binary, _score double")
        )
