"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node minimum followed by a join, so a component never has to fit in one task, and the number of
steps grows only logarithmically with its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.plans.lineage import materialize
from tabloom.plans.skew import lookup_join

EDGE_SCHEMA = "node bigint, component bigint"
EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, src_col: str, dst_col: str, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by its minimum node id. The minimum node itself is omitted.

    Before each iteration, components are merged locally within partitions of about ``edges_per_task`` edges.
    """
    edges_df = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("component"),
    )
    while True:
        edges_df = materialize(edges_df.distinct())
        num_partitions = edges_df.count() // edges_per_task + 1
        partitioned_df = (
            edges_df.coalesce(1)
            if num_partitions == 1
            else edges_df.repartitionByRange(num_partitions, "node", "component")
        )
        edges_df = materialize(
            partitioned_df.mapInArrow(_merge_within_partition, EDGE_SCHEMA)
        )
        if num_partitions == 1 or _is_star_forest(edges_df):
            return edges_df
        edges_df = _small_star(materialize(_large_star(edges_df)))


def merge_roots(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the union-find roots after adding edges from ``left`` to ``right``. A root is its set's minimum index."""
    root = root.copy()
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _merge_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([col.to_numpy() for col in batch.columns]) for batch in batches
    ]
    if edge_arrays:
        ids, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
        root_ids = ids[merge_roots(np.arange(len(ids)), *endpoints.reshape(2, -1))]
        yield pa.RecordBatch.from_pydict(
            {"node": ids[ids != root_ids], "component": root_ids[ids != root_ids]}
        )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a lower id has no other edges."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("node", "component")).alias("role", "id")
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        F.min("role").alias("role"), F.count("*").alias("links")
    )
    return degrees_df.filter((F.col("role") == 0) & (F.col("links") > 1)).isEmpty()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = (
        edges_df.groupBy("node")
        .agg(F.min("component").alias("lowest"))
        .withColumnRenamed("node", "component")
    )
    return lookup_join(edges_df, min_neighbour_df, "component").select(
        "node", F.coalesce("lowest", "component").alias("component")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to its minimum neighbour."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("component").alias("lowest"))
    neighbours_df = lookup_join(edges_df, min_neighbour_df, "node").filter(
        F.col("component") != F.col("lowest")
    )
    return (
        neighbours_df.select("component", "lowest")
        .union(min_neighbour_df)
        .toDF("node", "component")
    )
