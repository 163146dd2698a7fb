"""A two-level (hierarchical k-means) quantiser for unit vectors: coarse regions, each subdivided into cells.

A vector is compared with the region centroids, then with the cell centroids of its nearest region. For N vectors in
sqrt(N) cells, that is about 2 * N^(1/4) comparisons per vector, during both fitting and assignment.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.columns import constant
from tabloom.plans.arrays import as_lists, as_matrix
from tabloom.plans.lineage import materialize

ASSIGNMENT_BATCH_SIZE = 4_096


@dataclass(frozen=True, eq=False)
class Quantiser:
    """A fitted quantiser: ``regions`` holds the coarse centroids and ``cells`` each region's fine centroids."""

    regions: np.ndarray
    cells: Sequence[np.ndarray]

    @property
    def centroids(self) -> np.ndarray:
        """The centroids of all cells, ordered by cell ID."""
        return np.vstack(self.cells)

    def cell_of(self, vector_col: str) -> Column:
        """Return the ID of the nearest cell within the vector's nearest region."""
        broadcast_centroids = SparkSession.active().sparkContext.broadcast(
            (self.regions, self.cells)
        )

        @F.arrow_udf("int")
        def assign_cell(vectors: pa.Array) -> pa.Array:
            (regions, cells), matrix = broadcast_centroids.value, as_matrix(vectors)
            region_ids = _assign_nearest_centroid(matrix, regions)
            cell_ids = np.cumsum([0, *map(len, cells)], dtype=np.int32)[region_ids]
            for region in np.unique(region_ids):
                cell_ids[region_ids == region] += _assign_nearest_centroid(
                    matrix[region_ids == region], cells[region]
                )
            return pa.array(cell_ids)

        return assign_cell(vector_col)


def fit_quantiser(
    passages: DataFrame,
    corpus_size: int,
    cells: int,
    tolerance: float,
    fit_sample: int,
    seed: int,
) -> Quantiser:
    """Fit a quantiser with up to ``cells`` cells, allocated to regions in proportion to their vector counts.

    Each k-means fit runs in a single task on a hash-based sample of about ``fit_sample`` of its input vectors (or
    all of them if there are fewer), until no centroid moves further than ``tolerance``.
    """
    uniform_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "passage_id"), 11
    ) / float(1 << 53)
    train_df = passages.select(
        "dense", uniform_hash.alias("draw"), F.lit(0).alias("parent")
    )
    (regions,) = _fit_centroids_by_parent(
        train_df, [corpus_size], [round(math.sqrt(cells))], tolerance, fit_sample
    ).values()

    # Assign regions with a single-region quantiser whose cells are the region centroids.
    fraction = min(len(regions) * fit_sample / corpus_size, 1)
    region_id = Quantiser(regions[:1], [regions]).cell_of("dense")
    train_df = materialize(
        train_df.filter(F.col("draw") < fraction).withColumn("parent", region_id)
    )
    sample_counts = dict(train_df.groupBy("parent").count().collect())
    region_sizes = [sample_counts.get(i, 0) / fraction for i in range(len(regions))]
    extra_cells = np.diff(
        np.round(
            np.cumsum([0, *region_sizes]) / sum(region_sizes) * (cells - len(regions))
        )
    )
    cells_by_region = _fit_centroids_by_parent(
        train_df, region_sizes, 1 + extra_cells.astype(int), tolerance, fit_sample
    )
    return Quantiser(regions[list(cells_by_region)], list(cells_by_region.values()))


def _fit_centroids_by_parent(
    train_df: DataFrame,
    parent_sizes: Sequence[float],
    cluster_counts: Sequence[int],
    tolerance: float,
    fit_sample: int,
) -> dict[int, np.ndarray]:
    """Fit up to ``cluster_counts[parent]`` k-means centroids for each non-empty ``parent`` group."""

    def fit(sample: pa.Table) -> pa.Table:
        parent = sample["parent"][0].as_py()
        centroids = _k_means(
            as_matrix(sample.sort_by("draw")["dense"]),
            cluster_counts[parent],
            tolerance,
        )
        return pa.table(
            {
                "parent": sample["parent"][: len(centroids)],
                "centroid": as_lists(centroids),
            }
        )

    sampled = train_df.filter(
        F.col("draw") * constant(list(parent_sizes), "array<double>")[F.col("parent")]
        < fit_sample
    )
    grouped = sampled.repartition(len(parent_sizes), "parent").groupBy("parent")
    centroids_by_parent: dict[int, list] = {}
    for parent, centroid in sorted(
        grouped.applyInArrow(fit, "parent int, centroid array<double>").collect()
    ):
        centroids_by_parent.setdefault(parent, []).append(centroid)
    return {
        parent: np.array(centroids) for parent, centroids in centroids_by_parent.items()
    }


def _k_means(vectors: np.ndarray, num_clusters: int, tolerance: float) -> np.ndarray:
    """Run spherical k-means (Lloyd's algorithm), initialized with the first ``num_clusters`` distinct vectors."""
    initial_centroids: dict[bytes, np.ndarray] = {}
    for vector in vectors:
        initial_centroids[vector.tobytes()] = vector
        if len(initial_centroids) == num_clusters:
            break
    centroids, max_shift = np.array(list(initial_centroids.values())), math.inf
    while max_shift > tolerance:
        labels = _assign_nearest_centroid(vectors, centroids)
        sums = np.array(
            [np.bincount(labels, component, len(centroids)) for component in vectors.T]
        ).T
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        prev_centroids, centroids = centroids, np.divide(
            sums, norms, out=centroids.copy(), where=norms > 0
        )
        max_shift = np.linalg.norm(centroids - prev_centroids, axis=1).max()
    return centroids


def _assign_nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    blocks = np.split(
        vectors, range(ASSIGNMENT_BATCH_SIZE, len(vectors), ASSIGNMENT_BATCH_SIZE)
    )
    return np.concatenate([(block @ centroids.T).argmax(axis=1) for block in blocks])
