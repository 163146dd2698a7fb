"""Gram matrix computation over a DataFrame: the distributed step of ridge regression and PCA."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from tabloom.plans.arrays import as_lists

TASKS_PER_CORE = 2


def compute_gram_matrix(
    df: DataFrame,
    design_fn: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    width: int,
) -> np.ndarray:
    """Compute ``M.T @ M`` for the tall design matrix ``M`` whose rows ``design_fn`` builds from each batch.

    Each partition computes a partial sum, and the partial sums are aggregated by matrix row, so only one
    ``width`` by ``width`` matrix is collected to the driver. Empty input gives a zero matrix.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for rows in design_fn(batch):
                total += rows.T @ rows
        if total.any():
            yield pa.RecordBatch.from_pydict(
                {"line": np.arange(width), "sums": as_lists(total)}
            )

    num_partitions = TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    partial_sums = df.coalesce(num_partitions).mapInArrow(
        sum_partition, "line bigint, sums array<double>"
    )
    gram = np.zeros((width, width))
    for row_idx, sums in (
        partial_sums.groupBy("line")
        .agg(Summarizer.sum(array_to_vector("sums")))
        .collect()
    ):
        gram[row_idx] = sums.toArray()
    return gram
