"""Approximate cosine search with an inverted file (IVF) index: each question probes its nearest k-means cells."""

from __future__ import annotations

import math
import time
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.columns import isin_integers
from tabloom.operators.ranking import top_k_per_group
from tabloom.operators.sets import union_all
from tabloom.plans.arrays import as_matrix
from tabloom.plans.lineage import materialize
from tabloom.plans.sizing import create_local_df
from tabloom.search.dense import (
    MAX_BROADCAST_QUESTIONS,
    best_matches,
    dense_search,
    match_by_broadcast,
    match_in_tiles,
)
from tabloom.search.quantiser import fit_quantiser
from tabloom.search.results import recall_at_k

# K-means stops once no centroid moves further than this; it always converges, so no iteration limit is needed.
CENTROID_TOLERANCE = 0.05
FIT_SAMPLE = 50_000
VECTORS_PER_MATMUL = 1_024


@dataclass(frozen=True)
class IvfIndex:
    """An IVF index: unit vectors sorted by ``cell``, and the centroid of each cell."""

    vectors: DataFrame
    centroids: Sequence[Sequence[float]]

    @cached_property
    def sizes(self) -> list[int]:
        """The number of vectors in each cell."""
        counts = dict(self.vectors.groupBy("cell").count().collect())
        return [counts.get(cell, 0) for cell in range(len(self.centroids))]


@dataclass(frozen=True)
class SweepSetting:
    """One parameter sweep configuration: the number of index ``cells`` and of ``probes`` per question."""

    cells: int
    probes: int


def default_cell_count(corpus_size: int) -> int:
    """Return roughly the square root of the corpus size, which balances the cost of the two search stages."""
    return max(round(math.sqrt(corpus_size)), 1)


def build_ivf_index(
    passages: DataFrame,
    cells: int | None = None,
    tolerance: float = CENTROID_TOLERANCE,
    fit_sample: int = FIT_SAMPLE,
    seed: int = 42,
) -> IvfIndex:
    """Build an IVF index by assigning each passage to one of up to ``cells`` cells of a two-level quantiser.

    Centroids are fitted on bounded samples: about ``fit_sample`` vectors for the regions, and as many per region.
    """
    num_docs = passages.count()
    if not num_docs:
        return IvfIndex(passages.withColumn("cell", F.lit(0)), [])
    quantiser = fit_quantiser(
        passages,
        num_docs,
        cells or default_cell_count(num_docs),
        tolerance,
        fit_sample,
        seed,
    )
    # Materialize because range partitioning scans its input twice.
    assigned = materialize(passages.withColumn("cell", quantiser.cell_of("dense")))
    # Including the ID in the range key lets a large cell span multiple files.
    vectors = assigned.repartitionByRange("cell", "passage_id").sortWithinPartitions(
        "cell"
    )
    return IvfIndex(vectors, quantiser.centroids.tolist())


def ann_search(
    questions: DataFrame,
    index: IvfIndex,
    k: int = 5,
    probes: int | None = None,
    max_broadcast: int = MAX_BROADCAST_QUESTIONS,
) -> DataFrame:
    """Return the top ``k`` passages by exact cosine similarity from each question's ``probes`` nearest cells.

    More probes improve recall. Additional cells are probed only if these hold fewer than ``k`` passages,
    and cells that no question probes are not read.
    """
    if not index.centroids:
        return dense_search(questions, index.vectors, k)
    probes = probes or math.ceil(2 * math.sqrt(len(index.centroids)))
    cells = _nearest_cells(
        questions.sparkSession,
        np.array(index.centroids),
        np.array(index.sizes),
        probes,
        k,
    )
    routed = materialize(questions.select("question_id", "dense", cells.alias("cells")))
    question_cells = routed.select(
        "question_id", "dense", F.explode("cells").alias("cell")
    )
    candidates = index.vectors.filter(
        isin_integers("cell", question_cells.agg(F.collect_set("cell")).first()[0])
    )
    matches = match_by_broadcast(
        routed, candidates, _search_probed_cells, k, max_broadcast
    )
    if matches is None:
        matches = match_in_tiles(question_cells, candidates, k, by=["cell"])
    ranked = top_k_per_group(
        matches, ["question_id"], [F.desc("score"), "passage_id"], k
    )
    return ranked.select("question_id", "result_rank", "passage_id", "score")


def build_sweep_settings(corpus_size: int, steps: int = 7) -> list[SweepSetting]:
    """Return settings with roughly log-spaced probe counts, from one cell to nearly all cells."""
    cells = default_cell_count(corpus_size)
    probes = [
        max(step + 1, math.ceil(cells ** (0.95 * step / (steps - 1))))
        for step in range(steps)
    ]
    return [SweepSetting(cells, count) for count in probes]


def ann_sweep(
    questions: DataFrame,
    passages: DataFrame,
    settings: Sequence[SweepSetting] | None = None,
    ks: Sequence[int] = (1, 3, 5, 10, 20),
) -> DataFrame:
    """Benchmark recall against exact search, plus build and search time in seconds, for each setting and ``k``."""
    num_docs = passages.count()
    num_queries = questions.count()
    ground_truth = materialize(dense_search(questions, passages, max(ks)))
    index_cache: dict[int, tuple[IvfIndex, float]] = {}
    timings, recalls = [], []
    for setting_no, setting in enumerate(settings or build_sweep_settings(num_docs), 1):
        if setting.cells not in index_cache:
            start_time = time.monotonic()
            new_index = build_ivf_index(passages, setting.cells)
            materialized_index = replace(
                new_index, vectors=materialize(new_index.vectors)
            )
            index_cache[setting.cells] = (
                materialized_index,
                time.monotonic() - start_time,
            )
        index, build_seconds = index_cache[setting.cells]
        start_time = time.monotonic()
        results = materialize(ann_search(questions, index, max(ks), setting.probes))
        search_seconds = time.monotonic() - start_time

        label = f"cells={setting.cells}, probes={setting.probes}"
        timings += [
            (setting_no, k, label, num_docs, num_queries, build_seconds, search_seconds)
            for k in ks
        ]
        recalls.append(
            recall_at_k(results, ground_truth, ks).withColumn(
                "setting_no", F.lit(setting_no)
            )
        )

    schema = """setting_no int, k int, settings string, num_docs bigint, num_queries int,
        build_seconds double, search_seconds double"""
    return (
        create_local_df(questions.sparkSession, timings, schema)
        .join(union_all(recalls), ["setting_no", "k"], "left")
        .select(
            "setting_no",
            "k",
            "settings",
            "num_docs",
            "num_queries",
            "recall",
            "build_seconds",
            "search_seconds",
        )
    )


def _search_probed_cells(
    routed: pa.Table, batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    cell_lists = routed["cells"].combine_chunks()
    question_idx = cell_lists.value_parent_indices().to_numpy()
    probed_cells = cell_lists.flatten().to_numpy()
    for batch in batches:
        passage_cells = batch["cell"].to_numpy()
        for cell in np.unique(passage_cells):
            yield from best_matches(
                routed.take(question_idx[probed_cells == cell]),
                [batch.filter(passage_cells == cell)],
                k,
            )


def _nearest_cells(
    spark: SparkSession,
    centroids: np.ndarray,
    cell_sizes: np.ndarray,
    probes: int,
    k: int,
) -> Column:
    broadcast_cells = spark.sparkContext.broadcast((centroids, cell_sizes))

    @F.arrow_udf("array<int>")
    def select_probe_cells(vectors: pa.Array) -> pa.Array:
        centers, counts = broadcast_cells.value
        cells, lengths = [], [[0]]
        for block in np.split(
            as_matrix(vectors),
            range(VECTORS_PER_MATMUL, len(vectors), VECTORS_PER_MATMUL),
        ):
            similarity = block @ centers.T
            is_single_probe = probes == 1 and counts.min() >= k
            order = (
                similarity.argmax(axis=1)[:, None]
                if is_single_probe
                else np.argsort(-similarity, kind="stable")
            )
            preceding_counts = counts[order].cumsum(axis=1) - counts[order]
            probe_mask = (np.arange(order.shape[1]) < probes) | (preceding_counts < k)
            cells.append(order[probe_mask])
            lengths.append(probe_mask.sum(axis=1))
        return pa.ListArray.from_arrays(
            np.concatenate(lengths).cumsum(), np.concatenate(cells).astype(np.int32)
        )

    return select_probe_cells("dense")
