"""Task-level steps of the exact top-k search: building blocks of vectors, computing score bounds, and scoring."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabloom.llm.batches import lengths_to_offsets, rebatch, find_run_starts
from tabloom.plans.arrays import as_lists, as_matrix

BLOCKS_PER_SUPERBLOCK = 32
MAX_BOUNDS_PER_CHUNK = 1 << 21
HITS_AT_ONCE = 1 << 19
POWER_ITERATIONS = 3
INT64_INFO = np.iinfo(np.int64)


def build_block_shards(
    batches: Iterable[pa.RecordBatch], block_size: int, rows: int
) -> Iterator[pa.RecordBatch]:
    """Build one shard per ``rows`` vectors, padded to its longest vector and identified by its minimum id."""
    for batch in rebatch(batches, rows):
        weights = pad_vectors(batch["weights"], get_max_vector_length(batch["weights"]))
        order = compute_bisection_order(weights, block_size)
        ids = batch["id"].to_numpy()[order]
        weights = weights[order]
        starts = np.arange(0, len(weights), block_size)
        offsets = np.append(starts, len(weights))
        yield pa.RecordBatch.from_pydict(
            {
                "shard": np.full(len(starts), ids.min()),
                "superblock": np.arange(len(starts)) // BLOCKS_PER_SUPERBLOCK,
                "ids": pa.ListArray.from_arrays(offsets, ids),
                "forward": pa.ListArray.from_arrays(
                    offsets * weights.shape[1], weights.ravel()
                ),
                "maxima": as_lists(np.maximum.reduceat(weights, starts)),
                "minima": as_lists(np.minimum.reduceat(weights, starts)),
            }
        )


def summarize_superblocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each term's maximum and minimum weight per superblock.

    A superblock that spans two batches produces two rows, which together bound it.
    """
    for blocks in split_batches_by_column(batches, "shard"):
        starts = find_run_starts(blocks["superblock"].to_numpy())
        yield pa.RecordBatch.from_pydict(
            {
                "shard": blocks["shard"].take(starts),
                "maxima": as_lists(
                    np.maximum.reduceat(as_matrix(blocks["maxima"]), starts)
                ),
                "minima": as_lists(
                    np.minimum.reduceat(as_matrix(blocks["minima"]), starts)
                ),
            }
        )


def most_promising_shards(queries: pa.Table, directory: pa.Table) -> pa.Table:
    """For each query ``id``, return the ``shard`` with the highest score ``bound`` in this part of the directory."""
    best_shard = np.zeros(queries.num_rows, np.int64)
    best_bound = np.full(queries.num_rows, -np.inf)
    for rows, shards, bounds in _iter_shard_bounds(queries, directory):
        max_bounds = bounds.max(axis=1)
        best_shard[rows] = np.where(
            max_bounds > best_bound[rows],
            shards[bounds.argmax(axis=1)],
            best_shard[rows],
        )
        best_bound[rows] = np.maximum(max_bounds, best_bound[rows])
    return pa.table(
        {"id": queries["id"], "shard": best_shard, "bound": best_bound}
    ).filter(np.isfinite(best_bound))


def shards_within_reach(queries: pa.Table, directory: pa.Table) -> pa.Table:
    """Return each ``shard`` with the ``ids`` of the queries for which it may contain a score above ``to_beat``."""
    ids = queries["id"].to_numpy()
    thresholds = queries["to_beat"].to_numpy()
    shard_ids, query_ids = [], []
    for rows, shards, bounds in _iter_shard_bounds(queries, directory):
        shard_ids.extend(shards)
        query_ids.extend(ids[rows][bound >= thresholds[rows]] for bound in bounds.T)
    return pa.table(
        {
            "shard": pa.array(shard_ids, pa.int64()),
            "ids": pa.array(query_ids, pa.list_(pa.int64())),
        }
    )


def search_shard(
    queries: pa.Table, blocks: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Return each query's top ``k`` hits in blocks of equal width, excluding scores at or below its ``to_beat``."""
    hits = [np.empty((3, 0), np.int64)]
    if queries.num_rows and blocks.num_rows:
        shard = _Shard(blocks)
        ids = queries["id"].to_numpy()
        thresholds = queries["to_beat"].to_numpy()
        for rows, weights in iter_padded_chunks(
            queries["weights"], shard.forward.shape[1], blocks.num_rows + k
        ):
            hits.append(
                shard.search(ids[rows], weights, thresholds[rows], k, skip_own_id)
            )
    return pa.table(dict(zip(("query_id", "doc_id", "score"), np.hstack(hits))))


def get_max_vector_length(vectors: pa.Array) -> int:
    """Return the length of the longest vector, or 1 if all are empty."""
    return pc.max(pc.list_value_length(vectors)).as_py() or 1


def pad_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, truncated or zero-padded to ``width`` terms."""
    if get_max_vector_length(vectors) > width:
        vectors = pc.list_slice(vectors, 0, width)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def iter_padded_chunks(
    vectors: pa.Array, width: int, scores_per_vector: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield row slices and their padded vectors, in chunks sized to limit memory for the vectors and their scores."""
    chunk_size = MAX_BOUNDS_PER_CHUNK // (width + scores_per_vector) + 1
    for start in range(0, len(vectors), chunk_size):
        yield slice(start, start + chunk_size), pad_vectors(
            vectors[start : start + chunk_size], width
        )


def split_batches_by_column(
    batches: Iterable[pa.RecordBatch], name: str
) -> Iterator[pa.RecordBatch]:
    """Split the batches wherever the value of column ``name`` changes."""
    for batch in batches:
        for start, end in pairwise(
            [*find_run_starts(batch[name].to_numpy()).tolist(), len(batch)]
        ):
            yield batch[start:end]


def select_exact_dtype(max_magnitude: float) -> type:
    """Return the fastest dtype that represents every integer up to ``max_magnitude`` exactly."""
    return (
        np.float32
        if max_magnitude < 2**24
        else np.float64 if max_magnitude < 2**53 else np.int64
    )


def inner_products(queries: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Compute query-document scores, clamped to the int64 range.

    The inputs must have the dtype that ``select_exact_dtype`` returns for their sums.
    """
    scores = queries @ documents.T
    if scores.dtype != np.int64:
        return scores
    estimate = queries.astype(float) @ documents.T.astype(float)
    return np.where(
        np.abs(estimate) < 2.0**63,
        scores,
        np.sign(estimate).astype(np.int64) * INT64_INFO.max,
    )


def compute_bisection_order(weights: np.ndarray, block_size: int) -> np.ndarray:
    """Order rows so that similar ones share a block, by recursively bisecting along the direction of most variance."""
    rng = np.random.default_rng(0)

    def bisect_rows(rows: np.ndarray) -> np.ndarray:
        if len(rows) <= block_size:
            return rows
        points = weights[rows].astype(float)
        direction = rng.standard_normal(weights.shape[1])
        points -= points.mean(axis=0)
        for _ in range(POWER_ITERATIONS):
            direction = (points @ direction) @ points
            direction /= np.abs(direction).max() or 1
        rows = rows[np.argsort(points @ direction, kind="stable")]
        middle = -(-len(rows) // block_size) // 2 * block_size
        return np.concatenate([bisect_rows(rows[:middle]), bisect_rows(rows[middle:])])

    return bisect_rows(np.arange(len(weights)))


class _BoundingBoxes:
    """Per-term maximum and minimum weights of blocks or superblocks of equal width."""

    def __init__(self, boxes: pa.Table) -> None:
        self.maxima, self.minima = (
            as_matrix(boxes[name]).astype(float) for name in ("maxima", "minima")
        )
        self.extremes = np.maximum(self.maxima, -self.minima).max(axis=0)

    def reach(self, weights: np.ndarray) -> np.ndarray:
        """For each query, return an upper bound on the magnitude of any product or partial sum in its scores."""
        return np.abs(weights.astype(float)) @ self.extremes

    def bounds(self, weights: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score in each box, including a margin for rounding error."""
        weights, margin = weights.astype(float), self.reach(weights) * 1e-10
        bounds = (
            np.maximum(weights, 0) @ self.maxima.T
            + np.minimum(weights, 0) @ self.minima.T
            + margin[:, None]
        )
        return np.maximum(bounds, float(INT64_INFO.min))


class _Shard:
    """The blocks searched by a single task."""

    def __init__(self, blocks: pa.Table) -> None:
        self.ids = pc.list_flatten(blocks["ids"]).to_numpy()
        self.offsets = lengths_to_offsets(
            pc.list_value_length(blocks["ids"]).to_numpy()
        )
        self.forward = (
            pc.list_flatten(blocks["forward"]).to_numpy().reshape(len(self.ids), -1)
        )
        self.boxes = _BoundingBoxes(blocks)

    def search(
        self,
        query_ids: np.ndarray,
        weights: np.ndarray,
        thresholds: np.ndarray,
        k: int,
        skip_own_id: bool,
    ) -> np.ndarray:
        """Return each query's top ``k`` hits above its threshold, scanning blocks in descending order of bound.

        All queries advance together in rounds of 1, 2, 4, ... blocks, so one matrix product scores a block for
        every query that needs it in that round.
        """
        bounds = self.boxes.bounds(weights)
        order = np.argsort(-bounds, axis=1)
        dtype = select_exact_dtype(self.boxes.reach(weights).max())
        weights = weights.astype(dtype)
        forward = self.forward.astype(dtype)
        query_idx = np.repeat(np.arange(len(weights)), k)
        top_k = np.stack(
            [query_idx, np.full_like(query_idx, INT64_INFO.max), thresholds[query_idx]]
        )
        for round_blocks in np.split(
            order, 2 ** np.arange(1, order.shape[1].bit_length()) - 1, axis=1
        ):
            _, kth_ids, kth_scores = top_k[:, k - 1 :: k]
            min_scores = kth_scores.astype(dtype)[:, None]
            active_queries, block_pos = np.nonzero(
                np.take_along_axis(bounds, round_blocks, axis=1) >= min_scores
            )
            if not len(active_queries):
                break
            hits, num_pending = [top_k], 0
            for block, rows in _iter_groups(
                round_blocks[active_queries, block_pos], active_queries
            ):
                start, end = self.offsets[block : block + 2]
                scores = inner_products(weights[rows], forward[start:end])
                is_candidate = scores >= min_scores[rows]
                if not is_candidate.any():
                    continue
                row_idx, doc_idx = np.divmod(np.flatnonzero(is_candidate), end - start)
                query_idx = rows[row_idx]
                ids = self.ids[start + doc_idx]
                scores = scores[row_idx, doc_idx].astype(np.int64)
                is_hit = (scores > kth_scores[query_idx]) | (ids < kth_ids[query_idx])
                if skip_own_id:
                    is_hit &= ids != query_ids[query_idx]
                hits.append(np.array([query_idx, ids, scores])[:, is_hit])
                num_pending += hits[-1].shape[1]
                if num_pending > HITS_AT_ONCE:
                    hits = [_select_top_k_per_query(np.hstack(hits), k)]
                    num_pending = 0
            top_k = _select_top_k_per_query(np.hstack(hits), k)
        query_idx, ids, scores = top_k[:, top_k[2] > thresholds[top_k[0]]]
        return np.stack([query_ids[query_idx], ids, scores])


def _iter_groups(
    keys: np.ndarray, values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(keys)
    keys, values = keys[order], values[order]
    return (
        (keys[start], values[start:end])
        for start, end in pairwise([*find_run_starts(keys).tolist(), len(keys)])
    )


def _select_top_k_per_query(hits: np.ndarray, k: int) -> np.ndarray:
    """Return the top ``k`` (query, id, score) columns per query in rank order. Each query needs at least ``k``."""
    hits = hits[:, np.lexsort((hits[1], ~hits[2], hits[0]))]
    return hits[:, (find_run_starts(hits[0])[:, None] + np.arange(k)).ravel()]


def _iter_shard_bounds(
    queries: pa.Table, directory: pa.Table
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield (query rows, shard ids, score bounds) chunks that together cover every query-shard pair."""
    widths = pc.list_value_length(directory["maxima"]).to_numpy()
    for width in np.unique(widths).tolist():
        superblocks = directory.filter(widths == width).sort_by("shard")
        boxes = _BoundingBoxes(superblocks)
        shards = superblocks["shard"].to_numpy()
        starts = find_run_starts(shards)
        for rows, weights in iter_padded_chunks(queries["weights"], width, len(shards)):
            yield rows, shards[starts], np.maximum.reduceat(
                boxes.bounds(weights), starts, axis=1
            )
