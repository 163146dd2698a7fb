"""Exact cosine search over unit vectors using matrix multiplication. Each task emits only its local top k."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import with_pushdown_barrier
from tabloom.functions.vectors import l2_normalize
from tabloom.operators.ranking import sample_n
from tabloom.plans.arrays import as_matrix
from tabloom.plans.lineage import materialize
from tabloom.search.results import top_k_per_question

MAX_BROADCAST_QUESTIONS = 2_000
# Each side is shuffled once per block of the other side, so tiles are as large as task memory allows.
QUESTIONS_PER_TILE = PASSAGES_PER_TILE = 200_000
QUESTIONS_PER_PRODUCT = PASSAGES_PER_PRODUCT = 2_048
MATCH_SCHEMA = "question_id bigint, passage_id bigint, score double"

Matcher = Callable[[pa.Table, Iterable[pa.RecordBatch], int], Iterator[pa.RecordBatch]]


def normalize_embeddings(df: DataFrame, key: str, dimensions: int) -> DataFrame:
    """Return ``key`` and the L2-normalized embedding as ``dense``, dropping rows with an invalid embedding."""
    dense = with_pushdown_barrier(l2_normalize("embedding", dimensions))
    return df.select(key, dense.alias("dense")).filter(F.col("dense").isNotNull())


def dense_search(
    questions: DataFrame,
    passages: DataFrame,
    k: int = 5,
    exclude_self: bool = False,
    max_broadcast: int = MAX_BROADCAST_QUESTIONS,
) -> DataFrame:
    """Return the exact ``k`` nearest passages for each question; both inputs must have unit vectors in ``dense``.

    Up to ``max_broadcast`` questions are broadcast, so passages are scanned once and never shuffled. Larger question
    sets are matched in tiles. Use ``exclude_self`` to drop self-matches when the questions are themselves passages.
    """
    questions = questions.select("question_id", "dense")
    passages = passages.select("passage_id", "dense")
    fetch_k = k + exclude_self
    matches = match_by_broadcast(
        questions, passages, best_matches, fetch_k, max_broadcast
    )
    if matches is None:
        matches = match_in_tiles(questions, passages, fetch_k)
    return top_k_per_question(
        matches.filter("question_id != passage_id") if exclude_self else matches, k
    )


def split_holdout_queries(
    passages: DataFrame, n: int = 50, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Sample ``n`` passages as holdout questions and return them with the remaining passages."""
    holdout = materialize(sample_n(passages, "passage_id", n, seed))
    return holdout.withColumnRenamed("passage_id", "question_id"), passages.join(
        holdout, "passage_id", "anti"
    )


def match_by_broadcast(
    questions: DataFrame,
    passages: DataFrame,
    matcher: Matcher,
    k: int,
    max_questions: int,
) -> DataFrame | None:
    """Broadcast the questions and return each partition's matches, or None if there are over ``max_questions``."""
    question_table = questions.limit(max_questions + 1).toArrow()
    if question_table.num_rows > max_questions:
        return None
    broadcast_questions = passages.sparkSession.sparkContext.broadcast(question_table)
    return passages.mapInArrow(
        lambda batches: matcher(broadcast_questions.value, batches, k), MATCH_SCHEMA
    )


def match_in_tiles(
    questions: DataFrame, passages: DataFrame, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Hash-partition both sides into blocks of bounded size and match every pair of blocks with equal ``by`` keys."""

    def count_blocks(df: DataFrame, block_size: int) -> int:
        return math.ceil(
            (df.groupBy(*by).count().agg(F.max("count")).first()[0] or 1) / block_size
        )

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def match_tile(question_block: pa.Table, passage_block: pa.Table) -> pa.Table:
        schema = pa.schema(
            {"question_id": pa.int64(), "passage_id": pa.int64(), "score": pa.float64()}
        )
        chunks = (
            question_block.slice(start, QUESTIONS_PER_PRODUCT)
            for start in range(0, question_block.num_rows, QUESTIONS_PER_PRODUCT)
        )
        matches = [
            batch
            for chunk in chunks
            for batch in best_matches(chunk, passage_block.to_batches(), k)
        ]
        return pa.Table.from_batches(matches, schema)

    row_blocks = count_blocks(questions, QUESTIONS_PER_TILE)
    col_blocks = count_blocks(passages, PASSAGES_PER_TILE)
    left = questions.select(
        "*",
        F.pmod(F.hash("question_id"), row_blocks).alias("row"),
        explode_range(col_blocks).alias("column"),
    )
    right = passages.select(
        "*",
        explode_range(row_blocks).alias("row"),
        F.pmod(F.hash("passage_id"), col_blocks).alias("column"),
    )
    tile_keys = [*by, "row", "column"]
    return (
        left.groupBy(*tile_keys)
        .cogroup(right.groupBy(*tile_keys))
        .applyInArrow(match_tile, MATCH_SCHEMA)
    )


def best_matches(
    questions: pa.Table, batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each question's top ``k`` passages across all batches, in the same order as ``top_k_per_question``."""
    if not questions.num_rows:
        return
    question_vecs = as_matrix(questions["dense"])
    best_ids = np.empty((len(question_vecs), 0), np.int64)
    best_scores = np.empty((len(question_vecs), 0))
    for batch in batches:
        for start in range(0, batch.num_rows, PASSAGES_PER_PRODUCT):
            block = batch.slice(start, PASSAGES_PER_PRODUCT).sort_by("passage_id")
            passage_vecs = as_matrix(block["dense"])
            # Encode the quantized score and the ID tie-breaker in one exact sort key, so a partial sort is enough.
            sort_keys = (
                np.arange(block.num_rows)
                - _quantize_scores(question_vecs @ passage_vecs.T)
                * PASSAGES_PER_PRODUCT
            )
            block_top_idx = np.argpartition(sort_keys, min(k, block.num_rows) - 1)[
                :, :k
            ]
            ids = np.hstack([best_ids, block["passage_id"].to_numpy()[block_top_idx]])
            # Matmul rounding depends on row position; recompute each dot product so duplicate vectors score equally.
            scores = np.hstack(
                [
                    best_scores,
                    (question_vecs[:, None] * passage_vecs[block_top_idx]).sum(axis=2),
                ]
            )
            top_idx = np.lexsort((ids, -_quantize_scores(scores)))[:, :k]
            best_ids = np.take_along_axis(ids, top_idx, axis=1)
            best_scores = np.take_along_axis(scores, top_idx, axis=1)
    question_ids = np.repeat(
        questions["question_id"].to_numpy().astype(np.int64), best_ids.shape[1]
    )
    yield pa.record_batch(
        {
            "question_id": question_ids,
            "passage_id": best_ids.ravel(),
            "score": best_scores.ravel(),
        }
    )


def _quantize_scores(scores: np.ndarray) -> np.ndarray:
    return np.floor(scores * 1e9 + 0.5)
