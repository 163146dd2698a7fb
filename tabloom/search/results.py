"""Cutting, fusing, reranking and assessing ranked lists."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.numbers import score_sort_key
from tabloom.functions.text import word_overlap
from tabloom.operators.ranking import top_k_per_group
from tabloom.operators.sets import union_all
from tabloom.plans.lineage import materialize

# Scores a question and a passage, both text columns; higher is better.
PairScorer = Callable[[Column, Column], Column]


def top_k_per_question(
    scored: DataFrame, k: int, scores: Sequence[str] = ("score",)
) -> DataFrame:
    """Rank by the falling scores and keep ``k``. Scores equal at nine decimals tie, and the lower id wins."""
    order = [*[score_sort_key(score).desc() for score in scores], "passage_id"]
    leading = ["question_id", "result_rank", "passage_id"]
    ranked = top_k_per_group(scored, ["question_id"], order, k)
    return ranked.select(
        *leading, *[name for name in scored.columns if name not in leading]
    )


def rrf_fuse(
    lists: Sequence[DataFrame],
    k: int = 60,
    top: int = 20,
    min_score: float = 0.01,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Reciprocal rank fusion: ``fused_score`` sums ``1 / (k + rank)`` over the lists holding a passage.

    ``keep`` names columns of single lists to carry along; they are null for passages that their list lacks.
    """
    fused = (
        union_all(lists)
        .groupBy("question_id", "passage_id")
        .agg(
            *[F.max(name).alias(name) for name in keep],
            F.sum(1 / (k + F.col("result_rank"))).alias("fused_score"),
        )
    )
    return top_k_per_question(fused, top, ["fused_score"]).filter(
        F.col("fused_score") >= min_score
    )


def join_passages(ranked: DataFrame, passages: DataFrame) -> DataFrame:
    """Fetch the texts of a ranked list. Its size is measured first, so the corpus need not be shuffled."""
    return passages.select("passage_id", "passage").join(
        materialize(ranked), "passage_id"
    )


def rerank(
    fused: DataFrame,
    questions: DataFrame,
    passages: DataFrame,
    scorer: PairScorer = word_overlap,
    limit: int = 10,
) -> DataFrame:
    """Order fused candidates by the scorer's ``rerank_score``, then by ``fused_score``, and keep ``limit``."""
    pairs = join_passages(fused, passages).join(
        questions.select("question_id", "question"), "question_id"
    )
    scored = pairs.select(
        "question_id",
        "passage_id",
        "passage",
        *fused.drop("question_id", "result_rank", "passage_id").columns,
        scorer(F.col("question"), F.col("passage"))
        .cast("double")
        .alias("rerank_score"),
    )
    return top_k_per_question(scored, limit, ["rerank_score", "fused_score"])


def recall_at_k(found: DataFrame, truth: DataFrame, ks: Sequence[int]) -> DataFrame:
    """Per ``k``, the mean over questions of the share of the true top k that is in the found top k."""
    ranks = found.select(
        "question_id", "passage_id", F.col("result_rank").alias("found_rank")
    )
    return (
        truth.join(ranks, ["question_id", "passage_id"], "left")
        .withColumn("k", F.explode(F.lit(list(ks))))
        .filter(F.col("result_rank") <= F.col("k"))
        .groupBy("k", "question_id")
        .agg(
            (F.count_if(F.col("found_rank") <= F.col("k")) / F.count("*")).alias(
                "recall"
            )
        )
        .groupBy("k")
        .agg(F.avg("recall").alias("recall"))
    )
