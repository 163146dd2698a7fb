"""Evaluate search methods against human relevance judgements."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabloom.jobs import job
from tabloom.jobs.search.indexing import open_or_build_index
from tabloom.jobs.search.inputs import load_questions, load_stop_words
from tabloom.jobs.search.retrieval import resolve_cross_encoder_loader
from tabloom.plans.concurrency import map_concurrently
from tabloom.plans.lineage import materialize
from tabloom.search.index import CandidateLimits, retrieve_candidates
from tabloom.search.keywords import keyword_search
from tabloom.search.models import PairModel, make_pair_scorer
from tabloom.search.quality import compute_ranking_metrics
from tabloom.search.results import top_k_per_question, rerank, rrf_fuse


def compare_search_methods(
    spark: SparkSession,
    data_dir: str,
    judgements_df: DataFrame,
    load_model: Callable[[], PairModel],
    index_path: str | None = None,
    limits: CandidateLimits = CandidateLimits(),
) -> DataFrame:
    """Compute ranking metrics for dense, sparse, fused, reranked and keyword search on the batch of questions.

    ``judgements_df`` is used only for evaluation, and judgements for other questions are ignored. Reranked results
    are ordered by model score only, so the reranker is evaluated separately from rank fusion.
    """
    questions_df = load_questions(spark, data_dir)
    index = open_or_build_index(spark, data_dir, index_path)
    rankings = retrieve_candidates(questions_df, index, limits)
    rankings = dict(
        zip(rankings, map_concurrently(spark, materialize, rankings.values()))
    )
    rankings["fused"] = rrf_fuse(list(rankings.values()), top=limits.fused)
    rescored_df = rerank(
        rankings["fused"],
        questions_df,
        index.points,
        make_pair_scorer(load_model),
        limits.fused,
    )
    rankings["reranked"] = top_k_per_question(
        rescored_df.drop("result_rank"), limits.results, ["rerank_score"]
    )
    rankings["keyword"] = keyword_search(
        questions_df, index.points, load_stop_words(spark, data_dir)
    )
    return compute_ranking_metrics(
        rankings, judgements_df.join(questions_df, "question_id", "semi")
    )


@job
def judge_search_quality(
    spark: SparkSession,
    data_dir: str,
    judgements_path: str,
    index_path: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Evaluate the five search methods against a Parquet table of ``question_id``, ``passage_id`` and ``relevant``.

    Uses the reranker and tokenizer in ``model_dir`` if given, otherwise the latest model in the ``rerank_model`` table.
    """
    load_model = partial(
        resolve_cross_encoder_loader(spark, data_dir, model_dir), windowed=False
    )
    return compare_search_methods(
        spark, data_dir, spark.read.parquet(judgements_path), load_model, index_path
    )
