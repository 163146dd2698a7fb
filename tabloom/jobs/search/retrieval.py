"""Retrieve passages for the batch of questions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabloom.functions.text import word_overlap
from tabloom.jobs import job
from tabloom.jobs.search.indexing import (
    QUERY_PREFIX,
    index_raw_texts,
    open_or_build_index,
)
from tabloom.jobs.search.inputs import (
    load_passages,
    load_questions,
    load_stop_words,
    load_passage_vectors,
    load_question_vectors,
)
from tabloom.ml.steps import load_pipeline, save_pipeline
from tabloom.operators.ranking import get_latest_rows, top_n
from tabloom.plans.lineage import materialize, make_run_path
from tabloom.search import ann, dense, index, models
from tabloom.search.results import PairScorer
from tabloom.sources.catalog import load_table
from tabloom.sources.snapshots import table_exists

BENCHMARK_QUERY_COUNT = 50
WIDE_ENCODER = partial(models.hashing_encoder, 1024)


@job
def dense_search(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the exact top ``k`` passages for each question by embedding similarity."""
    return dense.dense_search(
        load_question_vectors(spark, data_dir), load_passage_vectors(spark, data_dir), k
    )


@job
def sparse_search(
    spark: SparkSession, data_dir: str, index_path: str | None = None, k: int = 10
) -> DataFrame:
    """Return the top ``k`` passages for each question by the TF-IDF weights of matching terms."""
    return index.sparse_search(
        load_questions(spark, data_dir),
        open_or_build_index(spark, data_dir, index_path),
        k,
    )


@job
def hybrid_search(
    spark: SparkSession,
    data_dir: str,
    index_path: str | None = None,
    scorer: PairScorer = word_overlap,
    sizes: index.CandidateLimits = index.CandidateLimits(),
) -> DataFrame:
    """Run dense and sparse retrieval on a stored index, fuse the two rankings and rerank the result."""
    results_df = index.hybrid_search(
        load_questions(spark, data_dir),
        open_or_build_index(spark, data_dir, index_path),
        scorer,
        sizes,
    )
    return results_df.drop("dense_score")


@job
def search_from_raw_text(
    spark: SparkSession,
    data_dir: str,
    index_path: str | None = None,
    load_encoder: Callable[[], models.Encoder] = WIDE_ENCODER,
    batch_size: int = 32,
) -> DataFrame:
    """Run hybrid search on raw question text, using a caller-supplied encoder of any embedding dimension.

    The first run cleans, embeds and indexes the knowledge base at ``index_path``; later runs embed only the
    questions. The job fails if the encoder's embedding dimension does not match the index.
    """
    index_path = index_path or make_run_path(spark, "search-index")
    if not table_exists(spark, index_path):
        passages_df = load_passages(spark, data_dir)
        stop_words = load_stop_words(spark, data_dir)
        index_raw_texts(passages_df, stop_words, index_path, load_encoder, batch_size)
    search_index = index.SearchIndex.open(spark, index_path)
    embedding = models.embed_text(
        "question", load_encoder, QUERY_PREFIX, batch_size, search_index.dimensions
    )
    questions_df = materialize(
        load_questions(spark, data_dir).withColumn("embedding", embedding)
    )
    return index.hybrid_search(questions_df, search_index).withColumnRenamed(
        "passage", "display_text"
    )


@job
def cross_encoder_rerank(
    spark: SparkSession,
    data_dir: str,
    index_path: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Rerank each question's fused candidates with a cross-encoder.

    Uses the ONNX model in ``model_dir`` if given, otherwise the latest model in the ``rerank_model`` table.
    """
    load_model = resolve_cross_encoder_loader(spark, data_dir, model_dir)
    return hybrid_search(
        spark, data_dir, index_path, models.make_pair_scorer(load_model)
    )


@job
def ann_search(
    spark: SparkSession,
    data_dir: str,
    index_path: str | None = None,
    k: int = 5,
    probes: int | None = None,
    cells: int | None = None,
    tolerance: float = ann.CENTROID_TOLERANCE,
    fit_sample: int = ann.FIT_SAMPLE,
) -> DataFrame:
    """Run approximate nearest neighbour search on the IVF index at ``index_path``, building it on first use."""
    index_path = index_path or make_run_path(spark, "ann-index")
    if not table_exists(spark, index_path):
        vectors_df = materialize(load_passage_vectors(spark, data_dir))
        save_pipeline(
            spark,
            ann.build_ivf_index(vectors_df, cells, tolerance, fit_sample),
            index_path,
        )
    return ann.ann_search(
        load_question_vectors(spark, data_dir),
        load_pipeline(spark, index_path),
        k,
        probes,
    )


@job
def holdout_ground_truth(
    spark: SparkSession, data_dir: str, queries: int = BENCHMARK_QUERY_COUNT, k: int = 5
) -> DataFrame:
    """Hold out passages as benchmark queries and find their exact nearest neighbours in the remaining corpus."""
    queries_df, corpus_df = dense.split_holdout_queries(
        load_passage_vectors(spark, data_dir), queries
    )
    query_numbers_df = top_n(
        queries_df.select("question_id"), ["question_id"], queries, rank="query_no"
    )
    ground_truth_df = dense.dense_search(queries_df, corpus_df, k).join(
        query_numbers_df, "question_id"
    )
    return ground_truth_df.selectExpr(
        "query_no", "result_rank", "question_id as query_id", "passage_id", "score"
    )


@job
def ann_benchmark_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: Sequence[ann.SweepSetting] | None = None,
) -> DataFrame:
    """Benchmark ANN recall and search time across a parameter sweep, using held-out passages as queries."""
    queries_df, corpus_df = dense.split_holdout_queries(
        load_passage_vectors(spark, data_dir), BENCHMARK_QUERY_COUNT
    )
    return ann.ann_sweep(queries_df, materialize(corpus_df), settings)


def resolve_cross_encoder_loader(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    model_id: int | None = None,
) -> Callable[..., models.PairModel]:
    """Return a loader for the model in ``model_dir``, or else for ``model_id`` (default: latest) in ``rerank_model``."""
    if model_dir:
        return partial(models.onnx_cross_encoder, model_dir)
    models_df = load_table(spark, data_dir, "rerank_model")
    matching_df = (
        models_df
        if model_id is None
        else models_df.filter(models_df.model_id == model_id)
    )
    model_row = get_latest_rows(matching_df, "model_id", 1).first()
    if model_row is None:
        raise ValueError("The table rerank_model holds no such model")
    broadcast_artifacts = spark.sparkContext.broadcast(
        (bytes(model_row.model_bytes), bytes(model_row.tokenizer_bytes))
    )
    return lambda **options: models.load_cross_encoder(
        *broadcast_artifacts.value, **options
    )
