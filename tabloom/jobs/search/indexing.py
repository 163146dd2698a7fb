"""Embed and index the knowledge base."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.jobs import job
from tabloom.jobs.search.inputs import (
    EMBEDDING_DIMENSIONS,
    load_passages,
    load_questions,
    load_stop_words,
)
from tabloom.operators.sets import union_splits
from tabloom.operators.upkeep import deduplicate_changes
from tabloom.plans.concurrency import run_concurrently
from tabloom.plans.lineage import materialize, make_run_path
from tabloom.plans.sizing import ensure_parallelism
from tabloom.search.index import SearchIndex, build_search_index
from tabloom.search.models import (
    Encoder,
    embed_text,
    get_embedding_dim,
    hashing_encoder,
)
from tabloom.sources.snapshots import table_exists, write_table
from tabloom.text.corpus import clean_corpus

PASSAGE_PREFIX = "passage: "
QUERY_PREFIX = "query: "


@job
def search_build_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the knowledge base, write a new ``index`` (overwriting any existing one) and return its points."""
    index_path = f"{out_dir or make_run_path(spark, 'search')}/index"
    cleaned_df = clean_corpus(load_passages(spark, data_dir), "passage")
    passages_df, stop_words = run_concurrently(
        spark,
        lambda: materialize(
            cleaned_df.selectExpr("passage_id", "display_text as passage", "embedding")
        ),
        lambda: load_stop_words(spark, data_dir),
    )
    index = build_search_index(
        passages_df, index_path, EMBEDDING_DIMENSIONS, stop_words
    )
    return decode_index_points(index, index.points)


def decode_index_points(
    index: SearchIndex, points_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the index points with term ids decoded to terms."""
    return points_df.select(
        F.col("passage_id").alias("id"),
        F.col("passage").alias("display_text"),
        F.transform("term_ids", index.tfidf.term).alias("terms"),
        "weights",
        "dense",
        *extra_cols,
    )


def index_raw_texts(
    passages_df: DataFrame,
    stop_words: Sequence[str],
    path: str,
    load_encoder: Callable[[], Encoder] | None = None,
    batch_size: int = 32,
) -> SearchIndex:
    """Clean the passages and build a term index at ``path``, including dense vectors if an encoder is given."""
    embedding_dim = load_encoder and get_embedding_dim(
        passages_df.sparkSession, load_encoder, PASSAGE_PREFIX
    )
    return build_search_index(
        _clean_and_encode_passages(
            passages_df, load_encoder, batch_size, embedding_dim
        ),
        path,
        embedding_dim,
        stop_words,
    )


def update_index(
    index: SearchIndex,
    upserts_df: DataFrame,
    deletes_df: DataFrame | None = None,
    load_encoder: Callable[[], Encoder] = hashing_encoder,
    batch_size: int = 32,
    **properties: Any,
) -> SearchIndex:
    """Upsert raw ``passage`` texts by ``id``, preprocessed as at build time, and delete the ids in ``deletes_df``.

    Texts that are too short and deletes of unknown ids are ignored. Identical rows are deduplicated; conflicting texts
    for one id raise before the index is modified. The encoder is used only if the index has dense vectors. Writes the
    inserted, replaced, skipped and deleted counts to ``refresh_report`` in the index directory.
    """
    upserts_df, input_count = deduplicate_changes(
        upserts_df.select("id", "passage"), "id", F.count("*")
    )
    passages_df = upserts_df.withColumnRenamed("id", "passage_id")
    deletes_df = (
        None
        if deletes_df is None
        else deletes_df.select(F.col("id").alias("passage_id"))
    )
    index = index.update(
        _clean_and_encode_passages(
            passages_df, load_encoder, batch_size, index.dimensions
        ),
        deletes_df,
        **properties,
    )

    inserted, replaced, deleted = (
        F.count_if(F.col("origin") == change_type)
        for change_type in ("inserted", "replaced", "deleted")
    )
    report_df = index.table.changes().agg(
        inserted, replaced, input_count - inserted - replaced, deleted
    )
    write_table(
        report_df.toDF("inserted", "replaced", "skipped", "deleted"),
        f"{index.table.path}/refresh_report",
    )
    return index


def refresh_index(
    upserts_df: DataFrame,
    index_path: str,
    load_encoder: Callable[[], Encoder] = hashing_encoder,
    batch_size: int = 32,
) -> DataFrame:
    """Upsert raw texts into a stored index via ``update_index`` and return all points with their ``origin``."""
    index = update_index(
        SearchIndex.open(upserts_df.sparkSession, index_path),
        upserts_df,
        None,
        load_encoder,
        batch_size,
    )
    return decode_index_points(index, index.table.with_origin(), "origin")


@job
def refresh_search_index(
    spark: SparkSession,
    texts_path: str,
    index_path: str,
    deleted_path: str | None = None,
    load_encoder: Callable[[], Encoder] = hashing_encoder,
) -> DataFrame:
    """Apply passage upserts and deletes from Parquet tables to a stored index and return the changes."""
    upserts_df = spark.read.parquet(texts_path)
    deletes_df = spark.read.parquet(deleted_path) if deleted_path else None
    return update_index(
        SearchIndex.open(spark, index_path), upserts_df, deletes_df, load_encoder
    ).table.changes()


def open_or_build_index(
    spark: SparkSession, data_dir: str, index_path: str | None
) -> SearchIndex:
    """Open the index at ``index_path``, or build it from the uncleaned passages if it does not exist."""
    index_path = index_path or make_run_path(spark, "search-index")
    if table_exists(spark, index_path):
        return SearchIndex.open(spark, index_path)
    return build_search_index(
        load_passages(spark, data_dir),
        index_path,
        EMBEDDING_DIMENSIONS,
        load_stop_words(spark, data_dir),
    )


@job
def embed_passages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_encoder: Callable[[], Encoder] = hashing_encoder,
    batch_size: int = 32,
) -> DataFrame:
    """Embed passages and questions, each prefixed with its ``kind``, and write the L2-normalized ``vectors``."""
    texts_by_kind = {
        "passage": load_passages(spark, data_dir).selectExpr(
            "passage_id as text_id", "passage as text"
        ),
        "query": load_questions(spark, data_dir).selectExpr(
            "question_id as text_id", "question as text"
        ),
    }
    embedding = embed_text(
        "text", load_encoder, F.concat("kind", F.lit(": ")), batch_size
    ).cast("array<float>")
    vectors_df = ensure_parallelism(union_splits(texts_by_kind, "kind")).select(
        "kind", "text_id", embedding.alias("dense")
    )
    return write_table(
        vectors_df, f"{out_dir or make_run_path(spark, 'embeddings')}/vectors"
    )


def _clean_and_encode_passages(
    passages_df: DataFrame,
    load_encoder: Callable[[], Encoder] | None,
    batch_size: int,
    embedding_dim: int | None,
) -> DataFrame:
    cleaned_df = clean_corpus(passages_df.select("passage_id", "passage"), "passage")
    if embedding_dim:
        embedding = embed_text(
            "search_text", load_encoder, PASSAGE_PREFIX, batch_size, embedding_dim
        )
        cleaned_df = cleaned_df.withColumn("embedding", embedding)
    return materialize(
        cleaned_df.drop("search_text", "word_count").withColumnRenamed(
            "display_text", "passage"
        )
    )
