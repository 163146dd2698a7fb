"""Load passages, questions and stop words in the format that retrieval expects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabloom.plans.sizing import collect_bounded
from tabloom.search.dense import normalize_embeddings
from tabloom.sources.catalog import load_table, load_word_list

EMBEDDING_DIMENSIONS = 64
MAX_STOP_WORDS = 10_000


def load_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored passages with their embeddings."""
    return load_table(spark, data_dir, "text_storage").withColumnRenamed(
        "id", "passage_id"
    )


def load_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the batch of questions."""
    return load_table(spark, data_dir, "questions")


def load_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Load the distinct stop words as a sorted list."""
    terms_df = load_word_list(spark, data_dir, "stop_word").select("term").distinct()
    return sorted(
        row.term for row in collect_bounded(terms_df, MAX_STOP_WORDS, "stop words")
    )


def load_passage_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load L2-normalized vectors for the passages with a valid embedding."""
    return normalize_embeddings(
        load_passages(spark, data_dir), "passage_id", EMBEDDING_DIMENSIONS
    )


def load_question_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load L2-normalized vectors for the questions with a valid embedding."""
    return normalize_embeddings(
        load_questions(spark, data_dir), "question_id", EMBEDDING_DIMENSIONS
    )
