"""Pipeline stages that wrap the corpus operators.

Each stage takes a Spark session, the previous stage's output documents and the corpus data directory. All but the
last return rows from their input and preserve its columns, including extra ones; empty input produces empty output.
Very long texts get no special handling: every stage reads them in full, using memory proportional to their length.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm import mixing, queries
from tabloom.llm.columns import WORD_PATTERN
from tabloom.llm.line_dedup import remove_shared_lines
from tabloom.llm.near_dedup import drop_near_duplicates
from tabloom.llm.quality import keep_good_documents
from tabloom.llm.tables import limit_arrow_batches, load_corpus_table
from tabloom.plans.lineage import materialize
from tabloom.plans.sizing import ensure_parallelism

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labelled corpus in ``data_dir``.

    The decision depends only on the full text (null is treated as empty), so duplicate rows are kept or dropped
    together. If there are no labels, all documents are kept.
    """
    _, model = queries.train_quality_model(spark, data_dir)
    return keep_good_documents(ensure_parallelism(docs), model)


def dedupe_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that also appear in a document with a lower id, and update ``n_chars``.

    Documents left without any words by the removal are dropped. Rows with a null id or a null or empty text pass
    through unchanged, and rows with the same id are not deduplicated against each other.
    """
    text = F.col("document.text")
    is_changed = F.col("n_dropped") > 0
    cleaned = remove_shared_lines(docs).filter(~is_changed | text.rlike(WORD_PATTERN))
    n_chars = F.when(is_changed, F.length(text)).otherwise(F.col("document.n_chars"))
    return cleaned.select(
        F.col("document").withField("n_chars", n_chars).alias("document")
    ).select("document.*")


def dedupe_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, using five-word shingles and a similarity threshold of 0.8.

    Rows with the same id are kept once. Rows with a null id, a null text or no words never match and are kept.
    """
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting each document zero, one or two times with its original id.

    Null is treated as a separate source, a null text has zero words, and sources with no words are excluded.
    Duplicate rows all count towards their source's size, and each is emitted the same number of times.
    """
    _, sampling_rates = queries.plan_data_mix(docs)
    return mixing.resample_documents(docs, sampling_rates, mixing.get_sampling_key())


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the token ids of every input row, including duplicates, with digests to verify the encode/decode round trip.

    A null or empty text produces no token ids.
    """
    limit_arrow_batches(spark)
    return queries.tokenize(docs, queries.load_default_tokenizer())


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run the stages on the documents in order, materializing each stage's output as the input to the next."""
    docs = load_corpus_table(spark, data_dir, "documents")
    for _, stage in stages:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
