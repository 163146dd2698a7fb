"""Loaders for the corpus tables, each stored as a Parquet file or directory named ``<table>.parquet``.

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
- ``labels``: ``doc_id``, ``quality`` (0 or 1), for a subset of the documents
- ``embeddings``: ``vec_id``, ``embedding``, ``label``
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabloom.plans.sizing import ensure_parallelism

ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 << 20


def load_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table, first configuring the session for large rows with ``limit_arrow_batches``."""
    limit_arrow_batches(spark)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use every core."""
    return ensure_parallelism(load_corpus_table(spark, data_dir, "documents"))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size in bytes to bound the memory usage of Python workers."""
    if spark._jconf.arrowMaxBytesPerBatch() > ARROW_BATCH_BYTES:
        spark.conf.set(ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)
