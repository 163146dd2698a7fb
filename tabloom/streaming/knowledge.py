"""Streaming ingestion of document sections into the knowledge base.

Sections are deduplicated by digest in Spark's state store, so a micro-batch never rescans previously written
passages. There is no watermark, so state never expires and duplicates are detected however late they arrive.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.text import digest
from tabloom.jobs import job
from tabloom.jobs.assistant.messages import PDF_MIME_TYPE
from tabloom.plans.lineage import materialize, make_run_path
from tabloom.sources.catalog import load_table, stream_table
from tabloom.sources.documents import assemble_pages
from tabloom.sources.snapshots import (
    get_latest_folder,
    read_table_or_empty,
    table_exists,
    write_table,
)
from tabloom.streaming.once import append_batch
from tabloom.streaming.runner import run_stream
from tabloom.text.corpus import chunk_sections

PASSAGE_SCHEMA = "digest binary, passage string"


def ingest_stream(
    messages_df: DataFrame,
    crew_df: DataFrame,
    known_passages_df: DataFrame,
    out_dir: str,
    seconds: float | None = None,
) -> DataFrame:
    """Append previously unseen sections to the ``new_passages`` table and return that table.

    ``known_passages_df`` is read only on the first run, when its digests seed the deduplication state in the
    first micro-batch.
    """
    spark = messages_df.sparkSession
    digests_path = f"{out_dir}/known_digests"
    output_path = f"{out_dir}/new_passages"
    if not table_exists(spark, digests_path):
        write_table(
            known_passages_df.select(digest("passage").alias("digest")).distinct(),
            digests_path,
        )
    known_digests_df = read_table_or_empty(spark, digests_path, "digest binary")
    seed_df = spark.readStream.schema(known_digests_df.schema).parquet(
        get_latest_folder(spark, digests_path)
    )
    sections_df = _extract_sections(messages_df, crew_df).select(
        digest("passage").alias("digest"), "passage"
    )
    deduplicated_df = sections_df.unionByName(
        seed_df, allowMissingColumns=True
    ).dropDuplicates(["digest"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # State is committed only if the batch is fully computed, so materialize it even if it was already written.
        new_df = materialize(batch_df.filter(F.col("passage").isNotNull()))
        # In the first batch, a duplicate section may reach the state store before its seed digest, so anti-join it out.
        append_batch(
            (
                new_df.join(known_digests_df, "digest", "anti")
                if batch_id == 0
                else new_df
            ),
            batch_id,
            output_path,
        )

    run_stream(
        spark, deduplicated_df.writeStream.foreachBatch(write_batch), out_dir, seconds
    )
    return read_table_or_empty(spark, output_path, PASSAGE_SCHEMA).select(
        "passage", F.length("passage").alias("chars")
    )


@job
def stream_kb_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = 1000,
    seconds: float | None = None,
) -> DataFrame:
    """Stream chat messages and ingest new, deduplicated sections from documents sent by crew members."""
    messages_df = stream_table(spark, data_dir, "chat_messages", files_per_batch)
    crew_df = load_table(spark, data_dir, "crew")
    known_passages_df = load_table(spark, data_dir, "text_storage")
    return ingest_stream(
        messages_df,
        crew_df,
        known_passages_df,
        out_dir or make_run_path(spark, "ingest-stream"),
        seconds,
    )


def _extract_sections(messages_df: DataFrame, crew_df: DataFrame) -> DataFrame:
    """Extract the sections of readable PDF attachments sent by crew members.

    Stateful deduplication has no map-side partial aggregation, so each Arrow batch is deduplicated first to avoid
    skew; otherwise every copy of a very common section would be shuffled to the same task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"passage": batch["passage"].unique()}) for batch in batches
        )

    pdf_messages_df = messages_df.filter(
        F.col("attachment.mime_type") == PDF_MIME_TYPE
    ).join(crew_df.select("user_id"), "user_id", "semi")
    pages_df = pdf_messages_df.select("attachment.pages").repartition(
        messages_df.sparkSession.sparkContext.defaultParallelism
    )
    documents_df = assemble_pages(pages_df, F.col("pages")).select("full_text")
    return (
        chunk_sections(documents_df, "full_text")
        .select("passage")
        .mapInArrow(deduplicate_batches, "passage string")
    )
