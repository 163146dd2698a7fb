"""Merge-on-read updates to the user table from a stream that may contain late or duplicate field updates.

The table stores base user rows plus delta rows with the timestamp and value of each field's latest update. Each
micro-batch only appends deltas, which are merged on read and periodically compacted into the base rows. Conflicts
are resolved by last-write-wins on event time, so late, duplicate and replayed requests need no watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.jobs import job
from tabloom.jobs.crew.users import REQUEST_ORDER
from tabloom.operators.upkeep import latest_field_changes
from tabloom.plans.lineage import make_run_path
from tabloom.sources.catalog import load_table, stream_table
from tabloom.sources.snapshots import (
    list_snapshot_folders,
    read_table,
    table_exists,
    write_table,
)
from tabloom.streaming.runner import run_stream

BATCHES_PER_COMPACTION = 100
STREAMED_FIELDS = ("city", "oke", "crew_position", "last_date")
CHANGE_COLUMNS = {name: f"{name}_change" for name in STREAMED_FIELDS}
CHANGE_TYPE = "struct<moment: struct<requested_at: timestamp_ntz, request_id: bigint>, value: string>"


def read_crew(spark: SparkSession, path: str) -> DataFrame:
    """Read the user table with all pending deltas applied."""
    table_df = read_table(spark, path)
    latest_deltas = F.struct(
        *[F.max(change_col).alias(change_col) for change_col in CHANGE_COLUMNS.values()]
    )
    pending_df = (
        table_df.filter(~F.col("is_user"))
        .groupBy("user_id")
        .agg(latest_deltas.alias("pending"))
    )
    merged_changes = {
        change_col: F.greatest(change_col, f"pending.{change_col}")
        for change_col in CHANGE_COLUMNS.values()
    }
    current_values = {
        name: F.nvl2(change_col, f"{change_col}.value", name)
        for name, change_col in CHANGE_COLUMNS.items()
    }
    users_df = table_df.filter("is_user").join(pending_df, "user_id", "left")
    return (
        users_df.withColumns(merged_changes).withColumns(current_values).drop("pending")
    )


def merge_update_stream(
    requests_df: DataFrame,
    crew_df: DataFrame,
    out_dir: str,
    seconds: float | None = None,
    batches_per_compaction: int = BATCHES_PER_COMPACTION,
) -> DataFrame:
    """Merge each micro-batch of ``set`` requests into the ``crew`` table and return the updated table."""
    spark = requests_df.sparkSession
    path = f"{out_dir}/crew"
    if not table_exists(spark, path):
        null_changes = dict.fromkeys(
            CHANGE_COLUMNS.values(), F.lit(None).cast(CHANGE_TYPE)
        )
        write_table(crew_df.withColumns({**null_changes, "is_user": F.lit(True)}), path)

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        changes_df = latest_field_changes(
            batch_df, "user_id", STREAMED_FIELDS, REQUEST_ORDER
        )
        write_table(changes_df.withColumn("is_user", F.lit(False)), path, "append")
        if len(list_snapshot_folders(spark, path)) > batches_per_compaction:
            write_table(read_crew(spark, path), path)

    run_stream(
        spark,
        requests_df.filter(F.col("kind") == "set").writeStream.foreachBatch(
            merge_batch
        ),
        out_dir,
        seconds,
    )
    return read_crew(spark, path)


@job
def stream_crew_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = 1000,
    seconds: float | None = None,
) -> DataFrame:
    """Apply the stream of crew requests and return each user's streamed fields and last update time."""
    out_dir = out_dir or make_run_path(spark, "crew-stream")
    requests_df = stream_table(spark, data_dir, "crew_requests", files_per_batch)
    users_df = merge_update_stream(
        requests_df, load_table(spark, data_dir, "crew"), out_dir, seconds
    )
    updated_at = F.greatest(
        *[f"{change_col}.moment.requested_at" for change_col in CHANGE_COLUMNS.values()]
    )
    return users_df.select("user_id", *STREAMED_FIELDS, updated_at.alias("updated_at"))
