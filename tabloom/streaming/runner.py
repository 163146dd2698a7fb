"""Streaming query execution and progress reporting."""

from __future__ import annotations

import math
import time
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tabloom.plans.sizing import create_local_df
from tabloom.session import settings_in_force
from tabloom.sources.snapshots import write_table

PROGRESS_SCHEMA = (
    "batch_id bigint, started_at string, input_rows bigint, milliseconds bigint"
)
REPORT_SECONDS, POLL_SECONDS = 60, 5
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
# The default state store keeps all state on the JVM heap. RocksDB keeps it on disk and, with changelog
# checkpointing, uploads only each batch's changes.
ROCKSDB_SETTINGS = {
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    out_dir: str,
    seconds: float | None = None,
    poll: Callable[[], None] | None = None,
) -> None:
    """Run a streaming query until all available data is processed, or for ``seconds``, which may be infinite.

    The checkpoint and a ``progress`` table of per-batch metrics are written under ``out_dir``. State is stored in
    RocksDB unless the session configures a state store provider. ``poll`` is a callback for sources that need an
    explicit check for new data: it is called at startup, then every few seconds if ``seconds`` is set.
    """
    trigger = (
        {"availableNow": True} if seconds is None else {"processingTime": "1 second"}
    )
    deadline = time.monotonic() + (math.inf if seconds is None else seconds)
    if poll:
        poll()
    with settings_in_force(
        spark, {} if spark.conf.get(STATE_STORE_SETTING, None) else ROCKSDB_SETTINGS
    ):
        query = (
            writer.option("checkpointLocation", f"{out_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )
    last_reported_id = -1
    is_polling = poll and seconds is not None
    interval = POLL_SECONDS if is_polling else REPORT_SECONDS
    try:
        while (
            remaining := deadline - time.monotonic()
        ) > 0 and not query.awaitTermination(min(remaining + 1, interval)):
            last_reported_id = _report_progress(spark, query, last_reported_id, out_dir)
            if is_polling:
                poll()
    finally:
        query.stop()
    _report_progress(spark, query, last_reported_id, out_dir)


def _report_progress(
    spark: SparkSession, query: StreamingQuery, last_reported_id: int, out_dir: str
) -> int:
    """Append metrics for non-empty batches after ``last_reported_id`` and return the latest reported batch id."""
    progress_rows = [
        (
            progress.batchId,
            progress.timestamp,
            progress.numInputRows,
            progress.batchDuration,
        )
        for progress in query.recentProgress
        if progress.batchId > last_reported_id and progress.numInputRows
    ]
    if not progress_rows:
        return last_reported_id
    write_table(
        create_local_df(spark, progress_rows, PROGRESS_SCHEMA),
        f"{out_dir}/progress",
        "append",
    )
    return progress_rows[-1][0]
