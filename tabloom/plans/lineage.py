"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder shared by the whole cluster"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabloom-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the checkpoint directory, if unset, so that iterative MLlib algorithms can truncate their lineage."""
    checkpoint_dir = get_shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)


def make_run_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory, grouped by application ID for easy cleanup."""
    return f"{get_shared_dir(spark)}/{spark.sparkContext.applicationId}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory and read it back, truncating its lineage.

    Uses Parquet instead of an RDD checkpoint so that downstream steps benefit from column pruning
    and join strategies are chosen from the actual size rather than an estimate.
    """
    path = make_run_path(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
