"""Streaming risk scoring of patient records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabloom.jobs import job
from tabloom.jobs.risk.records import parse_features
from tabloom.jobs.risk.scoring import score_records
from tabloom.jobs.risk.training import get_or_train_default_model
from tabloom.ml.steps import load_pipeline
from tabloom.plans.lineage import make_run_path
from tabloom.sources.catalog import stream_table
from tabloom.streaming.runner import run_stream


def score_stream(
    records_df: DataFrame, model_path: str, out_dir: str, seconds: float | None = None
) -> DataFrame:
    """Score streaming records, append the results to ``<out_dir>/scores`` exactly once, and return all scores."""
    spark = records_df.sparkSession
    output_path = f"{out_dir}/scores"
    scored_df = score_records(
        parse_features(records_df), load_pipeline(spark, model_path)
    )
    results_df = scored_df.select("row_id", "id", "status", "probability", "prediction")
    run_stream(
        spark,
        results_df.writeStream.format("parquet").option("path", output_path),
        out_dir,
        seconds,
    )
    return spark.read.schema(results_df.schema).parquet(output_path)


@job
def stream_risk_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_path: str | None = None,
    files_per_batch: int = 1000,
    seconds: float | None = None,
) -> DataFrame:
    """Score the patient table as a stream. Without ``model_path``, the first run trains and saves a model."""
    out_dir = out_dir or make_run_path(spark, "risk-stream")
    records_df = stream_table(spark, data_dir, "patients", files_per_batch)
    return score_stream(
        records_df,
        model_path or get_or_train_default_model(spark, data_dir, out_dir),
        out_dir,
        seconds,
    )
