"""Pipeline that filters, deduplicates, mixes and encodes raw documents into training tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabloom.llm import stages

STAGES = [
    ("quality_classifier", stages.filter_by_quality),
    ("line_dedup", stages.dedupe_lines),
    ("minhash_near_dedup", stages.dedupe_documents),
    ("source_mixing", stages.mix_sources),
    ("byte_pair_encoding", stages.encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the tables in ``sf_dir`` and return the token IDs of the cleaned, mixed corpus."""
    return stages.run_stages(spark, sf_dir, STAGES)
