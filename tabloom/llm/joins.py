"""Helpers for joining narrow result tables to tables that contain full document text."""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_shuffle_hash_hint(narrow_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join with this materialized table as the build side, to avoid sorting the text side.

    The table grows with the corpus, so it is not broadcast, and the query plan is the same at any data size.
    """
    return narrow_df.hint("shuffle_hash")
