"""Profile, clean and deduplicate the knowledge base."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.text import RewriteRule
from tabloom.jobs import job
from tabloom.operators.ranking import get_latest_rows
from tabloom.plans.lineage import make_run_path
from tabloom.plans.skew import join_group_stats
from tabloom.sources.catalog import load_table
from tabloom.sources.snapshots import write_table
from tabloom.text import near_duplicates
from tabloom.text.corpus import NOISE_RULES, clean_corpus, compute_length_stats


@job
def corpus_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passage count, word count statistics and the three latest ids."""
    passages_df = _load_texts(spark, data_dir)
    latest_ids_df = get_latest_rows(passages_df, "id", 3).agg(
        F.sort_array(F.collect_list("id"), asc=False).alias("newest_ids")
    )
    return join_group_stats(
        compute_length_stats(passages_df, "passage"), latest_ids_df, ()
    )


@job
def corpus_clean(
    spark: SparkSession,
    data_dir: str,
    min_words: int = 10,
    rules: Sequence[RewriteRule] = NOISE_RULES,
) -> DataFrame:
    """Remove text extraction artifacts and drop passages with fewer than ``min_words`` words."""
    return clean_corpus(_load_texts(spark, data_dir), "passage", min_words, rules)


@job
def near_duplicate_pairs(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find pairs of near-duplicate passages."""
    return near_duplicates.find_near_duplicate_pairs(
        _load_texts(spark, data_dir), "passage", threshold=threshold
    )


@job
def near_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = 0.85,
) -> DataFrame:
    """Group exact and transitive near duplicates for deduplication; writes ``groups`` and ``summary``."""
    out_dir = out_dir or make_run_path(spark, "near-duplicates")
    assignments_df = near_duplicates.find_near_duplicate_groups(
        _load_texts(spark, data_dir), "passage", threshold=threshold
    )
    groups_df = write_table(assignments_df, f"{out_dir}/groups")
    is_canonical = F.col("id") == F.col("group_id")
    summary_df = groups_df.agg(
        F.count_if(is_canonical & (F.col("group_size") > 1)).alias(
            "groups_with_copies"
        ),
        F.count_if(~is_canonical).alias("removable_passages"),
    )
    write_table(summary_df, f"{out_dir}/summary")
    return groups_df


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "text_storage").select("id", "passage")
