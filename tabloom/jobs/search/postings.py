"""Incrementally sync a stored inverted index with knowledge base inserts and deletes from the chat log."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.jobs import job
from tabloom.jobs.assistant.chat_log import kb_replay_chat
from tabloom.jobs.search.indexing import index_raw_texts, update_index
from tabloom.jobs.search.inputs import load_passages, load_stop_words
from tabloom.plans.lineage import materialize, make_run_path
from tabloom.plans.skew import join_group_stats
from tabloom.search.index import SearchIndex
from tabloom.sources.snapshots import table_exists


@job
def search_postings_sync(
    spark: SparkSession, data_dir: str, index_path: str | None = None, batches: int = 2
) -> DataFrame:
    """Sync the knowledge base's inverted index with the chat log and return its postings.

    If no index exists at ``index_path``, a term index is first built from the stored passages.
    """
    index_path = index_path or make_run_path(spark, "term-index")
    if not table_exists(spark, index_path):
        index_raw_texts(
            load_passages(spark, data_dir), load_stop_words(spark, data_dir), index_path
        )
    index = replay_history(
        SearchIndex.open(spark, index_path), kb_replay_chat(spark, data_dir), batches
    )
    return decode_postings(index)


def replay_history(
    index: SearchIndex, history_df: DataFrame, batches: int = 1
) -> SearchIndex:
    """Apply the inserts and deletes in ``history_df`` in message order, in batches of roughly equal size.

    Each batch commits its last message id to the index as a checkpoint in the same update, so a rerun resumes from it.
    """
    history_df = materialize(
        history_df.filter(F.coalesce("added_by", "deleted_by").isNotNull())
    )
    checkpoint_id = index.properties.get("last_message_id")
    pending_ids_df = history_df.select(
        F.explode(F.array("added_by", "deleted_by")).alias("at")
    ).filter(_is_after_message("at", checkpoint_id))
    quantiles = [batch_num / batches for batch_num in range(1, batches + 1)]
    batch_end_ids, max_message_id = pending_ids_df.agg(
        F.percentile_approx("at", quantiles), F.max("at")
    ).first()
    if max_message_id is None:
        return index
    for start, end in pairwise(
        [checkpoint_id, *sorted({*batch_end_ids[:-1], max_message_id})]
    ):
        upserts_df, deletes_df = (
            history_df.filter(_is_after_message(id_col, start) & (F.col(id_col) <= end))
            for id_col in ("added_by", "deleted_by")
        )
        index = update_index(index, upserts_df, deletes_df, last_message_id=end)
    return index


def decode_postings(index: SearchIndex) -> DataFrame:
    """Return one row per ``term`` and passage, with its ``weight`` and document frequency (``term_passages``)."""
    # Each point lists the term ids of all its postings, so document frequency can be computed from one row per passage.
    term_ids_df = index.points.select(F.explode("term_ids").alias("term_id"))
    doc_freq_df = term_ids_df.groupBy("term_id").agg(
        F.count("*").alias("term_passages")
    )
    term_stats_df = materialize(
        doc_freq_df.withColumn("term", index.tfidf.term("term_id"))
    )
    return join_group_stats(index.postings(), term_stats_df, ["term_id"]).select(
        "term", "passage_id", "weight", "term_passages"
    )


def _is_after_message(id_col: str, message_id: int | None) -> Column:
    return (
        F.col(id_col).isNotNull() if message_id is None else F.col(id_col) > message_id
    )
