"""Replay the chat log against the knowledge base with set-based operations, preserving command order.

A row's outcome depends on when it was added. It is deleted by the first later forget command whose phrase it
contains. Identical passages that match the same forget command, or none, coexist in the table, so all but the
oldest are deleted by the first dedupe command after their insertion, if it precedes that forget command.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.text import digest, lower_ascii
from tabloom.jobs import job
from tabloom.jobs.assistant import messages
from tabloom.jobs.assistant.messages import (
    DEDUPE_ROUTE,
    DOCUMENT_ROUTE_LABEL,
    FORGET_ROUTE,
    REMEMBER_ROUTE,
)
from tabloom.jobs.assistant.store import KnowledgeBase
from tabloom.operators.as_of import with_next_event
from tabloom.operators.sets import union_all
from tabloom.operators.substrings import find_contained_phrases
from tabloom.plans.lineage import materialize, make_run_path
from tabloom.plans.sizing import ensure_parallelism
from tabloom.plans.skew import join_group_stats, lookup_join
from tabloom.sources.catalog import load_table
from tabloom.sources.snapshots import write_table
from tabloom.text.corpus import chunk_sections


@job
def kb_replay_chat(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the knowledge base from the documents, notes, and forget and dedupe commands in the chat log.

    Returns all existing and newly added rows, with the responsible message IDs in ``added_by`` and
    ``deleted_by``. Reruns apply only new messages. Also writes row counts to ``replay_summary``.
    """
    out_dir = out_dir or make_run_path(spark, "knowledge-base")
    kb = KnowledgeBase.open(spark, data_dir, out_dir)
    crew = load_table(spark, data_dir, "crew")
    log = load_table(spark, data_dir, "chat_messages").withColumn(
        "route", messages.route_message()
    )
    log = log.filter(
        F.col("route").isin(
            DOCUMENT_ROUTE_LABEL,
            REMEMBER_ROUTE.label,
            FORGET_ROUTE.label,
            DEDUPE_ROUTE.label,
        )
    )
    log = lookup_join(log, crew.select("user_id"), "user_id", "semi")
    commands = materialize(kb.unhandled(log, F.col("route"), "message_id").distinct())

    def filter_commands(route: str) -> DataFrame:
        return commands.filter(F.col("route") == route)

    documents = messages.read_attachments(
        filter_commands(DOCUMENT_ROUTE_LABEL), crew
    ).select("message_id", "full_text")
    notes = filter_commands(REMEMBER_ROUTE.label).select(
        "message_id", messages.extract_note_text().alias("passage")
    )
    passages = union_all(
        [chunk_sections(ensure_parallelism(documents), "full_text"), notes]
    )
    new_rows = materialize(
        kb.with_new_ids(passages, ["message_id", "chunk_no"]).drop("chunk_no")
    )
    rows = kb.rows.unionByName(new_rows)

    forget_commands = filter_commands(FORGET_ROUTE.label).select(
        "message_id", messages.extract_forget_phrase().alias("phrase")
    )
    history = rows.join(
        materialize(
            find_deleted_rows(
                rows, forget_commands, filter_commands(DEDUPE_ROUTE.label)
            )
        ),
        "id",
        "left",
    )
    is_active = F.col("deleted_by").isNull()
    kb.replace(history.filter(is_active).select(*rows.columns), commands, new_rows)
    summary = history.agg(
        F.lit(new_rows.count()).cast("long").alias("rows_added"),
        F.count_if(~F.col("is_copy")).alias("rows_forgotten"),
        F.count_if("is_copy").alias("copies_removed"),
        F.count_if(is_active).alias("rows_left"),
    )
    write_table(summary, f"{out_dir}/replay_summary")
    return history.select(
        "id", "passage", F.col("message_id").alias("added_by"), "deleted_by"
    )


def find_deleted_rows(
    rows: DataFrame, forget_commands: DataFrame, dedupe_commands: DataFrame
) -> DataFrame:
    """Return ``id``, ``deleted_by`` and ``is_copy`` for deleted rows, using ``message_id`` as event time in all inputs."""
    forget_commands = forget_commands.withColumn("phrase", lower_ascii("phrase"))
    matches = find_contained_phrases(
        rows, "passage", "id", forget_commands, keep=["message_id"]
    )
    forget_events = with_next_event(
        materialize(matches),
        forget_commands,
        "message_id",
        "forgotten_by",
        by=["phrase"],
    )
    forget_events = forget_events.groupBy("id").agg(
        F.min("forgotten_by").alias("forgotten_by")
    )
    lifetimes = materialize(
        rows.select("id", "message_id", digest("passage").alias("digest")).join(
            forget_events, "id", "left"
        )
    )

    dedupe_keys = ["digest", "forgotten_by"]
    group_stats = lifetimes.groupBy(*dedupe_keys).agg(
        F.min("id").alias("oldest"), F.count("*").alias("size")
    )
    with_oldest = join_group_stats(
        lifetimes, group_stats.filter("size > 1").drop("size"), dedupe_keys
    )
    duplicates = with_next_event(
        materialize(with_oldest.filter("id != oldest")),
        dedupe_commands,
        "message_id",
        "deduped_by",
    )
    outcomes = lifetimes.join(duplicates.select("id", "deduped_by"), "id", "left")
    deleted_by = F.least("forgotten_by", "deduped_by")
    is_duplicate = deleted_by.eqNullSafe(F.col("deduped_by"))
    return outcomes.filter(deleted_by.isNotNull()).select(
        "id", deleted_by.alias("deleted_by"), is_duplicate.alias("is_copy")
    )
