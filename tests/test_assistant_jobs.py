"""All chat messages and documents in these tests are synthetic."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tabloom.functions.routing import Route
from tabloom.jobs.assistant import messages
from tabloom.jobs.assistant.chat_log import find_deleted_rows, kb_replay_chat
from tabloom.operators.substrings import find_contained_phrases
from tabloom.sources.catalog import SCHEMAS
from tabloom.sources.snapshots import read_table
from tabloom.streaming.knowledge import stream_kb_ingest
from tests.brute_force import texts
from tests.support import assert_same_rows, records, sum_stage_metric


@pytest.fixture
def send(table, tmp_path):
    """Seed one user and one passage, and return a function that appends chat messages.

    The function takes message texts keyed by message ID and returns the data directory.
    """
    table("user_id bigint", [(1,)]).write.parquet(f"{tmp_path}/crew.parquet")
    table(SCHEMAS["text_storage"], [(10, "старый текст", None)]).write.parquet(
        f"{tmp_path}/text_storage.parquet"
    )

    def append_messages(
        texts_by_id: dict[int, str], attachment: dict | None = None
    ) -> str:
        rows = [
            (message_id, 1, datetime(2024, 2, 1), text, attachment)
            for message_id, text in texts_by_id.items()
        ]
        table(SCHEMAS["chat_messages"], rows).coalesce(1).write.parquet(
            f"{tmp_path}/chat_messages.parquet", "append"
        )
        return str(tmp_path)

    return append_messages


@pytest.mark.slow
def test_commands_affect_only_earlier_rows_and_apply_exactly_once(spark, send, out_dir):
    note = "запомни Abc"
    commands = [note, note, "забудь, что aB", note, note, "удалить дубликаты", note]
    replayed_df = kb_replay_chat(
        spark, send(dict(enumerate(commands, 1))), out_dir
    ).drop("passage")
    assert_same_rows(
        replayed_df,
        [
            (10, None, None),
            (11, 1, 3),
            (12, 2, 3),
            (13, 4, None),
            (14, 5, 6),
            (15, 7, None),
        ],
    )
    assert_same_rows(read_table(spark, f"{out_dir}/replay_summary"), [(5, 2, 1, 3)])
    resumed_df = kb_replay_chat(spark, send({8: "удалить дубликаты"}), out_dir).drop(
        "passage"
    )
    assert_same_rows(resumed_df, [(10, None, None), (13, 4, None), (15, 7, 8)])


def test_routing_accepts_custom_rules(spark, data_dir):
    routed_df = messages.message_routing(spark, data_dir, [Route("mail", ("почта",))])
    routes = {row.route for row in routed_df.collect()}
    assert "mail" in routes and routes <= {
        "mail",
        "question",
        "empty",
        "document",
        "no_access",
    }


@pytest.mark.slow
def test_restarted_stream_deduplicates_against_stored_texts(
    spark, data_dir, tmp_path, out_dir
):
    for name in ("crew", "text_storage"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{data_dir}/{name}.parquet")
    chat_messages = pq.read_table(f"{data_dir}/chat_messages.parquet")
    source_dir = tmp_path / "chat_messages.parquet"
    source_dir.mkdir()
    for batch_id, batch in enumerate((chat_messages[400:], chat_messages[:700])):
        pq.write_table(batch, source_dir / f"{batch_id}.parquet")
        ingested_df = stream_kb_ingest(spark, str(tmp_path), out_dir)
    assert_same_rows(ingested_df, texts.stream_kb_ingest(data_dir))


@pytest.fixture
def removals(table):
    """Return forget commands (two with a null or empty phrase) and a later deduplication command."""
    forget_commands_df = table(
        "message_id bigint, phrase string", [(20, "x"), (21, None), (22, "")]
    )
    return forget_commands_df, table("message_id bigint", [(30,)])


def test_deletions_handle_null_or_empty_texts_and_null_or_duplicate_ids(
    table, removals
):
    stored_rows = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (3, None),
        (4, None),
        (None, "x"),
        (5, "X y"),
        (5, "X y"),
        (6, ""),
    ]
    rows = [
        *((row_id, text, None) for row_id, text in stored_rows),
        (7, "x before", 15),
        (8, "x after", 25),
    ]
    deleted_df = find_deleted_rows(
        table("id bigint, passage string, message_id bigint", rows), *removals
    )
    assert_same_rows(
        deleted_df,
        [(2, 30, True)] * 4 + [(5, 20, False)] * 2 + [(4, 30, True), (7, 20, False)],
    )


def test_deletions_avoid_message_id_lookup_and_self_comparison_of_unique_texts(
    spark, removals, as_if_large
):
    passages_df = spark.range(5_000).selectExpr(
        "id", "if(id < 2, 'x', string(id)) as passage", "bigint(null) as message_id"
    )
    # Expect one scan each for matching, hashing, grouping, hot key detection, comparison and the final result.
    assert (
        sum_stage_metric(
            spark,
            "inputRecords",
            lambda: find_deleted_rows(passages_df, *removals).collect(),
        )
        // 5_000
        <= 6
    )


@pytest.mark.parametrize("max_broadcast_characters", [0, 100])
def test_phrase_matches_preserve_requested_columns(
    table, removals, max_broadcast_characters
):
    passages_df = table(
        "id bigint, passage string, message_id bigint",
        [(1, "x x", None), (2, "X", 7), (3, None, 8)],
    )
    matches_df = find_contained_phrases(
        passages_df,
        "passage",
        "id",
        removals[0],
        max_broadcast_characters,
        keep=["message_id"],
    )
    assert_same_rows(matches_df, [(1, None, "x"), (2, 7, "x")])
