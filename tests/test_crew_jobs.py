from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tabloom.jobs.crew import replay, slots, users
from tabloom.jobs.crew.rules import load_slot_requests
from tabloom.sources.catalog import SCHEMAS, load_table, stream_table
from tabloom.sources.snapshots import (
    list_snapshot_folders,
    get_latest_folder,
    read_table,
)
from tabloom.streaming import crew as crew_stream
from tests.brute_force import requests
from tests.odd_rows import USER
from tests.support import assert_same_rows, run_sql


def test_replay_writes_final_slot_state(spark, data_dir, out_dir):
    replay.day_off_booking_replay(spark, data_dir, out_dir)
    assert_same_rows(
        read_table(spark, f"{out_dir}/day_off"), requests.replay_requests(data_dir)[1]
    )


@pytest.mark.slow
def test_replay_matches_reference_when_units_exceed_task_limit(spark, data_dir):
    requests_df = load_slot_requests(spark, data_dir, "book", "cancel")
    slots_df = load_table(spark, data_dir, "day_off")
    outcomes = replay.replay_requests(requests_df, slots_df, max_events_per_task=10)
    assert_same_rows(
        outcomes.select("request_id", "outcome", "slot_id"),
        requests.day_off_booking_replay(data_dir),
    )


@pytest.mark.slow
def test_cascading_conflicts_replay_only_affected_holders(table, monkeypatch):
    # Each holder can book one more day, and their first choice is taken by the previous holder.
    days = [f"{day:02d}.03.2024" for day in range(1, 16, 2)]
    slot_rows = [(n, day, None, "unit", "БП") for n, day in enumerate(days)]
    slot_rows += [
        (100 + 2 * n + month, f"01.0{5 + month}.2024", n, "unit", "БП")
        for n in range(200)
        for month in (0, 1)
    ]
    choices = [(0, 0)] + [
        (holder, holder + offset) for holder in range(1, 8) for offset in (-1, 0)
    ]
    requested_at = datetime(2024, 2, 1)
    bookings = [
        (n, requested_at, "book", days[day], holder, "unit", "БП")
        for n, (holder, day) in enumerate(choices)
    ]
    common_schema = (
        "slot_date string, tab_number bigint, oke string, crew_position string"
    )
    bookings = table(
        f"request_id bigint, requested_at timestamp_ntz, kind string, {common_schema}",
        bookings,
    )

    row_counts, original_replay = [], replay._replay
    monkeypatch.setattr(
        replay,
        "_replay",
        lambda df, *args: row_counts.append(df.count()) or original_replay(df, *args),
    )
    outcomes = replay.replay_requests(
        bookings,
        table(f"id bigint, {common_schema}", slot_rows),
        max_events_per_task=10,
    )
    expected = [
        (n, "booked", day) if day == holder else (n, "full", None)
        for n, (holder, day) in enumerate(choices)
    ]
    assert_same_rows(outcomes.select("request_id", "outcome", "slot_id"), expected)
    _, full_replay_count, _, *incremental_counts = row_counts
    assert full_replay_count > 400 and max(incremental_counts) < 10


def test_assigned_slots_are_saved_with_their_holders(spark, data_dir, out_dir):
    assigned = (
        slots.day_off_assign_slots(spark, data_dir, out_dir)
        .dropna()
        .select("slot_id", "tab_number")
    )
    before = load_table(spark, data_dir, "day_off").select("id", "tab_number")
    assert_same_rows(
        read_table(spark, f"{out_dir}/day_off")
        .select("id", "tab_number")
        .exceptAll(before),
        assigned,
    )


def test_open_month_is_idempotent(spark, data_dir, tmp_path, out_dir):
    (tmp_path / "main.json").write_text(
        '{\n"1": {"date": "01.05.2024", "oke": "A", "position": "B"}\n}'
    )
    (tmp_path / "more.json").write_text('{"2": {"date": "01.06.2024"}}')
    expected = [
        (1, "01.05.2024", "A", "B", None, "main"),
        (2, "01.06.2024", None, None, None, "additional"),
    ]
    for _ in range(2):
        slots_df = slots.open_month_from_files(
            spark, f"{tmp_path}/main.json", f"{tmp_path}/more.json", data_dir, out_dir
        )
        actual = slots_df.select(
            "id", "slot_date", "oke", "crew_position", "tab_number", "template_name"
        )
        assert_same_rows(actual, expected)
    assert_same_rows(
        read_table(spark, f"{out_dir}/crew").select("oke", "crew_position").distinct(),
        [(None, None)],
    )


def test_invalid_or_redundant_changes_are_rejected_with_reason(
    spark, data_dir, out_dir
):
    users.crew_apply_changes(spark, data_dir, out_dir)
    rejected = (
        read_table(spark, f"{out_dir}/set_aside")
        .filter(f"user_id = {USER}")
        .select("reason", "field_name")
    )
    assert_same_rows(
        rejected,
        [
            ("bad_value", "messaging"),
            ("already_present", "city"),
            ("bad_field", "Surname"),
        ],
    )
    assert (
        read_table(spark, f"{out_dir}/crew").dtypes
        == load_table(spark, data_dir, "crew").dtypes
    )


def test_added_column_is_null_for_existing_users(spark, table, out_dir):
    # These users are synthetic test data.
    crew = table(
        "user_id bigint, surname string, first_name string", [(1, "Первая", "А")]
    )
    new_users = table("user_id bigint, quota int", [(1, 9), (2, 3)])
    for _ in range(2):
        all_users = users.extend_crew_table(crew, "quota", "int", new_users, out_dir)
        assert_same_rows(all_users, [(1, "Первая", "А", None), (2, None, None, 3)])
    assert_same_rows(
        read_table(spark, f"{out_dir}/summary").select("user_id", "user_count"),
        [(1, 2), (2, 2)],
    )


@pytest.mark.slow
def test_late_and_duplicate_updates_do_not_affect_result(
    spark, data_dir, tmp_path, out_dir
):
    (tmp_path / "crew.parquet").symlink_to(f"{data_dir}/crew.parquet")
    request_log = pq.read_table(f"{data_dir}/crew_requests.parquet")
    source_dir = tmp_path / "crew_requests.parquet"
    source_dir.mkdir()
    for run, batches in enumerate(
        [[request_log[1000:]], [request_log[:1000], request_log[500:1500]]]
    ):
        for index, batch in enumerate(batches):
            pq.write_table(batch, source_dir / f"{run}-{index}.parquet")
        actual = crew_stream.stream_crew_updates(
            spark, str(tmp_path), out_dir, files_per_batch=1
        )
    _, expected = run_sql(
        Path(crew_stream.__file__).parent / "sql/stream_crew_updates.sql", data_dir
    )
    assert_same_rows(actual, expected)


@pytest.mark.slow
def test_small_batch_writes_only_deltas_until_compaction(
    spark, table, data_dir, tmp_path, out_dir
):
    crew = load_table(spark, data_dir, "crew")
    row_counts = []
    for day, city in ((5, "Омск"), (9, None), (7, "Тула")):
        update = table(
            SCHEMAS["crew_requests"],
            [(day, USER, datetime(2024, 2, day), "set", None, None, "city", city)],
        )
        update.write.parquet(f"{tmp_path}/crew_requests.parquet", "append")
        update_stream = stream_table(spark, str(tmp_path), "crew_requests")
        merged = crew_stream.merge_update_stream(
            update_stream, crew, out_dir, batches_per_compaction=2
        )
        row_counts.append(
            [
                spark.read.parquet(folder).count()
                for folder in list_snapshot_folders(spark, f"{out_dir}/crew")
            ]
        )
    assert row_counts == [[crew.count(), 1], [crew.count()], [crew.count(), 1]]
    assert_same_rows(merged.filter(f"user_id = {USER}").select("city"), [(None,)])
