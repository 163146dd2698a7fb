"""Replay booking and cancellation requests in chronological order.

A decision depends on earlier ones only through the requester's bookings and the slot pool for that date and
position. Crew units are independent, so a normal-sized unit is replayed in a single task. Oversized units use
fixed-point iteration with two alternating passes: holders are replayed in parallel, given an estimate of slot
availability for each request, then pools are replayed in parallel, given the holders' bookings and releases.
Each iteration corrects at least the earliest wrong estimate, so the result converges to that of a sequential replay.
After the first iteration, only holders with a wrong estimate and pools whose input changed are recomputed.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabloom.functions.dates import parse_date
from tabloom.jobs import job
from tabloom.jobs.crew.rules import (
    HOLDER_COLUMNS,
    POSITION_QUOTAS,
    DEFAULT_QUOTA,
    CONSECUTIVE_DAY_OFFSETS,
    load_slot_requests,
)
from tabloom.jobs.crew.users import REQUEST_ORDER
from tabloom.operators.sets import union_all
from tabloom.operators.upkeep import apply_updates, nullify_columns
from tabloom.plans.lineage import materialize, make_run_path
from tabloom.plans.skew import lookup_join
from tabloom.sources.catalog import load_table
from tabloom.sources.snapshots import write_table

MAX_EVENTS_PER_TASK = 500_000

# An event is an existing ``slot`` or a ``book`` or ``cancel`` request. Slots have a null timestamp, so they sort first.
Event = dict[str, Any]
DECISION_SCHEMA = "id bigint, outcome string, slot_id bigint"
MOVE_SCHEMA = """
    oke string, crew_position string, day int, requested_at timestamp_ntz, id bigint, kind string,
    tab_number bigint, outcome string, returns_kind string, returns_id bigint"""
OFFER_SCHEMA = (
    f"oke string, crew_position string, day int, tab_number bigint, {DECISION_SCHEMA}"
)
HOLDER = ["oke", "tab_number"]
POOL = ["oke", "crew_position", "day"]


class UserBookings:
    """The slots booked by one user in one unit, keyed by day. Slot values are opaque to this class."""

    def __init__(self) -> None:
        self.days: dict[int, list] = {}
        self.count = 0

    def add(self, day: int, slot: Any) -> None:
        """Record a booked slot for the given day."""
        self.days.setdefault(day, []).append(slot)
        self.count += 1

    def release(self, day: int) -> list:
        """Remove and return all slots booked for the given day."""
        slots = self.days.pop(day, [])
        self.count -= len(slots)
        return slots

    def objection(self, day: int, position: str) -> str | None:
        """Return the first per-user rule that booking the day would violate, or None."""
        if day in self.days:
            return "already_booked"
        if self.count >= POSITION_QUOTAS.get(position, DEFAULT_QUOTA):
            return "quota"
        if any(
            day + first in self.days and day + second in self.days
            for first, second in CONSECUTIVE_DAY_OFFSETS
        ):
            return "three_in_row"
        return None


def replay_requests(
    requests: DataFrame,
    slots: DataFrame,
    max_events_per_task: int = MAX_EVENTS_PER_TASK,
) -> DataFrame:
    """Add an ``outcome`` to each request, and a ``slot_id`` to those that are ``booked``."""
    common_cols = [
        "oke",
        "crew_position",
        "tab_number",
        F.unix_date(parse_date("slot_date")).alias("day"),
    ]
    request_events = requests.select(
        *common_cols, "requested_at", F.col("request_id").alias("id"), "kind"
    ).dropna()
    slot_events = slots.select(*common_cols, "id", F.lit("slot").alias("kind")).dropna(
        subset=["oke", "day"]
    )
    events = materialize(union_all([request_events, slot_events]))

    large_units = (
        events.groupBy("oke")
        .count()
        .where(F.col("count") > max_events_per_task)
        .select("oke")
    )
    if large_units.isEmpty():
        decisions = _replay(events, ["oke"], _replay_unit_events, DECISION_SCHEMA)
    else:
        large_units = materialize(large_units)
        small_unit_decisions = _replay(
            lookup_join(events, large_units, "oke", "anti"),
            ["oke"],
            _replay_unit_events,
            DECISION_SCHEMA,
        )
        decisions = small_unit_decisions.unionByName(
            _replay_iteratively(
                materialize(lookup_join(events, large_units, "oke", "semi"))
            )
        )

    is_unknown_user = (
        F.col("tab_number").isNull()
        | F.col("oke").isNull()
        | F.col("crew_position").isNull()
    )
    outcome = F.coalesce(
        "outcome", F.when(is_unknown_user, "unknown_user").otherwise("bad_date")
    )
    processed_requests = requests.join(
        decisions.withColumnRenamed("id", "request_id"), "request_id", "left"
    )
    return processed_requests.withColumn("outcome", outcome)


def apply_booking_decisions(
    slots: DataFrame, processed_requests: DataFrame
) -> DataFrame:
    """Return the slot table with cancelled slots cleared and active bookings applied."""
    booking_keys = ["oke", "tab_number", "slot_date"]
    booking_cols = [*HOLDER_COLUMNS, "remark"]
    outcome = F.col("outcome")
    order_key = F.struct(*REQUEST_ORDER)
    last_cancel = F.col("last_cancel")
    cancelled = (
        processed_requests.where(outcome == "cancelled")
        .groupBy(*booking_keys)
        .agg(F.max(order_key).alias("last_cancel"))
    )
    booked = lookup_join(
        processed_requests.where(outcome == "booked"), cancelled, booking_keys
    )
    latest_bookings = (
        nullify_columns(booked, booking_cols, where=last_cancel > order_key)
        .groupBy(F.col("slot_id").alias("id"))
        .agg(F.max_by(F.struct(*booking_cols), order_key).alias("last"))
    )
    cleared_slots = nullify_columns(
        lookup_join(slots, cancelled, booking_keys),
        booking_cols,
        where=last_cancel.isNotNull(),
    )
    return apply_updates(
        cleared_slots, latest_bookings.select("id", "last.*"), "id"
    ).select(*slots.columns)


@job
def day_off_booking_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay bookings and cancellations under capacity, quota and consecutive-day limits, and write ``day_off``."""
    slots = load_table(spark, data_dir, "day_off")
    processed_requests = materialize(
        replay_requests(load_slot_requests(spark, data_dir, "book", "cancel"), slots)
    )
    write_table(
        apply_booking_decisions(slots, processed_requests),
        f"{out_dir or make_run_path(spark, 'day-off')}/day_off",
    )
    return processed_requests.select("request_id", "outcome", "slot_id")


def _replay(
    events: DataFrame,
    by: Sequence[str],
    decide: Callable[[Iterable[Event]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Stream each group's events through ``decide`` in time order, without loading the whole group into memory."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        results = (
            result
            for _, group in groupby(rows, itemgetter(*by))
            for result in decide(group)
        )
        for chunk in batched(results, 10_000):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    sorted_events = events.repartition(*by).sortWithinPartitions(
        *by, "requested_at", "id"
    )
    # Converting timestamps to Python objects is slow, so drop the column unless the output schema needs it.
    return (
        sorted_events
        if "requested_at" in arrow_schema.names
        else sorted_events.drop("requested_at")
    ).mapInArrow(process_partition, schema)


def _replay_unit_events(events: Iterable[Event]) -> Iterator[dict]:
    bookings_by_holder = defaultdict(UserBookings)
    pools = defaultdict(list)
    for event in events:
        day = event["day"]
        position = event["crew_position"]
        bookings = bookings_by_holder[event["tab_number"]]
        free_slots = pools[day, position]
        if event["kind"] == "slot" and event["tab_number"] is None:
            heapq.heappush(free_slots, event["id"])
        elif event["kind"] == "slot":
            bookings.add(day, (free_slots, event["id"]))
        elif event["kind"] == "cancel":
            released = bookings.release(day)
            for pool, slot_id in released:
                heapq.heappush(pool, slot_id)
            yield {
                "id": event["id"],
                "outcome": "cancelled" if released else "not_held",
            }
        elif rejection_reason := bookings.objection(day, position) or (
            None if free_slots else "full"
        ):
            yield {"id": event["id"], "outcome": rejection_reason}
        else:
            bookings.add(day, (free_slots, free_slots[0]))
            yield {
                "id": event["id"],
                "outcome": "booked",
                "slot_id": heapq.heappop(free_slots),
            }


@dataclass(frozen=True)
class _IncrementalTable:
    """A materialized table with an overlay that replaces individual groups without rewriting the others."""

    by: list[str]
    original: DataFrame
    groups: DataFrame | None = None
    revisions: DataFrame | None = None

    @property
    def rows(self) -> DataFrame:
        if self.groups is None:
            return self.original
        return lookup_join(self.original, self.groups, self.by, "anti").unionByName(
            self.revisions
        )

    def revised(self, groups: DataFrame, rows: DataFrame) -> _IncrementalTable:
        if self.groups is not None:
            rows = materialize(
                lookup_join(self.revisions, groups, self.by, "anti").unionByName(rows)
            )
            groups = materialize(self.groups.union(groups).distinct())
        return replace(self, groups=groups, revisions=rows)


def _replay_iteratively(events: DataFrame) -> DataFrame:
    free_slots = events.where(F.col("tab_number").isNull())
    holder_events = events.where(F.col("tab_number").isNotNull())
    outcome = F.col("outcome")
    has_capacity = F.col("slot_id").isNotNull()
    is_inconsistent = F.when(has_capacity, outcome == "full").otherwise(
        outcome == "booked"
    )

    def filter_to_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
        return lookup_join(rows, groups, groups.columns, "semi")

    def replay_holders(events_with_estimates: DataFrame) -> DataFrame:
        return materialize(
            _replay(events_with_estimates, HOLDER, _replay_holder_events, MOVE_SCHEMA)
        )

    def replay_pools(pool_events: DataFrame) -> DataFrame:
        return materialize(_replay(pool_events, POOL, _offer_slots, OFFER_SCHEMA))

    moves = _IncrementalTable(
        HOLDER, replay_holders(holder_events.withColumn("has_room", F.lit(True)))
    )
    latest_offers = replay_pools(union_all([moves.rows, free_slots]))
    offers = _IncrementalTable(POOL, latest_offers)
    while not (
        stale_holders := materialize(
            latest_offers.where(is_inconsistent).select(*HOLDER).distinct()
        )
    ).isEmpty():
        estimates = filter_to_groups(offers.rows, stale_holders).select(
            "id", has_capacity.alias("has_room")
        )
        old_moves = filter_to_groups(moves.rows, stale_holders)
        new_moves = replay_holders(
            filter_to_groups(holder_events, stale_holders).join(estimates, "id", "left")
        )
        changed_moves = (
            old_moves.unionByName(new_moves)
            .groupBy(*new_moves.columns)
            .count()
            .where(F.col("count") == 1)
        )
        stale_pools = materialize(changed_moves.select(*POOL).distinct())
        moves = moves.revised(stale_holders, new_moves)
        latest_offers = replay_pools(
            filter_to_groups(union_all([moves.rows, free_slots]), stale_pools)
        )
        offers = offers.revised(stale_pools, latest_offers)
    return offers.rows.select(
        "id", "outcome", F.when(outcome == "booked", F.col("slot_id")).alias("slot_id")
    )


def _replay_holder_events(events: Iterable[Event]) -> Iterator[dict]:
    """Yield one holder's requests with their outcomes, plus a ``return`` event for each released slot or booking."""
    bookings = UserBookings()
    for event in events:
        day = event["day"]
        if event["kind"] == "slot":
            bookings.add(day, event)
        elif event["kind"] == "cancel":
            released = bookings.release(day)
            yield {**event, "outcome": "cancelled" if released else "not_held"}
            for booking in released:
                return_fields = {
                    "kind": "return",
                    "returns_kind": booking["kind"],
                    "returns_id": booking["id"],
                }
                yield {
                    **event,
                    **return_fields,
                    "crew_position": booking["crew_position"],
                }
        else:
            outcome = bookings.objection(day, event["crew_position"]) or (
                "booked" if event["has_room"] else "full"
            )
            if outcome == "booked":
                bookings.add(day, event)
            yield {**event, "outcome": outcome}


def _offer_slots(moves: Iterable[Event]) -> Iterator[dict]:
    """Yield each request in a pool with the lowest free slot ID, allocating it to bookings that pass per-user rules."""
    free_slots: list[int] = []
    slot_by_request: dict[int, int] = {}
    for move in moves:
        if move["kind"] == "slot":
            heapq.heappush(free_slots, move["id"])
        elif move["kind"] == "return":
            slot_id = (
                move["returns_id"]
                if move["returns_kind"] == "slot"
                else slot_by_request.pop(move["returns_id"], None)
            )
            if slot_id is not None:
                heapq.heappush(free_slots, slot_id)
        else:
            yield {**move, "slot_id": free_slots[0] if free_slots else None}
            if free_slots and move["outcome"] in ("booked", "full"):
                slot_by_request[move["id"]] = heapq.heappop(free_slots)
