from __future__ import annotations

from collections import defaultdict
from datetime import datetime
from functools import cache

from tests.support import records


def load_sorted_requests(data_dir: str, *kinds: str) -> list[dict]:
    requests_by_id = {
        row["request_id"]: row
        for row in records(data_dir, "crew_requests")
        if row["kind"] in kinds
    }
    return sorted(
        requests_by_id.values(),
        key=lambda row: (row["requested_at"], row["request_id"]),
    )


@cache
def day_number(text: str | None) -> int | None:
    try:
        day = datetime.strptime(text or "", "%d.%m.%Y")
    except ValueError:
        return None
    return day.toordinal() if f"{day:%d.%m.%Y}" == text else None


def crew_apply_changes(data_dir: str) -> list[tuple]:
    users = {row["user_id"]: row for row in records(data_dir, "crew")}
    for request in load_sorted_requests(data_dir, "add", "set", "delete"):
        user_id = request["user_id"]
        field = request["field_name"]
        value = request["new_value"]
        if request["kind"] == "delete":
            users.pop(user_id, None)
        elif (user_id in users) == (request["kind"] == "set"):
            user = users.setdefault(user_id, {"user_id": user_id})
            if field in (
                "surname",
                "first_name",
                "city",
                "last_date",
                "crew_position",
                "oke",
            ):
                user[field] = value
            elif field in ("messaging", "plan_notify") and value in ("0", "1", None):
                user[field] = value and int(value)
    output_cols = "user_id surname first_name city last_date tab_number messaging plan_notify crew_position oke".split()
    return [tuple(map(user.get, output_cols)) for user in users.values()]


def process_request(
    request: dict, user: dict, unit_slots: list[dict]
) -> tuple[str, int | None]:
    """Apply one request to the unit's slots in place and return its status and the booked slot id, if any."""
    day = day_number(request["slot_date"])
    if day is None:
        return "bad_date", None
    user_slots = [
        slot for slot in unit_slots if slot["tab_number"] == user["tab_number"]
    ]
    booked_days = [day_number(slot["slot_date"]) for slot in user_slots]
    if request["kind"] == "cancel":
        for slot in user_slots:
            if slot["slot_date"] == request["slot_date"]:
                slot.update(tab_number=None, surname=None, first_name=None, remark=None)
        return "cancelled" if day in booked_days else "not_held", None
    if day in booked_days:
        return "already_booked", None
    if len(booked_days) >= (6 if user["crew_position"] == "ИПБ" else 3):
        return "quota", None
    if any(
        {start, start + 1, start + 2} <= {day, *booked_days}
        for start in range(day - 2, day + 1)
    ):
        return "three_in_row", None
    free_slot_key = (None, request["slot_date"], user["crew_position"])
    for slot in unit_slots:
        if (
            slot["tab_number"],
            slot["slot_date"],
            slot["crew_position"],
        ) == free_slot_key:
            user_fields = {
                name: user[name] for name in ("tab_number", "surname", "first_name")
            }
            slot.update(user_fields, remark=request["remark"])
            return "booked", slot["id"]
    return "full", None


def replay_requests(data_dir: str) -> tuple[list[tuple], list[tuple]]:
    """Replay booking and cancellation requests in order and return the decisions and the final slot state."""
    slots = sorted(records(data_dir, "day_off"), key=lambda slot: slot["id"])
    users = {row["user_id"]: row for row in records(data_dir, "crew")}
    slots_by_unit = defaultdict(list)
    for slot in slots:
        if day_number(slot["slot_date"]):
            slots_by_unit[slot["oke"]].append(slot)
    decisions = []
    for request in load_sorted_requests(data_dir, "book", "cancel"):
        user = users.get(request["user_id"], {})
        is_known_user = None not in map(
            user.get, ("tab_number", "oke", "crew_position")
        )
        decision = (
            process_request(request, user, slots_by_unit[user["oke"]])
            if is_known_user
            else ("unknown_user", None)
        )
        decisions.append((request["request_id"], *decision))
    return decisions, [tuple(slot.values()) for slot in slots]


def day_off_booking_replay(data_dir: str) -> list[tuple]:
    return replay_requests(data_dir)[0]
