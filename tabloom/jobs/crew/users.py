"""Change log merging and schema evolution for the registered users table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.jobs import job
from tabloom.operators.joins import flag_existing_keys
from tabloom.operators.ranking import get_latest_rows
from tabloom.operators.sets import union_splits, union_all
from tabloom.operators.upkeep import add_column, delete_by_key, latest_field_changes
from tabloom.plans.concurrency import run_concurrently
from tabloom.plans.lineage import materialize, make_run_path
from tabloom.plans.ordering import with_running_totals
from tabloom.plans.skew import join_group_stats
from tabloom.sources.catalog import load_table
from tabloom.sources.delimited import write_csv
from tabloom.sources.snapshots import (
    ensure_table,
    read_table,
    write_table,
    write_tables,
)

REQUEST_ORDER = ("requested_at", "request_id")
TEXT_FIELDS = ("surname", "first_name", "city", "last_date", "crew_position", "oke")
FLAG_FIELDS = ("messaging", "plan_notify")
FIELD_TYPES = {
    **dict.fromkeys(TEXT_FIELDS, "string"),
    **dict.fromkeys(FLAG_FIELDS, "int"),
}


def apply_change_log(
    crew: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply all ``add``, ``set`` and ``delete`` requests, returning the new snapshot and the rejected requests.

    Requests are not replayed sequentially. Each user's base row is either the existing row or the first ``add``
    after the last ``delete``. The latest subsequent ``set`` for each field is then applied to it.
    """
    kind, inserted_at = F.col("kind"), F.col("since")
    inserts = materialize(_find_effective_inserts(crew, requests))
    initial_values = [
        F.when(
            (F.col("field_name") == name) & _is_valid_update(),
            F.col("new_value").try_cast(data_type),
        ).alias(name)
        for name, data_type in FIELD_TYPES.items()
    ]
    new_users = inserts.filter("survives").select(
        "user_id", *initial_values, F.struct(*REQUEST_ORDER).alias("since")
    )
    users = union_all(
        [delete_by_key(crew, requests.filter(kind == "delete"), "user_id"), new_users]
    )

    updates = requests.filter((kind == "set") & _is_valid_update())
    latest_changes = latest_field_changes(
        updates, "user_id", list(FIELD_TYPES), REQUEST_ORDER
    )
    final_values = {}
    for name, data_type in FIELD_TYPES.items():
        change = F.col(f"{name}_change")
        should_apply = change.isNotNull() & (
            inserted_at.isNull() | (change["moment"] > inserted_at)
        )
        final_values[name] = F.when(
            should_apply, change["value"].cast(data_type)
        ).otherwise(F.col(name))
    snapshot = (
        users.join(latest_changes, "user_id", "left")
        .withColumns(final_values)
        .select(*crew.columns)
    )
    return snapshot, _find_rejected_requests(requests, inserts)


@job
def crew_apply_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge inserts, field updates and deletes into a new ``crew`` snapshot; write rejects to ``set_aside``."""
    crew = load_table(spark, data_dir, "crew")
    requests = load_table(spark, data_dir, "crew_requests")
    snapshot, rejected_requests = apply_change_log(crew, requests)
    written_tables = write_tables(
        out_dir or make_run_path(spark, "crew"),
        {"crew": snapshot, "set_aside": rejected_requests},
    )
    return written_tables["crew"].select(
        "user_id",
        "surname",
        "first_name",
        "city",
        "last_date",
        "tab_number",
        *FLAG_FIELDS,
        "crew_position",
        "oke",
    )


def extend_crew_table(
    crew: DataFrame,
    column_name: str,
    data_type: str,
    new_users: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Add a column to the stored ``crew`` table and append users not yet in it, without rewriting existing rows.

    Also exports the full table as ``crew_csv`` and writes a ``summary`` with the user count and three newest users.
    """
    spark, path = crew.sparkSession, f"{out_dir}/crew"
    existing_users = add_column(ensure_table(crew, path), column_name, data_type)
    write_table(
        union_all(
            [
                existing_users.limit(0),
                delete_by_key(new_users, existing_users, "user_id"),
            ]
        ),
        path,
        "append",
    )
    all_users = read_table(spark, path)
    latest_users = get_latest_rows(
        all_users.select("user_id", "surname", "first_name"), "user_id", 3
    )
    summary = join_group_stats(
        latest_users, all_users.agg(F.count("*").alias("user_count")), ()
    )
    run_concurrently(
        spark,
        lambda: write_csv(all_users, f"{out_dir}/crew_csv"),
        lambda: write_table(summary, f"{out_dir}/summary"),
    )
    return all_users


def _is_valid_update() -> Column:
    field = F.col("field_name")
    value = F.col("new_value")
    is_valid_flag = field.isin(*FLAG_FIELDS) & (value.isNull() | value.isin("0", "1"))
    return field.isNotNull() & (field.isin(*TEXT_FIELDS) | is_valid_flag)


def _find_effective_inserts(crew: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the ``add`` requests that insert a row: the first after each delete, or the first for a new user."""
    kind = F.col("kind")
    events = (
        requests.filter(kind.isin("add", "delete"))
        .drop("slot_date", "remark")
        .distinct()
    )
    with_delete_counts = with_running_totals(
        events,
        REQUEST_ORDER,
        {"deletes": (kind == "delete").cast("int")},
        by=["user_id"],
    )
    first_adds = (
        with_delete_counts.filter(kind == "add")
        .groupBy(
            "user_id",
            "deletes",
            (F.col("deletes") == F.col("deletes_total")).alias("survives"),
        )
        .agg(F.min(F.struct(*REQUEST_ORDER, "field_name", "new_value")).alias("first"))
    )
    flagged_adds = flag_existing_keys(first_adds, crew, "user_id", "stored")
    return flagged_adds.filter((F.col("deletes") > 0) | ~F.col("stored")).select(
        "user_id", "survives", "first.*"
    )


def _find_rejected_requests(requests: DataFrame, inserts: DataFrame) -> DataFrame:
    kind, field = F.col("kind"), F.col("field_name")
    invalid_requests = requests.filter(
        ((kind == "set") | ((kind == "add") & field.isNotNull())) & ~_is_valid_update()
    ).distinct()
    is_known_field = F.coalesce(field.isin(*FIELD_TYPES), F.lit(False))
    rejected_by_reason = {
        "already_present": delete_by_key(
            requests.filter(kind == "add").distinct(), inserts, "request_id"
        ),
        "bad_field": invalid_requests.filter(~is_known_field),
        "bad_value": invalid_requests.filter(is_known_field),
    }
    return union_splits(rejected_by_reason, "reason")
