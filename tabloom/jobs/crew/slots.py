"""Day-off slot jobs: availability, bookings, slot assignment and monthly rollover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabloom.functions.columns import any_of
from tabloom.functions.dates import format_day, parse_date
from tabloom.functions.numbers import lookup_value
from tabloom.jobs import job
from tabloom.jobs.crew.rules import (
    HOLDER_COLUMNS,
    POOL_KEY,
    POSITION_QUOTAS,
    DEFAULT_QUOTA,
    CONSECUTIVE_DAY_OFFSETS,
    load_slot_requests,
)
from tabloom.jobs.crew.users import REQUEST_ORDER
from tabloom.operators.cleaning import project
from tabloom.operators.sets import union_all
from tabloom.operators.upkeep import apply_updates, nullify_columns
from tabloom.plans.concurrency import run_concurrently
from tabloom.plans.lineage import materialize, make_run_path
from tabloom.plans.ordering import with_row_number
from tabloom.plans.sizing import create_local_df
from tabloom.plans.skew import lookup_join
from tabloom.sources.catalog import SCHEMAS, load_table
from tabloom.sources.delimited import write_csv
from tabloom.sources.json_records import explode_json_map
from tabloom.sources.snapshots import read_table, write_table

# Maps column names to the CSV headers used in the planners' report.
REPORT_HEADERS = {
    "slot_date": "Дата",
    "oke": "Локация",
    "tab_number": "Табельный",
    "surname": "Фамилия",
    "first_name": "Имя",
    "crew_position": "Должность",
    "remark": "Коммент",
}
# Bookings whose remark contains this marker are excluded from the planners' report.
HIDDEN_MARKER = "1"
TEMPLATE_SCHEMA = "date string, oke string, position string"


@job
def day_off_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count free and booked slots per unit, position and date, and the valid dates that still have a free slot."""
    is_available = F.col("calendar_date").isNotNull() & (F.col("free_slots") > 0)
    return (
        load_table(spark, data_dir, "day_off")
        .groupBy("oke", "crew_position", "slot_date")
        .agg(
            parse_date("slot_date").alias("calendar_date"),
            F.count_if(_is_free()).alias("free_slots"),
            F.count("tab_number").alias("taken_slots"),
        )
        .withColumn(
            "dates_with_room",
            F.count_if(is_available).over(Window.partitionBy("oke", "crew_position")),
        )
    )


@job
def day_off_per_holder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each slot holder's booked dates, sorted and newline-separated, with the user ID to notify."""
    sorted_dates = F.transform(
        F.sort_array(F.collect_set(parse_date("slot_date"))), format_day
    )
    holders = (
        load_table(spark, data_dir, "day_off")
        .filter(~_is_free())
        .groupBy("tab_number")
        .agg(
            F.count("*").alias("held_slots"),
            F.array_join(sorted_dates, "\n").alias("booked_dates"),
        )
    )
    users = (
        load_table(spark, data_dir, "crew")
        .groupBy("tab_number")
        .agg(F.min("user_id").alias("user_id"))
    )
    return holders.join(users, "tab_number", "left")


@job
def day_off_booking_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export two CSV reports: ``bookings`` for the planners, and ``all_slots``, which includes remarks."""
    out_dir = out_dir or make_run_path(spark, "day-off-report")
    slots = load_table(spark, data_dir, "day_off").select(*REPORT_HEADERS)
    is_visible = F.col("remark").isNull() | ~F.col("remark").contains(HIDDEN_MARKER)
    bookings = slots.filter((F.col("surname") != "") & is_visible).drop("remark")
    run_concurrently(
        spark,
        lambda: write_csv(
            project(bookings, rename=REPORT_HEADERS), f"{out_dir}/bookings", bom=True
        ),
        lambda: write_csv(
            project(slots, rename=REPORT_HEADERS), f"{out_dir}/all_slots", bom=True
        ),
    )
    return bookings


@job
def day_off_request_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request independently for quota, duplicate booking, three consecutive days and availability."""
    slots = load_table(spark, data_dir, "day_off")
    booked_slots = slots.filter(~_is_free())
    # Explode each booked date to +/-2 days so a request can find nearby bookings with a single equi-join.
    nearby_bookings = (
        booked_slots.withColumn("held_day", parse_date("slot_date"))
        .withColumn("offset", F.explode(F.lit([-2, -1, 0, 1, 2])))
        .groupBy("tab_number", F.date_sub("held_day", F.col("offset")).alias("day"))
        .agg(F.collect_set("offset").alias("held_offsets"))
    )
    requests = load_slot_requests(spark, data_dir, "book")
    requests = materialize(
        requests.select(
            "request_id", "tab_number", *POOL_KEY, parse_date("slot_date").alias("day")
        )
    )
    requests = lookup_join(
        requests,
        booked_slots.groupBy("tab_number").agg(F.count("*").alias("held")),
        "tab_number",
    )
    requests = lookup_join(requests, nearby_bookings, ["tab_number", "day"])
    requests = lookup_join(
        requests,
        slots.filter(_is_free()).groupBy(*POOL_KEY).agg(F.count("*").alias("free")),
        POOL_KEY,
    )

    def has_booking_at(offset: int) -> Column:
        return F.coalesce(F.array_contains("held_offsets", offset), F.lit(False))

    checks = {
        "held_slots": F.zeroifnull("held"),
        "over_quota": F.zeroifnull("held")
        >= lookup_value("crew_position", POSITION_QUOTAS, DEFAULT_QUOTA),
        "already_booked": has_booking_at(0),
        "three_in_row": any_of(
            has_booking_at(first) & has_booking_at(second)
            for first, second in CONSECUTIVE_DAY_OFFSETS
        ),
        "free_slots": F.zeroifnull("free"),
    }
    has_required_keys = F.col("tab_number").isNotNull() & F.col("day").isNotNull()
    return requests.select(
        "request_id",
        *[
            F.when(has_required_keys, check).alias(name)
            for name, check in checks.items()
        ],
    )


def assign_slots(requests: DataFrame, slots: DataFrame) -> DataFrame:
    """Join the n-th request to the n-th free slot within each date, unit and position, adding the slot ``id``."""
    ranked_requests, ranked_slots = run_concurrently(
        slots.sparkSession,
        lambda: with_row_number(
            requests.dropna(subset=["tab_number", *POOL_KEY]),
            REQUEST_ORDER,
            "turn",
            by=POOL_KEY,
        ),
        lambda: with_row_number(
            slots.filter(_is_free()).select("id", *POOL_KEY).dropna(),
            ["id"],
            "turn",
            by=POOL_KEY,
        ),
    )
    return ranked_requests.join(ranked_slots, [*POOL_KEY, "turn"]).select(
        *requests.columns, "id"
    )


@job
def day_off_assign_slots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign the first free slot to each request and write ``day_off``; as for planners, per-user limits don't apply."""
    slots = load_table(spark, data_dir, "day_off")
    requests = materialize(
        load_slot_requests(spark, data_dir, "book").select(
            *REQUEST_ORDER, *POOL_KEY, *HOLDER_COLUMNS
        )
    )
    assignments = materialize(
        assign_slots(requests, slots).select("request_id", "id", *HOLDER_COLUMNS)
    )
    snapshot = apply_updates(slots, assignments.drop("request_id"), "id").drop("origin")
    write_table(snapshot, f"{out_dir or make_run_path(spark, 'day-off')}/day_off")
    results = requests.join(
        assignments.select("request_id", "id"), "request_id", "left"
    )
    return results.select("request_id", "tab_number", F.col("id").alias("slot_id"))


def open_next_month(
    main_templates: DataFrame,
    additional_templates: DataFrame,
    crew: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Overwrite ``day_off`` with empty slots from templates, and write ``crew`` with unit and position cleared.

    Users must then select their unit and position again. In both template DataFrames, ``value`` is a JSON
    object mapping slot IDs to date, oke and position.
    """
    spark = crew.sparkSession
    path = f"{out_dir}/day_off"

    def write_template_slots(
        templates: DataFrame, template_name: str, mode: str
    ) -> None:
        slots = explode_json_map(
            templates.select("value"), "value", "id", TEMPLATE_SCHEMA
        ).selectExpr(
            "cast(id as bigint) as id",
            "date as slot_date",
            "oke",
            "position as crew_position",
        )
        aligned_slots = union_all(
            [create_local_df(spark, [], SCHEMAS["day_off"]), slots]
        )
        write_table(
            aligned_slots.withColumn("template_name", F.lit(template_name)), path, mode
        )

    write_template_slots(main_templates, "main", "replace")
    run_concurrently(
        spark,
        lambda: write_template_slots(additional_templates, "additional", "append"),
        lambda: write_table(
            nullify_columns(crew, ["oke", "crew_position"]), f"{out_dir}/crew"
        ),
    )
    return read_table(spark, path)


@job
def open_month_from_files(
    spark: SparkSession,
    main_path: str,
    additional_path: str,
    data_dir: str,
    out_dir: str,
) -> DataFrame:
    """Open the next month from JSON template files, using the ``crew`` table in ``data_dir``."""
    main_templates, additional_templates = (
        spark.read.text(path, wholetext=True) for path in (main_path, additional_path)
    )
    return open_next_month(
        main_templates,
        additional_templates,
        load_table(spark, data_dir, "crew"),
        out_dir,
    )


def _is_free() -> Column:
    return F.col("tab_number").isNull()
