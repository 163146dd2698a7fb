"""Day-off booking rules and request loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.operators.joins import lookup
from tabloom.sources.catalog import load_table

# Maximum number of slots per person; instructors have a higher quota.
DEFAULT_QUOTA = 3
POSITION_QUOTAS = {"ИПБ": 6}

# Booking a date creates three consecutive days off if both days in any of these offset pairs are already booked.
CONSECUTIVE_DAY_OFFSETS = ((-2, -1), (-1, 1), (1, 2))

POOL_KEY = ("slot_date", "oke", "crew_position")
HOLDER_COLUMNS = ("tab_number", "surname", "first_name")


def load_slot_requests(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    """Load distinct requests of the given kinds, joined with the requester's employee number, name, unit and position."""
    requests = load_table(spark, data_dir, "crew_requests").filter(
        F.col("kind").isin(*kinds)
    )
    distinct_requests = requests.drop("field_name", "new_value").distinct()
    return lookup(
        distinct_requests,
        load_table(spark, data_dir, "crew"),
        "user_id",
        [*HOLDER_COLUMNS, "oke", "crew_position"],
    )
