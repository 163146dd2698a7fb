"""Forward as-of join that finds each row's next event without joining it to all later events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.operators.sets import union_all
from tabloom.plans.lineage import materialize
from tabloom.plans.ordering import with_running_totals
from tabloom.plans.skew import lookup_join


def with_next_event(
    df: DataFrame,
    events_df: DataFrame,
    time_col: str,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the time of the first event in the row's group strictly after it, or null if there is none.

    Rows with a null time sort before all events. Rows and events are unioned into one timeline with a running event
    count, so finding the next event is an equi-join on that count.
    """
    event_times_df = (
        events_df.select(*by, time_col).distinct().withColumn("_is_event", F.lit(1))
    )
    timeline_df = union_all([df.withColumn("_is_event", F.lit(0)), event_times_df])
    counted_df = materialize(
        with_running_totals(
            timeline_df, [time_col, F.desc("_is_event")], {"_passed": "_is_event"}, by
        )
    )
    is_event = F.col("_is_event") == 1
    next_events_df = counted_df.filter(is_event).select(
        *by, (F.col("_passed") - 1).alias("_passed"), F.col(time_col).alias(output_col)
    )
    return lookup_join(
        counted_df.filter(~is_event), next_events_df, [*by, "_passed"]
    ).select(*df.columns, output_col)
