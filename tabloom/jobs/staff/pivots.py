"""Staff pivot tables computed with user-defined Python aggregates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tabloom.jobs import job
from tabloom.jobs.staff.records import filter_datasets, load_staff, clean_text_columns
from tabloom.operators.aggregates import (
    CustomAggregate,
    AggregateSpecs,
    pivot_with_aggregates,
)


class GiniState(NamedTuple):
    """Partial aggregate for the Gini coefficient: count, sum and sum of absolute pairwise differences."""

    size: int
    total: float
    differences: float

    @staticmethod
    def of(values: Sequence[float], counts: Sequence[int]) -> GiniState:
        return reduce(
            GiniState.below,
            (
                GiniState(count, value * count, 0)
                for value, count in zip(values, counts)
            ),
        )

    def below(self, other: GiniState) -> GiniState:
        """Merge with ``other``, whose values must all be greater than this state's."""
        within_diffs = self.differences + other.differences
        between_diffs = self.size * other.total - other.size * self.total
        return GiniState(
            self.size + other.size,
            self.total + other.total,
            within_diffs + between_diffs,
        )

    def gini(self) -> float | None:
        return self.differences / (self.size * self.total) if self.total else None


class ModeState(NamedTuple):
    """Partial aggregate for the mode: the highest row count and the strings that have it, in sorted order."""

    rows: int
    texts: list[str]

    @staticmethod
    def of(texts: Sequence[str], counts: Sequence[int]) -> ModeState:
        max_count = max(counts)
        return ModeState(
            max_count,
            [text for text, count in zip(texts, counts) if count == max_count],
        )

    def before(self, other: ModeState) -> ModeState:
        """Merge with ``other``, whose strings must all sort after this state's. Ties are kept."""
        return (
            ModeState(self.rows, self.texts + other.texts)
            if self.rows == other.rows
            else max(self, other)
        )


GINI = CustomAggregate("double", GiniState.of, GiniState.below, GiniState.gini)
MOST_FREQUENT = CustomAggregate(
    "string", ModeState.of, ModeState.before, lambda state: "|".join(state.texts)
)
PAY_AND_WORKLOAD_AGGREGATES = {
    "gini": ("salary", GINI),
    "workload": ("workload", MOST_FREQUENT),
}


@job
def hr_custom_pivot(
    spark: SparkSession,
    data_dir: str,
    index: Sequence[str] = ("dept",),
    pivoted: str = "job_level",
    levels: Sequence[str] = ("junior", "middle", "senior"),
    cells: AggregateSpecs = PAY_AND_WORKLOAD_AGGREGATES,
) -> DataFrame:
    """Pivot the churn training data with Python aggregates, by default salary Gini coefficient and workload mode.

    Rows with a null in any ``index`` column are dropped. The ``all_`` columns aggregate over all levels.
    """
    staff = clean_text_columns(
        filter_datasets(load_staff(spark, data_dir), "train_quit")
    ).dropna(subset=list(index))
    return pivot_with_aggregates(staff, index, pivoted, levels, cells)
