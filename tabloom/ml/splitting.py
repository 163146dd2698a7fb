"""Stratified holdout splits and cross-validation folds with exact class proportions.

Rows are assigned in the order of a seeded hash of their key, so the result does not depend on row order
or partitioning, and the rows of a recomputed partition stay in the same splits.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.operators.ranking import shuffled_order
from tabloom.plans.lineage import materialize
from tabloom.plans.ordering import with_row_number
from tabloom.plans.skew import join_group_stats

TRAIN = "train"


def stratified_split(
    df: DataFrame,
    key_cols: Sequence[str],
    stratify: str | None,
    holdout_fractions: Mapping[str, float],
    num_folds: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Add ``split_name`` and, for ``train`` rows, a zero-based ``fold``. ``key_cols`` must uniquely identify a row.

    Each holdout gets its fraction of every class, rounded to the nearest row, and ``train`` gets the rest.
    Within a class, fold sizes differ by at most one.
    """
    numbered_df = with_row_number(
        df, shuffled_order(key_cols, seed), "_turn", by=[stratify] if stratify else []
    )
    row_number = F.col("_turn")
    cutoffs = [
        F.floor(F.col("_turn_total") * fraction + 0.5)
        for fraction in accumulate(holdout_fractions.values())
    ]
    split_name = F.coalesce(
        *[
            F.when(row_number <= cutoff, name)
            for name, cutoff in zip(holdout_fractions, cutoffs)
        ],
        F.lit(TRAIN),
    )
    fold = F.when(split_name == TRAIN, (row_number - 1) % num_folds).cast("int")
    return materialize(
        numbered_df.withColumns({"split_name": split_name, "fold": fold}).drop(
            "_turn", "_turn_total"
        )
    )


def assign_folds(
    df: DataFrame,
    key_cols: Sequence[str],
    num_folds: int = 5,
    stratify: str | None = None,
    seed: int = 42,
) -> DataFrame:
    """Randomly assign each row a zero-based ``fold``, optionally stratified."""
    return stratified_split(df, key_cols, stratify, {}, num_folds, seed).drop(
        "split_name"
    )


def filter_split(df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.filter(F.col("split_name") == split_name)


def compute_class_weights(train: DataFrame, label: str) -> DataFrame:
    """Return the balanced ``class_weight`` for each class, along with the overall ``negatives_per_positive`` ratio."""
    counts_df = train.groupBy(label).count()
    negatives, positives = (
        F.sum(F.when(F.col(label) == value, F.col("count")).otherwise(0))
        for value in (0, 1)
    )
    stats_df = counts_df.agg(
        F.avg("count").alias("even_count"),
        F.try_divide(negatives, positives).alias("negatives_per_positive"),
    )
    return join_group_stats(counts_df, stats_df, ()).select(
        label,
        (F.col("even_count") / F.col("count")).alias("class_weight"),
        "negatives_per_positive",
    )
