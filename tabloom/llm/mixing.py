"""Mix sources to target weights by upsampling and downsampling their documents, using only built-in Spark functions.

A source's sampling rate is its target size divided by its actual size. Each of its documents is emitted
``floor(rate)`` times, plus once more if a seeded hash of the document is below the rate's fractional part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import ColumnLike, column
from tabloom.llm.columns import deterministic_uniform
from tabloom.plans.lineage import materialize
from tabloom.plans.ordering import with_row_number, with_running_totals
from tabloom.plans.skew import join_group_stats


def compute_source_sizes(
    docs: DataFrame, size: ColumnLike, source: ColumnLike = "source"
) -> DataFrame:
    """Return the total ``source_size`` per ``source``. Null sources form their own group; null sizes count as 0."""
    doc_sizes = docs.select(column(source).alias("source"), column(size).alias("size"))
    return materialize(
        doc_sizes.groupBy("source").agg(
            F.zeroifnull(F.sum("size")).alias("source_size")
        )
    )


def with_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted in code point order with nulls last."""
    numbered = with_row_number(
        sources.select("source", "source_size"), [F.asc_nulls_last("source")], "place"
    )
    weight = F.lit([float(weight) for weight in weights])[
        ((F.col("place") - 1) % len(weights)).cast("int")
    ]
    return materialize(numbered.select("source", "source_size", weight.alias("weight")))


def compute_repetition_rates(
    sources: DataFrame, budget_ratio: float, max_rate: float
) -> DataFrame:
    """Return ``source``, ``source_size`` and ``weight`` with each source's ``target`` size and sampling ``rate``.

    A budget of ``budget_ratio`` times the total size is allocated by weight. Each target is capped at ``max_rate``
    times its source's size, and the excess is redistributed to the other sources until none exceeds its cap.
    Sources with zero size or without a positive weight get a target of 0.
    """
    sources = sources.select(
        "source", "source_size", F.greatest("weight", F.lit(0.0)).alias("weight")
    )
    cap = F.col("source_size") * float(max_rate)
    # Water-filling: sources reach their caps in this order. Assuming all earlier sources are capped, each row gives
    # a candidate allocation per unit of weight for the remaining budget; the true allocation is the maximum.
    sort_keys = [F.try_divide(cap, "weight"), "source"]
    sum_columns = {
        "size": "source_size",
        "filled": F.when(F.col("weight") > 0, cap).otherwise(0),
        "spent": "weight",
    }
    remaining_budget = F.col("size_total") * float(budget_ratio) - (
        F.col("filled") - cap
    )
    remaining_weight = F.col("spent_total") - F.col("spent") + F.col("weight")
    running_totals = with_running_totals(sources, sort_keys, sum_columns).filter(
        F.col("weight") > 0
    )
    size_per_weight = running_totals.agg(
        F.zeroifnull(F.max(remaining_budget / remaining_weight))
    ).first()[0]

    targets = sources.withColumn(
        "target", F.least(F.col("weight") * size_per_weight, cap)
    )
    return targets.withColumn(
        "rate", F.zeroifnull(F.try_divide("target", "source_size"))
    )


def get_sampling_key(
    id_column: ColumnLike = "doc_id", text: ColumnLike = "text"
) -> Column:
    """Return a document's sampling key: the hash of its id, or of its text if the id is null."""
    return F.when(column(id_column).isNull(), F.xxhash64(column(text))).otherwise(
        F.xxhash64(column(id_column))
    )


def resample_documents(
    docs: DataFrame,
    rates: DataFrame,
    key: ColumnLike,
    source: ColumnLike = "source",
    seed: int = 0,
) -> DataFrame:
    """Resample the rows of ``docs`` at their source's ``rate``, preserving all columns.

    A source meets its target in expectation; a small source with a few long documents may deviate widely.
    Rows with equal keys get the same random value regardless of their text or its length, so reruns are
    deterministic. Rows whose source has no rate are dropped, and empty input gives empty output. Documents are
    shuffled only if ``rates`` is too large to broadcast, in which case large sources are salted.
    """
    # Pack each row into a struct so its columns cannot collide with the ones added here.
    rows = docs.select(
        F.struct("*").alias("row"),
        column(source).alias("source"),
        column(key).alias("key"),
    )
    rows_with_rate = join_group_stats(rows, rates.select("source", "rate"), ["source"])
    n_copies = F.floor("rate").cast("int") + (
        deterministic_uniform(seed, "key") < F.col("rate") % 1
    ).cast("int")
    return rows_with_rate.select(
        "row", F.explode(F.array_repeat(F.lit(0), n_copies))
    ).select("row.*")
