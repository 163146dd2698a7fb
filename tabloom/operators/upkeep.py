"""Bulk inserts, updates, upserts and deletes for keyed tables. Functions return new DataFrames and never mutate.

To update a stored table without a full rewrite, see ``sources.buckets``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.plans.lineage import materialize
from tabloom.plans.ordering import with_row_number

CONFLICT_MESSAGE = "The changes hold different rows for the {} {}"


def append_with_ids(
    df: DataFrame,
    new_rows: DataFrame,
    order_by: Sequence[str],
    key: str = "id",
    last_id: int | None = None,
) -> DataFrame:
    """Return ``new_rows`` ready to append, with consecutive ids starting after ``last_id``.

    ``last_id`` defaults to the maximum key in ``df``, or 0. Columns missing from ``new_rows`` are filled with null.
    """
    id_offset = (df.agg(F.max(key)).first()[0] or 0) if last_id is None else last_id
    numbered_df = (
        with_row_number(new_rows, order_by, key)
        .drop(f"{key}_total")
        .withColumn(key, F.col(key) + id_offset)
    )
    return df.limit(0).unionByName(numbered_df, allowMissingColumns=True)


def apply_updates(
    df: DataFrame, changes: DataFrame, key: str, upsert: bool = False
) -> DataFrame:
    """Update rows by key, overwriting every column present in ``changes``, even with nulls.

    Unmatched keys are ignored unless ``upsert`` is set. ``origin`` marks rows as ``kept``, ``replaced`` or
    ``inserted``. Identical changes are deduplicated, and conflicting changes for a key fail the job.
    """
    update_cols = [name for name in changes.columns if name != key]
    payload = F.struct(*update_cols)
    conflict_error = F.raise_error(
        F.format_string(CONFLICT_MESSAGE.format(key, "%s"), F.col(key).cast("string"))
    )
    unique_payload = F.when(F.min(payload) == F.max(payload), F.min(payload)).otherwise(
        conflict_error
    )
    updates = changes.groupBy(key).agg(unique_payload.alias("_new"))
    merged_df = df.withColumn("_stored", F.lit(True)).join(
        updates, key, "full" if upsert else "left"
    )
    has_no_update = F.col("_new").isNull()
    values = {
        name: F.when(has_no_update, F.col(name)).otherwise(F.col("_new")[name])
        for name in update_cols
    }
    origin = (
        F.when(has_no_update, "kept")
        .when(F.col("_stored"), "replaced")
        .otherwise("inserted")
    )
    return merged_df.withColumns(values).select(*df.columns, origin.alias("origin"))


def deduplicate_changes(
    changes: DataFrame, key: str, key_agg: Column
) -> tuple[DataFrame, Any]:
    """Return the materialized distinct changes and the result of ``key_agg``, computed while validating the keys.

    Raises ``ValueError`` eagerly if a key is null or has conflicting rows.
    """
    deduped_df = materialize(changes.distinct())
    is_invalid = (F.col("count") > 1) | F.col(key).isNull()
    bad_key, result = (
        deduped_df.groupBy(key)
        .count()
        .agg(F.min(F.when(is_invalid, F.struct(key))), key_agg)
        .first()
    )
    if bad_key is not None:
        raise ValueError(
            f"A change has no {key}"
            if bad_key[0] is None
            else CONFLICT_MESSAGE.format(key, bad_key[0])
        )
    return deduped_df, result


def latest_field_changes(
    changes: DataFrame, key: str, fields: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Compact a change log of ``field_name`` and ``new_value`` to one row per key.

    Each ``<field>_change`` is a struct of the ``moment`` (the ``order_by`` columns) and ``value`` of the field's
    latest change. The structs compare by ``moment`` first, so duplicates and arrival order do not affect the result.
    """
    change = F.struct(
        F.struct(*order_by).alias("moment"), F.col("new_value").alias("value")
    )
    return (
        changes.filter(F.col("field_name").isin(*fields))
        .groupBy(key)
        .agg(
            *[
                F.max(F.when(F.col("field_name") == field, change)).alias(
                    f"{field}_change"
                )
                for field in fields
            ]
        )
    )


def nullify_columns(
    df: DataFrame, columns: Sequence[str], where: Column | None = None
) -> DataFrame:
    """Set ``columns`` to null in all rows, or only in rows matching ``where``."""
    condition = F.lit(True) if where is None else where
    return df.withColumns(
        {name: F.when(condition, None).otherwise(F.col(name)) for name in columns}
    )


def delete_by_key(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Remove the rows whose key is in ``keys``."""
    return df.join(keys.select(key).distinct(), key, "anti")


def add_column(df: DataFrame, name: str, data_type: str) -> DataFrame:
    """Add a null column of the given type, unless the column already exists."""
    return (
        df if name in df.columns else df.withColumn(name, F.lit(None).cast(data_type))
    )


def dedupe_keep_min_id(df: DataFrame, content_col: str, key: str = "id") -> DataFrame:
    """Deduplicate on ``content_col``, keeping the row with the lowest key and adding a ``copies_removed`` count.

    Uses an aggregation rather than a window so that duplicates are combined map-side before the shuffle.
    """
    other_cols = [name for name in df.columns if name != content_col]
    return (
        df.groupBy(content_col)
        .agg(
            F.min_by(F.struct(*other_cols), key).alias("_oldest"),
            (F.count("*") - 1).alias("copies_removed"),
        )
        .select(content_col, "_oldest.*", "copies_removed")
        .select(*df.columns, "copies_removed")
    )
