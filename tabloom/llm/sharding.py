"""Partition documents into size-balanced shards that co-locate documents with similar metadata.

Shards are the leaves of a k-d tree over the metadata (see ``kd_tree``), so a reader filtering by source, language
or length range only needs a few of them. Texts are scanned once to compute sizes and hashes; all other steps run
on a narrow table and use only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tabloom.functions.columns import ColumnLike, column
from tabloom.llm.kd_tree import COORDINATE_BITS, TIE_BITS, build_kd_tree
from tabloom.plans.lineage import materialize
from tabloom.plans.ordering import with_row_number
from tabloom.plans.skew import join_group_stats, lookup_join
from tabloom.sources.snapshots import new_version

ROW_OVERHEAD_BYTES = 16
MAX_UNSPLIT_GROUP_FRACTION = 0.05


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[ColumnLike],
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
    whole_group_share: float = MAX_UNSPLIT_GROUP_FRACTION,
    id_column: ColumnLike = "doc_id",
    text: ColumnLike = "text",
) -> DataFrame:
    """Assign each row to a shard, returning ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``is_split``.

    Pass either ``target_bytes`` per shard or the number of ``shards``. ``slot`` is the consecutive, 0-based position
    within a shard. A row's size is the UTF-8 length of its text plus 16; null text is treated as empty. Numeric
    dimensions are ordered by value and others by hash, with null and non-finite values first. Ties are broken by
    hash, so any number of equal values can be split. Rows with the same id (including null) and text share a shard
    but get distinct slots. A text is never split, so a very long one makes its shard larger than the rest. Other
    columns are ignored. Empty input produces empty output.

    Identical texts share a shard unless their total size exceeds both the largest document and ``whole_group_share``
    of a shard; ``is_split`` flags the rows of groups that end up in multiple shards. With ``math.inf`` no group is
    ever split, and shard sizes may differ by the size of the largest group.
    """
    if (target_bytes is None) == (shards is None):
        raise ValueError("Give either target_bytes or shards")
    size = F.zeroifnull(F.octet_length(column(text))).cast("long") + ROW_OVERHEAD_BYTES
    values = F.array(*[_dimension_value(docs, dimension) for dimension in dimensions])
    metadata_columns = [
        size.alias("size"),
        F.xxhash64(column(text)).alias("group"),
        values.alias("values"),
    ]
    df = materialize(
        docs.select(*_identity_columns(id_column, text), *metadata_columns)
    )

    axes = [F.col("values")[axis] for axis in range(len(dimensions))]
    size_aggs = [F.zeroifnull(F.sum("size")), F.zeroifnull(F.max("size"))]
    total_size, max_size, *extents = df.agg(
        *size_aggs, *[F.array(F.min(axis), F.max(axis)) for axis in axes]
    ).first()
    shards = max(-(-total_size // target_bytes), 1) if shards is None else shards
    df = df.withColumn(
        "point",
        F.array(
            *[
                _normalize_dimension(axis, *extent)
                for axis, extent in zip(axes, extents)
            ]
        ),
    )
    df = materialize(
        _with_sort_keys(
            df, max(max_size, whole_group_share * total_size / max(shards, 1))
        )
    )

    points = materialize(df.groupBy("keys").agg(F.sum("size").alias("weight")))
    shard = build_kd_tree(points, len(dimensions), shards).leaf_of(F.col("keys"))
    assigned = df.withColumn("shard", shard).drop("keys")
    oversized_groups = assigned.dropna(subset=["heavy_group"]).groupBy("heavy_group")
    split_flags = materialize(
        oversized_groups.agg((F.min("shard") < F.max("shard")).alias("is_split"))
    )
    numbered = with_row_number(
        assigned, ["doc_id", "text_crc32", "size"], "slot", by=["shard"]
    )
    flagged = lookup_join(numbered, split_flags, "heavy_group").fillna(
        False, ["is_split"]
    )
    return flagged.select(
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        (F.col("slot") - 1).alias("slot"),
        "is_split",
    )


def write_shards(
    docs: DataFrame,
    assignments: DataFrame,
    path: str,
    id_column: ColumnLike = "doc_id",
    text: ColumnLike = "text",
) -> str:
    """Publish ``docs`` as one ``shard=<n>`` directory per shard, in slot order, and return their parent directory.

    An existing ``shard`` column in ``docs`` is replaced.
    """
    keyed_docs = docs.select(
        F.struct("*").alias("row"), *_identity_columns(id_column, text)
    )
    doc_shards = assignments.groupBy("doc_id", "text_crc32").agg(
        F.min("shard").alias("shard")
    )
    order_by = ["shard", "doc_id", "text_crc32"]
    sharded = (
        join_group_stats(keyed_docs, doc_shards, order_by[1:])
        .repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
    )
    columns = [F.col("row")[name].alias(name) for name in docs.drop("shard").columns]
    with new_version(docs.sparkSession, path) as version_dir:
        sharded.select(*columns, "shard").write.partitionBy("shard").parquet(
            version_dir
        )
    return version_dir


def _identity_columns(id_column: ColumnLike, text: ColumnLike) -> list[Column]:
    return [
        column(id_column).alias("doc_id"),
        F.zeroifnull(F.crc32(column(text).cast("binary"))).alias("text_crc32"),
    ]


def _dimension_value(docs: DataFrame, dimension: ColumnLike) -> Column:
    value = column(dimension)
    if isinstance(docs.select(value).schema[0].dataType, NumericType):
        return F.when(value - value == 0, value.cast("double"))
    return F.when(value.isNotNull(), F.hash(value).cast("double"))


def _normalize_dimension(
    value: Column, low: float | None, high: float | None
) -> Column:
    """Min-max scale the value to an integer coordinate, so that ranges are comparable across dimensions."""
    fraction = (
        F.when(value.isNotNull(), 0.0)
        if low == high
        else (value / 2 - low / 2) / (high / 2 - low / 2)
    )
    return F.zeroifnull(1 + F.floor(fraction * ((1 << COORDINATE_BITS) - 2)))


def _with_sort_keys(df: DataFrame, max_unsplit_bytes: float) -> DataFrame:
    """Add sort keys that map identical texts to one point. Groups within the size limit also share a tie-breaker."""
    group_stats = df.groupBy("group").agg(
        F.min("point").alias("shared"),
        F.sum("size").alias("bytes"),
        F.count("*").alias("rows"),
    )
    df = lookup_join(df, materialize(group_stats.filter(F.col("rows") > 1)), "group")
    is_oversized = F.col("bytes") > max_unsplit_bytes
    tie_breaker = F.xxhash64("group", F.when(is_oversized, F.col("doc_id")))
    tie_breaker = F.shiftrightunsigned(tie_breaker, 64 - TIE_BITS)
    keys = F.transform(
        F.coalesce("shared", "point"),
        lambda coordinate: F.shiftleft(coordinate, TIE_BITS) + tie_breaker,
    )
    oversized_group = F.when(is_oversized, F.col("group")).alias("heavy_group")
    return df.select(
        "doc_id", "size", "text_crc32", oversized_group, keys.alias("keys")
    )
