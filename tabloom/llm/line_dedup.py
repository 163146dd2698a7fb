"""Incremental, reversible line deduplication across documents.

A line's key is its text with ASCII whitespace trimmed and A-Z lowercased. A key of at least ``min_length`` code
points is shared if it occurs in two or more documents. The document with the lowest id is the key's owner and keeps
all matching lines; they are removed from the other documents.

``LineIndex`` stores the exact key-to-document references, their counts, and cuckoo filters of the shared keys. The
filters let most lines skip the join with the counts, and the counts determine when a key must be added to or
removed from the filters. Cleaning never modifies the index or the stored texts, so after a document is deleted,
cleaning the rest gives the same result as if that document had never been indexed.

All index tables are sharded. Inserting, deleting and saving write only the shards of the affected documents and
keys, and cleaning a small batch of documents reads only the shards containing their keys.
"""

from __future__ import annotations

import json
import string
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.columns import column
from tabloom.llm.columns import ASCII_WHITESPACE
from tabloom.llm.cuckoo import ShardedCuckooFilter, get_filter_index
from tabloom.llm.joins import with_shuffle_hash_hint
from tabloom.llm.sharded_table import ShardedTable
from tabloom.plans.lineage import materialize
from tabloom.plans.skew import lookup_join
from tabloom.sources import filesystem
from tabloom.sources.snapshots import get_latest_folder, new_version

MIN_KEY_LENGTH = 10
ROWS_PER_SHARD = 2_000_000
FILTERS_PER_SHARD = 1_000
INDEX_TABLES = ("by_document", "by_key", "count_shards", "filter_shards")
SHARED_LINE_CONDITION = "documents > 1"


@dataclass(frozen=True)
class LineIndex:
    """An index of (doc_id, key) references, sharded both ``by_document`` and ``by_key``, with counts and filters.

    Methods take DataFrames with ``doc_id`` and ``text`` columns. Rows with the same id form one document; rows with
    a null id are neither counted nor modified. A null or empty text counts as one empty line and is left unchanged.
    Long texts are not truncated. Modified shards are stored in the shared checkpoint directory until the index is
    saved.
    """

    by_document: ShardedTable
    by_key: ShardedTable
    count_shards: ShardedTable
    filter_shards: ShardedTable
    filter_count: int
    shared_keys: int
    min_length: int

    @classmethod
    def build(
        cls,
        docs_df: DataFrame,
        min_length: int = MIN_KEY_LENGTH,
        rows_per_shard: int = ROWS_PER_SHARD,
    ) -> LineIndex:
        """Build an index from ``docs_df``, which may be empty."""
        references_df = _build_references(_extract_keyed_lines(docs_df, min_length))
        counts_df = materialize(_count_references(references_df))
        table_dfs = (references_df.select("doc_id", "key"), references_df, counts_df)
        sharded_tables = [ShardedTable.of(df, rows_per_shard) for df in table_dfs]
        filters = _build_shared_key_filters(counts_df)
        num_shared_keys = counts_df.filter(SHARED_LINE_CONDITION).count()
        return cls(
            *sharded_tables,
            ShardedTable.of(filters.table, FILTERS_PER_SHARD),
            filters.shards,
            num_shared_keys,
            min_length,
        )

    @property
    def counts(self) -> DataFrame:
        """Every ``key`` with its ``owner`` and the number of ``documents`` that contain it."""
        return self.count_shards.read()

    @property
    def filters(self) -> ShardedCuckooFilter:
        """The cuckoo filters for all shared keys."""
        return ShardedCuckooFilter(self.filter_shards.read(), self.filter_count)

    def insert(self, docs_df: DataFrame) -> LineIndex:
        """Return an index with these documents added. Inserts are idempotent; to replace a document, delete it first."""
        incoming_df = _build_references(_extract_keyed_lines(docs_df, self.min_length))
        existing_df = self.by_document.read(
            self.by_document.shards_of(incoming_df)
        ).join(incoming_df, ["key", "doc_id"], "semi")
        added_df = materialize(incoming_df.join(existing_df, ["key", "doc_id"], "anti"))

        def append_references(table: ShardedTable) -> ShardedTable:
            shards = table.shards_of(added_df)
            return table.replaced(shards, table.read(shards).unionByName(added_df))

        added_counts_df = materialize(_count_references(added_df))
        old_counts_df = self._counts_of(added_counts_df)
        aggregations = [
            F.sum("documents").alias("documents"),
            F.min("owner").alias("owner"),
        ]
        new_counts_df = (
            old_counts_df.unionByName(added_counts_df).groupBy("key").agg(*aggregations)
        )
        index = replace(
            self,
            by_document=append_references(self.by_document),
            by_key=append_references(self.by_key),
        )
        return index._recounted(old_counts_df, new_counts_df)

    def delete(self, ids_df: DataFrame) -> LineIndex:
        """Return an index without the documents with these ``doc_id`` values. Null and unknown ids are ignored."""
        ids_df = materialize(ids_df.select("doc_id").dropna().distinct())
        removed_df = materialize(
            self.by_document.read(self.by_document.shards_of(ids_df)).join(
                ids_df, "doc_id", "semi"
            )
        )

        def remove_references(table: ShardedTable) -> ShardedTable:
            shards = table.shards_of(removed_df)
            return table.replaced(
                shards, table.read(shards).join(ids_df, "doc_id", "anti")
            )

        index = replace(
            self,
            by_document=remove_references(self.by_document),
            by_key=remove_references(self.by_key),
        )
        affected_keys_df = materialize(removed_df.select("key").distinct())
        remaining_df = index.by_key.read(index.by_key.shards_of(affected_keys_df))
        return index._recounted(
            self._counts_of(affected_keys_df),
            _count_references(
                lookup_join(remaining_df, affected_keys_df, "key", "semi")
            ),
        )

    def clean(self, docs_df: DataFrame) -> DataFrame:
        """Remove shared lines owned by other documents. Returns, per input row, ``document`` (a struct of all input
        columns with the cleaned text), ``n_lines`` (the original line count) and ``n_dropped`` (lines removed).
        """
        lines_df = materialize(_extract_keyed_lines(docs_df, self.min_length))
        _, filters = self._filters_for(lines_df)
        candidates_df = materialize(filters.may_hold(lines_df))
        return _drop_duplicate_lines(
            docs_df,
            candidates_df,
            self.count_shards.read(self.count_shards.shards_of(candidates_df)),
        )

    def save(self, path: str) -> LineIndex:
        """Publish a new version under ``path`` and reload it. An interrupted job leaves the previous version intact.

        Shards already stored under ``path`` are not rewritten, so an old version's directory may be expired
        only once the latest manifest no longer references it.
        """
        spark = self.by_key.spark
        with new_version(spark, path) as version_dir:
            tables = {
                name: getattr(self, name).save(path, f"{version_dir}/{name}")
                for name in INDEX_TABLES
            }
            filesystem.write_text(
                spark,
                f"{version_dir}/manifest.json",
                json.dumps({**vars(self), **tables}),
            )
        return self.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        """Load the latest version of the index saved under ``path``."""
        manifest = json.loads(
            filesystem.read_text(
                spark, f"{get_latest_folder(spark, path)}/manifest.json"
            )
        )
        return cls(
            **{
                **manifest,
                **{
                    name: ShardedTable.restored(spark, path, manifest[name])
                    for name in INDEX_TABLES
                },
            }
        )

    def _counts_of(self, keys_df: DataFrame) -> DataFrame:
        return materialize(
            self.count_shards.read(self.count_shards.shards_of(keys_df)).join(
                keys_df, "key", "semi"
            )
        )

    def _filters_for(self, keys_df: DataFrame) -> tuple[set[int], ShardedCuckooFilter]:
        """Return the ids of the shards containing these keys' filters, and all filters in those shards."""
        shards = self.filter_shards.shards_of(
            keys_df.select(get_filter_index(self.filter_count).alias("shard"))
        )
        return shards, ShardedCuckooFilter(
            self.filter_shards.read(shards), self.filter_count
        )

    def _recounted(
        self, old_counts_df: DataFrame, new_counts_df: DataFrame
    ) -> LineIndex:
        """Replace the old counts with the new ones and update the filters for keys whose shared status changed."""
        new_counts_df = materialize(new_counts_df)
        shards = self.count_shards.shards_of(old_counts_df.unionByName(new_counts_df))
        merged_counts_df = (
            self.count_shards.read(shards)
            .join(old_counts_df, "key", "anti")
            .unionByName(new_counts_df)
        )
        old_shared_df, new_shared_df = (
            df.filter(SHARED_LINE_CONDITION).select("key")
            for df in (old_counts_df, new_counts_df)
        )
        num_shared_keys = (
            self.shared_keys - old_shared_df.count() + new_shared_df.count()
        )
        index = replace(
            self,
            count_shards=self.count_shards.replaced(shards, merged_counts_df),
            shared_keys=num_shared_keys,
        )

        inserts_df = new_shared_df.join(old_shared_df, "key", "anti").withColumn(
            "is_insert", F.lit(True)
        )
        deletes_df = old_shared_df.join(new_shared_df, "key", "anti").withColumn(
            "is_insert", F.lit(False)
        )
        changes_df = materialize(inserts_df.union(deletes_df))
        shards, filters = self._filters_for(changes_df)
        if filters.has_room_for(num_shared_keys):
            return replace(
                index,
                filter_shards=self.filter_shards.replaced(
                    shards, filters.changed(changes_df).table
                ),
            )
        resized_filters = _build_shared_key_filters(index.counts)
        filter_shards = ShardedTable.of(resized_filters.table, FILTERS_PER_SHARD)
        return replace(
            index, filter_shards=filter_shards, filter_count=resized_filters.shards
        )


def remove_shared_lines(
    docs_df: DataFrame, min_length: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Deduplicate lines like ``LineIndex.build(docs_df).clean(docs_df)``, without building reusable shards.

    Empty input produces empty output.
    """
    lines_df = materialize(_extract_keyed_lines(docs_df, min_length))
    counts_df = materialize(_count_references(_build_references(lines_df)))
    return _drop_duplicate_lines(
        docs_df,
        materialize(_build_shared_key_filters(counts_df).may_hold(lines_df)),
        counts_df,
    )


def _drop_duplicate_lines(
    docs_df: DataFrame, candidates_df: DataFrame, counts_df: DataFrame
) -> DataFrame:
    """Remove the candidate lines (those that matched the cuckoo filters) that are owned by another document."""
    shared_lines_df = lookup_join(
        candidates_df,
        counts_df.filter(SHARED_LINE_CONDITION).select("key", "owner"),
        "key",
        "inner",
    )
    duplicates = shared_lines_df.filter(F.col("doc_id") != F.col("owner")).groupBy(
        "doc_id", "text_hash"
    )
    duplicates = materialize(
        duplicates.agg(F.sort_array(F.collect_set("line")).alias("lost"))
    )

    # Wrap the input row in a struct so that its column names cannot collide with those added here.
    df = docs_df.select(
        F.struct("*").alias("document"), "doc_id", F.xxhash64("text").alias("text_hash")
    )
    df = df.join(with_shuffle_hash_hint(duplicates), ["doc_id", "text_hash"], "left")
    df = df.select(
        "document", "lost", _split_lines(F.col("document.text")).alias("lines")
    )
    cleaned_text = F.when(F.col("lost").isNull(), F.col("document.text")).otherwise(
        _remove_lines(F.col("lines"), F.col("lost"))
    )
    return df.select(
        F.col("document").withField("text", cleaned_text).alias("document"),
        F.array_size("lines").cast("long").alias("n_lines"),
        F.zeroifnull(F.array_size("lost")).cast("long").alias("n_dropped"),
    )


def _extract_keyed_lines(docs_df: DataFrame, min_length: int) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``line`` number and a 128-bit ``key`` digest for keys that meet ``min_length``."""
    valid_docs_df = docs_df.filter(column("doc_id").isNotNull()).select(
        "doc_id", "text", F.xxhash64("text").alias("text_hash")
    )
    lines_df = valid_docs_df.select(
        "doc_id",
        "text_hash",
        F.posexplode(_split_lines(F.col("text"))).alias("line", "content"),
    )
    stripped = F.btrim("content", F.lit(ASCII_WHITESPACE))
    key = F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    meets_min_length = F.length(F.left(stripped, F.lit(min_length))) == min_length
    return lines_df.filter(meets_min_length).select(
        "doc_id", "text_hash", "line", F.unhex(F.md5(key)).alias("key")
    )


def _build_references(lines_df: DataFrame) -> DataFrame:
    return materialize(lines_df.select("key", "doc_id").distinct())


def _count_references(references_df: DataFrame) -> DataFrame:
    return references_df.groupBy("key").agg(
        F.count("*").alias("documents"), F.min("doc_id").alias("owner")
    )


def _build_shared_key_filters(counts_df: DataFrame) -> ShardedCuckooFilter:
    shared_keys_df = counts_df.filter(SHARED_LINE_CONDITION).select(
        "key", F.lit(True).alias("is_insert")
    )
    return ShardedCuckooFilter.sized_for(
        counts_df.sparkSession, shared_keys_df.count()
    ).changed(shared_keys_df)


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _remove_lines(lines: Column, drop_indices: Column) -> Column:
    """Rebuild the text without the lines at the sorted ``drop_indices``, in time linear in its length."""
    starts = F.array_prepend(drop_indices, -1)
    ends = F.array_append(drop_indices, F.size(lines))
    segments = F.zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 2, end - start - 1)
    )
    return F.array_join(F.flatten(segments), "\n")
