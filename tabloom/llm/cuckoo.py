"""Approximate set membership using a table of small cuckoo filters (Fan et al., 2014), one row per shard.

Each key is hashed to a shard, a four-slot bucket and a 15-bit fingerprint (the ``tag`` column). The fingerprint is
stored in that bucket or in an alternate derived from the bucket and fingerprint, so a lookup reads eight slots and
is a plain Spark join. There are no false negatives, and the false positive rate is about 1 in 5,000. Unlike a Bloom
filter, a cuckoo filter supports deletion.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.columns import any_of
from tabloom.plans.lineage import materialize
from tabloom.plans.sizing import create_local_df
from tabloom.plans.skew import lookup_join

FILTER_SCHEMA = "shard bigint, slots array<smallint>, stash array<smallint>"
NUM_BUCKETS = 1 << 10
SLOTS_PER_BUCKET = 4
NUM_FINGERPRINTS = (1 << 15) - 1
EMPTY_SLOT = 0
# Odd multiplier that hashes a fingerprint to derive its alternate bucket.
FINGERPRINT_MULTIPLIER = 0x5BD1E995
MAX_EVICTIONS = 200
# Filters start half full and are treated as full well before insertions begin to fail, at a load factor of about 0.95.
INITIAL_LOAD, MAX_LOAD = 0.5, 0.85


def get_alternate_bucket(
    bucket: int | Column, fingerprint: int | Column
) -> int | Column:
    """Given either of a fingerprint's two candidate buckets, return the other."""
    return (fingerprint * FINGERPRINT_MULTIPLIER - bucket) % NUM_BUCKETS


def get_filter_index(num_filters: int) -> Column:
    """Hash the ``key`` column to a filter index in [0, ``num_filters``)."""
    return F.pmod(F.xxhash64("key"), num_filters)


class CuckooShard:
    """A mutable shard used within a task. Fingerprints that do not fit overflow to the stash, so none are lost."""

    def __init__(
        self, slots: list[int] | None = None, stash: list[int] | None = None
    ) -> None:
        self.slots = slots or [EMPTY_SLOT] * (NUM_BUCKETS * SLOTS_PER_BUCKET)
        self.stash = stash or []

    def insert(self, bucket: int, fingerprint: int) -> None:
        for eviction in range(MAX_EVICTIONS):
            if self._replace(bucket, fingerprint, EMPTY_SLOT, fingerprint):
                return
            slot = (
                bucket * SLOTS_PER_BUCKET + (fingerprint + eviction) % SLOTS_PER_BUCKET
            )
            fingerprint, self.slots[slot] = self.slots[slot], fingerprint
            bucket = get_alternate_bucket(bucket, fingerprint)
        self.stash.append(fingerprint)

    def delete(self, bucket: int, fingerprint: int) -> None:
        """Remove a previously inserted fingerprint."""
        if not self._replace(bucket, fingerprint, fingerprint, EMPTY_SLOT):
            self.stash.remove(fingerprint)

    def _replace(self, bucket: int, fingerprint: int, old: int, new: int) -> bool:
        for start in (
            bucket * SLOTS_PER_BUCKET,
            get_alternate_bucket(bucket, fingerprint) * SLOTS_PER_BUCKET,
        ):
            if old in self.slots[start : start + SLOTS_PER_BUCKET]:
                self.slots[self.slots.index(old, start)] = new
                return True
        return False


@dataclass(frozen=True)
class ShardedCuckooFilter:
    """A materialized ``table`` of ``shards`` cuckoo filters. A shard that has never held a key has no row."""

    table: DataFrame
    shards: int

    @classmethod
    def sized_for(cls, spark: SparkSession, num_keys: int) -> ShardedCuckooFilter:
        """Create an empty filter sized for ``num_keys`` keys, with headroom."""
        num_shards = max(
            math.ceil(num_keys / (INITIAL_LOAD * NUM_BUCKETS * SLOTS_PER_BUCKET)), 1
        )
        return cls(create_local_df(spark, [], FILTER_SCHEMA), num_shards)

    def has_room_for(self, num_keys: int) -> bool:
        return num_keys <= MAX_LOAD * self.shards * NUM_BUCKETS * SLOTS_PER_BUCKET

    def changed(self, changes: DataFrame) -> ShardedCuckooFilter:
        """Return a new filter after inserting each ``key`` whose ``is_insert`` is true and deleting the others.

        The caller must track exact membership: only absent keys may be inserted, and only present keys deleted.
        """
        changes_by_shard = (
            changes.withColumns(self._address()).drop("key").groupBy("shard")
        )
        table = changes_by_shard.cogroup(self.table.groupBy("shard")).applyInArrow(
            _apply_shard_changes, FILTER_SCHEMA
        )
        return ShardedCuckooFilter(materialize(table), self.shards)

    def may_hold(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``key`` is in the set, plus a few false positives.

        Rows of a hot shard are spread across tasks to avoid skew.
        """
        bucket = F.col("bucket")
        fingerprint = F.col("tag")
        starts = [
            candidate * SLOTS_PER_BUCKET
            for candidate in (bucket, get_alternate_bucket(bucket, fingerprint))
        ]
        slots = [
            F.col("slots")[(start + slot).cast("int")]
            for start in starts
            for slot in range(SLOTS_PER_BUCKET)
        ]
        is_found = any_of(slot == fingerprint for slot in slots) | F.array_contains(
            "stash", fingerprint.cast("smallint")
        )
        joined_df = lookup_join(
            df.withColumns(self._address()), self.table, "shard", "inner"
        )
        return joined_df.filter(is_found).select(*df.columns)

    def _address(self) -> dict[str, Column]:
        return {
            "shard": get_filter_index(self.shards),
            "bucket": F.pmod(F.xxhash64("key", F.lit(1)), NUM_BUCKETS),
            "tag": F.pmod(F.xxhash64("key", F.lit(2)), NUM_FINGERPRINTS) + 1,
        }


def _apply_shard_changes(
    key: tuple[pa.Scalar, ...], changes: pa.Table, stored: pa.Table
) -> pa.Table:
    shard = CuckooShard(**next(iter(stored.select(["slots", "stash"]).to_pylist()), {}))
    # Apply deletions first, and use a deterministic order so that a retried task builds the same filter.
    sort_columns = ["is_insert", "bucket", "tag"]
    changes = changes.select(sort_columns).sort_by(
        [(name, "ascending") for name in sort_columns]
    )
    for is_insert, bucket, fingerprint in zip(*changes.to_pydict().values()):
        (shard.insert if is_insert else shard.delete)(bucket, fingerprint)
    list_type = pa.list_(pa.int16())
    return pa.table(
        {
            "shard": key,
            "slots": pa.array([shard.slots], list_type),
            "stash": pa.array([shard.stash], list_type),
        }
    )
