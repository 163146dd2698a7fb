"""A table stored as one Parquet directory per shard, so an update reads and writes only the affected shards.

Duplicate keys are allowed. A shard that is skewed by a hot key is written and read by multiple tasks. Directories
are never modified or deleted, so every earlier version of a table remains readable.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabloom.plans.lineage import make_run_path
from tabloom.sources import filesystem

MIN_SHARDS, MAX_SHARDS = 16, 1 << 18
# Reshard a table once its row count requires this many times its current number of shards.
RESHARD_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class ShardedTable:
    """``size`` rows hash-partitioned into ``shards`` by the first column; ``folders`` maps non-empty shards to paths."""

    spark: SparkSession
    schema: StructType
    rows_per_shard: int
    shards: int
    size: int
    folders: Mapping[int, str]

    @classmethod
    def of(cls, df: DataFrame, rows_per_shard: int) -> ShardedTable:
        """Write ``df`` to the shared directory as a new table. It is read several times, so materialize it first."""
        row_count = df.count()
        empty = cls(
            df.sparkSession,
            df.schema,
            rows_per_shard,
            _compute_shard_count(row_count, rows_per_shard),
            row_count,
            {},
        )
        return empty._rewritten(
            range(empty.shards), df, make_run_path(empty.spark, "shards")
        )

    @classmethod
    def restored(
        cls, spark: SparkSession, root: str, manifest: Mapping[str, Any]
    ) -> ShardedTable:
        """Load a table from a manifest returned by ``save``."""
        prefix = _get_qualified_prefix(spark, root)
        shard_paths = {
            int(shard): prefix + path for shard, path in manifest["folders"].items()
        }
        return cls(
            spark,
            **{
                **manifest,
                "schema": StructType.fromJson(manifest["schema"]),
                "folders": shard_paths,
            },
        )

    def shards_of(self, keys: DataFrame) -> set[int]:
        """Return the ids of the shards that the keys hash to, whether or not the keys are in the table."""
        return set(keys.agg(F.collect_set(self._shard)).first()[0])

    def read(self, shard_ids: Collection[int] | None = None) -> DataFrame:
        """Read the given shards, or all shards by default. The directories of other shards are not listed."""
        paths = [
            path
            for shard, path in self.folders.items()
            if shard_ids is None or shard in shard_ids
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replaced(self, shard_ids: Collection[int], df: DataFrame) -> ShardedTable:
        """Return a version of the table with the contents of the given shards replaced by ``df``."""
        if not shard_ids:
            return self
        table = self._rewritten(shard_ids, df, make_run_path(self.spark, "shards"))
        row_count = (
            self.size - self.read(shard_ids).count() + table.read(shard_ids).count()
        )
        if (
            _compute_shard_count(row_count, self.rows_per_shard)
            >= RESHARD_GROWTH_FACTOR * self.shards
        ):
            return ShardedTable.of(table.read(), self.rows_per_shard)
        return replace(table, size=row_count)

    def save(self, root: str, output_dir: str) -> dict[str, Any]:
        """Copy shards stored outside ``root`` to ``output_dir`` under it, and return a JSON-serializable manifest."""
        prefix = _get_qualified_prefix(self.spark, root)
        external_shards = {
            shard for shard, path in self.folders.items() if not path.startswith(prefix)
        }
        table = (
            self._rewritten(external_shards, self.read(external_shards), output_dir)
            if external_shards
            else self
        )
        # Resolve the prefix again, since the write above may have created the root directory.
        prefix = _get_qualified_prefix(self.spark, root)
        return {
            "schema": self.schema.jsonValue(),
            "rows_per_shard": self.rows_per_shard,
            "shards": self.shards,
            "size": self.size,
            "folders": {
                shard: path.removeprefix(prefix)
                for shard, path in table.folders.items()
            },
        }

    @property
    def _shard(self) -> Column:
        # Cast to the table's key type, because equal keys only hash to the same value if their types match.
        key_field = self.schema[0]
        return F.pmod(
            F.xxhash64(F.col(key_field.name).try_cast(key_field.dataType)), self.shards
        )

    def _rewritten(
        self, shard_ids: Collection[int], df: DataFrame, output_dir: str
    ) -> ShardedTable:
        typed_df = df.select(
            [F.col(field.name).cast(field.dataType) for field in self.schema]
        )
        sort_columns = ["_shard", *self.schema.names[:2]]
        partitioned_df = typed_df.withColumn("_shard", self._shard).repartitionByRange(
            len(shard_ids), *sort_columns
        )
        partitioned_df.sortWithinPartitions(*sort_columns).write.partitionBy(
            "_shard"
        ).parquet(output_dir)
        written = {
            int(path.rpartition("=")[2]): path
            for path in filesystem.glob_paths(self.spark, f"{output_dir}/_shard=*")
        }
        unchanged = {
            shard: path
            for shard, path in self.folders.items()
            if shard not in shard_ids
        }
        return replace(self, folders={**unchanged, **written})


def _compute_shard_count(row_count: int, rows_per_shard: int) -> int:
    return min(max(math.ceil(row_count / rows_per_shard), MIN_SHARDS), MAX_SHARDS)


def _get_qualified_prefix(spark: SparkSession, root: str) -> str:
    """Return the prefix of paths listed under ``root``. Once ``root`` exists, it is absolute and includes the scheme."""
    return next(iter(filesystem.glob_paths(spark, root)), root) + "/"
