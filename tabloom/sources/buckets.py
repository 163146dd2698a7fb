"""A keyed, bucketed Parquet table with copy-on-write merges that read and rewrite only the affected buckets.

Each write commits a new version (see ``snapshots``) containing the rewritten buckets and a manifest that maps every
bucket to the version storing it. An interrupted write therefore leaves the table unchanged. An old version may be
expired only once the current manifest no longer references it; ``live_versions`` lists the referenced versions.

Companion tables, such as the postings of an index, are derived from the main table. They share its bucketing, are
committed in the same version, and are subpartitioned by a ``part`` column so readers can prune most of each bucket.
"""

from __future__ import annotations

import json
import math
import posixpath
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from tabloom.functions.columns import column, constant
from tabloom.operators.upkeep import apply_updates, delete_by_key, deduplicate_changes
from tabloom.plans.concurrency import run_concurrently
from tabloom.plans.lineage import materialize
from tabloom.sources import filesystem
from tabloom.sources.snapshots import get_latest_folder, new_version

MANIFEST_FILE = "manifest.json"
ROWS, CHANGES = "rows", "changes"
ROWS_PER_BUCKET = 500_000
MIN_BUCKETS = 8
RUNS_PER_BUCKET = 32
BYTES_PER_TASK = 128 << 20
# Each bucket is partitioned by the change type from its last merge, so changed rows can be read without a full scan.
PART_BY_ORIGIN = {"kept": 0, "replaced": 1, "inserted": 2}

# Maps each companion table's name to a function that derives it from the main table. The result must include the key
# and an integer ``part`` column, and is written sorted by its first column.
CompanionTables = Mapping[str, Callable[[DataFrame], DataFrame]]


@dataclass(frozen=True)
class Manifest:
    """Metadata for one version of a bucketed table.

    ``folders`` lists the bucket, part and version of every non-empty partition folder, per table.
    Integer keys are bucketed in contiguous ranges of ``run_length``, so inserting sequential ids affects few buckets.
    ``properties`` holds caller-defined metadata.
    """

    key: str
    buckets: int
    run_length: int | None
    properties: Mapping[str, Any]
    version: str = ""
    schemas: Mapping[str, dict] = field(default_factory=dict)
    folders: Mapping[str, Sequence[tuple[int, int, str]]] = field(default_factory=dict)

    @property
    def bucket(self) -> Column:
        """The column expression that computes a row's bucket id."""
        hash_key = (
            F.expr(f"`{self.key}` div {self.run_length}")
            if self.run_length
            else column(self.key)
        )
        return F.pmod(F.xxhash64(hash_key), self.buckets)


@dataclass(frozen=True)
class BucketedTable:
    """An immutable snapshot of a bucketed table that remains readable after later merges."""

    spark: SparkSession
    path: str
    manifest: Manifest

    @classmethod
    def create(
        cls,
        df: DataFrame,
        path: str,
        key: str,
        companions: CompanionTables | None = None,
        properties: Mapping[str, Any] | None = None,
        expected_rows: int | None = None,
        expected_bytes: int = 0,
    ) -> BucketedTable:
        """Create a table from ``df``, replacing any existing table at ``path``. Keys must be unique.

        The bucket count is fixed at creation, based on ``expected_rows`` or else the actual row count. To rebucket
        a table that has outgrown it, recreate the table from its own rows.

        Spark sizes write tasks by compressed bytes, so highly compressible data such as mostly-zero vectors yields
        oversized tasks. For such data, set ``expected_bytes`` to the total in-memory size of the rows.
        """
        num_rows = df.count() if expected_rows is None else expected_rows
        num_buckets = max(math.ceil(num_rows / ROWS_PER_BUCKET), MIN_BUCKETS)
        is_integer_key = isinstance(df.schema[key].dataType, IntegralType)
        run_length = (
            max(num_rows // (num_buckets * RUNS_PER_BUCKET), 1)
            if is_integer_key
            else None
        )
        empty_table = cls(
            df.sparkSession,
            path,
            Manifest(key, num_buckets, run_length, properties or {}),
        )
        tasks_per_bucket = math.ceil(expected_bytes / (num_buckets * BYTES_PER_TASK))
        return empty_table._publish(
            range(num_buckets),
            df.withColumn("_part", F.lit(0)),
            companions or {},
            slices=tasks_per_bucket,
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> BucketedTable:
        """Open the latest version, raising ``FileNotFoundError`` if there is none."""
        manifest = json.loads(
            filesystem.read_text(
                spark, f"{get_latest_folder(spark, path)}/{MANIFEST_FILE}"
            )
        )
        return cls(spark, path, Manifest(**manifest))

    @property
    def live_versions(self) -> set[str]:
        """The version folders that this snapshot references."""
        referenced_versions = (
            version
            for folders in self.manifest.folders.values()
            for _, _, version in folders
        )
        return {self.manifest.version, *referenced_versions}

    def read(
        self,
        table_name: str = ROWS,
        buckets: Collection[int] | None = None,
        parts: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the main table or a companion table, pruning by ``buckets`` and ``parts`` before listing files."""
        folders = [
            f"{self.path}/{version}/{table_name}/_bucket={bucket}/_part={part}"
            for bucket, part, version in self.manifest.folders[table_name]
            if (buckets is None or bucket in buckets)
            and (parts is None or part in parts)
        ]
        schema = StructType.fromJson(self.manifest.schemas[table_name])
        return self.spark.read.schema(schema).parquet(*folders)

    def changes(self) -> DataFrame:
        """Return the keys changed by this version's merge, with ``origin`` set to inserted, replaced or deleted."""
        schema = (
            self.read(buckets=())
            .select(self.manifest.key)
            .schema.add("origin", "string")
        )
        folders = filesystem.glob_paths(
            self.spark, f"{self.path}/{self.manifest.version}/{CHANGES}"
        )
        return self.spark.read.schema(schema).parquet(*folders)

    def with_origin(self) -> DataFrame:
        """Return all rows with their ``origin`` from ``changes``, defaulting to ``kept`` for unchanged rows."""
        df = self.read()
        joined_df = df.join(self.changes(), self.manifest.key, "left")
        return joined_df.select(
            *map(column, df.columns),
            F.coalesce("origin", F.lit("kept")).alias("origin"),
        )

    def merge(
        self,
        updates_df: DataFrame,
        deletes_df: DataFrame | None = None,
        upsert: bool = True,
        companions: CompanionTables | None = None,
        properties: Mapping[str, Any] | None = None,
    ) -> BucketedTable:
        """Apply updates and deletes by key and commit the result as a new version.

        Only the columns in ``updates_df`` are updated. Unmatched keys are inserted, or ignored if ``upsert`` is
        false. Deletes take precedence over updates, so the merge is idempotent. Identical rows are deduplicated;
        a null key or conflicting rows for one key fail the merge before anything is written.
        """
        key = self.manifest.key
        companions = companions or {}
        if {ROWS, *companions} != set(self.manifest.schemas):
            raise ValueError(
                f"A merge must keep all of {sorted(self.manifest.schemas)} up to date"
            )
        # Cast to the table schema: a key hashes to the correct bucket only if it has the stored type.
        target_schema = self.read(buckets=()).schema
        updates_df = updates_df.select(
            [
                column(name).cast(target_schema[name].dataType)
                for name in updates_df.columns
            ]
        )
        bucket_ids_agg = F.collect_set(self.manifest.bucket)
        updates_df, update_buckets = deduplicate_changes(
            updates_df, key, bucket_ids_agg
        )
        keys_df = updates_df.select(key)
        if deletes_df is None:
            deletes_df, delete_buckets = keys_df.limit(0), []
        else:
            deletes_df = materialize(deletes_df.select(key).to(keys_df.schema).dropna())
            delete_buckets = deletes_df.agg(bucket_ids_agg).first()[0]
        affected_buckets = {*update_buckets, *delete_buckets}

        merged_df = delete_by_key(
            apply_updates(self.read(buckets=affected_buckets), updates_df, key, upsert),
            deletes_df,
            key,
        )
        output_df = merged_df.withColumn(
            "_part", constant(PART_BY_ORIGIN, "map<string, int>")[F.col("origin")]
        ).drop("origin")
        deleted_rows_df = self.read(buckets=set(delete_buckets)).join(
            deletes_df, key, "semi"
        )
        manifest = replace(
            self.manifest, properties={**self.manifest.properties, **(properties or {})}
        )
        return replace(self, manifest=manifest)._publish(
            affected_buckets, output_df, companions, deleted_rows_df
        )

    def _publish(
        self,
        buckets: Collection[int],
        df: DataFrame,
        companions: CompanionTables,
        deleted_rows_df: DataFrame | None = None,
        slices: int = 0,
    ) -> BucketedTable:
        """Rewrite ``buckets`` from ``df``, which must have a ``_part`` column, and commit a new version.

        Merges also pass ``deleted_rows_df``, in which case the changed keys are written too.
        """
        with new_version(self.spark, self.path) as folder:
            table = replace(
                self,
                manifest=replace(self.manifest, version=posixpath.basename(folder)),
            )
            staged_table = table._rewritten(
                ROWS, buckets, df, self.manifest.key, slices
            )
            table, _ = run_concurrently(
                self.spark,
                lambda: staged_table._with_companions(buckets, companions),
                lambda: deleted_rows_df is None
                or staged_table._changed_keys(buckets, deleted_rows_df).write.parquet(
                    f"{folder}/{CHANGES}"
                ),
            )
            filesystem.write_text(
                self.spark,
                f"{folder}/{MANIFEST_FILE}",
                json.dumps(asdict(table.manifest)),
            )
        return table

    def _with_companions(
        self, buckets: Collection[int], companions: CompanionTables
    ) -> BucketedTable:
        table = self
        for table_name, build_companion in companions.items():
            companion_df = build_companion(self.read(buckets=buckets))
            table = table._rewritten(
                table_name,
                buckets,
                companion_df.withColumnRenamed("part", "_part"),
                companion_df.columns[0],
            )
        return table

    def _changed_keys(
        self, buckets: Collection[int], deleted_rows_df: DataFrame
    ) -> DataFrame:
        key = self.manifest.key
        changes_df = deleted_rows_df.select(key, F.lit("deleted").alias("origin"))
        for origin in ("replaced", "inserted"):
            changes_df = changes_df.union(
                self.read(buckets=buckets, parts=[PART_BY_ORIGIN[origin]]).select(
                    key, F.lit(origin)
                )
            )
        return changes_df

    def _rewritten(
        self,
        table_name: str,
        buckets: Collection[int],
        df: DataFrame,
        order_by: str,
        slices: int = 0,
    ) -> BucketedTable:
        """Write ``df`` as the new contents of ``buckets`` and return the table with an updated manifest.

        ``slices`` is the number of write tasks per bucket; 0 lets Spark decide.
        """
        manifest = self.manifest
        partition_cols = ["_bucket", "_part"]
        folder = f"{self.path}/{manifest.version}/{table_name}"
        bucketed_df = df.withColumn("_bucket", manifest.bucket)
        if slices:
            partition_id = F.col("_bucket") * slices + F.pmod(
                F.hash(column(manifest.key)), slices
            )
            bucketed_df = bucketed_df.repartitionById(
                manifest.buckets * slices, partition_id.cast("int")
            )
        else:
            # Rebalancing sizes partitions by bytes, so a large bucket is sorted and written by multiple tasks.
            bucketed_df = bucketed_df.hint("rebalance", *partition_cols)
        bucketed_df.sortWithinPartitions(*partition_cols, order_by).write.partitionBy(
            *partition_cols
        ).parquet(folder)

        partition_paths = filesystem.glob_paths(
            self.spark, f"{folder}/_bucket=*/_part=*"
        )
        new_entries = [
            (*map(int, re.findall(r"=(\d+)", path)[-2:]), manifest.version)
            for path in partition_paths
        ]
        unchanged_entries = [
            entry
            for entry in manifest.folders.get(table_name, ())
            if entry[0] not in buckets
        ]
        schemas = {
            **manifest.schemas,
            table_name: df.drop("_part").schema.toNullable().jsonValue(),
        }
        folders = {**manifest.folders, table_name: unchanged_entries + new_entries}
        return replace(
            self, manifest=replace(manifest, schemas=schemas, folders=folders)
        )
