"""Versioned outputs that can be overwritten or appended to without affecting concurrent readers.

Every write goes to a new version folder, such as ``<path>/v000001``, and is committed by creating an empty
marker file in it. An interrupted job therefore leaves the previous snapshot intact, and a job can read a
table while writing its next version. Old versions are never deleted. Each path supports one writer at a time.
To compact many small appends, read the table and write it back to the same path.
"""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tabloom.plans.concurrency import map_concurrently
from tabloom.plans.sizing import create_local_df
from tabloom.sources import filesystem

logger = logging.getLogger(__name__)

REPLACE_MARKER = "_REPLACES"
APPEND_MARKER = "_EXTENDS"
VERSION_PATTERN = "v" + "[0-9]" * 6 + "*"
WRITE_MODES = ("replace", "append", "empty")


@contextmanager
def new_version(spark: SparkSession, path: str, extends: bool = False) -> Iterator[str]:
    """Yield a new version folder under ``path`` and commit it if the block succeeds.

    With ``extends``, the version is appended to the current snapshot instead of replacing it.
    """
    version_folders = filesystem.glob_paths(spark, f"{path}/{VERSION_PATTERN}")
    folder = (
        f"{path}/v{max(map(_parse_version_number, version_folders), default=0) + 1:06d}"
    )
    yield folder
    filesystem.write_text(
        spark, f"{folder}/{APPEND_MARKER if extends else REPLACE_MARKER}", ""
    )
    logger.info("Published %s", folder)


def list_snapshot_folders(spark: SparkSession, path: str) -> list[str]:
    """List the folders of the latest overwrite and all later appends; empty if nothing has been committed."""
    folders: list[str] = []
    markers = map(
        posixpath.split,
        filesystem.glob_paths(
            spark, f"{path}/{VERSION_PATTERN}/{{{REPLACE_MARKER},{APPEND_MARKER}}}"
        ),
    )
    for folder, marker_name in sorted(
        markers, key=lambda marker: _parse_version_number(marker[0])
    ):
        if marker_name == REPLACE_MARKER:
            folders.clear()
        folders.append(folder)
    return folders


def get_latest_folder(spark: SparkSession, path: str) -> str:
    """Return the most recently committed version folder under ``path``."""
    return _list_published_folders(spark, path)[-1]


def table_exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has a committed version."""
    return bool(list_snapshot_folders(spark, path))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot with schema merging; columns added later are null in older rows."""
    folders = _list_published_folders(spark, path)
    return spark.read.option("mergeSchema", len(folders) > 1).parquet(*folders)


def read_table_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the current snapshot with ``schema``, or return an empty DataFrame if the table does not exist."""
    folders = list_snapshot_folders(spark, path)
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else create_local_df(spark, [], schema)
    )


def write_table(df: DataFrame, path: str, mode: str = "replace") -> DataFrame:
    """Overwrite, append to or truncate a table, creating it if needed, and return the rows just written."""
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
    with new_version(df.sparkSession, path, extends=mode == "append") as folder:
        (df.limit(0) if mode == "empty" else df).write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def ensure_table(initial_df: DataFrame, path: str) -> DataFrame:
    """Read the table at ``path``, creating it from ``initial_df`` if it does not exist."""
    spark = initial_df.sparkSession
    return (
        read_table(spark, path)
        if table_exists(spark, path)
        else write_table(initial_df, path)
    )


def write_tables(folder: str, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Overwrite several tables under ``folder`` concurrently and return the written tables by name."""
    spark = next(iter(tables.values())).sparkSession
    written_dfs = map_concurrently(
        spark, lambda name: write_table(tables[name], f"{folder}/{name}"), tables
    )
    return dict(zip(tables, written_dfs))


def _parse_version_number(folder: str) -> int:
    return int(posixpath.basename(folder).removeprefix("v"))


def _list_published_folders(spark: SparkSession, path: str) -> list[str]:
    folders = list_snapshot_folders(spark, path)
    if not folders:
        raise FileNotFoundError(f"Nothing has been published under {path}")
    return folders
