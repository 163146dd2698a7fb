"""Size checks for broadcasting, collecting and repartitioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``df`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def list_input_files(df: DataFrame) -> list[str]:
    """List input files in bulk. ``df.inputFiles()`` fetches paths one by one and takes minutes on large directories."""
    return df.sparkSession._jvm.org.apache.hadoop.util.StringUtils.join(
        "\n", df._jdf.inputFiles()
    ).splitlines()


def ensure_parallelism(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Repartition ``df`` across all cores before expensive per-row work.

    An input whose scan already uses every core is returned unchanged. If ``by`` (a unique key) is given, batch inputs
    are always partitioned on it, so that exploded rows can be regrouped without another shuffle.
    """
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_size_bytes(df)
        < num_cores * df.sparkSession._jconf.filesMaxPartitionBytes()
    ):
        return df.repartition(num_cores, *by)
    return df.repartition(*by) if by else df


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising ``ValueError`` instead of truncating if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow keeps it a local relation with a known size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
