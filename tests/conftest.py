from __future__ import annotations

import os
from pathlib import Path

import pytest

from tabloom.plans.sizing import create_local_df
from tabloom.session import build_session
from tests.odd_rows import write_tables_with_edge_cases


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # A time zone with daylight saving time exposes jobs that do not treat timestamps as wall-clock times.
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.driver.memory": "6g",
        # The tests run many tiny jobs, for which the JVM's optimizing JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory) -> str:
    """Return a directory containing the sample tables with edge-case rows added."""
    tables_dir = tmp_path_factory.mktemp("tables")
    write_tables_with_edge_cases(
        Path(os.environ["TEST_DATA_DIR"]) / "sf0.01", tables_dir
    )
    return str(tables_dir)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_local_df(spark, rows, schema)


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and AQE partition coalescing so small tables are planned like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
