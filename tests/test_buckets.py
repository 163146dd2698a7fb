import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tabloom.session import settings_in_force
from tabloom.sources.buckets import BucketedTable
from tests.support import assert_same_rows, sum_stage_metric

SCHEMA = "id int, text string"


def list_bucket_folders(table: BucketedTable) -> list[Path]:
    return list(Path(table.path, table.manifest.version).glob("*/_bucket=*"))


@pytest.fixture
def stored(spark, out_dir) -> BucketedTable:
    return BucketedTable.create(
        spark.range(10_000).selectExpr("id", "'old' as text", "id % 7 as rest"),
        out_dir,
        "id",
    )


def test_single_row_merge_reads_and_writes_one_bucket(table, stored):
    merged = stored.merge(table(SCHEMA, [(77, None)]))
    (written_bucket,) = list_bucket_folders(merged)
    assert len(list_bucket_folders(stored)) == 8 and merged.live_versions == {
        "v000001",
        "v000002",
    }
    assert_same_rows(
        merged.with_origin().filter("origin != 'kept'"), [(77, None, 0, "replaced")]
    )
    assert (
        merged.read().count() == stored.read().filter("text = 'old'").count() == 10_000
    )

    # Corrupt the other buckets so that reading any of them fails.
    for file in Path(stored.path).glob("v000001/rows/*/*/*.parquet"):
        if written_bucket.name not in file.parts:
            file.write_bytes(b"broken")
    assert_same_rows(
        merged.merge(table(SCHEMA, []), table("id int", [(77,)])).changes(),
        [(77, "deleted")],
    )


def test_merge_scans_existing_rows_once(spark, stored):
    batch = spark.range(9_000, 11_000).selectExpr("id", "'new' as text")
    # The batch is scanned four times: to write it, validate it, join it and list its changes.
    assert (
        sum_stage_metric(spark, "inputRecords", lambda: stored.merge(batch))
        == 10_000 + 4 * 2_000
    )


def test_changes_cover_only_latest_merge(table, stored):
    first = stored.merge(table(SCHEMA, [(key, "new") for key in range(0, 12_000, 50)]))
    batch = [(50, None), (-1, "a"), (-2, "b"), (100, "c")]
    deleted = [(-2,), (100,), (100,), (7_001,), (-3,), (None,)]
    second = first.merge(table(SCHEMA, batch * 2), table("id int", deleted))
    assert_same_rows(
        second.changes(),
        [(50, "replaced"), (-1, "inserted"), (100, "deleted"), (7_001, "deleted")],
    )
    third = second.merge(table(SCHEMA, []))
    assert (
        third.changes().isEmpty()
        and third.with_origin().filter("origin = 'kept'").count() == 10_039
    )


def test_existing_rows_with_null_or_duplicate_keys_are_merged_individually(
    table, out_dir
):
    target = BucketedTable.create(
        table(SCHEMA, [(None, "a"), (1, "b"), (1, "c"), (2, None), (2, None)]),
        out_dir,
        "id",
    )
    merged = target.merge(table(SCHEMA, [(1, "new")]), table("id int", [(2,), (None,)]))
    assert_same_rows(merged.read(), [(None, "a"), (1, "new"), (1, "new")])
    assert_same_rows(merged.changes(), [(1, "replaced"), (2, "deleted")] * 2)


def test_consecutive_new_ids_share_buckets(table, stored):
    assert (
        len(
            list_bucket_folders(
                stored.merge(table(SCHEMA, [(20_000 + n, "new") for n in range(30)]))
            )
        )
        <= 2
    )


@pytest.mark.parametrize("key_type", [int, str])
def test_merge_matches_dict_reference_and_is_idempotent(
    spark, table, out_dir, key_type
):
    rng, schema, expected = (
        random.Random(0),
        f"id {'int' if key_type is int else 'string'}, text string",
        {},
    )
    BucketedTable.create(table(schema, []), out_dir, "id")
    for upsert in (True, False, True):
        batch = {
            key_type(key): str(rng.random()) for key in rng.sample(range(-9, 9), 9)
        }
        deleted = [key_type(key) for key in rng.sample(range(-9, 9), 3)]
        expected |= {
            key: text for key, text in batch.items() if upsert or key in expected
        }
        expected = {key: text for key, text in expected.items() if key not in deleted}
        args = (
            table(schema, [*batch.items()] * 2),
            table(schema, [(key, None) for key in [*deleted, None]]),
            upsert,
        )
        assert_same_rows(
            BucketedTable.open(spark, out_dir).merge(*args).read(), expected.items()
        )
    assert_same_rows(
        BucketedTable.open(spark, out_dir).merge(*args).read(), expected.items()
    )


def test_merge_rejects_conflicting_rows_and_null_keys_before_writing(table, stored):
    for rows, message in (
        ([(1, "a"), (2, "b"), (2, "c")], "different rows for the id 2"),
        ([(None, "a")], "no id"),
    ):
        with pytest.raises(ValueError, match=message):
            stored.merge(table(SCHEMA, rows))
    assert [folder.name for folder in Path(stored.path).iterdir()] == ["v000001"]


def test_failed_merge_leaves_rows_and_companion_tables_unchanged(spark, table, out_dir):
    companions = {"lengths": lambda df: df.select("id", F.length("text").alias("part"))}
    failing_companions = {
        "lengths": lambda df: df.select(
            "id", F.raise_error("stop").cast("int").alias("part")
        )
    }
    target = BucketedTable.create(table(SCHEMA, [(1, "a")]), out_dir, "id", companions)
    batch = table(SCHEMA, [(1, "bb")])
    with pytest.raises(ValueError, match="up to date"):
        target.merge(batch)
    with pytest.raises(PySparkException):
        target.merge(batch, companions=failing_companions)
    reopened = BucketedTable.open(spark, out_dir)
    assert_same_rows(reopened.read(), [(1, "a")])
    for version, partition in (
        (reopened, 1),
        (reopened.merge(batch, companions=companions), 2),
    ):
        assert (
            version.read("lengths").count()
            == version.read("lengths", parts=[partition]).count()
            == 1
        )


def test_large_bucket_is_written_by_multiple_tasks(spark, out_dir):
    df = spark.range(0, 20_000, numPartitions=8).selectExpr(
        "string(id) as id", "sha2(string(id), 256) as text"
    )
    with settings_in_force(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    ):
        bucketed = BucketedTable.create(df, out_dir, "id")
    assert_same_rows(bucketed.read(), df)
    max_rows_per_file = (
        bucketed.read()
        .groupBy("_metadata.file_path")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert (
        len(list_bucket_folders(bucketed)) == 8 and max_rows_per_file < 20_000 / 8 / 2
    )
