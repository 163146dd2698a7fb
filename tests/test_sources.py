"""All file contents in these tests are synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException

from tabloom.sources import snapshots
from tabloom.sources.catalog import load_table
from tabloom.sources.documents import extract_documents
from tabloom.sources.json_records import (
    read_json_records,
    explode_json_map,
    write_json,
    write_predictions_json,
)
from tests.support import assert_same_rows

SCHEMA = "id bigint, text string"
EDGE_CASE_ROWS = [(1, ' a;"b",\nс\\ '), (2**62, "😀" * 20_000), (-3, None), (4, "")]


def test_reading_missing_table_fails_fast(spark, tmp_path):
    with pytest.raises(AnalysisException):
        load_table(spark, str(tmp_path), "text_storage")
    with pytest.raises(FileNotFoundError):
        snapshots.read_table(spark, str(tmp_path))


def test_write_table_overwrites_appends_and_truncates(spark, table, out_dir):
    snapshots.write_table(table("id int", [(0,)]), out_dir, "append")
    snapshots.write_table(table("id int", [(1,)]), out_dir)
    snapshots.write_table(
        table("id int, extra string", [(2, "new")]), out_dir, "append"
    )
    assert_same_rows(snapshots.read_table(spark, out_dir), [(1, None), (2, "new")])
    snapshots.write_table(snapshots.read_table(spark, out_dir), out_dir, "empty")
    assert snapshots.read_table(spark, out_dir).isEmpty()


def test_failed_write_preserves_previous_snapshot(spark, out_dir):
    snapshots.write_table(spark.range(2), out_dir)
    with pytest.raises(PySparkException):
        snapshots.write_table(
            spark.range(8).selectExpr("if(id = 7, raise_error('stop'), id) as id"),
            out_dir,
        )
    assert_same_rows(snapshots.read_table(spark, out_dir), [(0,), (1,)])
    snapshots.write_table(spark.range(1), out_dir)
    assert_same_rows(snapshots.read_table(spark, out_dir), [(0,)])


def test_snapshot_versions_can_exceed_six_digits(spark, out_dir):
    Path(out_dir, "v999998").mkdir(parents=True)
    for num_rows in (1, 2, 3):
        snapshots.write_table(spark.range(num_rows), out_dir)
        assert snapshots.read_table(spark, out_dir).count() == num_rows
    assert snapshots.get_latest_folder(spark, out_dir).endswith("/v1000001")


def test_json_lines_round_trip(spark, table, out_dir):
    assert_same_rows(
        read_json_records(
            spark, write_json(table(SCHEMA, EDGE_CASE_ROWS), out_dir), SCHEMA
        ),
        EDGE_CASE_ROWS,
    )


def test_explode_json_map_returns_one_row_per_key(table):
    documents = table(
        "body string, source string", [('{"7": {"a": 1}, "8": {}}', "x"), ("{}", "y")]
    )
    assert_same_rows(
        explode_json_map(documents, "body", "id", "a int"),
        [("7", 1, "x"), ("8", None, "x")],
    )


def test_predictions_are_keyed_by_string_id(table, out_dir):
    scores = table(
        "file string, line int, id int, prediction int",
        [("f", 0, 7, 0), ("f", 1, 7, 1), ("f", 2, None, 0)],
    )
    (part_file,) = Path(
        write_predictions_json(scores, out_dir, "file", "id", "line")
    ).glob("*.json")
    assert json.loads(part_file.read_text()) == {
        "file": "f",
        "predictions": {"7": 1},
        "total": 3,
    }


def test_extract_documents_uses_custom_decoder(spark, tmp_path):
    for name, content in {
        "good": b"one |two",
        "blank": b" | ",
        "broken": b"\xff",
    }.items():
        (tmp_path / name).write_bytes(content)
    documents = extract_documents(
        spark, str(tmp_path), lambda content: content.decode().split("|")
    )
    expected = [
        ("good", "ok", 2, "one two"),
        ("blank", "blank", None, None),
        ("broken", "failed", None, None),
    ]
    assert_same_rows(documents, expected)
