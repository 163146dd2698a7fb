"""All documents and messages in these tests are synthetic."""

from pathlib import Path

import pytest
from tabloom.sources.snapshots import read_table
from tabloom.streaming.runner import run_stream


@pytest.mark.slow
def test_running_stream_processes_newly_arrived_files(spark, tmp_path, out_dir):
    source_dir = tmp_path / "inbox"
    processed_lines = []
    source_dir.mkdir()
    (source_dir / "first.txt").write_text("a\nb\n")

    def process_batch(batch_df, batch_id):
        processed_lines.extend(row.value for row in batch_df.collect())
        if batch_id == 0:
            (source_dir / "second.txt").write_text("c\n")

    run_stream(
        spark,
        spark.readStream.text(str(source_dir)).writeStream.foreachBatch(process_batch),
        out_dir,
        seconds=15,
    )
    assert processed_lines == ["a", "b", "c"]
    progress = read_table(spark, f"{out_dir}/progress").select("batch_id", "input_rows")
    assert sorted(progress.collect()) == [(0, 2), (1, 1)]
