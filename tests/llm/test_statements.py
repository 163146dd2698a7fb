"""Compare queries that have exact results with their reference SQL statements."""

from pathlib import Path

import duckdb
import pytest

from tabloom.__main__ import build_parser
from tabloom.llm import queries
from tabloom.llm.__main__ import JOBS
from tests.support import assert_same_rows

STATEMENTS = {
    path.stem: path for path in sorted(Path(queries.__file__).parent.glob("sql/*.sql"))
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, corpus_dir, name):
    result_df = getattr(queries, name)(spark, corpus_dir)
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'"
            )
        expected = connection.sql(STATEMENTS[name].read_text())
        assert result_df.columns == list(expected.columns)
        assert_same_rows(result_df, expected.fetchall())


def test_cli_exposes_queries_as_subcommands():
    parser = build_parser({job.__name__: job for job in JOBS})
    args = parser.parse_args(
        ["document_shards", "--data-dir", "corpus", "--shards", "8"]
    )
    assert (args.function, args.shards) == (queries.document_shards, 8)
