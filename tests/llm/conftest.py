from __future__ import annotations

import math
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, make_edge_case_documents


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory) -> str:
    """Return a directory containing the sample corpus plus edge-case documents and invalid and near-duplicate embeddings."""
    source_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"
    target_dir = tmp_path_factory.mktemp("corpus")
    vectors = pq.read_table(source_dir / "embeddings.parquet").slice(0, 20).to_pylist()
    offsets = (0, 0.03, 0.07)
    vectors = [
        {**row, "embedding": [x + offset for x in row["embedding"]]}
        for row in vectors
        for offset in offsets
    ]
    vectors += [
        {"embedding": [x] * 64, "label": 1}
        for x in (0.0, 0.0, None, math.nan, math.inf)
    ]
    vectors += [{"embedding": None, "label": 1}, *[{**vectors[0], "label": None}] * 2]
    extra_rows = {
        "documents": [
            {"doc_id": 10**6 + n, "text": text}
            for n, text in enumerate(EDGE_CASE_TEXTS * 2)
        ],
        "embeddings": [
            {**row, "vec_id": 10**6 + 25 * n} for n, row in enumerate(vectors)
        ],
        "labels": [{"doc_id": 10**6}],
    }
    for name, rows in extra_rows.items():
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        extended_table = pa.concat_tables(
            [source_table, pa.Table.from_pylist(rows, source_table.schema)]
        )
        pq.write_table(extended_table, target_dir / f"{name}.parquet")
    return str(target_dir)


@pytest.fixture
def awkward(table):
    return make_edge_case_documents(table)


@pytest.fixture
def no_documents(table):
    return table(DOCUMENT_SCHEMA, [])
