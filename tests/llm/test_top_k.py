import math

import numpy as np
import pyarrow as pa
import pytest

from tabloom.llm import block_max, top_k
from tabloom.llm.queries import inner_product_neighbours
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, records

SCHEMA = "id bigint, weights array<bigint>"


def search(table, docs, queries, k, **size_options):
    index = top_k.build_block_index(
        with_conflicting_columns(table(SCHEMA, docs)),
        "id",
        "weights",
        4,
        **size_options
    )
    return top_k.search_top_k(
        index,
        table(SCHEMA, queries),
        "id",
        "weights",
        k,
        skip_own_id=True,
        **size_options
    )


def with_min_threshold(queries):
    return queries.append_column("to_beat", pa.array([-(2**63)] * queries.num_rows))


def search_one_shard(docs, queries, k):
    docs, queries = (
        pa.table(dict(zip(("id", "weights"), zip(*rows)))) for rows in (docs, queries)
    )
    blocks = pa.Table.from_batches(
        block_max.build_block_shards(
            docs.to_batches(), block_size=8, rows=docs.num_rows
        )
    )
    return block_max.search_shard(
        with_min_threshold(queries), blocks, k, skip_own_id=True
    )


def brute_force(docs, queries, k):
    for query_id, query_weights in queries:
        scores = [
            (-sum(a * b for a, b in zip(query_weights, weights)), doc_id)
            for doc_id, weights in docs
            if doc_id != query_id
        ]
        yield from (
            (query_id, doc_id, -score, rank)
            for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize("reach", [2, 10**9])
def test_multiple_shards_and_batches_match_brute_force(table, as_if_large, reach):
    vectors = np.random.default_rng(0).integers(-reach, reach + 1, (300, 5))
    vectors[::3], vectors[7] = vectors[0], 0
    docs = list(enumerate(vectors.tolist(), -20))
    assert_same_rows(
        search(table, docs, docs[::7], 5, weights_per_task=100),
        brute_force(docs, docs[::7], 5),
    )


def test_prunes_blocks_below_kth_score(table, monkeypatch):
    vectors = np.repeat(
        100 * np.eye(40, dtype=int), 16, axis=0
    ) + np.random.default_rng(0).integers(-2, 3, (640, 40))
    docs = list(enumerate(vectors.tolist()))
    blocks = top_k.build_block_index(
        table(SCHEMA, docs), "id", "weights", block_size=4
    ).blocks.toArrow()
    calls = []
    original_inner_products = block_max.inner_products
    monkeypatch.setattr(
        block_max,
        "inner_products",
        lambda *args: calls.append(1) or original_inner_products(*args),
    )
    queries = with_min_threshold(pa.table({"id": [100], "weights": [docs[100][1]]}))
    hits = block_max.search_shard(queries, blocks, 3, skip_own_id=True)
    assert_same_rows(hits, [hit[:3] for hit in brute_force(docs, [docs[100]], 3)])
    assert len(calls) <= 7 < blocks.num_rows / 20


def test_pruning_does_not_require_adjacent_ids_for_similar_documents(monkeypatch):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-100, 101, (16, 32))[
        rng.integers(0, 16, 2048)
    ] + rng.integers(-2, 3, (2048, 32))
    docs = list(enumerate(vectors.tolist()))
    batch_sizes = []
    original_inner_products = block_max.inner_products
    monkeypatch.setattr(
        block_max,
        "inner_products",
        lambda *args: batch_sizes.append(len(args[0]))
        or original_inner_products(*args),
    )
    assert_same_rows(
        search_one_shard(docs, docs[:20], 5),
        [hit[:3] for hit in brute_force(docs, docs[:20], 5)],
    )
    assert sum(batch_sizes) < 0.15 * 20 * len(docs) / 8


def test_prunes_entire_shards_for_clustered_vectors(table, monkeypatch):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-100, 101, (16, 32))[
        rng.integers(0, 16, 8192)
    ] + rng.integers(-2, 3, (8192, 32))
    docs = list(enumerate(vectors.tolist()))
    index = top_k.build_block_index(
        table(SCHEMA, docs), "id", "weights", block_size=2, weights_per_task=256 * 32
    )
    visit_counts, original_visit = [], top_k._visit
    monkeypatch.setattr(
        top_k,
        "_visit",
        lambda *args: visit_counts.append(args[2].count()) or original_visit(*args),
    )
    monkeypatch.setattr(top_k, "SHARDS_PER_PAGE", 20)
    hits_df = top_k.search_top_k(
        index, table(SCHEMA, docs[:20]), "id", "weights", 5, skip_own_id=True
    )
    assert_same_rows(hits_df, brute_force(docs, docs[:20], 5))
    assert (
        index.shards >= 32
        and visit_counts[0] == 20
        and sum(visit_counts) < 0.25 * 20 * index.shards
    )


def test_scores_long_vectors_in_full_without_padding_short_vectors(table):
    docs = list(enumerate(np.random.default_rng(0).integers(-9, 10, (200, 6)).tolist()))
    docs += [(200, [1] * 6400), (201, [0] * 6399 + [10**6])]
    index = top_k.build_block_index(table(SCHEMA, docs), "id", "weights")
    assert (
        index.blocks.selectExpr("sum(size(forward))").first()[0] == 200 * 6 + 2 * 6400
    )
    hits_df = top_k.search_top_k(
        index, table(SCHEMA, docs[-9:]), "id", "weights", 3, skip_own_id=True
    )
    assert_same_rows(hits_df, brute_force(docs, docs[-9:], 3))


def test_sample_embedding_neighbours_match_brute_force(spark, corpus_dir):
    docs = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]])
        for row in records(corpus_dir, "embeddings")
        if row["embedding"] is not None
        and all(x is not None and math.isfinite(x) for x in row["embedding"])
    ]
    hits_df = inner_product_neighbours(spark, corpus_dir).select(
        "query_id", "vec_id", "score", "rank"
    )
    assert_same_rows(
        hits_df, brute_force(docs, [doc for doc in docs if doc[0] % 50 == 0], 5)
    )


@pytest.mark.parametrize("base", [2**10, 2**12, 2**25, 2**27])
def test_distinguishes_scores_differing_by_one_at_any_magnitude(base):
    docs = [(doc_id, [base, base, doc_id % 7]) for doc_id in range(50)]
    queries = [(-1, [base, base + 1, 1])]
    assert sorted(
        zip(*search_one_shard(docs, queries, 9).to_pydict().values())
    ) == sorted(hit[:3] for hit in brute_force(docs, queries, 9))


def test_pruning_buffered_hits_mid_round_preserves_results(monkeypatch):
    monkeypatch.setattr(block_max, "HITS_AT_ONCE", 3)
    docs = [(500 - i, [1, i % 2]) for i in range(200)]
    assert_same_rows(
        search_one_shard(docs, docs[-9:], 5),
        [hit[:3] for hit in brute_force(docs, docs[-9:], 5)],
    )


def test_handles_invalid_rows_short_vectors_and_duplicate_ids(table):
    valid_docs = [(1, [3, 1]), (2, [2]), (3, []), (4, [-1, 5, 9])]
    docs = [
        *valid_docs,
        (1, [3, 1]),
        (2, [1, 7]),
        (5, None),
        (6, [1, None]),
        (None, [9, 9]),
    ]
    assert_same_rows(
        search(table, docs, docs, 5), brute_force(valid_docs, valid_docs, 5)
    )


@pytest.mark.parametrize(
    "docs, queries", [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])]
)
def test_returns_no_hits_for_empty_input_or_self_match(table, docs, queries):
    assert search(table, docs, queries, 5).collect() == []


def test_clamps_scores_that_overflow_int64():
    scores = block_max.inner_products(
        np.array([[2**40, 1]]), np.array([[2**40, 0], [-(2**40), 0], [2**22, 1]])
    )
    assert scores.tolist() == [[2**63 - 1, 1 - 2**63, 2**62 + 1]]


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(table):
    vectors_df = table(
        "v array<float>", [([0.5, -0.001, math.nan, -math.inf, None],), (None,)]
    )
    assert [
        row[0] for row in vectors_df.select(top_k.quantize("v", 256)).collect()
    ] == [[128, -1, None, None, None], None]
