import math

import numpy as np

from tabloom.llm.embedding_dedup import (
    find_candidate_block_pairs,
    find_candidate_leaf_pairs,
    find_embedding_components,
    build_interval_tree,
)
from tabloom.llm.queries import near_duplicate_embeddings
from tests.llm.corpus import reference_connected_components, with_conflicting_columns
from tests.support import assert_same_rows, records

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force(vectors, labels, threshold):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= threshold)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    components = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (n, int(adjacency[n].sum()), root, root == n) for n, root in components.items()
    ]


def run_embedding_components(table, vectors, labels, threshold, **options):
    df = table(SCHEMA, zip(range(len(labels)), vectors.tolist(), labels.tolist()))
    return find_embedding_components(df, threshold, within="label", **options)


def test_sample_embedding_components_match_brute_force(spark, corpus_dir):
    rows = sorted(records(corpus_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] or [0] * 64 for row in rows], float)
    # Nulls become NaN, so they fail both the label equality and the similarity threshold checks.
    with np.errstate(invalid="ignore"):
        components = brute_force(
            vectors, np.array([row["label"] for row in rows], float), 0.93
        )
    expected = [
        (rows[n]["vec_id"], n_links, rows[root]["vec_id"], is_kept)
        for n, n_links, root, is_kept in components
    ]
    assert not all(is_kept for *_, is_kept in expected)
    assert_same_rows(near_duplicate_embeddings(spark, corpus_dir), expected)


def test_many_small_blocks_with_skewed_cluster_match_brute_force(table, as_if_large):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(600, 4))
    labels = rng.choice([0, 0, 0, 1, 2], 600)
    vectors[::3], vectors[1::6] = (
        vectors[0],
        vectors[0] + rng.normal(size=(100, 4)) / 20,
    )
    assert_same_rows(
        run_embedding_components(table, vectors, labels, 0.97, values_per_block=40),
        brute_force(vectors, labels, 0.97),
    )


def test_recursion_inside_large_blocks_matches_brute_force(table):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(5000, 3))
    labels = rng.choice([0] * 200 + list(range(40)), 5000)
    assert_same_rows(
        run_embedding_components(table, vectors, labels, 0.999),
        brute_force(vectors, labels, 0.999),
    )


def test_cosines_near_threshold_are_compared_in_double_precision(table):
    rng = np.random.default_rng(2)
    cosines = 0.93 + np.tile([1e-12, -1e-12], 20)
    planes = np.linalg.qr(rng.normal(size=(len(cosines), 64, 2)))[0]
    pairs = [
        [[1, 0], [cosine, math.sqrt(1 - cosine**2)]] @ plane.T
        for cosine, plane in zip(cosines, planes)
    ]
    result_df = run_embedding_components(
        table,
        np.vstack(pairs),
        np.arange(len(cosines)).repeat(2),
        0.93,
        values_per_block=64,
    )
    assert [row.n_links for row in sorted(result_df.collect())] == [1, 1, 0, 0] * 20


def test_distant_intervals_are_pruned(table):
    tree = build_interval_tree(np.zeros(4096, int), np.arange(4096.0)[:, None], 0, 4096)
    leaf_pairs = sorted(
        (left.start // 256, right.start // 256)
        for left, right in find_candidate_leaf_pairs(tree, tree, epsilon=5)
    )
    assert leaf_pairs == [(a, b) for a in range(16) for b in (a, a + 1) if b < 16]

    schema = "block bigint, first_group bigint, last_group bigint, low array<double>, high array<double>"
    blocks = table(
        schema,
        [(n, n // 20, n // 20, [n % 20 * 10], [n % 20 * 10 + 9]) for n in range(40)],
    )
    expected_pairs = [
        (a, b) for a in range(40) for b in (a, a + 1) if a // 20 == b // 20
    ]
    assert_same_rows(
        find_candidate_block_pairs(blocks, epsilon=5, dimensions=1), expected_pairs
    )


def test_handles_invalid_and_duplicate_rows(table):
    linked = [(1, [1, 0], 1), (2, [2, 0], 1), (3, [1, 0.1], 1), (4, [1, 0], 1)]
    singletons = [
        None,
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, None],
        [math.nan, 1],
        [math.inf, 0],
        [1],
        [1, 0, 0],
    ]
    singletons = [(10 + n, vector, 1) for n, vector in enumerate(singletons)] + [
        (n, [1, 0], None) for n in (30, 31)
    ]
    df = with_conflicting_columns(
        table(
            SCHEMA, [*linked, linked[0], (2, [0, 1], 1), *singletons, (None, [1, 0], 1)]
        )
    )
    expected = [(n, 3, 1, n == 1) for n, _, _ in linked] + [
        (n, 0, n, True) for n, _, _ in singletons
    ]
    assert_same_rows(
        find_embedding_components(df, 0.93, within="label"),
        [*expected, (None, 0, None, True)],
    )


def test_very_long_vectors_are_compared_in_full_without_padding_others(table):
    rng = np.random.default_rng(3)
    short_vectors = rng.normal(size=(300, 3))
    long_vectors = np.repeat(rng.normal(size=(1, 100_000)), 3, axis=0)
    long_vectors[1] += rng.normal(size=100_000) / 10
    long_vectors[2, 50_000:] = 0
    df = table(
        SCHEMA,
        [
            (n, vector, 0)
            for n, vector in enumerate(short_vectors.tolist() + long_vectors.tolist())
        ],
    )
    expected = [(300, 1, 300, True), (301, 1, 300, False), (302, 0, 302, True)]
    assert_same_rows(
        find_embedding_components(df, 0.99),
        brute_force(short_vectors, np.zeros(300), 0.99) + expected,
    )


def test_empty_input_returns_no_rows(table):
    assert find_embedding_components(table(SCHEMA, []), 0.93).collect() == []
