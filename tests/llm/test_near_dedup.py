import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabloom.llm import hyperminhash
from tabloom.llm.near_dedup import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_near_duplicate_components,
)
from tabloom.llm.queries import near_duplicate_documents
from tabloom.llm.tiles import TileBatch, assign_tiles, group_by_tile
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_connected_components,
    prose,
    split_words,
)
from tests.support import assert_same_rows, records


def shingles(text, size):
    words = split_words(text)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def make_sketches(hash_sets: np.ndarray) -> np.ndarray:
    offsets = np.arange(len(hash_sets) + 1) * hash_sets.shape[1]
    return hyperminhash.sketch(
        hyperminhash.ShingleSets(np.sort(hash_sets).ravel(), offsets), 160
    )


def make_overlapping_sketches(n_pairs: int, shared: int, own: int):
    hashes = np.random.default_rng(0).integers(
        0, 2**64, (n_pairs, shared + 2 * own), np.uint64
    )
    return (
        make_sketches(hashes[:, own:]),
        make_sketches(hashes[:, :-own]),
        *[np.full(n_pairs, shared + own)] * 2,
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_hashed_shingle_overlaps_match_exact_overlaps():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "A b",
        "a\tB\n",
        "b a",
        "É é",
        "é é",
        "a b a b a b a",
        "\x00",
    ]
    texts += [
        "abcdefgh12345678",
        "12345678abcdefgh",
        prose(1),
        apply_random_edits(prose(1), 3, 0),
    ]
    hashed_sets = hyperminhash.build_shingle_sets(pa.array(texts), 3)
    exact_sets = [shingles(text, 3) for text in texts]
    overlaps = [
        [
            len(np.intersect1d(hashed_sets.of(a), hashed_sets.of(b)))
            for a in range(len(texts))
        ]
        for b in range(len(texts))
    ]
    assert overlaps == [[len(a & b) for a in exact_sets] for b in exact_sets]


@pytest.mark.parametrize("scale", [1, 10, 200])
def test_pairs_at_threshold_share_lsh_band_and_pass_prefilter(scale):
    left, right, *sizes = make_overlapping_sketches(2000, shared=8 * scale, own=scale)
    estimates, used_registers = hyperminhash.estimate_jaccard(left, right, *sizes)
    assert estimates.mean() == pytest.approx(0.8, abs=0.005)
    assert hyperminhash.may_reach_threshold(0.8, estimates, used_registers).all()
    band_matches = hyperminhash.compute_band_keys(
        left, 32
    ) == hyperminhash.compute_band_keys(right, 32)
    assert band_matches.any(axis=1).all() and band_matches.mean() == pytest.approx(
        0.8**5, abs=0.02
    )


def test_collision_estimate_matches_observed_collisions_for_disjoint_sets():
    left, right, *sizes = make_overlapping_sketches(8000, shared=0, own=600)
    collisions = np.count_nonzero(
        (left == right) & (left != hyperminhash.EMPTY_REGISTER)
    )
    assert collisions == pytest.approx(
        hyperminhash.estimate_collisions(*sizes, 160).sum(), rel=0.2
    )


def test_bounded_tiles_pair_each_probe_with_every_other_member_once(table):
    members = (
        [(0, n, n < 30) for n in range(200)]
        + [(1, n, n == 200) for n in range(200, 260)]
        + [(2, 300, False)]
    )
    assigned_df = assign_tiles(
        table("group bigint, id bigint, is_probe boolean", members), "id", F.lit(1), 10
    )
    tiles = group_by_tile(assigned_df, ["id"]).toArrow()
    pair_counts = Counter()
    for batch in map(TileBatch, tiles.to_batches()):
        ids = batch.members["id"].to_numpy()
        pair_counts.update(
            tuple(sorted(pair))
            for left, right in batch.meetings()
            for pair in zip(ids[left], ids[right])
        )
    assert pair_counts == Counter(
        (a[1], b[1])
        for a, b in combinations(members, 2)
        if a[0] == b[0] and (a[2] or b[2])
    )
    assert max(map(len, tiles["members"])) < 40


def test_clusters_chains_and_borderline_pairs_match_brute_force(table, as_if_large):
    words = [f"w{n}" for n in range(400)]
    texts = (
        [prose(1)] * 60
        + [apply_random_edits(prose(2, 150), 1 + n % 5, n) for n in range(120)]
        + [prose(2, 150).upper()]
    )
    texts += [" ".join(words[start : start + 60]) for start in range(0, 200, 5)]
    texts += [" ".join(words[300:end]) for end in (308, 309, 344, 354, 367)]
    texts += [
        f"{prose(3, 60)} {prose(n, 20)}" for n in range(100, 160)
    ] + EDGE_CASE_TEXTS * 2
    random.Random(0).shuffle(texts)
    shingle_sets = [shingles(text, 5) for text in texts]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if x and 5 * len(x & y) >= 4 * len(x | y)
    ]
    components = reference_connected_components(range(len(texts)), edges)

    docs = table("doc_id bigint, text string", list(enumerate(texts)))
    result_df = find_near_duplicate_components(
        docs, NearDuplicateConfig(block_weight=4000)
    )
    assert_same_rows(
        result_df,
        [(n, len(shingle_sets[n]), root, root == n) for n, root in components.items()],
    )


def test_sample_corpus_components_match_brute_force(spark, corpus_dir):
    shingle_sets = {
        row["doc_id"]: shingles(row["text"], 4)
        for row in records(corpus_dir, "documents")
    }
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 5 * n >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    expected = [
        (n, len(shingle_sets[n]), root, root == n)
        for n, root in reference_connected_components(shingle_sets, edges).items()
    ]
    assert any(shingle_sets[a] != shingle_sets[b] for a, b in edges)
    assert_same_rows(near_duplicate_documents(spark, corpus_dir), expected)


def test_deduplicates_edge_case_rows_and_preserves_columns(awkward):
    duplicate_df = awkward.filter("doc_id = 12").withColumn("doc_id", F.lit(500))
    deduped_df = drop_near_duplicates(awkward.union(duplicate_df))
    assert deduped_df.columns == awkward.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == {
        **dict.fromkeys([*range(30), 100], 1),
        None: 2,
    }


def test_empty_input_returns_no_rows(no_documents):
    assert drop_near_duplicates(no_documents).collect() == []
