"""All words and misspellings in these tests are synthetic."""

import random
from collections import Counter

import pytest

from tabloom.llm.spelling import extract_words, group_spelling_variants
from tests.llm.corpus import (
    extract_alpha_tokens,
    reference_spelling_groups,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def occurrences(table, counts: dict):
    return table("word string", [(word,) for word in Counter(counts).elements()])


def test_resolves_variants_to_root_and_breaks_ties_lexicographically(table):
    counts = {
        "colour": 12,
        "color": 6,
        "colot": 3,
        "dolot": 3,
        "cloor": 3,
        "tiesa": 3,
        "tiesé": 6,
        "tiesz": 6,
    }
    ignored_counts = {"colo": 50, "colors": 2, None: 5}
    expected = [
        ("colour", None, "colour", 12, 1, None),
        ("color", "colour", "colour", 6, 2, 12),
        ("colot", "color", "colour", 3, 2, 6),
        ("dolot", None, "dolot", 3, 1, None),
        ("cloor", None, "cloor", 3, 0, None),
        ("tiesa", "tiesz", "tiesz", 3, 2, 6),
        ("tiesé", None, "tiesé", 6, 2, None),
        ("tiesz", None, "tiesz", 6, 2, None),
    ]
    words_df = with_conflicting_columns(
        occurrences(table, counts | ignored_counts)
    ).selectExpr("*", "7 as n", "'x' as form")
    assert_same_rows(group_spelling_variants(words_df), expected)


@pytest.mark.parametrize("letters_per_tile", [1 << 15, 40])
def test_dense_vocabulary_matches_brute_force_for_any_tile_size(
    table, letters_per_tile, as_if_large
):
    rng = random.Random(0)
    words = ["".join(rng.choices("aab😀", k=rng.randint(0, 9))) for _ in range(1500)]
    shared_prefix_words = [
        "samestart" + "".join(rng.choices("abcdé", k=rng.randint(3, 5)))
        for _ in range(700)
    ]
    counts = {
        word: rng.choice([1, 1, 2, 4, 9, 20]) for word in words + shared_prefix_words
    }
    variants_df = group_spelling_variants(
        occurrences(table, counts), 0, 1, letters_per_tile=letters_per_tile
    )
    assert_same_rows(variants_df, reference_spelling_groups(counts, 0, 1))


def test_compares_long_words_without_truncation(table):
    long_word = "ab" * 30_000
    counts = {
        long_word: 8,
        long_word + "c": 3,
        long_word[:777] + long_word[778:]: 3,
        "x" + long_word[1:-1] + "x": 3,
    }
    variants_df = group_spelling_variants(occurrences(table, counts)).selectExpr(
        "length(word)", "n", "n_near", "form_n"
    )
    assert_same_rows(
        variants_df,
        [
            (60_000, 8, 2, None),
            (60_001, 3, 1, 8),
            (59_999, 3, 1, 8),
            (60_000, 3, 0, None),
        ],
    )


def test_handles_edge_case_documents_and_empty_input(awkward, no_documents):
    counts = Counter(
        token for row in awkward.collect() for token in extract_alpha_tokens(row.text)
    )
    assert_same_rows(
        group_spelling_variants(extract_words(awkward)),
        reference_spelling_groups(counts),
    )
    assert group_spelling_variants(extract_words(no_documents)).collect() == []


def test_lowercases_only_ascii_letters(table):
    words_df = extract_words(
        table("doc_id int, text string", [(1, "ÉCOLE2naïve_Straße жук")])
    )
    assert [row.word for row in words_df.collect()] == ["École", "naïve", "straße"]


def test_rejects_dominance_that_allows_cycles(table):
    with pytest.raises(ValueError, match="dominance"):
        group_spelling_variants(occurrences(table, {}), dominance=1)
