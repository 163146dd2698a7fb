"""Synthetic text, edge-case rows and brute-force reference helpers for the corpus operator tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "aa": "th he in er an re on at en nd ing tion ly".split(),
    "bb": "sch ung ein ich keit ver ge zu ä ö ü ß tz".split(),
    "cc": "пра ви ло ко на сть ный ова ще жи".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n",
    "x",
    "12345 678",
    "\x00\x00",
    "😀 日本語 text ",
    "long" * 5000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """row document key size shard score rate draw count group lost lines text_hash n_dropped kept
    statistics label probability features col _salt _key value token_ids""".split()


def prose(seed: int, words: int = 80, language: str = "aa") -> str:
    rng = random.Random(seed)
    generated_words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    ]
    return " ".join(
        word + rng.choice([""] * 8 + [",", "."]) for word in generated_words
    ).capitalize()


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    return [
        (doc_id, text, "aa", f"s{doc_id % 3}", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def make_edge_case_documents(table) -> DataFrame:
    """Build documents with unusual and very long texts, nulls in every column, duplicate rows and IDs, and extra columns."""
    rows = make_document_rows(
        [*EDGE_CASE_TEXTS, prose(1, 30_000), *map(prose, range(2, 22))]
    )
    rows += [
        rows[-1],
        rows[-1],
        (20, prose(99), "aa", "s0", 1),
        (None, prose(98), "aa", "s0", 1),
        (None,) * 5,
    ]
    rows += [(100, prose(97), None, None, None)]
    return with_conflicting_columns(table(DOCUMENT_SCHEMA, rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(name)
            for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]
            if name not in df.columns
        }
    )


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def extract_alpha_tokens(text: str | None) -> list[str]:
    return re.findall("[a-zÀ-ÿ]+", (text or "").encode().lower().decode())


def reference_spelling_groups(
    counts: Mapping[str, int], min_length: int = 5, min_count: int = 3
) -> list[tuple]:
    """Return (word, preferred form, root, count, neighbour count, form count) rows by enumerating all single edits."""
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    replacements = {"", *"".join(counts)}

    def generate_edits(word: str) -> set[str]:
        return {
            word[:i] + char + word[i + n_deleted :]
            for i in range(len(word) + 1)
            for n_deleted in (0, 1)
            for char in replacements
        }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    neighbours = {
        word: sorted(edit for edit in generate_edits(word) - {word} if edit in counts)
        for word in counts
    }
    top_neighbour = {
        word: max(candidates, key=counts.get)
        for word, candidates in neighbours.items()
        if candidates
    }
    forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= 2 * counts[word]
    }
    return [
        (w, forms.get(w), find_root(w), n, len(neighbours[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    ]
