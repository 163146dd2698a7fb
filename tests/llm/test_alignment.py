import hashlib
import os
import random
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given
from hypothesis import strategies as st

from tabloom.llm import queries, tokenizer_pair
from tabloom.llm.alignment import (
    TokenBatch,
    align_tokenizers,
    find_shared_boundaries,
    compute_token_links,
)
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, make_document_rows, prose
from tests.support import assert_same_rows, get_physical_plan, records

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TRICKY_TEXTS = [
    *[
        " ",
        "  ",
        "a ",
        "a  ",
        " a",
        "a   b",
        "a \nb",
        "a\n b",
        "a\xa0 \xa0 b",
        "a   b",
        "a\x85  b",
        "a\x1c  b",
    ],
    *[
        "it 's x's",
        "<|endoftext|> <s> </s> <unk> <0x41>",
        "lost ▁ mark",
        "▁",
        "ﬁ � 🇫🇷",
        " " * 300,
        "=" * 999,
    ],
]


@pytest.fixture(scope="module")
def pair():
    return queries.load_default_tokenizer_pair()


def reference_alignments(texts, pair) -> list[tuple[list, list]]:
    """Return each text's token groups and links, computed by running both tokenizers on the full text."""
    byte_level_tokenizer = tokenizers.Tokenizer.from_file(
        str(TOKENIZER_DIR / queries.BYTE_LEVEL_FILE)
    )
    byte_level_tokenizer.encode_special_tokens = True
    sp_processor = sentencepiece.SentencePieceProcessor(
        model_file=str(TOKENIZER_DIR / queries.PIECE_FILE)
    )
    a_bytes, b_bytes = (pair.token_bytes[side].to_pylist() for side in "ab")

    def align(text: str) -> tuple[list, list]:
        a = byte_level_tokenizer.encode(" " + text, add_special_tokens=False).ids
        b = sp_processor.encode(text)
        if (
            not b"".join(a_bytes[n] for n in a)
            == b"".join(b_bytes[n] for n in b)
            == f" {text}".encode()
        ):
            return [], []
        byte_to_token = [
            [i for i, n in enumerate(ids) for _ in token_bytes[n]]
            for ids, token_bytes in ((a, a_bytes), (b, b_bytes))
        ]
        overlaps = list(dict.fromkeys(zip(*byte_to_token)))
        boundaries = [
            (0, 0),
            *[(i, j) for (h, k), (i, j) in pairwise(overlaps) if i != h and j != k],
            (len(a), len(b)),
        ]
        return [(a[h:i], b[k:j]) for (h, k), (i, j) in pairwise(boundaries)], [
            (a[i], b[j]) for i, j in overlaps
        ]

    return [align(text) if text else ([], []) for text in texts]


def reference_report(docs, pair) -> tuple[list[tuple], list[tuple]]:
    alignments = reference_alignments([doc["text"] for doc in docs], pair)
    counts = Counter(link for _, links in alignments for link in links)
    max_counts = Counter()
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)
    rows = []
    for doc, (groups, links) in zip(docs, alignments):
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        n_best_links = sum(counts[link] == max_counts[link[1]] for link in links)
        rows.append(
            (
                doc["doc_id"],
                *token_counts,
                len(links),
                n_best_links,
                sum(map(counts.get, links)),
                groups,
            )
        )
    return rows, [
        (a, b, count, count == max_counts[b]) for (a, b), count in counts.items()
    ]


def test_token_bytes_match_tokenizer_decoding(pair):
    byte_level_tokenizer = tokenizers.Tokenizer.from_str(pair.byte_level_json)
    decoded = byte_level_tokenizer.decode_batch(
        [[n] for n in range(50_257)], skip_special_tokens=False
    )
    assert [
        token.decode(errors="replace") for token in pair.token_bytes["a"].to_pylist()
    ] == decoded
    piece_to_id = sentencepiece.SentencePieceProcessor(
        model_proto=pair.piece_model
    ).piece_to_id
    assert [
        pair.token_bytes["b"][piece_to_id(piece)].as_py()
        for piece in ("▁the", "<0xE9>")
    ] == [b" the", b"\xe9"]


@given(
    st.lists(
        st.lists(st.sampled_from(["", "a", "a", "b", "b", "ab"]), max_size=60),
        max_size=5,
    )
)
def test_finds_boundaries_and_links_for_any_segmentation(texts):
    end_markers = [[*text[:-1], "ab"] if text else [] for text in texts]
    flat_markers = [marker for text in end_markers for marker in text]

    def make_token_batch(side: str) -> TokenBatch:
        ends = np.array(
            [
                position
                for position, marker in enumerate(flat_markers, 1)
                if side in marker
            ],
            int,
        )
        offsets = [
            0,
            *accumulate(sum(side in marker for marker in text) for text in end_markers),
        ]
        return TokenBatch(np.arange(len(ends)), ends, np.array(offsets))

    a = make_token_batch("a")
    b = make_token_batch("b")
    a_boundaries, b_boundaries = find_shared_boundaries(a, b)
    assert (
        list(a.ends[a_boundaries[1:] - 1])
        == list(b.ends[b_boundaries[1:] - 1])
        == sorted({*a.ends} & {*b.ends})
    )
    overlaps = {
        ((a.ends <= byte).sum(), (b.ends <= byte).sum())
        for byte in range(len(flat_markers))
    }
    assert [divmod(link, 1 << 32) for link in compute_token_links(a, b)[0]] == sorted(
        overlaps
    )


@pytest.mark.parametrize("max_broadcast_pairs", [10**6, 0])
def test_edge_case_rows_match_full_text_alignment(
    table, awkward, pair, max_broadcast_pairs, as_if_large
):
    docs = awkward.unionByName(
        table(DOCUMENT_SCHEMA, make_document_rows(TRICKY_TEXTS)),
        allowMissingColumns=True,
    )
    alignment = align_tokenizers(docs, pair)
    expected_rows, expected_id_pairs = reference_report(docs.collect(), pair)
    actual = alignment.documents(max_broadcast_pairs).collect()
    assert_same_rows(
        [(*row[:-1], list(map(tuple, row.groups))) for row in actual], expected_rows
    )
    assert_same_rows(alignment.id_pairs(), expected_id_pairs)


def test_word_cache_eviction_does_not_change_results(table, pair, monkeypatch):
    monkeypatch.setattr(tokenizer_pair, "REMEMBERED_BYTES", 2000)
    monkeypatch.setattr(tokenizer_pair, "TEXT_BYTES_AT_ONCE", 500)
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices([*"    \n\t\xa0　'sé1.—日", "the"], k=30))
        for _ in range(500)
    ]
    docs = table(
        DOCUMENT_SCHEMA,
        make_document_rows(
            [*random_texts, *EDGE_CASE_TEXTS, *[prose(n, 50, "cc") for n in range(20)]]
        ),
    )
    assert_same_rows(
        align_tokenizers(docs.coalesce(1), pair).id_pairs(),
        reference_report(docs.collect(), pair)[1],
    )


def test_empty_input_returns_no_rows(no_documents, pair):
    assert align_tokenizers(no_documents, pair).documents().collect() == []


def test_corpus_report_matches_brute_force(spark, corpus_dir, pair):
    def hash_groups(groups: list) -> str:
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        return serialized and hashlib.sha256(serialized.encode()).hexdigest()

    expected_rows, _ = reference_report(records(corpus_dir, "documents"), pair)
    report = queries.tokenizer_alignment(spark, corpus_dir)
    assert_same_rows(
        report,
        [
            (*row[:3], len(row[-1]), *row[3:-1], hash_groups(row[-1]))
            for row in expected_rows
        ],
    )
    assert get_physical_plan(report).count(
        "EvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(report)
