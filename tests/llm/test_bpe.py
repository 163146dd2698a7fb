import base64
import hashlib
import os
import random
import struct
import sys
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tabloom.llm.bpe import BytePairTokenizer
from tabloom.llm.queries import RANK_FILE, load_default_tokenizer, token_round_trip
from tests.support import assert_same_rows, get_physical_plan, records

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
FRAGMENTS = [
    *"  ''\n\t\x1c\x85 　strevmldS1٣²é日😀.!",
    "'ll",
    "'re",
    " the",
    "<|endoftext|>",
]


def make_tiktoken_encoding(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer():
    return load_default_tokenizer()


@pytest.fixture(scope="module")
def expected():
    lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return make_tiktoken_encoding(ranks).encode_ordinary


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=20)
)
def test_batch_encoding_matches_tiktoken_and_round_trips(tokenizer, expected, texts):
    ids = tokenizer.encode_batch(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [expected(text) for text in texts]
    assert tokenizer.decode_batch(ids).to_pylist() == [text.encode() for text in texts]


def test_fragment_combinations_and_unicode_code_points_match_tiktoken(
    tokenizer, expected
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 7))) for _ in range(20_000)
    ]
    texts += [
        f"{chr(code_point)}'s 1{chr(code_point)}"
        for code_point in range(0, sys.maxunicode, 37)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert tokenizer.encode_batch(pa.array(texts)).to_pylist() == [
        expected(text) for text in texts
    ]


def test_very_long_pretokens_match_tiktoken(tokenizer, expected):
    texts = [
        "a" * 20_001,
        "".join(random.Random(0).choices("abcdeé", k=20_000)),
        " " * 5000,
        "=" * 4096,
    ]
    assert tokenizer.encode_batch(pa.array(texts)).to_pylist() == [
        expected(text) for text in texts
    ]


@pytest.mark.parametrize("batch_size", [1, 500])
def test_ties_merge_leftmost_and_unreachable_tokens_require_exact_match(batch_size):
    ranks = SINGLE_BYTE_RANKS | {
        token: 256 + n
        for n, token in enumerate([b"aab", b"aa", b"ba", b"ab", b"aaaa", b"bbb"])
    }
    rng = random.Random(1)
    bpe = BytePairTokenizer(ranks)
    reference = make_tiktoken_encoding(ranks)
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 12))) for _ in range(500)]
    for start in range(0, len(texts), batch_size):
        batch = texts[start : start + batch_size]
        assert bpe.encode_batch(pa.array(batch)).to_pylist() == [
            reference.encode_ordinary(text) for text in batch
        ]


def test_corpus_digests_match_tiktoken(spark, corpus_dir, expected):
    def make_expected_row(doc_id, text):
        ids = expected(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            doc_id,
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected_rows = [
        make_expected_row(row["doc_id"], row["text"] or "")
        for row in records(corpus_dir, "documents")
    ]
    assert_same_rows(token_round_trip(spark, corpus_dir), expected_rows)


def test_edge_case_rows_round_trip_without_shuffle(awkward, no_documents, tokenizer):
    decoded = tokenizer.decode(tokenizer.encode("text")).cast("string")
    round_trip_df = awkward.select("doc_id", decoded)
    assert_same_rows(
        round_trip_df, [(row.doc_id, row.text or "") for row in awkward.collect()]
    )
    assert "Exchange" not in get_physical_plan(round_trip_df)
    assert no_documents.select(decoded).collect() == []


def test_invalid_utf8_is_encoded_as_replacement_character(spark, tokenizer, expected):
    invalid_utf8_df = spark.sql("select cast(x'61ff62' as string) as text")
    assert invalid_utf8_df.select(tokenizer.encode("text")).first()[0] == expected(
        "a�b"
    )


def test_rejects_incomplete_vocabulary_and_unknown_token_ids(tokenizer):
    with pytest.raises(ValueError, match="256"):
        BytePairTokenizer({b"a": 0})
    with pytest.raises(IndexError):
        tokenizer.decode_batch(pa.array([[10**6]]))
    assert tokenizer.decode_batch(pa.array([None, [64]])).to_pylist() == [b"", b"a"]
