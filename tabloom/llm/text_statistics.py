"""Language-agnostic text quality features based on character classes, word shapes and repetition."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabloom.functions.columns import ColumnLike
from tabloom.llm.batches import (
    iter_text_chunks,
    flatten_to_bytes,
    split_words,
    find_run_starts,
    hash_word_shingles,
)
from tabloom.llm.columns import sanitize_text
from tabloom.plans.arrays import as_lists

# UTF-8 byte classes; a character is classified by its leading byte. Unlisted bytes are symbols, including
# the leading bytes of dingbats (E2), replacement characters (EF) and emoji (F0).
BYTE_CLASSES = {
    "symbol": b"",
    "letter": string.ascii_lowercase.encode()
    + bytes([*range(0xC3, 0xE2), *range(0xE3, 0xEE)]),
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "punctuation": b".,;:'\"-()",
    "emphasis": b"!?",
    "blank": b" \t\x0b\x0c\r",
    "line_feed": b"\n",
    "continuation": bytes(range(0x80, 0xC0)),
}
CLASS_NAMES = list(BYTE_CLASSES)
BYTE_CLASS_LOOKUP = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(BYTE_CLASSES.values())
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
SHORT_WORD_BYTES = 3
NGRAM_SIZE = 3

# Lengths are log-transformed and ratios are square-root-transformed to stabilize their variance.
LENGTH_STATISTICS = ("characters", "words_per_line", "word_length")
WORD_RATIO_STATISTICS = (
    "short_words",
    "symbol_words",
    "doubled_words",
    "repeated_words",
    "top_word",
    "repeated_phrases",
)
STATISTICS = (*LENGTH_STATISTICS, *CLASS_NAMES[:-1], *WORD_RATIO_STATISTICS)


def document_statistics(text: ColumnLike) -> Column:
    """Return the ``STATISTICS`` of the full text as an array column; all zeros for null or empty text."""

    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        return as_lists(
            np.vstack(
                [compute_text_statistics(chunk) for chunk in iter_text_chunks(texts)]
            )
        )

    return statistics(sanitize_text(text))


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of ``STATISTICS`` per text."""
    data, offsets = flatten_to_bytes(texts)
    words = split_words(data, offsets)
    num_texts = len(texts)
    class_ids = np.frombuffer(data.tobytes().translate(BYTE_CLASS_LOOKUP), np.uint8)
    bin_ids = (
        np.repeat(np.arange(num_texts) * len(CLASS_NAMES), np.diff(offsets)) + class_ids
    )
    class_counts = np.bincount(bin_ids, minlength=num_texts * len(CLASS_NAMES)).reshape(
        num_texts, len(CLASS_NAMES)
    )[:, :-1]
    char_counts = class_counts.sum(axis=1)
    word_counts = np.bincount(words.rows, minlength=num_texts)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.rows, values, num_texts) / np.maximum(word_counts, 1)

    line_counts = class_counts[:, CLASS_NAMES.index("line_feed")] + 1
    repeats_previous = np.ones(len(words.rows), bool)
    repeats_previous[find_run_starts(words.rows, words.hashes)] = False
    length_stats = [
        char_counts,
        word_counts / line_counts,
        mean_over_words(words.lengths),
    ]
    ratios = [
        *(class_counts.T / np.maximum(char_counts, 1)),
        mean_over_words(words.lengths <= SHORT_WORD_BYTES),
        mean_over_words(
            class_ids[words.starts + words.lengths - 1] == CLASS_NAMES.index("symbol")
        ),
        mean_over_words(repeats_previous),
        *_compute_repetition_ratios(words.rows, words.hashes, num_texts),
        _compute_repetition_ratios(*hash_word_shingles(words, NGRAM_SIZE), num_texts)[
            0
        ],
    ]
    return np.column_stack([*np.log1p(length_stats), *np.sqrt(ratios)])


def _compute_repetition_ratios(
    row_ids: np.ndarray, hashes: np.ndarray, num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per row, the fraction of items that repeat an earlier item and the fraction that repeat the most common."""
    keys = np.sort(row_ids.astype(np.uint64) << 48 | hashes >> 16)
    run_starts = find_run_starts(keys)
    repeats = np.diff(run_starts, append=len(keys)) - 1
    max_repeats = np.zeros(num_rows, np.int64)
    np.maximum.at(max_repeats, row_ids[run_starts], repeats)
    item_counts = np.maximum(np.bincount(row_ids, minlength=num_rows), 1)
    return (
        np.bincount(row_ids[run_starts], repeats, num_rows) / item_counts,
        max_repeats / item_counts,
    )
