"""Helpers for vectorized processing of Arrow text and list batches as flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 4096
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class WordBatch(NamedTuple):
    """The words in a batch of texts, in order: row index, start byte offset, byte length and 64-bit hash."""

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray


def iter_bounded_slices(
    weights: np.ndarray, max_weight: int, max_rows: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Yield row slices within both limits. An oversized row gets its own slice; empty input yields one empty slice."""
    prefix_sums = np.concatenate([[0], np.cumsum(weights)])
    start = 0
    while True:
        max_end = (
            int(
                np.searchsorted(
                    prefix_sums, prefix_sums[start] + max_weight, side="right"
                )
            )
            - 1
        )
        end = min(max(max_end, start + 1), start + max_rows, len(weights))
        yield slice(start, end)
        if end == len(weights):
            return
        start = end


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS
) -> Iterator[pa.Array]:
    """Yield bounded chunks of whole texts to keep intermediate arrays small."""
    return (
        texts[row_slice]
        for row_slice in iter_bounded_slices(
            pc.binary_length(texts).to_numpy(), max_bytes, max_rows
        )
    )


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of ``batch_size``, regardless of Spark's batch size. The last may be smaller."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        while sum(map(len, pending)) >= batch_size:
            combined = pa.concat_batches(pending) if len(pending) > 1 else pending[0]
            pending = [combined[batch_size:]]
            yield combined[:batch_size]
    if any(map(len, pending)):
        yield pa.concat_batches(pending)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their start offsets, followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``flatten_to_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the indices where any key differs from its previous value, including index 0."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_run_start)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def split_words(data: np.ndarray, offsets: np.ndarray) -> WordBatch:
    """Split texts on ASCII whitespace and hash each word. Hashes are case-insensitive for A-Z only."""
    is_word_byte = np.zeros(len(data) + 2, bool)
    is_word_byte[1:-1] = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    is_boundary = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & is_word_byte[1:])
    lengths = np.flatnonzero(is_boundary & is_word_byte[:-1]) - starts
    rows = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets))
    )

    # Hash words in 8-byte blocks, using a strided view that exposes a uint64 at every byte offset.
    windows = np.ndarray(
        len(data), "<u8", data.tobytes().lower() + bytes(8), strides=(1,)
    )

    def hash_block(start: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
        return splitmix64(
            (windows[start] << excess_bits)
            + remaining_bytes.astype(np.uint64) * GOLDEN_RATIO
        )

    hashes = hash_block(starts, lengths)
    long_word_indices = np.flatnonzero(lengths > 8)
    word_indices, block_indices = expand_run_lengths(
        (lengths[long_word_indices] - 1) // 8
    )
    word_indices = long_word_indices[word_indices]
    block_offsets = 8 * (block_indices + 1)
    np.add.at(
        hashes,
        word_indices,
        hash_block(
            starts[word_indices] + block_offsets, lengths[word_indices] - block_offsets
        ),
    )
    return WordBatch(rows, starts, lengths, splitmix64(hashes))


def hash_word_shingles(words: WordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each ``size``-word shingle. Shorter texts yield one, or none if they have no words."""
    num_words = len(words.rows)
    rows = np.pad(words.rows, (0, size), constant_values=-1)
    hashes = np.pad(words.hashes, (0, size))
    shingles = np.zeros(num_words, np.uint64)
    for offset in range(size):
        is_valid = rows[offset : offset + num_words] == words.rows
        shingles = (
            shingles * GOLDEN_RATIO + hashes[offset : offset + num_words] * is_valid
        )
    is_valid[find_run_starts(words.rows)] = True
    return words.rows[is_valid], splitmix64(shingles[is_valid])
