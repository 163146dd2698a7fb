"""Tokenize text with both a byte-level BPE tokenizer (A) and a SentencePiece model (B).

Neither tokenizer lets a token span a word and the space after it, so texts are split before those spaces and each
distinct word is encoded only once while it stays in the task's cache. Token ids are packed into binary values, which
Spark stores and transfers many times faster than arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.columns import ColumnLike
from tabloom.llm.batches import (
    iter_text_chunks,
    unflatten_bytes,
    flatten_to_bytes,
    lengths_to_offsets,
)
from tabloom.llm.columns import sanitize_text

SIDES = ("a", "b")
SPACE_MARKER = "▁"
# Bytes that a byte-level vocabulary represents as themselves; the rest map to code points starting at 256.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# UTF-8 lead bytes of non-ASCII whitespace, keyed by the character's length in bytes.
MULTIBYTE_SPACE_LEAD_BYTES = {2: [0xC2], 3: [0xE1, 0xE2, 0xE3]}
TEXT_BYTES_AT_ONCE = 2 << 20
WORDS_PER_BATCH = 4096
REMEMBERED_BYTES = 32 << 20
TOKEN_IDS_TYPE = pa.list_(pa.int32())


@dataclass(frozen=True)
class TokenizerPair:
    """Two serialized tokenizers, each with a lookup table from token id to token bytes."""

    byte_level_json: str
    piece_model: bytes
    token_bytes: dict[str, pa.Array]

    @property
    def id_type(self) -> np.dtype:
        """The dtype used to pack token ids."""
        return np.dtype(
            "<u2" if max(map(len, self.token_bytes.values())) <= 1 << 16 else "<u4"
        )

    def encode(self, text: ColumnLike) -> Column:
        """Encode the space-prefixed text, without special tokens, into a struct of packed token ids ``a`` and ``b``.

        Both fields are empty if the text is null or empty, or if either encoding does not round-trip byte for byte.
        """
        pair_broadcast = SparkSession.active().sparkContext.broadcast(vars(self))

        @F.arrow_udf("struct<a: binary, b: binary>")
        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _WordEncoder(TokenizerPair(**pair_broadcast.value))
            for texts in batches:
                yield pa.concat_arrays(
                    [
                        encoder.encode(chunk)
                        for chunk in iter_text_chunks(texts, TEXT_BYTES_AT_ONCE)
                    ]
                )

        return encode_batches(sanitize_text(text))


def load_tokenizer_pair(
    byte_level_path: str | Path, sentencepiece_path: str | Path
) -> TokenizerPair:
    """Read a byte-level ``tokenizer.json``, and a SentencePiece model that puts a space before each text."""
    byte_level_json = Path(byte_level_path).read_text(encoding="utf-8")
    piece_model = Path(sentencepiece_path).read_bytes()
    vocabularies = {
        "a": _decode_byte_level_vocab(byte_level_json),
        "b": _decode_sentencepiece_vocab(piece_model),
    }
    if any(
        b" " in token.lstrip().lstrip(" \xa0".encode())
        for tokens in vocabularies.values()
        for token in tokens
    ):
        raise ValueError(
            "Vocabularies with tokens that span several words are not supported"
        )
    token_bytes = {
        side: pa.array(tokens, pa.binary()) for side, tokens in vocabularies.items()
    }
    return TokenizerPair(byte_level_json, piece_model, token_bytes)


class _WordEncoder:
    """Per-task encoder that holds both tokenizers and a bounded cache of token ids by word."""

    def __init__(self, pair: TokenizerPair) -> None:
        self._pair = pair
        self._byte_level = tokenizers.Tokenizer.from_str(pair.byte_level_json)
        self._byte_level.encode_special_tokens = True
        self._byte_level.no_truncation()
        self._pieces = sentencepiece.SentencePieceProcessor(
            model_proto=pair.piece_model
        )
        self._known = pa.RecordBatch.from_pylist(
            [],
            pa.schema({"word": pa.binary(), "a": TOKEN_IDS_TYPE, "b": TOKEN_IDS_TYPE}),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        words, word_offsets = _split_into_words(texts)
        entries = self._look_up(words.dictionary_encode())
        is_lossy_word = pc.or_(entries["a"].is_null(), entries["b"].is_null()).to_numpy(
            zero_copy_only=False
        )
        is_valid_text = np.diff(lengths_to_offsets(is_lossy_word)[word_offsets]) == 0
        word_counts = np.diff(word_offsets)
        entries, word_offsets = entries.filter(
            np.repeat(is_valid_text, word_counts)
        ), lengths_to_offsets(word_counts * is_valid_text)
        return pa.StructArray.from_arrays(
            [self._pack(entries[side], word_offsets) for side in SIDES], SIDES
        )

    def _pack(self, ids: pa.Array, word_offsets: np.ndarray) -> pa.Array:
        id_offsets = lengths_to_offsets(ids.value_lengths().to_numpy())[word_offsets]
        id_type = self._pair.id_type
        return unflatten_bytes(
            ids.flatten().to_numpy().astype(id_type), id_offsets * id_type.itemsize
        )

    def _look_up(self, words: pa.DictionaryArray) -> pa.RecordBatch:
        if self._known.nbytes > REMEMBERED_BYTES:
            # Frequent words tend to be cached early, so evict the newer half of the entries.
            self._known = self._known[: len(self._known) // 2]
        cache_indices = (
            pc.index_in(words.dictionary, self._known["word"])
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        is_new = cache_indices < 0
        cache_indices[is_new] = len(self._known) + np.arange(is_new.sum())
        new_word_batches = batched(
            words.dictionary.filter(is_new).cast(pa.string()).to_pylist(),
            WORDS_PER_BATCH,
        )
        self._known = pa.concat_batches(
            [self._known, *map(self._encode_words, new_word_batches)]
        )
        return self._known.take(cache_indices[words.indices.to_numpy()])

    def _encode_words(self, words: tuple[str, ...]) -> pa.RecordBatch:
        """Return each word's token ids per tokenizer, or null where they do not decode back to the word."""
        encoding = self._byte_level.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        id_offsets = lengths_to_offsets(
            np.bincount(encoding.word_ids, minlength=len(words))
        )
        ids_by_side = {
            "a": pa.ListArray.from_arrays(
                id_offsets, pa.array(encoding.ids, pa.int32())
            ),
            "b": pa.array(
                self._pieces.encode([word[1:] for word in words], num_threads=1),
                TOKEN_IDS_TYPE,
            ),
        }
        entries = {"word": pa.array(words, pa.binary())}
        for side, ids in ids_by_side.items():
            tokens = pa.ListArray.from_arrays(
                ids.offsets, self._pair.token_bytes[side].take(ids.values)
            )
            entries[side] = pc.if_else(
                pc.equal(pc.binary_join(tokens, b""), entries["word"]), ids, None
            )
        return pa.record_batch(entries)


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Prefix each non-empty text with a space and split it into words that keep their leading spaces.

    Return the words and the offset of each text's first word.
    """
    data, offsets = flatten_to_bytes(texts)
    is_non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_non_empty], ord(" "))
    offsets = offsets + lengths_to_offsets(is_non_empty)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[offsets] = True

    # Don't split inside a whitespace run, which may be a single token, or before a trailing space, which
    # SentencePiece cannot encode on its own.
    space_indices = np.flatnonzero(data == ord(" "))
    is_boundary = (data[space_indices - 1] > ord(" ")) & ~is_start[space_indices + 1]
    for length, lead_bytes in MULTIBYTE_SPACE_LEAD_BYTES.items():
        is_boundary &= ~np.isin(data[np.maximum(space_indices - length, 0)], lead_bytes)
    is_start[space_indices[is_boundary]] = True
    starts = np.flatnonzero(is_start)
    return unflatten_bytes(data, starts), np.searchsorted(starts, offsets)


def _decode_byte_level_vocab(tokenizer_json: str) -> list[bytes]:
    tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
    byte_decoder = dict(enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), 256))
    added_tokens = tokenizer.get_added_tokens_decoder()
    vocab = enumerate(map(tokenizer.id_to_token, range(tokenizer.get_vocab_size())))
    return [
        (
            token.encode()
            if token_id in added_tokens
            else token.translate(byte_decoder).encode("latin-1")
        )
        for token_id, token in vocab
    ]


def _decode_sentencepiece_vocab(piece_model: bytes) -> list[bytes]:
    model = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    return [
        (
            bytes.fromhex(piece[3:-1])
            if model.is_byte(token_id)
            else piece.replace(SPACE_MARKER, " ").encode()
        )
        for token_id, piece in enumerate(
            map(model.id_to_piece, range(model.vocab_size()))
        )
    ]
