"""Byte-level byte-pair encoding (BPE) and decoding with a given rank table.

Encoding needs no shuffle. Each batch is pre-tokenized into pieces, and every distinct piece in the batch that
is not already a token is merged once, using the segment trees in ``merge_trees``.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabloom.functions.columns import ColumnLike, column
from tabloom.llm.batches import (
    iter_text_chunks,
    unflatten_bytes,
    flatten_to_bytes,
    lengths_to_offsets,
)
from tabloom.llm.columns import sanitize_text
from tabloom.llm.merge_trees import PairRanks, merge_pieces
from tabloom.llm.pieces import split_pieces

MAX_LEAVES_PER_CHUNK = 1 << 17


class BytePairTokenizer:
    """A BPE tokenizer in which a token's rank is also its id. Special tokens are not supported."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold all 256 single bytes")
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.spellings = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self.byte_tokens = np.array([ranks[bytes([byte])] for byte in range(256)])
        self.pair_ranks = PairRanks(ranks)

    def encode(self, text: ColumnLike) -> Column:
        """Encode each row independently to token ids, without truncation. Null or empty text gives an empty array."""

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return self.encode_batch(texts)

        return encode(sanitize_text(text))

    def decode(self, ids: ColumnLike) -> Column:
        """Decode token ids to bytes. A null array gives empty bytes; an out-of-vocabulary id raises an error."""

        @F.arrow_udf("binary")
        def decode(id_lists: pa.Array) -> pa.Array:
            return self.decode_batch(id_lists)

        return decode(column(ids))

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        chunk_pieces, chunk_offsets = zip(*map(split_pieces, iter_text_chunks(texts)))
        pieces = pa.concat_arrays(chunk_pieces).dictionary_encode()
        tokens = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        piece_offsets = lengths_to_offsets(
            np.concatenate([np.diff(offsets) for offsets in chunk_offsets])
        )
        return pa.ListArray.from_arrays(
            tokens.offsets.take(piece_offsets), tokens.values
        )

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        token_bytes = self.spellings.take(id_lists.flatten())
        if token_bytes.null_count:
            raise IndexError("An id is not in the vocabulary")
        data, offsets = flatten_to_bytes(token_bytes)
        return unflatten_bytes(
            data,
            offsets[
                lengths_to_offsets(
                    pc.list_value_length(id_lists).fill_null(0).to_numpy()
                )
            ],
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        vocab_ids = pc.index_in(pieces, self.spellings)
        is_token = vocab_ids.is_valid().to_numpy(zero_copy_only=False)
        rows = [np.flatnonzero(is_token)]
        tokens = [vocab_ids.drop_null().to_numpy()]
        counts = [np.ones_like(rows[0])]

        _, heights = np.frexp(pc.binary_length(pieces).to_numpy())
        for height in np.unique(heights[~is_token]):
            indices = np.flatnonzero((heights == height) & ~is_token)
            chunk_size = max(MAX_LEAVES_PER_CHUNK >> height, 1)
            for start in range(0, len(indices), chunk_size):
                rows.append(indices[start : start + chunk_size])
                data, offsets = flatten_to_bytes(pieces.take(rows[-1]))
                merged, lengths = merge_pieces(
                    self.byte_tokens[data], np.diff(offsets), self.pair_ranks
                )
                tokens.append(merged)
                counts.append(lengths)

        id_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(np.concatenate(counts)),
            np.concatenate(tokens).astype(np.int32),
        )
        return id_lists.take(np.argsort(np.concatenate(rows)))


def load_tokenizer(rank_file: str | Path) -> BytePairTokenizer:
    """Load a tokenizer from a local file with one base64 token and its rank per line. Only the driver reads it."""
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    return BytePairTokenizer(
        {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    )
