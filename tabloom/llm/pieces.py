r"""Pre-tokenization: split texts into the pieces that byte-pair encoding (BPE) operates on.

The pieces are the matches of the standard byte-level BPE regex:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Whether a match starts at a character depends only on nearby characters, so a whole batch is split with a few
vectorized comparisons, without creating a Python object per piece.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabloom.llm.batches import unflatten_bytes, flatten_to_bytes, lengths_to_offsets

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Code points with the Unicode White_Space property.
WHITE_SPACE = [
    *map(ord, "\t\n\x0b\x0c\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000"),
    *range(0x2000, 0x200B),
]
OTHER, LETTER, NUMBER, SPACE = range(4)


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the pieces of all texts as a flat binary array, and each text's offsets into that array."""
    data, _ = flatten_to_bytes(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    piece_starts = np.flatnonzero(_piece_start_mask(code_points, text_starts))
    byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    return unflatten_bytes(data, byte_offsets[piece_starts]), np.searchsorted(
        piece_starts, text_starts
    )


def _piece_start_mask(code_points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return a boolean mask of piece starts, with one entry per character plus an end sentinel."""
    char_classes = _classify_code_points(code_points)
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[text_starts] = True
    is_start = is_text_start.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # The last whitespace character before non-whitespace starts a new piece; a plain space prefixes what follows.
    is_last_space = (
        (char_classes[:-1] == SPACE)
        & (char_classes[1:] != SPACE)
        & ~is_text_start[1:-1]
    )
    is_start[:-2] |= is_last_space
    is_start[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    alphabet = np.union1d(np.arange(128), code_points[code_points >= 128])
    characters = pa.array(map(chr, alphabet), pa.string())
    class_masks = [
        pc.utf8_is_alpha(characters),
        pc.utf8_is_numeric(characters),
        np.isin(alphabet, WHITE_SPACE),
    ]
    lookup_table = np.zeros(sys.maxunicode + 1, np.uint8)
    lookup_table[alphabet] = np.select(
        [np.asarray(mask) for mask in class_masks], [LETTER, NUMBER, SPACE], OTHER
    )
    return lookup_table.take(code_points)
