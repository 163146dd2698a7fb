"""Byte-pair encoding (BPE) merges using segment trees.

Each piece has one leaf per byte position, storing the rank of the token pair that starts there. Every internal node
stores the minimum of its children, so the root identifies the leftmost pair with the lowest rank. A merge updates
three leaves, those of the merged pair and of the preceding token, and each update reaches the root in logarithmic
time.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd

from tabloom.llm.batches import expand_run_lengths

# Sentinel token for padding and for positions whose byte has been merged into an earlier position.
GAP = -1
NO_RANK = (1 << 30) - 1
# A node packs the rank into its high bits and the position into its low bits, so ties resolve from left to right.
POSITION_BITS = 32
POSITION_MASK = (1 << POSITION_BITS) - 1
NO_PAIR = NO_RANK << POSITION_BITS
# With fewer active trees than this, the overhead of vectorized operations outweighs their benefit.
MIN_VECTORIZED_TREES = 8


class PairRanks:
    """Maps a pair of tokens to the rank of their concatenation, or ``NO_RANK`` if it is not in the vocabulary."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        rank_by_pair = {
            ranks[token[:split]] << POSITION_BITS | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.pairs = pd.Index(np.fromiter(rank_by_pair, np.int64))
        self.ranks = np.array([*rank_by_pair.values(), NO_RANK])

    def of_many(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.ranks[self.pairs.get_indexer(left << POSITION_BITS | right)]

    def of_one(self, left: int, right: int) -> int:
        pair = left << POSITION_BITS | right
        return (
            int(self.ranks[self.pairs.get_loc(pair)]) if pair in self.pairs else NO_RANK
        )


def merge_pieces(
    byte_tokens: np.ndarray, lengths: np.ndarray, pair_ranks: PairRanks
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges to pieces of similar length, given as single-byte tokens, until no mergeable pair remains.

    Returns the resulting tokens and the token count per piece. The trees are concatenated into one array per
    level and merged in vectorized steps; the last few active trees are finished sequentially.
    """
    height = int(lengths.max()).bit_length()
    piece_indices, byte_offsets = expand_run_lengths(lengths)
    # Every tree ends in padding, so no pair crosses a piece boundary.
    tokens = np.full(len(lengths) << height, GAP)
    tokens[(piece_indices << height) + byte_offsets] = byte_tokens
    positions = np.arange(len(tokens))
    levels = [
        pair_ranks.of_many(tokens, np.roll(tokens, -1)) << POSITION_BITS | positions
    ]
    for _ in range(height):
        levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
    linked_list = (tokens, positions - 1, positions + 1)
    roots = levels[-1]

    while len(best_pair := roots[roots < NO_PAIR]) >= MIN_VECTORIZED_TREES:
        _merge_root_pairs(
            best_pair, linked_list, levels, pair_ranks.of_many, np.minimum
        )
    linked_list = [*map(memoryview, linked_list)]
    levels = [*map(memoryview, levels)]
    for tree_index in np.flatnonzero(roots < NO_PAIR):
        while (best_pair := levels[-1][tree_index]) < NO_PAIR:
            _merge_root_pairs(best_pair, linked_list, levels, pair_ranks.of_one, min)

    is_token = tokens != GAP
    return tokens[is_token], is_token.reshape(len(lengths), -1).sum(axis=1)


def _merge_root_pairs(
    best_pair: int | np.ndarray,
    linked_list: list,
    levels: list,
    rank_fn: Callable,
    min_fn: Callable,
) -> None:
    """Merge the pair encoded in a root value, or in each of an array of root values, updating the trees in place."""
    tokens, prev_positions, next_positions = linked_list
    merged_token = best_pair >> POSITION_BITS
    left = best_pair & POSITION_MASK
    predecessor = prev_positions[left]
    right = next_positions[left]
    successor = next_positions[right]
    tokens[left], tokens[right] = merged_token, GAP
    next_positions[left], prev_positions[successor] = successor, left

    leaf_updates = (
        (right, NO_RANK),
        (left, rank_fn(merged_token, tokens[successor])),
        (predecessor, rank_fn(tokens[predecessor], merged_token)),
    )
    for node, rank in leaf_updates:
        value = rank << POSITION_BITS | node & POSITION_MASK
        for level in levels[:-1]:
            level[node] = value
            value = min_fn(value, level[node ^ 1])
            node = node >> 1
        levels[-1][node] = value
