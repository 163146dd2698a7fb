"""Group spelling variants by mapping rare words to a much more frequent word at edit distance 1.

An insertion or deletion gives the letter-count vectors of two words a squared distance of 1, and a substitution
gives 2. Words of equal and adjacent lengths are therefore grouped into blocks, a Gram matrix of their letter counts
gives all pairwise distances in a block, and only pairs within 2 are verified letter by letter.

Blocking on length alone would be quadratic in the vocabulary size. An edit affects only one of three segments of
the shorter word, so a block holds only words that match outside one segment, which loses no matching pairs. Blocks
that are still large are split into tiles across tasks. Pairs are never shuffled; only per-word aggregates are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.text import lower_ascii
from tabloom.llm.batches import (
    iter_bounded_slices,
    expand_run_lengths,
    flatten_to_bytes,
    lengths_to_offsets,
    find_run_starts,
)
from tabloom.llm.columns import sanitize_text
from tabloom.llm.joins import with_shuffle_hash_hint
from tabloom.operators.sets import union_all
from tabloom.plans.lineage import materialize
from tabloom.plans.skew import lookup_join

# ASCII letters and the accented range of Latin-1.
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
NUM_SEGMENTS = 3
MAX_SQUARED_DISTANCE = 2
LETTERS_PER_TILE = 1 << 15
WORDS_PER_MATMUL = 256
LETTERS_PER_BATCH = 1 << 20
SUMMARY_SCHEMA = "word string, n_near bigint, form string, form_n bigint"


def extract_words(
    docs: DataFrame, min_length: int = 1, letter_pattern: str = LETTER_PATTERN
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of at least ``min_length`` letters, with A-Z lowercased.

    Texts are never truncated. Null and empty texts produce no words, and duplicate rows produce duplicate words.
    """
    matches = F.regexp_extract_all(
        sanitize_text("text"), F.lit(f"{letter_pattern}{{{min_length},}}"), 0
    )
    return docs.select("doc_id", F.explode(matches).alias("word")).withColumn(
        "word", lower_ascii("word")
    )


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
    letters_per_tile: int = LETTERS_PER_TILE,
) -> DataFrame:
    """Return one row per distinct ``word`` with at least ``min_length`` code points and count ``n`` >= ``min_count``.

    ``n_near`` is the number of such words at edit distance 1 (one inserted, deleted or substituted code point). The
    most frequent of these neighbours, with ties broken by code point order, is the word's ``form`` if its count
    ``form_n`` is at least ``dominance`` times ``n``; otherwise both are null. Following ``form`` transitively gives
    the ``root``, which is the word itself if it has no form. Each input row counts as one occurrence. Null words and
    other columns are ignored. Empty input produces empty output.
    """
    if dominance <= 1:
        raise ValueError("dominance must exceed 1, or forms could lead in a circle")
    word_counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    # Referencing the count prevents pushdown, so the length filter runs per distinct word rather than per occurrence.
    words = materialize(
        word_counts.filter(
            F.when(F.col("n") >= min_count, F.length("word") >= min_length)
        )
    )
    most_frequent = F.min_by(
        F.struct("form", "form_n"), F.struct(-F.col("form_n"), "form")
    )
    neighbour_stats = (
        _build_tiles(words, letters_per_tile)
        .mapInArrow(_summarise_tiles, SUMMARY_SCHEMA)
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), most_frequent.alias("best"))
    )
    best = F.when(F.col("best.form_n") >= dominance * F.col("n"), F.col("best"))
    words_with_forms = words.join(
        with_shuffle_hash_hint(neighbour_stats), "word", "left"
    ).select(
        "word",
        best["form"].alias("form"),
        "n",
        F.zeroifnull("n_near").alias("n_near"),
        best["form_n"].alias("form_n"),
    )
    return _propagate_roots(materialize(words_with_forms)).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _assign_blocking_keys(words: DataFrame) -> DataFrame:
    """Emit two blocking keys per word and segment: one at its own length, and one at length - 1 (``is_guest``).

    ``middle`` is the word's substring in that segment; ``block`` holds the length, segment index, prefix and suffix.
    """
    word = F.col("word")
    segment = F.col("part")
    length = F.col("length")

    def segment_offset(index: Column) -> Column:
        return F.floor(length * index / NUM_SEGMENTS).cast("int")

    prefix_len = segment_offset(segment)
    suffix_len = length - segment_offset(segment + 1)
    block = F.struct(
        length,
        segment,
        F.left(word, prefix_len).alias("head"),
        F.right(word, suffix_len).alias("tail"),
    )
    middle = F.substring(word, prefix_len + 1, F.length(word) - prefix_len - suffix_len)
    member = F.struct(
        "word", "n", middle.alias("middle"), (F.length(word) > length).alias("is_guest")
    )
    return (
        words.withColumn(
            "length", F.explode(F.array(F.length(word), F.length(word) - 1))
        )
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(NUM_SEGMENTS - 1))))
        .select(
            block.alias("block"),
            F.xxhash64(block).alias("block_hash"),
            member.alias("member"),
        )
    )


def _build_tiles(words: DataFrame, letters_per_tile: int) -> DataFrame:
    """Collect the ``members`` of each tile. Large blocks are split into slices, with one tile per pair of slices."""
    members = _assign_blocking_keys(words)
    num_slices = F.ceil(
        F.sum(F.least(F.length("member.word"), F.lit(letters_per_tile)))
        / letters_per_tile
    )
    large_blocks = materialize(
        members.groupBy("block_hash")
        .agg(num_slices.alias("slices"))
        .filter(F.col("slices") > 1)
    )
    own_slice = F.pmod(F.xxhash64("member.word"), F.col("slices"))
    partner_slice = F.col("partner")
    tile_assignments = (
        lookup_join(members, large_blocks, "block_hash")
        .fillna(1, ["slices"])
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .select(
            F.struct(
                "block.*",
                F.least(own_slice, partner_slice),
                F.greatest(own_slice, partner_slice),
            ).alias("tile"),
            F.col("member")
            .withField("side", F.signum(own_slice - partner_slice).cast("byte"))
            .alias("member"),
        )
    )
    # Repartition first to avoid map-side partial aggregation, which does not reduce the data for collect_list.
    tiles = (
        tile_assignments.repartition("tile")
        .groupBy("tile")
        .agg(F.collect_list("member").alias("members"))
    )
    return tiles.filter(F.size("members") > 1).select(
        "members", (F.col("tile.part") == NUM_SEGMENTS - 1).alias("is_last")
    )


def _summarise_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the neighbour count and most frequent neighbour of each member that has neighbours in its tile."""
    for batch in batches:
        members = pa.RecordBatch.from_struct_array(batch["members"].flatten())
        sorted_indices = pc.sort_indices(
            members, [("n", "descending"), ("word", "ascending")]
        ).to_numpy()
        ranks = np.argsort(sorted_indices)
        n_near = np.zeros(len(members), np.int64)
        best_rank = np.full(len(members), len(members))
        for pair in _find_one_edit_pairs(batch, members):
            for source, target in (pair, pair[::-1]):
                np.add.at(n_near, source, 1)
                np.minimum.at(best_rank, source, ranks[target])
        matched = np.flatnonzero(n_near)
        forms = members.take(sorted_indices[best_rank[matched]])
        summary = [
            members["word"].take(matched),
            n_near[matched],
            forms["word"],
            forms["n"],
        ]
        yield pa.record_batch(summary, names=["word", "n_near", "form", "form_n"])


def _find_one_edit_pairs(
    tiles: pa.RecordBatch, members: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of members at edit distance 1. Adjacent small tiles share one matrix multiplication."""
    sizes = pc.list_value_length(tiles["members"]).to_numpy()
    tile_ids = expand_run_lengths(sizes)[0]
    tile_ends = lengths_to_offsets(sizes)[1:]
    is_last = tiles["is_last"].to_numpy(zero_copy_only=False)[tile_ids]
    is_longer = members["is_guest"].to_numpy(zero_copy_only=False)
    side = members["side"].to_numpy()
    segments = _CodePointBuffer(members["middle"])
    for start in range(0, len(members), WORDS_PER_MATMUL):
        stop = min(start + WORDS_PER_MATMUL, len(members))
        left, right = segments.close_counts(start, stop, tile_ends[tile_ids[stop - 1]])
        is_candidate = (
            (left < right)
            & (tile_ids[left] == tile_ids[right])
            & (side[left] == -side[right])
        )
        is_candidate &= ~(is_longer[left] & is_longer[right])
        left = left[is_candidate]
        right = right[is_candidate]
        shorter = np.where(is_longer[left], right, left)
        longer = np.where(is_longer[left], left, right)
        for chunk in iter_bounded_slices(
            segments.lengths[shorter], LETTERS_PER_BATCH, LETTERS_PER_BATCH
        ):
            is_match = segments.one_edit_apart(
                shorter[chunk], longer[chunk], may_append=is_last[shorter[chunk]]
            )
            yield shorter[chunk][is_match], longer[chunk][is_match]


class _CodePointBuffer:
    """The code points of multiple strings, stored in one contiguous array."""

    def __init__(self, strings: pa.Array) -> None:
        self.lengths = pc.utf8_length(strings).to_numpy()
        self._starts = lengths_to_offsets(self.lengths)
        self._points = np.frombuffer(
            flatten_to_bytes(strings)[0].tobytes().decode().encode("utf-32-le"),
            np.uint32,
        )

    def close_counts(
        self, start: int, left_end: int, right_end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return index pairs from ``start:left_end`` and ``start:right_end`` with letter counts within one edit."""
        alphabet, letter_ids = np.unique(
            self._points[self._starts[start] : self._starts[right_end]],
            return_inverse=True,
        )
        counts = np.zeros((right_end - start, len(alphabet)))
        np.add.at(
            counts,
            (expand_run_lengths(self.lengths[start:right_end])[0], letter_ids),
            1,
        )
        squared_norms = (counts**2).sum(axis=1)
        squared_distances = (
            squared_norms[: left_end - start, None]
            - 2 * counts[: left_end - start] @ counts.T
            + squared_norms
        )
        left, right = np.nonzero(squared_distances <= MAX_SQUARED_DISTANCE)
        return left + start, right + start

    def one_edit_apart(
        self, shorter: np.ndarray, longer: np.ndarray, may_append: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair matches after its first mismatch, skipping any extra letter in the longer string.

        Appending a letter to one segment is equivalent to prepending it to the next, so a pair is only counted in
        the segment where the words first differ.
        """
        lengths = self.lengths[shorter]
        pair_ids, positions = expand_run_lengths(lengths)
        shorter_chars = self._points[self._starts[shorter][pair_ids] + positions]
        longer_idx = self._starts[longer][pair_ids] + positions
        mismatches = np.flatnonzero(shorter_chars != self._points[longer_idx])
        first_mismatches = mismatches[find_run_starts(pair_ids[mismatches])]
        edit_pos = lengths.copy()
        edit_pos[pair_ids[first_mismatches]] = positions[first_mismatches]
        length_diff = (self.lengths[longer] - lengths)[pair_ids]
        is_extra_edit = (positions + length_diff > edit_pos[pair_ids]) & (
            shorter_chars != self._points[longer_idx + length_diff]
        )
        return ((edit_pos < lengths) | may_append) & (
            np.bincount(pair_ids[is_extra_edit], minlength=len(lengths)) == 0
        )


def _propagate_roots(words: DataFrame) -> DataFrame:
    """Propagate each root to its descendants, one tree level per join.

    Counts fall by a constant factor per level, so the trees are shallow. The join key is the parent ``form``, which
    limits skew: a word has no more children than neighbours, however many words share the same root.
    """
    levels = [words.filter(F.col("form").isNull()).withColumn("root", F.col("word"))]
    while not levels[-1].isEmpty():
        parents = levels[-1].select(F.col("word").alias("form"), "root")
        levels.append(materialize(words.join(with_shuffle_hash_hint(parents), "form")))
    return union_all(levels)
