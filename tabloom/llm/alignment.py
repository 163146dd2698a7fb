"""Token alignment between two tokenizers, as needed for cross-vocabulary distillation.

A *shared boundary* is a byte offset where both tokenizers end a token. Shared boundaries split a text into *groups* of
tokens that cover the same bytes. Groups are found by divide and conquer: binary search locates a shared boundary near
the middle of an interval, both halves are split recursively, and an interval with no interior shared boundary is a
group. All intervals at the same depth are split in one vectorized step, across many texts.
A *link* is a pair of tokens whose byte ranges overlap. Counting links by id pair shows how the vocabularies correspond.

Texts are never shuffled. They are encoded once into a table of packed ids, and only counts per id pair are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.llm.batches import (
    iter_bounded_slices,
    flatten_to_bytes,
    lengths_to_offsets,
)
from tabloom.llm.joins import with_shuffle_hash_hint
from tabloom.llm.tokenizer_pair import SIDES, TokenizerPair
from tabloom.plans.lineage import materialize
from tabloom.plans.skew import lookup_join

MAX_BROADCAST_PAIRS = 2_000_000
MAX_PACKED_BYTES_PER_CHUNK = 1 << 17
# An id pair is packed into one integer: the B id in the low ID_BITS bits and the A id in the high bits.
ID_BITS = 32
LINK_TOTAL_COLUMNS = ("n_links", "n_best", "count_sum")


class TokenBatch(NamedTuple):
    """One tokenizer's output for consecutive texts: token ids, end byte offsets and each text's first token index."""

    ids: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray


@dataclass(frozen=True)
class _TokenUnpacker:
    """Unpack ids into one ``TokenBatch`` per tokenizer, in bounded chunks of whole texts."""

    id_type: np.dtype
    lengths: dict[str, np.ndarray]

    def __call__(
        self, packed_ids: pa.StructArray
    ) -> Iterator[tuple[slice, TokenBatch, TokenBatch]]:
        for row_slice in iter_bounded_slices(
            pc.binary_length(packed_ids.field("a")).to_numpy(),
            MAX_PACKED_BYTES_PER_CHUNK,
        ):
            yield row_slice, *(
                self._tokens(packed_ids.field(side)[row_slice], side) for side in SIDES
            )

    def _tokens(self, packed_ids: pa.Array, side: str) -> TokenBatch:
        data, offsets = flatten_to_bytes(packed_ids)
        ids = data.view(self.id_type).astype(np.int32)
        return TokenBatch(
            ids, self.lengths[side].take(ids).cumsum(), offsets // self.id_type.itemsize
        )


@dataclass(frozen=True)
class Alignment:
    """A corpus encoded by two tokenizers, with the link count for each id pair."""

    encoded: DataFrame
    pair_counts: DataFrame
    unpack: _TokenUnpacker

    def id_pairs(self) -> DataFrame:
        """Return the corpus-wide ``links`` count per ``a_id`` and ``b_id``; ``is_best`` marks each B id's highest count."""
        a_id = F.shiftright("pair", ID_BITS).cast("int")
        b_id = (F.col("pair") % (1 << ID_BITS)).cast("int")
        return self.pair_counts.select(
            a_id.alias("a_id"), b_id.alias("b_id"), "links", "is_best"
        )

    def documents(self, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS) -> DataFrame:
        """Return each input row's ``doc_id``, token counts ``n_a`` and ``n_b``, and ``groups`` of ``a`` and ``b`` ids.

        ``n_links`` counts the row's links, ``n_best`` counts those with an ``is_best`` pair, and ``count_sum`` sums the
        corpus-wide counts over all of the row's links.
        Counts are broadcast for up to ``max_broadcast_pairs`` id pairs and joined otherwise, with the same result.
        """
        can_broadcast = self.pair_counts.count() <= max_broadcast_pairs
        totals_df = (
            self._totals_by_broadcast() if can_broadcast else self._totals_by_join()
        )
        bytes_per_id = self.unpack.id_type.itemsize
        return totals_df.select(
            "doc_id",
            *[
                F.expr(f"length(ids.{side}) div {bytes_per_id}").alias(f"n_{side}")
                for side in SIDES
            ],
            *[
                F.zeroifnull(f"totals.{name}").alias(name)
                for name in LINK_TOTAL_COLUMNS
            ],
            self._groups().alias("groups"),
        )

    def _groups(self) -> Column:
        unpack = self.unpack

        @F.arrow_udf("array<struct<a: array<int>, b: array<int>>>")
        def groups_udf(packed_ids: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [_build_nested_groups(a, b) for _, a, b in unpack(packed_ids)]
            )

        return groups_udf("ids")

    def _totals_by_broadcast(self) -> DataFrame:
        unpack = self.unpack
        counts_table = (
            self.pair_counts.select("pair", "links", "is_best")
            .toArrow()
            .sort_by("pair")
        )
        broadcast_counts = self.encoded.sparkSession.sparkContext.broadcast(
            [column.to_numpy() for column in counts_table.columns]
        )

        def compute_totals(a: TokenBatch, b: TokenBatch) -> pa.Array:
            sorted_pairs, counts, is_best = broadcast_counts.value
            pairs, link_offsets = compute_token_links(a, b)
            encoded_pairs = pa.array(pairs).dictionary_encode()
            indices = np.searchsorted(
                sorted_pairs, encoded_pairs.dictionary.to_numpy()
            ).take(encoded_pairs.indices.to_numpy())
            prefix_sums = [
                link_offsets,
                lengths_to_offsets(is_best[indices])[link_offsets],
                lengths_to_offsets(counts[indices])[link_offsets],
            ]
            return pa.StructArray.from_arrays(
                [*map(np.diff, prefix_sums)], LINK_TOTAL_COLUMNS
            )

        @F.arrow_udf("struct<n_links: bigint, n_best: bigint, count_sum: bigint>")
        def totals_udf(packed_ids: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [compute_totals(a, b) for _, a, b in unpack(packed_ids)]
            )

        return self.encoded.withColumn("totals", totals_udf("ids"))

    def _totals_by_join(self) -> DataFrame:
        unpack = self.unpack

        def count_pairs_per_row(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice, a, b in unpack(batch["ids"]):
                    pairs, link_offsets = compute_token_links(a, b)
                    links = pa.table(
                        {
                            "row": np.repeat(
                                batch["row"][row_slice].to_numpy(),
                                np.diff(link_offsets),
                            ),
                            "pair": pairs,
                        }
                    )
                    counts = links.group_by(
                        ["row", "pair"], use_threads=False
                    ).aggregate([([], "count_all")])
                    yield from counts.rename_columns({"count_all": "own"}).to_batches()

        row_pair_counts = self.encoded.select("row", "ids").mapInArrow(
            count_pairs_per_row, "row bigint, pair bigint, own bigint"
        )
        sums = [
            F.sum("own"),
            F.sum(F.when(F.col("is_best"), F.col("own"))),
            F.sum(F.col("own") * F.col("links")),
        ]
        totals = F.struct(
            *[total.alias(name) for total, name in zip(sums, LINK_TOTAL_COLUMNS)]
        ).alias("totals")
        row_totals = (
            lookup_join(row_pair_counts, self.pair_counts, "pair")
            .groupBy("row")
            .agg(totals)
        )
        return self.encoded.join(with_shuffle_hash_hint(row_totals), "row", "left")


def align_tokenizers(docs: DataFrame, tokenizers: TokenizerPair) -> Alignment:
    """Encode each ``text`` in full with both tokenizers and count links across the corpus.

    Null or empty texts, and texts that a tokenizer cannot encode losslessly, have no tokens, groups or links. Every
    row is counted, including duplicates and rows with a null ``doc_id``. Tied pairs are all marked ``is_best``, and
    other columns are ignored. Long texts are aligned without splitting, using memory proportional to their length.
    Empty input produces empty output.
    """
    token_lengths = {
        side: pc.binary_length(tokens).to_numpy()
        for side, tokens in tokenizers.token_bytes.items()
    }
    unpack = _TokenUnpacker(tokenizers.id_type, token_lengths)
    encoded_df = docs.select("doc_id", tokenizers.encode("text").alias("ids"))
    encoded_df = materialize(
        encoded_df.withColumn("row", F.monotonically_increasing_id())
    )

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = pa.chunked_array(
                [compute_token_links(a, b)[0] for _, a, b in unpack(batch["ids"])]
            )
            yield pa.record_batch(
                pairs.value_counts().flatten(), names=["pair", "links"]
            )

    pair_counts = encoded_df.select("ids").mapInArrow(
        count_pairs, "pair bigint, links bigint"
    )
    max_links = F.max("links").over(Window.partitionBy(F.col("pair") % (1 << ID_BITS)))
    pair_counts = (
        pair_counts.groupBy("pair")
        .agg(F.sum("links").alias("links"))
        .withColumn("is_best", F.col("links") == max_links)
    )
    return Alignment(encoded_df, materialize(pair_counts), unpack)


def find_shared_boundaries(
    a: TokenBatch, b: TokenBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return each tokenizer's group offsets: the first token index of every group, then the end of the last group."""
    is_a_boundary = np.zeros(len(a.ids) + 1, bool)
    is_b_boundary = np.zeros(len(b.ids) + 1, bool)
    is_a_boundary[a.firsts] = is_b_boundary[b.firsts] = True
    # An interval is a range of A tokens. It starts and ends at shared boundaries, so its B tokens are implied.
    low, high = a.firsts[:-1], a.firsts[1:]
    while len(splittable := np.flatnonzero(high - low > 1)):
        low, high = low[splittable], high[splittable]
        a_boundaries, b_boundaries = _find_middle_shared_boundary(
            a.ends, b.ends, low, high
        )
        is_a_boundary[a_boundaries] = is_b_boundary[b_boundaries] = True
        split_indices = np.flatnonzero(a_boundaries)
        low = low[split_indices]
        middle = a_boundaries[split_indices]
        high = high[split_indices]
        low = np.stack([low, middle], axis=1).ravel()
        high = np.stack([middle, high], axis=1).ravel()
    return np.flatnonzero(is_a_boundary), np.flatnonzero(is_b_boundary)


def compute_token_links(a: TokenBatch, b: TokenBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed id pair of every link and the offset of each text's links.

    Each byte range between consecutive token ends, from either tokenizer, is the overlap of exactly one token pair.
    """
    end_flags = np.zeros(a.ends.max(initial=0) + 1, np.uint8)
    end_flags[a.ends] = 1
    end_flags[b.ends] |= 2
    end_flags = end_flags[np.flatnonzero(end_flags > 0)]
    a_indices = lengths_to_offsets(end_flags & 1)
    b_indices = lengths_to_offsets(end_flags >> 1)
    pairs = a.ids[a_indices[:-1]].astype(np.int64) << ID_BITS | b.ids[b_indices[:-1]]
    return pairs, np.searchsorted(a_indices, a.firsts)


def _find_middle_shared_boundary(
    a_ends: np.ndarray, b_ends: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the A and B token indices after the interior shared boundary nearest each interval's middle, or 0 if none.

    Binary-searches B's end offsets for A's, probing outwards from the middle and doubling the probe count each round.
    """
    a_boundaries = np.zeros_like(low)
    b_boundaries = np.zeros_like(low)
    active = np.arange(len(low))
    num_probed = 0
    while len(active):
        probe_ranks = np.arange(num_probed, max(2 * num_probed, 1))[:, None]
        deltas = np.where(probe_ranks % 2, probe_ranks // 2 + 1, -(probe_ranks // 2))
        probes = np.clip((low + high) // 2 + deltas, low + 1, high - 1)
        target_ends = a_ends[probes - 1]
        b_indices = np.searchsorted(b_ends, target_ends)
        is_shared = b_ends[b_indices] == target_ends
        is_found = is_shared.any(axis=0)
        found = np.flatnonzero(is_found)
        nearest = is_shared[:, found].argmax(axis=0)
        a_boundaries[active[found]], b_boundaries[active[found]] = (
            probes[nearest, found],
            b_indices[nearest, found] + 1,
        )
        num_probed += len(probe_ranks)
        remaining = np.flatnonzero(~is_found & (high - low - 1 > num_probed))
        active = active[remaining]
        low = low[remaining]
        high = high[remaining]
    return a_boundaries, b_boundaries


def _build_nested_groups(a: TokenBatch, b: TokenBatch) -> pa.Array:
    a_boundaries, b_boundaries = find_shared_boundaries(a, b)
    grouped_ids = [
        pa.ListArray.from_arrays(a_boundaries, a.ids),
        pa.ListArray.from_arrays(b_boundaries, b.ids),
    ]
    return pa.ListArray.from_arrays(
        np.searchsorted(a_boundaries, a.firsts),
        pa.StructArray.from_arrays(grouped_ids, SIDES),
    )
