"""Pairwise comparison within groups of any size, using tiles of bounded weight instead of one row per pair.

Each group member is either a probe or a non-probe. Every probe is compared with every other member exactly once,
but non-probes are not compared with each other, so a huge group with few probes takes only linear work, distributed
across many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.llm.batches import (
    iter_bounded_slices,
    expand_run_lengths,
    lengths_to_offsets,
)
from tabloom.plans.lineage import materialize
from tabloom.plans.skew import lookup_join

TILE_KEY_COLUMNS = ("group", "row_block", "column_block")
PAIRS_PER_BATCH = 1 << 14


def assign_tiles(
    members: DataFrame, key: str, weight: Column, block_weight: int
) -> DataFrame:
    """Replicate each row once per tile it belongs to. ``members`` must be materialized, with ``group`` and ``is_probe``.

    Rows are hashed by ``key`` into blocks, with probes in the first blocks of their group and non-probes in the
    rest. A tile pairs a probe block with itself or a later block; ``is_row`` marks members of the first (row) block.
    """
    is_probe = F.col("is_probe")
    counts = members.groupBy("group").agg(
        F.ceil(F.sum(F.when(is_probe, weight)) / block_weight).alias("probe_blocks"),
        F.ceil(F.sum(F.when(is_probe, 0).otherwise(weight)) / block_weight).alias(
            "other_blocks"
        ),
        F.count_if(is_probe).alias("probes"),
    )
    probe_blocks = F.col("probe_blocks")
    other_blocks = F.col("other_blocks")
    block = F.col("block")
    key_hash = F.xxhash64(key)
    own_block = F.when(is_probe, F.pmod(key_hash, probe_blocks)).otherwise(
        probe_blocks + F.pmod(key_hash, other_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(is_probe, probe_blocks + other_blocks).otherwise(probe_blocks) - 1,
    )
    return (
        lookup_join(
            members, materialize(counts.filter(F.col("probes") > 0)), "group", "inner"
        )
        .withColumn("block", own_block)
        .withColumn("partner", F.explode(partner_blocks))
        .filter((F.col("probes") > 1) | (block != F.col("partner")))
        .select(
            *members.drop("is_probe").columns,
            F.least(block, "partner").alias("row_block"),
            F.greatest(block, "partner").alias("column_block"),
            (block <= F.col("partner")).alias("is_row"),
        )
    )


def group_by_tile(assignments: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Collect ``fields`` into one ``members`` array per tile. The first ``rows`` entries belong to the row block."""
    row_members, column_members = (
        F.collect_list(F.when(side, F.struct(*fields)))
        for side in (F.col("is_row"), ~F.col("is_row"))
    )
    # Repartition first to avoid map-side partial aggregation, which does not reduce the data for collect_list.
    tiles = assignments.repartition(*TILE_KEY_COLUMNS).groupBy(*TILE_KEY_COLUMNS)
    return tiles.agg(
        F.concat(row_members, column_members).alias("members"),
        F.size(row_members).alias("rows"),
    )


class TileBatch:
    """A batch of tiles from ``group_by_tile``, with their members flattened into one record batch."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        sizes = pc.list_value_length(batch["members"]).to_numpy()
        tile_ids, positions = expand_run_lengths(sizes)
        self.members = pa.RecordBatch.from_struct_array(batch["members"].flatten())
        self.tiles = batch.select(TILE_KEY_COLUMNS).take(tile_ids)
        row_counts = batch["rows"].to_numpy()[tile_ids]
        offsets = lengths_to_offsets(sizes)
        self.is_row = positions < row_counts
        is_diagonal = (
            self.tiles["row_block"].to_numpy() == self.tiles["column_block"].to_numpy()
        )
        self._first_partners = offsets[tile_ids] + np.where(
            is_diagonal, positions + 1, row_counts
        )
        self._partner_counts = np.where(
            self.is_row, offsets[tile_ids + 1] - self._first_partners, 0
        )

    def meetings(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the index pairs of the members to compare, in chunks of bounded size."""
        for chunk in iter_bounded_slices(self._partner_counts, PAIRS_PER_BATCH):
            member_indices, partner_offsets = expand_run_lengths(
                self._partner_counts[chunk]
            )
            yield member_indices + chunk.start, self._first_partners[chunk][
                member_indices
            ] + partner_offsets
