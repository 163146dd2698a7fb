"""A k-d tree over a table of weighted points, built level by level using only native Spark functions.

Medians are exact and are computed without sorting or shuffling the points: each pass aggregates the weights of
every node into ``FAN_OUT`` key ranges and narrows the search to the range containing the median. Only one row
per node is collected to the driver at a time.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.functions.columns import constant, with_pushdown_barrier

# A key is a coordinate followed by tie-breaker bits, so that a median can split points with equal coordinates.
COORDINATE_BITS = 16
TIE_BITS = 46
MAX_KEY = (1 << COORDINATE_BITS + TIE_BITS) - 1
FAN_OUT = 256
MAX_LEAVES = 1 << 18


class _MedianSearch(NamedTuple):
    """A node's candidate key range for the median, and the weight and points its left child still needs from it."""

    axis: int = 0
    low: int = 1
    high: int = 0
    weight: int = 0
    min_points: int = 0
    max_points: int = 0


@dataclass
class KdTree:
    """Splits stored in level order: node ``n`` has children ``2n + 1`` (keys up to its cut) and ``2n + 2``.

    ``leaves`` holds the target leaf count for each node of the deepest level built so far.
    """

    leaves: list[int]
    axes: list[int] = field(default_factory=list)
    cuts: list[int] = field(default_factory=list)

    def node_of(self, keys: Column) -> Column:
        """Return the index of a point's node within the deepest level."""
        axes = constant(self.axes, "array<int>")
        cuts = constant(self.cuts, "array<bigint>")
        levels = F.array_repeat(F.lit(0), len(self.axes).bit_length())
        node = F.aggregate(
            levels,
            F.lit(0),
            lambda node, _: 2 * node + 1 + (keys[axes[node]] > cuts[node]).cast("int"),
        )
        return node - len(self.axes)

    def leaf_of(self, keys: Column) -> Column:
        """Return the zero-based index of a point's leaf, counting from the left."""
        return constant([0, *accumulate(self.leaves)], "array<int>")[self.node_of(keys)]


def build_kd_tree(points_df: DataFrame, num_dimensions: int, num_leaves: int) -> KdTree:
    """Partition points with distinct ``keys`` (one per dimension) into leaves of nearly equal total ``weight``.

    Each node is split along its widest dimension at the weighted median, or at the corresponding quantile if its
    target leaf count is odd. No leaf is empty as long as there are enough points.
    """
    if not 1 <= num_leaves <= MAX_LEAVES:
        raise ValueError(f"A tree has from 1 to {MAX_LEAVES} leaves, not {num_leaves}")
    tree, keys = KdTree([num_leaves]), F.col("keys")
    bounds = F.array(
        *[
            F.array(F.min(keys[axis]), F.max(keys[axis]))
            for axis in range(num_dimensions)
        ]
    )
    while max(tree.leaves) > 1:
        assigned_df = points_df.select(
            "keys", "weight", with_pushdown_barrier(tree.node_of(keys)).alias("node")
        )
        node_stats_df = assigned_df.groupBy("node").agg(
            F.sum("weight"), F.count("*"), bounds
        )
        searches = {
            node: _init_median_search(tree.leaves[node], *stats)
            for node, *stats in _limit_partitions_to_cores(node_stats_df).collect()
            if tree.leaves[node] > 1
        }
        cuts = _find_weighted_medians(assigned_df, searches, len(tree.leaves))
        tree.axes += [
            searches.get(node, _MedianSearch()).axis for node in range(len(tree.leaves))
        ]
        tree.cuts += [cuts.get(node, MAX_KEY) for node in range(len(tree.leaves))]
        tree.leaves = [
            half for count in tree.leaves for half in (count - count // 2, count // 2)
        ]
    return tree


def _init_median_search(
    num_leaves: int, weight: int, num_points: int, bounds: list[list[int]]
) -> _MedianSearch:
    widths = [(high >> TIE_BITS) - (low >> TIE_BITS) for low, high in bounds]
    axis = widths.index(max(widths))
    right_leaves = num_leaves // 2
    min_points = min(num_leaves - right_leaves, num_points)
    return _MedianSearch(
        axis,
        *bounds[axis],
        weight * (num_leaves - right_leaves) // num_leaves,
        min_points,
        max(num_points - right_leaves, min_points),
    )


def _find_weighted_medians(
    assigned_df: DataFrame, searches: dict[int, _MedianSearch], num_nodes: int
) -> dict[int, int]:
    """Return the split key (the left child's inclusive upper bound) for each node in ``searches``."""
    cuts, searches = {}, dict(searches)
    while searches:
        for row in _find_median_ranges(
            assigned_df,
            [searches.get(node, _MedianSearch()) for node in range(num_nodes)],
        ).collect():
            search = searches.pop(row.node)
            remaining_weight = search.weight - row.weight_before
            min_points = search.min_points - row.points_before
            max_points = search.max_points - row.points_before
            if row.low < row.high:
                searches[row.node] = _MedianSearch(
                    search.axis,
                    row.low,
                    row.high,
                    remaining_weight,
                    min_points,
                    max_points,
                )
            else:
                goes_left = min_points > 0 or row.weight <= 2 * remaining_weight
                cuts[row.node] = row.low if goes_left else row.low - 1
    return cuts


def _find_median_ranges(
    assigned_df: DataFrame, searches: list[_MedianSearch]
) -> DataFrame:
    """Return, for each node, the first key range at which the running totals reach the left child's target."""
    state = constant(searches, "array<array<bigint>>")[F.col("node")]
    search = _MedianSearch(*[state[i] for i in range(len(_MedianSearch._fields))])
    key = F.col("keys")[search.axis.cast("int")]
    range_width = F.call_function("div", search.high - search.low, F.lit(FAN_OUT)) + 1
    histogram_df = (
        assigned_df.filter(key.between(search.low, search.high))
        .groupBy(
            "node", F.call_function("div", key - search.low, range_width).alias("range")
        )
        .agg(
            F.sum("weight").alias("weight"),
            F.count("*").alias("points"),
            F.min(key).alias("low"),
            F.max(key).alias("high"),
        )
    )
    preceding_window = (
        Window.partitionBy("node")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = {
        f"{name}_before": F.zeroifnull(F.sum(name).over(preceding_window))
        for name in ("weight", "points")
    }

    def meets_target(weight: Column, num_points: Column) -> Column:
        return (weight >= search.weight) & (num_points >= search.min_points) | (
            num_points >= search.max_points
        )

    weight_before = F.col("weight_before")
    points_before = F.col("points_before")
    is_median_range = ~meets_target(weight_before, points_before) & meets_target(
        weight_before + F.col("weight"), points_before + F.col("points")
    )
    return _limit_partitions_to_cores(
        _limit_partitions_to_cores(histogram_df)
        .withColumns(prefix_sums)
        .filter(is_median_range)
    )


def _limit_partitions_to_cores(aggregated_df: DataFrame) -> DataFrame:
    """Coalesce to at most one partition per core, since the aggregates are small regardless of table size."""
    return aggregated_df.coalesce(
        aggregated_df.sparkSession.sparkContext.defaultParallelism
    )
