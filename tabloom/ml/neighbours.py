"""Exact k-nearest-neighbour classification between two large tables, using equi-joins on a hierarchical grid.

Level ``l`` divides the training points' bounding cube into ``2**l`` cells per axis. The smallest cell that contains
a query and at least ``k`` training rows bounds the distance to its k-th neighbour, so only the few cells within
that distance are searched. Intended for low-dimensional data; for embeddings use ``tabloom.search``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.operators.ranking import top_k_per_group
from tabloom.plans.concurrency import run_concurrently
from tabloom.plans.lineage import materialize
from tabloom.plans.sizing import ensure_parallelism
from tabloom.plans.skew import lookup_join

METRICS = ("euclidean", "manhattan")
TIE_TOLERANCE = 1e-9
GRID_DIMENSIONS = 3
MAX_LEVEL = 45


def knn_classify(
    train: DataFrame,
    queries: DataFrame,
    features: Sequence[str],
    label: str,
    k_values: Sequence[int],
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Predict the probability of the binary ``label`` for each query row, once per ``k`` and ``metric``.

    Features are scaled by their training standard deviation. All rows tied with the k-th nearest vote and are
    counted in ``neighbours``. ``uniform_probability`` weights votes equally; ``weighted_probability`` weights them
    by inverse distance, using only exact matches if there are any. Rows with a null feature are dropped.
    """
    if not set(metrics) <= set(METRICS):
        raise ValueError(f"metrics must be among {METRICS}")
    train = train.dropna(subset=[*features, label])
    queries = queries.dropna(subset=list(features)).withColumn(
        "k", F.explode(F.lit(list(k_values)))
    )
    queries = queries.withColumn("metric", F.explode(F.lit(list(metrics))))
    train_count, grid = _Grid.around(train, features)
    if grid is None:
        null_double = F.lit(None).cast("double")
        return queries.withColumns(
            {
                "neighbours": F.lit(0).cast("bigint"),
                "uniform_probability": null_double,
                "weighted_probability": null_double,
            }
        )

    train_cols = [
        F.col(name).cast("double").alias(f"t{i}") for i, name in enumerate(features)
    ]
    points = materialize(
        train.groupBy(*train_cols).agg(
            F.count("*").alias("rows"), F.sum(label).alias("positives")
        )
    )
    query_keys = [*features, "k", "metric"]
    max_k = min(max(k_values), train_count)
    upper_bound_df = grid.with_upper_bound(
        queries.select(*query_keys).distinct(), points, max_k
    )

    nearest_df = top_k_per_group(
        grid.pairs_within_radius(upper_bound_df, points),
        query_keys,
        ["distance"],
        max_k,
        "place",
    )
    cumulative_count = F.sum("rows").over(
        Window.partitionBy(*query_keys).orderBy("place")
    )
    exact_radius_df = (
        nearest_df.withColumn("reached", cumulative_count)
        .filter(F.col("reached") >= F.least("k", F.lit(train_count)))
        .groupBy(*query_keys)
        .agg((F.min("distance") + TIE_TOLERANCE).alias("radius"))
    )
    is_exact_match = (F.col("distance") == 0).cast("int")
    inverse_distance = F.try_divide(F.lit(1), "distance")
    votes_df = (
        grid.pairs_within_radius(exact_radius_df, points)
        .groupBy(*query_keys)
        .agg(
            F.sum("rows").alias("neighbours"),
            _weighted_vote(F.lit(1)).alias("uniform_probability"),
            F.coalesce(
                _weighted_vote(is_exact_match), _weighted_vote(inverse_distance)
            ).alias("weighted_probability"),
        )
    )
    return lookup_join(queries, materialize(votes_df), query_keys, "inner")


def _feature_range_stats(name: str) -> Column:
    value = F.col(name).cast("double")
    quartiles = F.percentile_approx(value, [0.25, 0.75], 100)
    return F.struct(
        F.min(value).alias("low"),
        (F.max(value) - F.min(value)).alias("span"),
        (quartiles[1] - quartiles[0]).alias("iqr"),
        F.stddev_pop(value).alias("deviation"),
    )


def _weighted_vote(weight: Column) -> Column:
    return F.try_divide(
        F.sum(F.col("positives") * weight), F.sum(F.col("rows") * weight)
    )


@dataclass(frozen=True)
class _Grid:
    """Hierarchical grid over the first ``GRID_DIMENSIONS`` features. Training coordinates are ``t0``, ``t1``, etc."""

    features: Sequence[str]
    lows: Sequence[float]
    deviations: Sequence[float]
    side: float
    finest: int

    @classmethod
    def around(
        cls, train: DataFrame, features: Sequence[str]
    ) -> tuple[int, _Grid | None]:
        """Return the training row count and a grid covering those rows, or ``None`` as the grid if there are none."""
        train_count, *feature_stats = train.agg(
            F.count("*"), *map(_feature_range_stats, features)
        ).first()
        if not train_count:
            return 0, None
        stddevs = [stats.deviation if stats.span else 1.0 for stats in feature_stats]
        side_length = (
            max(stats.span / stddev for stats, stddev in zip(feature_stats, stddevs))
            or 1.0
        )
        # Size the finest cells by the IQR, so they still split dense regions when outliers inflate the bounding cube.
        min_iqr = min(
            stats.iqr / stddev or side_length
            for stats, stddev in zip(feature_stats, stddevs)
        )
        finest_level = min(
            math.floor(math.log2(train_count * side_length / min_iqr)), MAX_LEVEL
        )
        return train_count, cls(
            features,
            [stats.low for stats in feature_stats],
            stddevs,
            side_length,
            finest_level,
        )

    @property
    def cell(self) -> list[str]:
        """The key columns that identify a cell."""
        return ["level", *[f"cell{i}" for i in self.axes]]

    @property
    def axes(self) -> range:
        return range(min(len(self.features), GRID_DIMENSIONS))

    def cell_number(
        self, axis: int, value: Column, offset: Column | float = 0.0
    ) -> Column:
        """Return the cell index at the row's ``level``, ``offset`` stddevs from ``value``, clamped to the grid."""
        num_cells = F.pow(2.0, "level")
        position = (
            ((value - self.lows[axis]) / self.deviations[axis] + offset)
            / self.side
            * num_cells
        )
        return F.floor(F.least(F.greatest(position, F.lit(0.0)), num_cells - 1))

    def length(self, differences: Sequence[Column]) -> Column:
        """Compute the standardized distance from coordinate differences, using the row's ``metric``."""
        scaled_diffs = [
            difference / stddev
            for difference, stddev in zip(differences, self.deviations)
        ]
        euclidean_distance = F.sqrt(sum(diff * diff for diff in scaled_diffs))
        return F.when(F.col("metric") == "euclidean", euclidean_distance).otherwise(
            sum(map(F.abs, scaled_diffs))
        )

    def in_cells(
        self, df: DataFrame, coordinate_cols: Sequence[str], levels: Sequence[int]
    ) -> DataFrame:
        """Explode each row into one row per level and add its cell indices at that level."""
        exploded_df = df.withColumn(
            "level", F.explode(F.lit(list(levels)).cast("array<int>"))
        )
        return exploded_df.withColumns(
            {
                f"cell{i}": self.cell_number(i, F.col(coordinate_cols[i]))
                for i in self.axes
            }
        )

    def with_upper_bound(
        self, queries: DataFrame, points: DataFrame, k: int
    ) -> DataFrame:
        """Add an upper-bound ``radius``: the distance to the far corner of a bounding box of at least ``k`` rows."""
        train_cols = [f"t{i}" for i in range(len(self.features))]
        levels = range(self.finest + 1)
        bounds_exprs = [
            F.array(F.min(name), F.max(name)).alias(name) for name in train_cols
        ]
        bounding_boxes_df = materialize(
            self.in_cells(points, train_cols, levels)
            .groupBy(*self.cell)
            .agg(F.sum("rows").alias("rows"), *bounds_exprs)
            .filter(F.col("rows") >= k)
        )
        max_distance = self.length(
            [
                F.greatest(x - bounds[0], bounds[1] - x)
                for x, bounds in zip(map(F.col, self.features), map(F.col, train_cols))
            ]
        )
        return (
            lookup_join(
                self.in_cells(queries, self.features, levels),
                bounding_boxes_df,
                self.cell,
                "inner",
            )
            .groupBy(*queries.columns)
            .agg((F.min(max_distance) + TIE_TOLERANCE).alias("radius"))
        )

    def pairs_within_radius(self, queries: DataFrame, points: DataFrame) -> DataFrame:
        """Join each query to the points within its ``radius``, probing at most four cells per axis."""
        train_cols = [f"t{i}" for i in range(len(self.features))]
        search_radius = F.col("radius") + TIE_TOLERANCE
        level = F.least(
            F.greatest(F.floor(F.log2(self.side / search_radius)), F.lit(0)),
            F.lit(self.finest),
        )
        probes_df = materialize(queries.withColumn("level", level.cast("int")))
        levels_df = probes_df.agg(F.collect_set("level"))
        for i in self.axes:
            first, last = (
                self.cell_number(i, F.col(self.features[i]), offset)
                for offset in (-search_radius, search_radius)
            )
            probes_df = probes_df.withColumn(
                f"cell{i}", F.explode(F.sequence(first, last))
            )
        probes_df, (used_levels,) = run_concurrently(
            points.sparkSession, lambda: materialize(probes_df), levels_df.first
        )

        distance = self.length(
            [
                F.col(name) - F.col(train_col)
                for name, train_col in zip(self.features, train_cols)
            ]
        )
        pairs_df = lookup_join(
            self.in_cells(ensure_parallelism(points), train_cols, used_levels),
            probes_df,
            self.cell,
            "inner",
        )
        return pairs_df.withColumn("distance", distance).filter(
            F.col("distance") <= F.col("radius")
        )
