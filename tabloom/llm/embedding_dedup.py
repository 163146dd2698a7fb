"""Near-duplicate embedding detection using the exact epsilon grid order join (Böhm et al., 2001).

Unit vectors whose cosine similarity meets the threshold are at most ``epsilon`` apart, and so are their projections
onto the leading principal axes. Vectors are sorted by group and by their grid cell of width ``epsilon`` on those
axes. Intervals of the sorted sequence are then joined recursively, and a pair of intervals is pruned if they share
no group or their bounding boxes are more than ``epsilon`` apart. Spark runs the recursion down to materialized
blocks, and tasks continue it within each block pair. Adjacent pairs are grouped into tiles, so each block is shuffled
once per tile. Tasks emit a neighbor count and one edge per vector rather than every matching pair.

Pruning is only effective when most of the variance lies along a few axes. For isotropic vectors, all pairs within a
group are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import ColumnLike, column
from tabloom.functions.vectors import l2_normalize
from tabloom.llm.batches import expand_run_lengths, rebatch, find_run_starts
from tabloom.llm.gram import compute_gram_matrix
from tabloom.llm.joins import with_shuffle_hash_hint
from tabloom.operators.components import connected_components, merge_roots
from tabloom.operators.sets import union_all
from tabloom.plans.arrays import as_lists
from tabloom.plans.lineage import materialize
from tabloom.plans.ordering import with_row_number
from tabloom.plans.skew import lookup_join

BLOCK_SCHEMA = """
    first_group bigint, last_group bigint, low array<double>, high array<double>,
    ids array<bigint>, copies array<bigint>, groups array<bigint>, vectors array<{vector_type}>"""
BLOCK_PAYLOAD_COLUMNS = ("ids", "copies", "groups", "vectors")
SIDES = ("left", "right")
VALUES_PER_BLOCK = 1 << 19
BLOCKS_PER_TILE_SIDE = 8
# Principal axes use at most this many leading vector dimensions, which limits the size of the covariance matrix.
MAX_AXIS_LENGTH = 2048
LINK_SCHEMA = pa.schema({"point": pa.int64(), "links": pa.int64(), "root": pa.int64()})
# Across tasks, an interval splits into FAN_OUT children; within a task, it is bisected down to LEAF_ROWS rows.
FAN_OUT = 16
LEAF_ROWS = 256
ROUNDING_MARGIN = 1e-6


def find_embedding_components(
    df: DataFrame,
    threshold: float,
    id_column: ColumnLike = "vec_id",
    vector: ColumnLike = "embedding",
    within: ColumnLike | None = None,
    *,
    grid_dimensions: int = 8,
    values_per_block: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Find the connected components of vectors linked by a cosine similarity of at least ``threshold``.

    If ``within`` is given, only vectors with the same value of it are linked.

    Returns one row per vector: ``vec_id``, ``n_links`` (the number of direct neighbors), ``component_id`` (the
    minimum id in its component) and ``kept`` (whether that is its own id).

    A vector has no links if it is null, empty or zero, contains a null or non-finite element, or has a null
    ``within``. Vectors of different lengths are never linked. A row with a null id is kept, with no links and a null
    component. Duplicate ids are resolved by keeping the greatest row. A very long vector does not cause the others
    to be padded. Other columns are ignored, and empty input gives empty output.
    """
    label = F.lit(0) if within is None else column(within)
    # Keep float32 vectors as they are to halve the shuffle size; tasks upcast and normalize them.
    is_float32 = df.select(column(vector)).dtypes[0][1] == "array<float>"
    vector_col = column(vector).cast("array<float>" if is_float32 else "array<double>")
    row = F.struct(label.alias("label"), vector_col.alias("vector"))
    rows = df.select(column(id_column).cast("long").alias("vec_id"), row.alias("row"))
    vectors = materialize(_deduplicate_by_id(rows.filter(F.col("vec_id").isNotNull())))

    # Collapse exact duplicates into a single point weighted by their count.
    duplicate_groups = vectors.filter(F.col("digest").isNotNull()).groupBy(
        "digest", "group", "vector"
    )
    points = materialize(
        duplicate_groups.agg(
            F.min("vec_id").alias("point"), F.count("*").alias("copies")
        )
    )
    matches = _similarity_join_points(
        points, threshold, grid_dimensions, values_per_block
    )
    degrees = matches.groupBy("point").agg(F.sum("links").alias("links"))
    roots = connected_components(
        matches.filter(F.col("point") != F.col("root")), "point", "root"
    ).toDF("point", "root")
    assignments = (
        points.join(degrees, "point", "left")
        .join(roots, "point", "left")
        .selectExpr(
            "digest",
            "copies - 1 + zeroifnull(links) as links",
            "coalesce(root, point) as root",
        )
    )

    all_ids = union_all(
        [
            vectors.select("vec_id", "digest"),
            rows.filter(F.col("vec_id").isNull()).select("vec_id"),
        ]
    )
    component = F.coalesce("root", "vec_id")
    return lookup_join(
        all_ids, materialize(assignments.filter(F.col("links") > 0)), "digest"
    ).select(
        "vec_id",
        F.zeroifnull("links").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def compute_principal_axes(points: DataFrame, width: int, num_axes: int) -> np.ndarray:
    """Return the top ``num_axes`` principal axes of the L2-normalized points as orthonormal columns."""

    def build_design_matrix(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield np.column_stack(
            [_to_unit_vectors(batch["vector"], width), np.ones(batch.num_rows)]
        )

    gram = compute_gram_matrix(points.select("vector"), build_design_matrix, width + 1)
    scatter = gram[:-1, :-1] - np.outer(gram[-1, :-1], gram[-1, :-1]) / max(
        gram[-1, -1], 1
    )
    return np.linalg.eigh(scatter)[1][:, ::-1][:, :num_axes]


def find_candidate_block_pairs(
    blocks: DataFrame, epsilon: float, dimensions: int
) -> DataFrame:
    """Return the (``left``, ``right``) block pairs that may contain a match, by descending a tree of intervals."""
    bound_columns = ["first_group", "last_group", "low", "high"]
    boxes = materialize(
        with_row_number(blocks.select("block", *bound_columns), ["block"], "place")
    )
    box = F.struct(
        "interval",
        F.min("block").alias("block"),
        F.min("first_group").alias("first_group"),
        F.max("last_group").alias("last_group"),
        F.array(*[F.min(F.col("low")[axis]) for axis in range(dimensions)]).alias(
            "low"
        ),
        F.array(*[F.max(F.col("high")[axis]) for axis in range(dimensions)]).alias(
            "high"
        ),
    )

    def build_intervals(span: int, side: str) -> DataFrame:
        level = boxes.groupBy(
            F.floor((F.col("place") - 1) / span).alias("interval")
        ).agg(box.alias(side))
        return level.select(
            F.floor(F.col("interval") / FAN_OUT).alias(f"{side}_parent"), side
        )

    pairs = blocks.sparkSession.range(1, numPartitions=1).selectExpr(
        "id as left_parent", "id as right_parent"
    )
    height = max(math.ceil(math.log2(max(boxes.count(), 1)) / math.log2(FAN_OUT)), 1)
    for span in (FAN_OUT**level for level in reversed(range(height))):
        children = pairs.select("left_parent", "right_parent")
        for side in SIDES:
            children = children.join(build_intervals(span, side), f"{side}_parent")
        candidates = children.filter(
            (F.col("left.interval") <= F.col("right.interval"))
            & _is_candidate_block_pair(epsilon, dimensions)
        )
        parents = candidates.withColumns(
            {f"{side}_parent": F.col(f"{side}.interval") for side in SIDES}
        )
        pairs = materialize(
            parents.withColumns({side: F.col(f"{side}.block") for side in SIDES})
        )
    return pairs.select(*SIDES)


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Return one row per id with its ``vector``, ``group`` and a ``digest`` of both (null if it cannot be linked)."""
    deduped_df = (
        df.groupBy("vec_id").agg(F.max("row").alias("row")).select("vec_id", "row.*")
    )
    deduped_df = deduped_df.withColumn("group", F.xxhash64(F.size("vector"), "label"))
    digest = F.struct(
        F.xxhash64("group", "vector").alias("high"),
        F.xxhash64("vector", "group").alias("low"),
    )
    is_valid = F.col("label").isNotNull() & l2_normalize("vector").isNotNull()
    return deduped_df.select(
        "vec_id", "group", "vector", F.when(is_valid, digest).alias("digest")
    )


def _similarity_join_points(
    points: DataFrame, threshold: float, grid_dimensions: int, values_per_block: int
) -> DataFrame:
    """Return one row per block pair and matched ``point``, with its local ``links`` count and component ``root``."""
    total_values, modal_length = points.agg(
        F.zeroifnull(F.sum(F.size("vector"))), F.mode(F.size("vector"), True)
    ).first()
    width = min(modal_length or 1, MAX_AXIS_LENGTH)
    axes = compute_principal_axes(points, width, grid_dimensions)
    epsilon = math.sqrt(max(2 - 2 * threshold, 0)) + ROUNDING_MARGIN
    parallelism = points.sparkSession.sparkContext.defaultParallelism

    @F.arrow_udf("array<int>")
    def grid_cell(vectors: pa.Array) -> pa.Array:
        return as_lists(
            np.floor(_to_unit_vectors(vectors, width) @ axes / epsilon).astype(np.int32)
        )

    sort_columns = ["group", "cell", "point"]
    gridded_df = points.drop("digest").withColumn("cell", grid_cell("vector"))
    partitioned_df = gridded_df.repartitionByRange(
        max(total_values // (FAN_OUT * values_per_block), parallelism), *sort_columns
    )
    split_blocks = partial(
        _split_into_blocks, axes=axes, values_per_block=values_per_block
    )
    schema = BLOCK_SCHEMA.format(vector_type=dict(points.dtypes)["vector"])
    blocks = partitioned_df.sortWithinPartitions(*sort_columns).mapInArrow(
        split_blocks, schema
    )
    blocks = materialize(blocks.withColumn("block", F.monotonically_increasing_id()))

    tile = F.struct(*[F.expr(f"{side} div {BLOCKS_PER_TILE_SIDE}") for side in SIDES])
    pairs = find_candidate_block_pairs(blocks, epsilon, axes.shape[1]).withColumn(
        "tile", tile
    )
    tile_blocks = pairs.select(
        tile.alias("tile"), F.explode(F.array(*SIDES)).alias("block")
    ).distinct()
    payloads = blocks.select("block", *BLOCK_PAYLOAD_COLUMNS).join(
        with_shuffle_hash_hint(tile_blocks), "block"
    )
    num_partitions = max(pairs.count() // BLOCKS_PER_TILE_SIDE**2, parallelism)

    def process_tile(pairs: pa.Table, payloads: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _join_tile(pairs, payloads, axes, threshold, epsilon), LINK_SCHEMA
        )

    pairs, payloads = (
        side.repartition(num_partitions, "tile").groupBy("tile")
        for side in (pairs, payloads)
    )
    return materialize(
        pairs.cogroup(payloads).applyInArrow(
            process_tile, "point bigint, links bigint, root bigint"
        )
    )


def _is_candidate_block_pair(epsilon: float, dimensions: int) -> Column:
    left, right = F.col("left"), F.col("right")
    gaps = [
        F.greatest(
            left.low[axis] - right.high[axis],
            right.low[axis] - left.high[axis],
            F.lit(0.0),
        )
        for axis in range(dimensions)
    ]
    return (left.last_group >= right.first_group) & (
        sum(gap * gap for gap in gaps) <= epsilon**2
    )


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], axes: np.ndarray, values_per_block: int
) -> Iterator[pa.RecordBatch]:
    def split_by_vector_length(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        lengths = pc.list_value_length(batch["vector"]).to_numpy()
        for start, end in pairwise([*find_run_starts(lengths), len(batch)]):
            yield from rebatch(
                [batch[start:end]], max(values_per_block // lengths[start], 1)
            )

    batches = rebatch(batches, max(values_per_block // len(axes), 1))
    for block in (
        block for batch in batches for block in split_by_vector_length(batch)
    ):
        projections = _to_unit_vectors(block["vector"], len(axes)) @ axes
        groups = block["group"]
        list_values = {"low": projections.min(axis=0), "high": projections.max(axis=0)}
        list_values |= zip(
            BLOCK_PAYLOAD_COLUMNS,
            (block["point"], block["copies"], groups, block["vector"]),
        )
        columns = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in list_values.items()
        }
        yield pa.RecordBatch.from_pydict(
            {"first_group": groups[:1], "last_group": groups[-1:], **columns}
        )


class IntervalNode(NamedTuple):
    """A contiguous range of sorted rows with its bounding box and, unless it is a leaf, its two child nodes."""

    rows: slice
    first_group: int
    last_group: int
    low: np.ndarray
    high: np.ndarray
    halves: tuple[IntervalNode, ...]


def build_interval_tree(
    groups: np.ndarray, projections: np.ndarray, start: int, end: int
) -> IntervalNode:
    """Build a binary tree by recursively bisecting the rows from ``start`` to ``end``."""
    middle = (start + end) // 2
    spans = ((start, middle), (middle, end)) if end - start > LEAF_ROWS else ()
    children = tuple(build_interval_tree(groups, projections, *span) for span in spans)
    box = projections[start:end].min(axis=0), projections[start:end].max(axis=0)
    return IntervalNode(
        slice(start, end), groups[start], groups[end - 1], *box, children
    )


def find_candidate_leaf_pairs(
    left: IntervalNode, right: IntervalNode, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Yield the pairs of leaf row ranges that cannot be pruned. ``left`` must equal or precede ``right``."""
    gaps = np.maximum(left.low - right.high, right.low - left.high).clip(0)
    if left.last_group < right.first_group or gaps @ gaps > epsilon**2:
        return
    if not left.halves and not right.halves:
        yield left.rows, right.rows
        return
    for left_child in left.halves or (left,):
        for right_child in right.halves or (right,):
            if left_child.rows.start <= right_child.rows.start:
                yield from find_candidate_leaf_pairs(left_child, right_child, epsilon)


def _join_tile(
    pairs: pa.Table,
    payloads: pa.Table,
    axes: np.ndarray,
    threshold: float,
    epsilon: float,
) -> Iterator[pa.RecordBatch]:
    blocks = dict(zip(payloads["block"].to_pylist(), payloads.to_struct_array()))
    for pair in zip(*(pairs[side].to_pylist() for side in SIDES)):
        sides = [blocks[block] for block in dict.fromkeys(pair)]
        *int_columns, vectors = (
            pa.concat_arrays([side[name].values for side in sides])
            for name in BLOCK_PAYLOAD_COLUMNS
        )
        ids, copies, groups = (values.to_numpy() for values in int_columns)
        # Paired blocks share a group, so their vectors have the same length.
        length, left_size = len(vectors[0]), len(sides[0]["ids"])
        unit_vectors = _to_unit_vectors(vectors, length)
        spans = [(0, left_size), (left_size, len(ids))][: len(sides)]
        trees = [
            build_interval_tree(
                groups, unit_vectors[:, : len(axes)] @ axes[:length], *span
            )
            for span in spans
        ]

        degrees = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        # A float32 prefilter rejects most leaf pairs at half the cost; its error is below one machine epsilon per dimension.
        vectors_f32 = unit_vectors.astype(np.float32)
        threshold_f32 = threshold - (length + 2) * float(np.finfo(np.float32).eps)
        for left, right in find_candidate_leaf_pairs(trees[0], trees[-1], epsilon):
            if (vectors_f32[left] @ vectors_f32[right].T).max() < threshold_f32:
                continue
            is_match = unit_vectors[left] @ unit_vectors[right].T >= threshold
            is_match = np.triu(is_match, 1) if left == right else is_match
            if is_match.any():
                is_match &= groups[left, None] == groups[right]
                degrees[left] += is_match @ copies[right]
                degrees[right] += copies[left] @ is_match
                left_idx, right_idx = np.nonzero(
                    is_match & (roots[left, None] != roots[right])
                )
                roots = merge_roots(
                    roots, left_idx + left.start, right_idx + right.start
                )
        yield pa.RecordBatch.from_pydict(
            {"point": ids, "links": degrees, "root": ids[roots]}
        ).filter(degrees > 0)


def _to_unit_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """L2-normalize the vectors in double precision, then truncate or zero-pad them to ``width``."""
    row_idx, col_idx = expand_run_lengths(pc.list_value_length(vectors).to_numpy())
    values = vectors.flatten().to_numpy().astype(float)
    matrix = np.zeros((len(vectors), width + 1))
    matrix[row_idx, np.minimum(col_idx, width)] = values
    return (
        matrix[:, :width]
        / np.sqrt(np.bincount(row_idx, values**2, len(vectors)))[:, None]
    )
