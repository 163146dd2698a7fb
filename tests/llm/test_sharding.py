import math
import random
import zlib
from functools import partial
from itertools import accumulate
from operator import itemgetter

import pytest

from tabloom.llm.queries import document_shards
from tabloom.llm.sharding import assign_shards, write_shards
from tests.support import assert_same_rows, read_pandas_table


def assert_contiguous_slots(assignments):
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )


def test_splits_corpus_into_forty_balanced_shards(spark, corpus_dir):
    documents = read_pandas_table(corpus_dir, "documents")
    assignments = (
        document_shards(spark, corpus_dir)
        .toPandas()
        .merge(documents, validate="one_to_one")
    )
    encoded_texts = [(text or "").encode() for text in assignments.text]
    assert (
        len(assignments) == len(documents)
        and set(assignments.law) == {"bytes"}
        and assignments.grown_shard.isna().all()
    )
    assert list(zip(assignments["size"], assignments.text_crc32)) == [
        (len(text) + 16, zlib.crc32(text)) for text in encoded_texts
    ]
    shard_sizes = assignments.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(40))
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= assignments["size"].max()
    text_groups = assignments.groupby("text").agg({"size": "sum", "shard": "nunique"})
    assert (
        text_groups.shard[text_groups["size"] <= assignments["size"].max()] == 1
    ).all()
    assert set(assignments.text[assignments.is_split]) == set(
        text_groups.index[text_groups.shard > 1]
    )
    assert_contiguous_slots(assignments)


def test_kd_tree_matches_recursive_reference(table):
    rng = random.Random(0)
    columns = [rng.sample(range(1000), 200) for _ in range(2)]
    rows = [
        (n, str(n).ljust(rng.randint(4, 90)), *point)
        for n, point in enumerate(zip(*columns))
    ]

    def get_relative_range(partition: list, axis: int) -> float:
        values, all_values = (
            [row[axis] for row in subset] for subset in (partition, rows)
        )
        return (max(values) - min(values)) / (max(all_values) - min(all_values))

    def build_leaves(partition: list, num_leaves: int) -> list[list]:
        if num_leaves == 1:
            return [partition]
        partition, num_left = (
            sorted(
                partition,
                key=itemgetter(max((2, 3), key=partial(get_relative_range, partition))),
            ),
            num_leaves - num_leaves // 2,
        )
        prefix_sums = [0, *accumulate(len(row[1]) + 16 for row in partition)]
        split_index = min(
            reversed(range(len(prefix_sums))),
            key=lambda i: abs(
                prefix_sums[i] - prefix_sums[-1] * num_left // num_leaves
            ),
        )
        return build_leaves(partition[:split_index], num_left) + build_leaves(
            partition[split_index:], num_leaves // 2
        )

    assignments_df = assign_shards(
        table("doc_id int, text string, x int, y int", rows), ["x", "y"], shards=7
    )
    expected = [
        (row[0], shard)
        for shard, leaf in enumerate(build_leaves(rows, 7))
        for row in leaf
    ]
    assert_same_rows(assignments_df.select("doc_id", "shard"), expected)


def test_splits_at_weighted_median_of_widest_dimension(table):
    # Rows with x < 2 have the same total size as rows with x >= 2.
    rows = [
        (8 * x + y, f"{x}{y}".ljust(44 if x < 2 else 4), x, y)
        for x in range(8)
        for y in range(8)
    ]
    grid_df = table("doc_id int, text string, x int, y double", rows)
    assignments_df = assign_shards(grid_df, ["x", "y"], target_bytes=480).select(
        "doc_id", "shard"
    )
    assert_same_rows(
        assignments_df, [(doc_id, 2 * (x >= 2) + (y >= 4)) for doc_id, _, x, y in rows]
    )


def test_splits_duplicates_with_identical_metadata_evenly(spark, as_if_large):
    duplicates_df = spark.range(3000).selectExpr(
        "id as doc_id", "'the same' as text", "'hot' as source"
    )
    assignments = assign_shards(duplicates_df, ["source"], shards=3).toPandas()
    assert (
        list(assignments.shard.value_counts()) == [1000] * 3
        and assignments.is_split.all()
    )
    assert_contiguous_slots(assignments)
    unsplit_df = assign_shards(
        duplicates_df, ["source"], shards=3, whole_group_share=math.inf
    )
    assert_same_rows(unsplit_df.select("shard", "is_split").distinct(), [(0, False)])


def test_assigns_and_writes_all_edge_case_rows(spark, awkward, out_dir):
    assignments_df = assign_shards(awkward, ["source", "n_chars", "size"], shards=4)
    assignments = assignments_df.toPandas()
    assert (len(assignments), set(assignments.shard)) == (awkward.count(), {0, 1, 2, 3})
    assert_contiguous_slots(assignments)
    written_df = spark.read.parquet(write_shards(awkward, assignments_df, out_dir))
    assert_same_rows(written_df.drop("shard"), awkward.drop("shard"))
    assert_same_rows(
        written_df.select("doc_id", "shard"), assignments_df.select("doc_id", "shard")
    )


def test_handles_fewer_rows_than_shards(table, no_documents):
    small_df = table(
        "doc_id int, text string, x double", [(1, "a", math.nan), (2, "b", math.inf)]
    )
    assert (
        assign_shards(small_df, ["x"], shards=3).select("shard").distinct().count() == 2
    )
    assert assign_shards(no_documents, ["source"], shards=3).collect() == []


def test_requires_target_size_or_shard_count(no_documents):
    with pytest.raises(ValueError, match="either"):
        assign_shards(no_documents, ["source"])
