import hashlib
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tabloom.llm import cuckoo
from tabloom.llm.cuckoo import ShardedCuckooFilter
from tabloom.llm.line_dedup import INDEX_TABLES, LineIndex, remove_shared_lines
from tabloom.llm.queries import shared_line_removal
from tabloom.llm.sharded_table import ShardedTable
from tests.support import assert_same_rows, records

SCHEMA = "doc_id bigint, text string"


def brute_force(docs):
    def normalize(line):
        return line.encode().strip(b" \t\n\x0b\x0c\r").lower().decode()

    min_doc_ids = {
        normalize(line): doc_id
        for doc_id, text in sorted(docs, reverse=True)
        for line in text.split("\n")
    }
    for doc_id, text in docs:
        lines = text.split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or min_doc_ids[normalize(line)] == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def assert_cleaned(cleaned_df, docs):
    assert_same_rows(
        cleaned_df.select("document.*", "n_lines", "n_dropped"), brute_force(docs)
    )


def keys(spark, start, end, is_insert=True):
    return spark.range(start, end).select(
        F.col("id").alias("key"), F.lit(is_insert).alias("is_insert")
    )


def test_filters_match_inserted_keys_and_drop_deleted_keys(spark, as_if_large):
    filters = (
        ShardedCuckooFilter.sized_for(spark, 6000)
        .changed(keys(spark, 0, 10_000))
        .changed(keys(spark, 0, 4000, False))
    )
    matched_keys = {
        row.key for row in filters.may_hold(keys(spark, 0, 50_000)).collect()
    }
    assert (
        filters.shards == 3
        and matched_keys >= set(range(4000, 10_000))
        and len(matched_keys) < 6030
    )


def test_filter_over_capacity_has_no_false_negatives(spark):
    count = cuckoo.NUM_BUCKETS * cuckoo.SLOTS_PER_BUCKET + 100
    filters = ShardedCuckooFilter.sized_for(spark, 1).changed(keys(spark, 0, count))
    assert filters.may_hold(keys(spark, 0, count)).count() == count
    cleared_shard = filters.changed(keys(spark, 0, count, False)).table.first()
    assert not any(cleared_shard.slots) and not cleared_shard.stash


def test_line_keys_normalize_only_surrounding_whitespace_and_ascii_case(
    table, as_if_large
):
    texts = [
        "Shared Line\nshared line\nnine char\nÉÉÉÉÉÉÉÉÉÉ\n😀😀😀😀😀\n",
        "\x0b SHARED LINE\t\r\nnine char\néééééééééé",
    ]
    texts += [
        "shared  line\nshared line\n\nshared line \n😀😀😀😀😀\nÉÉÉÉÉÉÉÉÉÉ",
        "shared line",
        "",
    ]
    docs = list(enumerate([*texts, "shared line\nown\n" * 20_000]))
    assert_cleaned(remove_shared_lines(table(SCHEMA, docs)), docs)


def test_sample_corpus_line_dedup_matches_brute_force(spark, corpus_dir):
    cleaned = brute_force(
        [(row["doc_id"], row["text"] or "") for row in records(corpus_dir, "documents")]
    )
    expected = [
        (doc_id, *counts, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text, *counts in cleaned
    ]
    assert_same_rows(shared_line_removal(spark, corpus_dir), expected)


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, table, out_dir):
    rng = random.Random(0)
    lines = [f"line number {n}" for n in range(150)] + ["the same footer"] * 75
    docs = [
        (doc_id, "\n".join(rng.choices(lines, k=5)))
        for doc_id in rng.sample(range(80), 80)
    ]
    index = LineIndex.build(table(SCHEMA, docs[:50])).insert(table(SCHEMA, docs[40:]))
    assert_cleaned(index.clean(table(SCHEMA, docs)), docs)

    index.save(out_dir)
    remaining_docs = [doc for doc in docs if doc[0] >= 30]
    index = LineIndex.load(spark, out_dir).delete(spark.range(-5, 30).toDF("doc_id"))
    assert_cleaned(index.clean(table(SCHEMA, remaining_docs)), remaining_docs)
    assert_same_rows(
        index.counts, LineIndex.build(table(SCHEMA, remaining_docs)).counts
    )
    assert (
        sum(map(bool, index.filters.table.first().slots))
        == index.counts.filter("documents > 1").count()
    )


def test_deleting_one_document_reads_and_rewrites_only_its_shards(
    spark, table, out_dir
):
    docs = [
        (n, f"only in document {n}\nin both of pair {n // 2}\nthe same footer")
        for n in range(200)
    ]
    index = LineIndex.build(table(SCHEMA, docs)).save(out_dir)
    doc_keys_df = table(
        "doc_id bigint, key binary",
        index.by_key.read().filter("doc_id = 0").select("doc_id", "key").collect(),
    )

    # Temporarily corrupt the files of unaffected shards so the delete fails if it reads them.
    backups = {}
    for name in INDEX_TABLES[:3]:
        affected_partitions = {
            f"_shard={shard}" for shard in getattr(index, name).shards_of(doc_keys_df)
        }
        files = Path(out_dir).glob(f"v000001/{name}/*/*.parquet")
        backups |= {
            file: file.read_bytes()
            for file in files
            if file.parent.name not in affected_partitions
        }
    for file in backups:
        file.write_bytes(b"corrupt")
    index.delete(table("doc_id int", [(0,), (None,)])).save(out_dir)
    for file, content in backups.items():
        file.write_bytes(content)

    shards_written = [
        len(list(Path(out_dir).glob(f"v000002/{name}/_shard=*")))
        for name in INDEX_TABLES
    ]
    assert (
        len(backups) >= 41
        and shards_written[0] == shards_written[3] == 1
        and 1 <= shards_written[1] == shards_written[2] <= 3
    )
    assert_cleaned(
        LineIndex.load(spark, out_dir).clean(table(SCHEMA, docs[1:])), docs[1:]
    )
    assert_cleaned(index.clean(table(SCHEMA, docs)), docs)


def test_hot_key_is_written_by_multiple_tasks_and_table_reshards_on_growth(spark):
    df = spark.range(700).selectExpr("if(id % 3 = 0, -1, id) as key", "id")
    sharded_table = ShardedTable.of(df.filter("id < 150"), rows_per_shard=10)
    assert (
        sharded_table.shards == 16
        and len(
            sharded_table.read(
                sharded_table.shards_of(df.filter("key = -1"))
            ).inputFiles()
        )
        >= 4
    )
    resharded_table = sharded_table.replaced(range(16), df)
    assert (resharded_table.shards, resharded_table.size) == (70, 700)
    assert_same_rows(resharded_table.read(), df)


def test_filters_are_rebuilt_from_counts_when_over_capacity(table):
    docs = [
        (doc_id, "\n".join(f"line number {n}" for n in range(5000)))
        for doc_id in (1, 2)
    ]
    index = LineIndex.build(table(SCHEMA, [])).insert(table(SCHEMA, docs))
    assert index.filters.shards > 1
    assert_cleaned(index.clean(table(SCHEMA, docs)), docs)


@pytest.mark.parametrize("docs", ["awkward", "no_documents"])
def test_rows_with_null_or_duplicate_ids_keep_all_lines(request, docs):
    docs = request.getfixturevalue(docs)
    docs = docs.union(docs.withColumn("doc_id", F.lit(None)))
    assert_same_rows(
        remove_shared_lines(docs)
        .filter("n_dropped = 0 and n_lines > 0")
        .select("document.*"),
        docs,
    )
