"""All questions, passages and relevance judgements in these tests are synthetic."""

from pathlib import Path

import pytest

from tabloom.jobs.search import indexing, postings
from tabloom.search.index import SearchIndex, build_search_index, sparse_search
from tabloom.search.quality import compute_ranking_metrics
from tabloom.sources.snapshots import read_table
from tests.support import assert_same_rows, get_physical_plan, sum_stage_metric

TEXT_SCHEMA = "id bigint, passage string"
QUESTION_SCHEMA = "question_id bigint, question string"


def passage(*terms: int) -> str:
    """Build a passage with only the given terms, padded to be long enough for indexing."""
    return " ".join([*(f"term{term:02d}" for term in terms), *"a" * 10])


@pytest.fixture
def built(table, out_dir) -> SearchIndex:
    texts = table(
        "passage_id bigint, passage string",
        [(n, passage(n % 16, (n + 1) % 16)) for n in range(32)],
    )
    return indexing.index_raw_texts(texts, (), out_dir)


def test_sparse_search_reads_only_postings_for_query_terms(table, built):
    assert (
        "PushedFilters: [IsNotNull(term_id), EqualTo(term_id,3)]"
        in get_physical_plan(built.postings([3]))
    )
    # Corrupt the other files so that reading the points or any other term partition fails.
    for file in Path(built.table.path).rglob("*.parquet"):
        if "_part=3" not in file.parts:
            file.write_bytes(b"broken")
    hits = sparse_search(
        table(QUESTION_SCHEMA, [(1, "TERM03 unknown"), (2, None)]), built
    )
    assert_same_rows(
        hits,
        [
            (1, rank, passage_id, 0.5**0.5)
            for rank, passage_id in enumerate([2, 3, 18, 19], 1)
        ],
    )
    assert sparse_search(table(QUESTION_SCHEMA, [(1, "unknown")]), built).isEmpty()


def test_refreshing_one_passage_writes_one_bucket(spark, table, built):
    batch = table(TEXT_SCHEMA, [(5, passage(*range(16)))] * 2)
    path = built.table.path
    for version in ("v000002", "v000003"):
        assert indexing.refresh_index(batch, path).count() == 32
        assert (
            len(
                {
                    bucket_dir.name
                    for bucket_dir in Path(path, version).glob("*/_bucket=*")
                }
            )
            == 1
        )
    with pytest.raises(ValueError, match="different rows for the id 5"):
        indexing.refresh_index(
            batch.union(table(TEXT_SCHEMA, [(5, "too short")])), path
        )
    reopened = SearchIndex.open(spark, path)
    assert reopened.table.manifest.version == "v000003"
    assert_same_rows(
        reopened.postings().where("passage_id = 5"),
        [(term, 5, 0.25) for term in range(16)],
    )


def test_delete_removes_passage_and_preserves_other_weights(spark, table, built):
    updated = indexing.update_index(
        built,
        table(TEXT_SCHEMA, [(40, passage(1, 99))]),
        table("id int", [(2,), (2,), (77,)]),
    )
    assert_same_rows(
        updated.postings(),
        [*built.postings().where("passage_id != 2").collect(), (1, 40, 1.0)],
    )
    assert updated.points.where("passage_id = 2").isEmpty()
    assert_same_rows(
        read_table(spark, f"{built.table.path}/refresh_report"), [(1, 0, 0, 1)]
    )
    compacted = updated.compact()
    assert compacted.table.live_versions == {"v000003"}
    assert_same_rows(compacted.postings(), updated.postings())


def test_refresh_report_deduplicates_and_counts_null_or_short_texts_as_skipped(
    spark, table, built
):
    edge_case_rows = [
        (5, passage(1)),
        (40, passage(2)),
        (6, None),
        (41, ""),
        (42, "too short"),
    ] * 2
    for batch, expected_report in ((edge_case_rows, (1, 1, 3, 0)), ([], (0, 0, 0, 0))):
        indexing.update_index(built, table(TEXT_SCHEMA, batch))
        assert_same_rows(
            read_table(spark, f"{built.table.path}/refresh_report"), [expected_report]
        )


@pytest.mark.parametrize("batches", [1, 3])
def test_history_replay_is_idempotent_and_independent_of_batch_count(
    table, built, batches
):
    events = [
        (0, "", None, 11),
        (1, "", None, None),
        (40, passage(4), 10, 12),
        (41, passage(5), 13, None),
    ]
    history = table(f"{TEXT_SCHEMA}, added_by bigint, deleted_by bigint", events)
    synced = postings.replay_history(built, history, batches)
    assert synced.table.manifest.version == f"v{1 + batches:06d}"
    assert_same_rows(
        synced.postings(),
        [*built.postings().where("passage_id != 0").collect(), (5, 41, 1.0)],
    )
    assert postings.replay_history(synced, history, batches) is synced


def test_document_frequency_is_computed_without_scanning_postings(spark, built):
    assert (
        sum_stage_metric(spark, "inputRecords", lambda: postings.decode_postings(built))
        == built.points.count()
    )


def test_document_frequency_includes_duplicate_and_null_ids_but_not_deleted_passages(
    table, out_dir
):
    edge_case_rows = [
        (1, passage(1, 1)),
        (1, passage(1)),
        (None, passage(1)),
        (2, None),
        (3, passage()),
        (4, passage(1, 2)),
    ]
    index = build_search_index(
        table("passage_id bigint, passage string", edge_case_rows), out_dir, None
    )
    index = indexing.update_index(
        index, table(TEXT_SCHEMA, []), table("id int", [(4,)])
    )
    assert_same_rows(
        postings.decode_postings(index),
        [("term01", passage_id, 1.0, 3) for passage_id in (1, 1, None)],
    )


def test_ranking_metrics_are_averaged_over_all_judged_questions(table):
    ranked = table(
        "question_id int, passage_id int, result_rank int",
        [(1, 7, 1), (1, 8, 2), (1, 9, 3), (3, 7, 1)],
    )
    judgement_rows = [
        (1, 8, 1),
        (1, 8, 1),
        (1, 9, 1),
        (1, 5, 1),
        (1, 6, 1),
        (1, 7, 0),
        (2, 7, 1),
        (3, 7, None),
    ]
    judgements = table("question_id int, passage_id int, relevant int", judgement_rows)
    metrics = compute_ranking_metrics(
        {"some": ranked, "none": ranked.limit(0)}, judgements, [1, 3]
    )
    zero_metrics = [
        (method, k, 2, 0.0, 0.0, 0.0)
        for method, k in (("some", 1), ("none", 1), ("none", 3))
    ]
    assert_same_rows(metrics, [*zero_metrics, ("some", 3, 2, 1 / 3, 1 / 4, 1 / 4)])
    assert_same_rows(
        compute_ranking_metrics({"some": ranked}, judgements.limit(0), [1]),
        [("some", 1, 0, None, None, None)],
    )


def test_write_tasks_are_bounded_by_uncompressed_vector_size(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr("tabloom.sources.buckets.BYTES_PER_TASK", 200_000)
    embedding_expr = (
        "transform(sequence(0, 1023), place -> double(place = id)) as embedding"
    )
    passages = spark.range(0, 640, numPartitions=1).selectExpr(
        "id as passage_id", "'some text' as passage", embedding_expr
    )
    index = build_search_index(passages, out_dir, 1024)
    for version in (index, index.compact()):
        points = version.points.selectExpr(
            "passage_id", "dense[passage_id] as own", "_metadata.file_path"
        ).toPandas()
        assert sorted(points.passage_id) == list(range(640)) and (points.own == 1).all()
        assert points.file_path.value_counts().max() * 1024 * 8 < 2 * 200_000
