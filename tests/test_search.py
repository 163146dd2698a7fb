"""All questions and passages in these tests are synthetic."""

import re
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tabloom.jobs.assistant.answers import (
    PromptTemplate,
    bot_answer_prompts,
    keyword_search,
    retrieval_audit_log,
)
from tabloom.jobs.search import indexing, quality, retrieval
from tabloom.jobs.search.inputs import (
    load_questions,
    load_passage_vectors,
    load_question_vectors,
)
from tabloom.search import ann, dense, index, models, results
from tabloom.search.context import pack_context, truncate_to_tokens
from tabloom.search.quantiser import fit_quantiser
from tabloom.sources.buckets import BucketedTable
from tabloom.sources.snapshots import read_table
from tests.brute_force import texts
from tests.onnx_model import write_summing_model
from tests.support import assert_same_rows, records, run_sql

RANKED_SCHEMA = "question_id bigint, passage_id bigint, result_rank int"
PASSAGE_SCHEMA = "passage_id bigint, passage string, embedding array<float>"


def load_valid_embeddings(
    data_dir: str, table_name: str, id_col: str
) -> dict[int, np.ndarray]:
    vectors = {
        row[id_col]: texts.unit(row["embedding"])
        for row in records(data_dir, table_name)
    }
    return {key: vector for key, vector in vectors.items() if vector is not None}


@pytest.fixture(scope="module")
def index_path(spark, data_dir, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("index"))
    indexing.open_or_build_index(spark, data_dir, path)
    return path


def test_tiled_search_matches_broadcast_search(spark, data_dir, monkeypatch):
    for name, size in {
        "PASSAGES_PER_TILE": 500,
        "QUESTIONS_PER_TILE": 80,
        "QUESTIONS_PER_PRODUCT": 30,
    }.items():
        monkeypatch.setattr(dense, name, size)
    questions = load_question_vectors(spark, data_dir)
    passages = load_passage_vectors(spark, data_dir)
    assert_same_rows(
        dense.dense_search(questions, passages, max_broadcast=80),
        dense.dense_search(questions, passages),
    )
    ivf_index = ann.build_ivf_index(passages)
    assert_same_rows(
        ann.ann_search(questions, ivf_index, max_broadcast=80),
        ann.ann_search(questions, ivf_index),
    )


def test_dense_search_can_exclude_self_matches(table):
    passages = table(
        "passage_id bigint, dense array<double>", [(1, [1.0, 0.0]), (2, [0.6, 0.8])]
    )
    hits = dense.dense_search(
        passages.toDF("question_id", "dense"), passages, k=1, exclude_self=True
    )
    assert_same_rows(hits, [(1, 1, 2, 0.6), (2, 1, 1, 0.6)])


def test_keyword_search_matches_reference_without_broadcast(
    spark, data_dir, as_if_large
):
    assert_same_rows(keyword_search(spark, data_dir), texts.keyword_search(data_dir))


def test_sparse_search_matches_reference_without_broadcast(
    spark, data_dir, index_path, as_if_large
):
    _, expected = run_sql(
        Path(retrieval.__file__).with_name("sql") / "sparse_search.sql", data_dir
    )
    assert_same_rows(retrieval.sparse_search(spark, data_dir, index_path), expected)


def test_search_handles_fewer_than_k_passages_and_empty_inputs(table):
    questions = table("question_id bigint, dense array<double>", [(1, [1.0, 0.0])])
    passages = table(
        "passage_id bigint, dense array<double>", [(5, [-1.0, 0.0]), (4, [0.0, 1.0])]
    )
    expected = [(1, 1, 4, 0.0), (1, 2, 5, -1.0)]
    assert_same_rows(dense.dense_search(questions, passages), expected)
    assert_same_rows(
        ann.ann_search(questions, ann.build_ivf_index(passages), probes=1), expected
    )
    assert ann.ann_search(questions, ann.build_ivf_index(passages.limit(0))).isEmpty()
    assert dense.dense_search(questions.limit(0), passages).isEmpty()
    assert ann.ann_search(questions.limit(0), ann.build_ivf_index(passages)).isEmpty()


def test_holdout_ground_truth_matches_exact_nearest_neighbours(spark, data_dir):
    actual = retrieval.holdout_ground_truth(spark, data_dir).collect()
    vectors = load_valid_embeddings(data_dir, "text_storage", "id")
    queries = {
        key: vectors.pop(key) for key in sorted({row.query_id for row in actual})
    }
    expected = []
    for query_no, (query_id, query) in enumerate(queries.items(), 1):
        nearest = sorted(
            vectors, key=lambda key: (-round(query @ vectors[key], 9), key)
        )[:5]
        expected += [
            (query_no, rank, query_id, key, float(query @ vectors[key]))
            for rank, key in enumerate(nearest, 1)
        ]
    assert len(queries) == 50
    assert_same_rows(actual, expected)


def test_ann_search_is_deterministic_with_high_recall(spark, data_dir, out_dir):
    hits = retrieval.ann_search(spark, data_dir, out_dir).collect()
    passages = load_valid_embeddings(data_dir, "text_storage", "id")
    questions = load_valid_embeddings(data_dir, "questions", "question_id")
    matrix = np.array(list(passages.values()))
    top5_cutoffs = {
        key: np.sort(matrix @ question)[-5] for key, question in questions.items()
    }
    assert len({(row.question_id, row.passage_id) for row in hits}) == 5 * len(
        questions
    )
    assert all(
        row.score
        == pytest.approx(questions[row.question_id] @ passages[row.passage_id])
        for row in hits
    )
    assert (
        np.mean([row.score >= top5_cutoffs[row.question_id] - 1e-6 for row in hits])
        >= 0.95
    )
    assert_same_rows(retrieval.ann_search(spark, data_dir), hits, tolerance=0)


def test_recall_increases_with_probe_count(spark, data_dir):
    settings = [ann.SweepSetting(cells=16, probes=probes) for probes in (1, 16)]
    sweep = retrieval.ann_benchmark_sweep(spark, data_dir, settings).toPandas()
    recall = sweep.pivot(index="k", columns="setting_no", values="recall")
    assert list(recall.index) == [1, 3, 5, 10, 20]
    assert (recall[2] == 1).all() and recall[1][20] < 1
    assert (
        sweep.num_docs + sweep.num_queries
        == len(load_valid_embeddings(data_dir, "text_storage", "id"))
    ).all()


@pytest.mark.slow
def test_default_sweep_reaches_near_full_recall(spark, data_dir):
    sweep = retrieval.ann_benchmark_sweep(spark, data_dir).toPandas()
    recall = sweep.pivot(index="setting_no", columns="k", values="recall")
    assert (
        recall.shape == (7, 5)
        and (recall.loc[7] >= 0.95).all()
        and recall.diff().min(axis=None) >= -0.02
    )


def test_centroids_are_fitted_on_all_vectors(spark):
    angle = F.col("id") % 2 * 2 + F.pow(F.col("id") / 4000, 4) / 2
    passages = (
        spark.range(4000)
        .select("id", F.array(F.cos(angle), F.sin(angle)))
        .toDF("passage_id", "dense")
    )
    sums = (
        np.array([row.dense for row in passages.collect()])
        .reshape(-1, 2, 2)
        .sum(axis=0)
    )
    centroids = ann.build_ivf_index(passages, cells=2).centroids
    assert np.allclose(
        sorted(centroids, reverse=True),
        sums / np.linalg.norm(sums, axis=1, keepdims=True),
        atol=1e-6,
    )


def test_sampled_two_level_quantiser_indexes_all_vectors_and_preserves_recall(table):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(80, 16))[rng.integers(0, 80, 10_050)]
        + rng.normal(size=(10_050, 16)) / 2
    )
    vectors[:3000] = vectors[0]
    rows = list(
        enumerate((vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).tolist())
    )
    passages = table("passage_id bigint, dense array<double>", rows[:10_000])
    quantiser = fit_quantiser(
        passages, 10_000, cells=100, tolerance=0.05, fit_sample=500, seed=1
    )
    assert (
        len(quantiser.regions) == 10
        and np.median([len(cells) for cells in quantiser.cells]) <= 12
    )

    ivf_index = ann.build_ivf_index(passages, fit_sample=500)
    assert (
        ivf_index.vectors.select("passage_id").distinct().count()
        == sum(ivf_index.sizes)
        == 10_000
    )
    questions = table("question_id bigint, dense array<double>", rows[10_000:])
    recall = results.recall_at_k(
        ann.ann_search(questions, ivf_index),
        dense.dense_search(questions, passages),
        [5],
    )
    assert recall.first().recall >= 0.9


def test_recall_at_k_is_averaged_over_questions(table):
    ground_truth = table(RANKED_SCHEMA, [(1, 10, 1), (1, 11, 2), (2, 20, 1)])
    hits = table(RANKED_SCHEMA, [(1, 11, 1), (1, 99, 2)])
    assert_same_rows(
        results.recall_at_k(hits, ground_truth, [1, 2]), [(1, 0.0), (2, 0.25)]
    )


def test_rank_fusion_favours_passages_in_both_rankings(table):
    rankings = [
        table(RANKED_SCHEMA, [(1, 7, 1), (1, 8, 15), (1, 9, 41)]),
        table(RANKED_SCHEMA, [(1, 7, 25), (1, 8, 3)]),
    ]
    assert_same_rows(
        results.rrf_fuse(rankings),
        [(1, 1, 8, 1 / 75 + 1 / 63), (1, 2, 7, 1 / 61 + 1 / 85)],
    )


def test_hybrid_search_accepts_custom_scorer_and_candidate_limits(
    spark, data_dir, index_path
):
    limits = index.CandidateLimits(dense=2, sparse=1, fused=3, results=2)
    hits = retrieval.hybrid_search(
        spark, data_dir, index_path, lambda _, passage: F.length(passage), limits
    ).toPandas()
    assert hits.result_rank.max() == 2
    assert (hits.rerank_score == hits.passage.str.len()).all()


@pytest.mark.slow
def test_stored_cross_encoder_reranks_fused_candidates(spark, data_dir, index_path):
    reranked = (
        retrieval.cross_encoder_rerank(spark, data_dir, index_path)
        .toPandas()
        .sort_values("result_rank")
    )
    search_index = index.SearchIndex.open(spark, index_path)
    fused = index.retrieve_fused_candidates(
        load_questions(spark, data_dir), search_index
    ).toPandas()
    assert len(reranked.merge(fused, on=["question_id", "passage_id"])) == len(reranked)
    assert (
        reranked.groupby("question_id")
        .size()
        .equals(fused.groupby("question_id").size().clip(upper=10))
    )

    (model_row,) = records(data_dir, "rerank_model")
    predict = models.load_cross_encoder(
        model_row["model_bytes"], model_row["tokenizer_bytes"]
    )
    questions = {
        row["question_id"]: row["question"] or ""
        for row in records(data_dir, "questions")
    }
    for row in reranked.sample(30, random_state=0).itertuples():
        assert row.rerank_score == pytest.approx(
            predict([(questions[row.question_id], row.passage)])[0]
        )
    assert (reranked.groupby("question_id").rerank_score.diff().dropna() <= 1e-9).all()


@pytest.mark.slow
def test_search_evaluation_uses_custom_judgements_and_model(
    spark, data_dir, index_path, tmp_path
):
    write_summing_model(tmp_path, {"багаж": 1})
    judgements = (
        retrieval.dense_search(spark, data_dir)
        .where("result_rank = 2")
        .withColumn("relevant", F.lit(True))
    )
    judgements.union(judgements.withColumn("question_id", F.lit(-99))).write.parquet(
        f"{tmp_path}/judged"
    )
    report = quality.judge_search_quality(
        spark, data_dir, f"{tmp_path}/judged", index_path, str(tmp_path)
    ).collect()
    assert len(report) == 20 and {row.judged_questions for row in report} == {
        judgements.count()
    }
    expected = [(1, 0.0, 0.0, 0.0), *[(k, 1 / k, 1.0, 0.5) for k in (3, 5, 10)]]
    assert_same_rows(
        [(row.k, *row[3:]) for row in report if row.method == "dense"], expected
    )


@pytest.mark.slow
def test_raw_text_search_uses_index_dimension_and_rejects_mismatch(
    spark, data_dir, out_dir
):
    assert_same_rows(
        retrieval.search_from_raw_text(spark, data_dir, out_dir),
        texts.hybrid_from_raw_text(data_dir),
    )
    with pytest.raises(PySparkException, match="width of 64, not 1024"):
        retrieval.search_from_raw_text(spark, data_dir, out_dir, models.hashing_encoder)


@pytest.mark.slow
def test_refresh_updates_existing_index_in_place(spark, table, data_dir, out_dir):
    initial_rows = sorted(
        indexing.search_build_index(spark, data_dir, out_dir).collect()
    )
    path = f"{out_dir}/index"
    text = " ".join(initial_rows[5].terms + initial_rows[6].terms)
    changes = [
        (initial_rows[0].id, text),
        (initial_rows[1].id, "too short"),
        (-7, f"<b>{text}</b>"),
    ]
    batch = table("id bigint, passage string", changes)
    points = indexing.refresh_index(batch, path)
    assert_same_rows(points.where("origin = 'kept'").drop("origin"), initial_rows[1:])
    assert_same_rows(read_table(spark, f"{path}/refresh_report"), [(1, 1, 1, 0)])
    with pytest.raises(PySparkException, match="width"):
        indexing.refresh_index(batch, path, partial(models.hashing_encoder, 8))
    assert_same_rows(
        indexing.refresh_index(batch, path).drop("origin"), points.drop("origin")
    )

    vector = texts.hash_embedding("passage", text, 64).tolist()
    question = table(
        "question_id bigint, question string, embedding array<double>",
        [(1, text, vector)],
    )
    top_hits = index.hybrid_search(question, index.SearchIndex.open(spark, path)).where(
        "result_rank <= 2"
    )
    expected_top_in_both_rankings = [
        (-7, 1.0, 2 / 61),
        (initial_rows[0].id, 1.0, 2 / 62),
    ]
    assert_same_rows(
        top_hits.select("passage_id", "dense_score", "fused_score"),
        expected_top_in_both_rankings,
    )


def test_pretrained_cross_encoder_scores_passages_beyond_max_tokens(table, tmp_path):
    write_summing_model(tmp_path, {"багаж": 1, "питание": 2})
    scorer = models.make_pair_scorer(
        partial(models.onnx_cross_encoder, str(tmp_path), max_tokens=16), batch_size=2
    )
    pairs = table(
        "q string, p string",
        [("багаж", "о " * 100 + "питание"), ("багаж", "иное"), (None, "питание")],
    )
    assert [
        row[0]
        for row in pairs.coalesce(1).select(scorer(F.col("q"), F.col("p"))).collect()
    ] == [3, 1, 2]


def test_custom_encoder_receives_prefixed_texts_in_batches(table):
    def encode(batch):
        return np.array([[len(batch), len(text)] for text in batch])

    texts_df = table("text string", [("ab",)] * 3 + [(None,)]).coalesce(1)
    vectors = texts_df.select(
        models.embed_text("text", lambda: encode, "q:", batch_size=3)
    )
    assert_same_rows(
        vectors, [([0.6, 0.8],)] * 3 + [([5**-0.5, 2 * 5**-0.5],)], tolerance=1e-6
    )


def test_upsert_uses_stored_vocabulary(table, out_dir):
    search_index = index.build_search_index(
        table(PASSAGE_SCHEMA, [(1, "багаж", [1.0]), (2, "питание", [1.0])]), out_dir, 1
    )
    points = search_index.update(
        table(PASSAGE_SCHEMA, [(2, "багаж новое", None), (3, "новое", [-2.0])])
    ).table.with_origin()
    expected = [
        (1, "багаж", [1.0], [0], [1.0]),
        (2, "багаж новое", None, [0], [1.0]),
        (3, "новое", [-1.0], [], []),
    ]
    assert_same_rows(
        points,
        [
            (*row, origin)
            for row, origin in zip(expected, ("kept", "replaced", "inserted"))
        ],
    )


def test_upsert_is_idempotent(table, out_dir):
    points = BucketedTable.create(
        table("id int, passage string", [(1, "a"), (2, "b")]), out_dir, "id"
    )
    batch = table("id int, passage string", [(2, "c"), (3, "d")])
    for _ in range(2):
        points = points.merge(batch)
        assert_same_rows(points.read(), [(1, "a"), (2, "c"), (3, "d")])


def test_context_packing_stops_at_first_passage_over_budget(table):
    lengths = {1: [5000, 4000, 10], 2: [7800, 4000, 10], 3: [8000, 0], 4: [1] * 20}
    rows = [
        (question_id, rank, rank, "x" * n)
        for question_id, sizes in lengths.items()
        for rank, n in enumerate(sizes, 1)
    ]
    packed = pack_context(table(f"{RANKED_SCHEMA}, passage string", rows))
    actual = packed.select(
        "question_id",
        F.size("passage_ids"),
        "context_chars",
        F.col("context").endswith("..."),
    )
    assert_same_rows(
        actual,
        [
            (1, 2, 8003, True),
            (2, 1, 7800, False),
            (3, 2, 8000, False),
            (4, 15, 15, False),
        ],
    )


def test_truncation_drops_trailing_lines_of_long_contexts(table):
    contexts = table(
        "context string, prompt string",
        [("aaa\n" * 10, "pppp"), ("a" * 99, ""), ("", "")],
    )
    truncated = truncate_to_tokens(contexts, limit=10, target=2).drop("prompt")
    assert_same_rows(
        truncated, [("aaa\naaa", 11, 11, 2), ("", 24, 1, 0), ("", 0, 1, 1)]
    )


def test_prompts_include_packed_context_and_are_logged(spark, data_dir, out_dir):
    prompts = bot_answer_prompts(
        spark, data_dir, out_dir, PromptTemplate("Read: ", " Answer: ", "Nothing.")
    )
    assert_same_rows(prompts.drop("prompt"), texts.packed_contexts(data_dir))
    for row in read_table(spark, f"{out_dir}/prompts").collect():
        if row.status == "ready":
            assert row.prompt.startswith(
                f"Read: {row.context} Answer: "
            ) and not row.prompt.endswith("?")
        else:
            assert (row.prompt, row.reply) == (None, "Nothing.")
    audit_log = read_table(spark, f"{out_dir}/audit_log").select(
        "fragment_count", "context_chars"
    )
    assert_same_rows(
        audit_log,
        prompts.where("status = 'ready'").select(
            F.size("passage_ids"), "context_chars"
        ),
    )


def test_audit_log_appends_entries_and_records_replies(spark, table, data_dir, out_dir):
    entries = retrieval_audit_log(spark, data_dir, out_dir).collect()
    logged = [
        (
            e.question_id,
            "ready",
            e.passage_ids,
            "\n\n".join(e.fragments),
            sum(e.fragment_chars),
        )
        for e in entries
    ]
    assert_same_rows(
        logged, [row for row in texts.packed_contexts(data_dir) if row[1] == "ready"]
    )
    questions_by_id = {
        row["question_id"]: row for row in records(data_dir, "questions")
    }
    for entry, question in (
        (entry, questions_by_id[entry.question_id]) for entry in entries
    ):
        assert entry.asked_time == f"{question['asked_at']:%Y-%m-%d %H:%M:%S}"
        assert entry.question == re.sub(r'[:,.!?()*+/"-]', " ", question["question"])

    replies = table("question_id bigint, reply string", [(1, "ответ")])
    assert_same_rows(
        retrieval_audit_log(spark, data_dir, out_dir, replies), entries * 2
    )
    assert_same_rows(read_table(spark, f"{out_dir}/reply_log"), [(1, "ответ", 5)])
