import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from tabloom.llm import stages
from tabloom.plans.lineage import materialize
from tests.llm.corpus import DOCUMENT_SCHEMA, make_document_rows, split_words
from tests.support import assert_same_rows, read_pandas_table


@pytest.mark.slow
def test_each_stage_transforms_previous_stage_output(spark, corpus_dir, monkeypatch):
    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs, data_dir: stage_inputs.append(
            docs.toPandas()
        ) or stage(spark, docs, data_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    tokens = corpus_pipeline.run(spark, corpus_dir)
    raw, filtered, line_deduped, near_deduped, mixed = stage_inputs
    assert all(list(docs.columns) == list(raw.columns) for docs in stage_inputs)

    labels = read_pandas_table(corpus_dir, "labels").dropna()
    retention_rate = labels.doc_id.isin(filtered.doc_id).groupby(labels.quality).mean()
    assert retention_rate[1] > 0.99 and retention_rate[0] < 0.1

    lines = (
        line for text in line_deduped.text.dropna() for line in set(text.split("\n"))
    )
    doc_frequencies = Counter(line for line in lines if len(line.strip()) > 12)
    assert (
        set(line_deduped.doc_id) < set(filtered.doc_id)
        and max(doc_frequencies.values()) == 1
    )

    word_sequences = [
        tuple(split_words(text)) for text in near_deduped.text if split_words(text)
    ]
    assert set(near_deduped.doc_id) < set(line_deduped.doc_id) and len(
        set(word_sequences)
    ) == len(word_sequences)

    assert set(mixed.doc_id) <= set(near_deduped.doc_id) and set(
        mixed.doc_id.value_counts()
    ) == {1, 2}
    word_counts = [
        sum(len(split_words(text)) for text in docs.text)
        for docs in (near_deduped, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.08)

    digests = [hashlib.sha256((text or "").encode()).hexdigest() for text in mixed.text]
    assert_same_rows(
        tokens.select("doc_id", "decoded_sha256"), zip(mixed.doc_id.tolist(), digests)
    )


def test_dedupe_lines_drops_emptied_documents_and_updates_n_chars(spark, table):
    rows = make_document_rows(
        ["a shared line", "a shared line\n ", "own é\nA shared line", "", None]
    )
    cleaned_df = stages.dedupe_lines(spark, table(DOCUMENT_SCHEMA, rows), "unused")
    assert_same_rows(cleaned_df, [rows[0], (2, "own é", "aa", "s2", 5), *rows[3:]])
    assert cleaned_df.dtypes == table(DOCUMENT_SCHEMA, []).dtypes


@pytest.mark.slow
@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus_dir, awkward, no_documents, name, stage
):
    result_df = materialize(stage(spark, materialize(awkward), corpus_dir))
    if stage is stages.encode_tokens:
        assert_same_rows(result_df.select("doc_id"), awkward.select("doc_id"))
    else:
        assert result_df.dtypes == awkward.dtypes
        assert set() < set(result_df.collect()) <= set(awkward.collect())
    assert stage(spark, no_documents, corpus_dir).collect() == []
