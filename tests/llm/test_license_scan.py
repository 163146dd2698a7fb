"""Tests for license scanning. The modified notices and short templates are synthetic test data."""

import random
import re

import pytest

from tabloom.llm import queries
from tabloom.llm.license_scan import scan_licenses
from tabloom.llm.license_templates import LICENSE_NOTICES, LicenseTemplate
from tests.llm.corpus import DOCUMENT_SCHEMA, make_document_rows, prose
from tests.support import assert_same_rows, records

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def plain_mentions(doc: dict) -> tuple:
    words = split_words(doc["text"])
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc["doc_id"],
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def edit_distance(source: list[str], target: list[str]) -> int:
    row = list(range(len(target) + 1))
    for source_word in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_word in enumerate(target):
            row.append(
                min(
                    prev_row[i] + (source_word != target_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def collect_findings(table, texts, *templates) -> list[list]:
    scanned_df = scan_licenses(
        table(DOCUMENT_SCHEMA, make_document_rows(texts)), *templates
    )
    return [row.findings for row in sorted(scanned_df.collect())]


def test_corpus_report_matches_brute_force(spark, corpus_dir):
    docs = records(corpus_dir, "documents")
    report = queries.license_mentions(spark, corpus_dir).collect()
    assert_same_rows([row[:6] for row in report], map(plain_mentions, docs))
    assert all(
        {*row.base_labels.split(",")} <= {"", *row.labels.split(",")} for row in report
    )
    licensed_ids = {
        doc["doc_id"]
        for doc in docs
        if re.search("[Ll]icense|rights reserved", doc["text"] or "")
    }
    assert (
        {row.doc_id for row in report if row.labels}
        == {row.doc_id for row in report if row.score}
        == licensed_ids
    )


def test_counts_every_whole_word_license_mention(spark, table, tmp_path, as_if_large):
    texts = [
        "CC-BY cc by,Cc\nbY",
        "cc by " * 3000,
        "acc by mit licenses",
        "MİT License émit license",
        "cc",
        "by cc",
    ]
    texts += [
        "The GNU general_public LICENSE or MIT license",
        "gnu general public",
        "apache\xa0license",
        None,
        "",
    ]
    table(DOCUMENT_SCHEMA, make_document_rows(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = queries.license_mentions(spark, str(tmp_path)).drop("labels", "score")
    assert_same_rows(report, map(plain_mentions, records(tmp_path, "documents")))


def test_modified_notices_match_with_correct_label_and_span(table):
    texts = []
    for notice in LICENSE_NOTICES:
        words = split_words(notice.text)
        texts.append(
            " ".join(
                [prose(1, 40), *words[:3], "hereby", *words[3:8], *words[9:], prose(2)]
            )
        )
    for notice, findings in zip(
        LICENSE_NOTICES, collect_findings(table, texts, LICENSE_NOTICES), strict=True
    ):
        length = len(split_words(notice.text))
        assert findings == [(notice.name, notice.label, 40, length, 1 - 2 / length)]


def test_finds_all_adjacent_notices(table):
    notice = LICENSE_NOTICES[4]
    length = len(split_words(LICENSE_NOTICES[4].text))
    (findings,) = collect_findings(table, [f"{notice.text} " * 3])
    assert [(finding.label, finding.first_word) for finding in findings] == [
        (notice.label, n * length) for n in range(3)
    ]


@pytest.mark.parametrize("similarity", [0.85, 0.7])
def test_voting_has_no_false_negatives_within_max_edit_distance(table, similarity):
    rng = random.Random(0)
    template = list("abcabdeafbcgde")
    texts = []
    for _ in range(150):
        words = list(template)
        for _ in range(rng.randint(0, 8)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = rng.choices(
                "abcdefg", k=rng.randint(0, 1)
            )
        texts.append(
            [
                *rng.choices("abcdefg", k=rng.randint(0, 4)),
                *words,
                *rng.choices("abc", k=2),
            ]
        )
    findings_per_text = collect_findings(
        table,
        map(" ".join, texts),
        [LicenseTemplate("t", "t", " ".join(template), similarity)],
    )
    for words, findings in zip(texts, findings_per_text, strict=True):
        spans = [
            words[start:end]
            for end in range(len(words) + 1)
            for start in range(end - 8)
        ]
        best_score = 1 - min(
            edit_distance(template, span) for span in [words, *spans]
        ) / len(template)
        assert max((finding.score for finding in findings), default=None) == (
            best_score if best_score >= similarity else None
        )
        for _, _, first_word, length, score in findings:
            assert score == 1 - edit_distance(
                template, words[first_word : first_word + length]
            ) / len(template)


def test_returns_one_row_per_document_for_edge_case_and_empty_input(
    awkward, no_documents
):
    docs = awkward.union(
        awkward.withColumn("text", awkward.text.substr(0, 0)).replace(
            "", "MIT License", "text"
        )
    )
    scanned_df = scan_licenses(docs).selectExpr("doc_id", "n_words", "size(findings)")
    assert_same_rows(scanned_df, [plain_mentions(doc)[:3] for doc in docs.collect()])
    assert scan_licenses(no_documents).collect() == []


def test_rejects_template_without_words(no_documents):
    with pytest.raises(ValueError, match="needs words"):
        scan_licenses(no_documents, [LicenseTemplate("empty", "none", "...")])
