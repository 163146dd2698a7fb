"""All credentials in these tests are synthetic: random characters from a seeded generator."""

import hashlib
import random
import string

import pytest

from tabloom.llm.queries import leaked_secrets
from tabloom.llm.secret_features import dictionary_coverage, get_frequent_words
from tabloom.llm.secret_scan import (
    find_candidates,
    fit_secret_classifier,
    scan_for_secrets,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan

FILE_SCHEMA = "doc_id bigint, text string, source string, is_real boolean"
FINDING_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
DICTIONARY = [
    "customer",
    "account",
    "manager",
    "factory",
    "default",
    "window",
    "service",
    "report",
]


def made_up_file(seed: int) -> tuple:
    """Generate a synthetic file row containing either a secret or a false positive.

    Each false positive differs from a true positive in exactly one way: its context, its path or its value.
    """
    rng = random.Random(seed)
    hex_token = "1" + "".join(rng.choices("0123456789abcdef", k=rng.randint(20, 40)))
    alnum_token = "7" + "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 30))
    )
    line, path, is_real = [
        (f'token = "{hex_token}"', "src/client.py", True),
        (f"apiKey={alnum_token}", "src/client.py", True),
        (f'checksum = "{hex_token}"', "src/client.py", False),
        (f'token = "{hex_token}"', "tests/fixtures/client.py", False),
        (
            f"apiKey={''.join(map(str.title, rng.sample(DICTIONARY, 4)))}",
            "src/client.py",
            False,
        ),
    ][seed % 5]
    return seed, f"{prose(seed, 20)}\n{line}\n{prose(-seed, 20)}", path, is_real


@pytest.fixture(scope="module")
def classifier(table):
    files_df = table(FILE_SCHEMA, map(made_up_file, range(400)))
    reviewed_df = find_candidates(files_df).join(
        files_df.select("doc_id", "is_real"), "doc_id"
    )
    return fit_secret_classifier(reviewed_df, DICTIONARY, "is_real", max_findings=300)


def test_rejects_false_positives_in_unseen_files(table, classifier):
    files = [made_up_file(seed) for seed in range(1000, 1200)]
    report_df = scan_for_secrets(table(FILE_SCHEMA, files), classifier)
    findings = sorted(report_df.collect())
    assert [(finding.doc_id, finding.is_secret) for finding in findings] == [
        (file[0], file[3]) for file in files
    ]
    for finding, (_, text, _, _) in zip(findings, files):
        value = text[finding.start : finding.start + finding.length]
        assert finding.value_sha256 == hashlib.sha256(value.encode()).hexdigest()
    assert "Python" not in get_physical_plan(report_df)


def test_finds_all_candidate_patterns_at_correct_offsets(table):
    pem_block = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    values = [
        "MADEUP0123456789ABCD",
        "hunter22",
        "s3cr3t!x",
        "open-sesame",
        "pa55",
        pem_block,
        "AKIA" + "MADEUP" * 3,
    ]
    text = "{} é😀 pwd={} key: '{}' Password: {} db://me:{}@host a == bbbbbb Note: remember\n{}"
    text = (text + " plain" * 20_000 + " {}").format(*values)
    candidates = (
        find_candidates(table(FILE_SCHEMA, [(1, text, None, None)]))
        .orderBy("start")
        .collect()
    )
    assert (
        [row.value for row in candidates]
        == [text[row.start : row.start + len(row.value)] for row in candidates]
        == values
    )
    assert (candidates[1].before, candidates[1].after, candidates[-1].start) == (
        " é😀 pwd=",
        " key: '",
        len(text) - 22,
    )


def test_dictionary_coverage_counts_overlapping_words_once(table):
    values_df = table("value string", [("WindowFactory",), ("x9windowsill",), ("q7z",)])
    coverage_df = values_df.select(
        "value", dictionary_coverage("value", ["window", "factory", "dows", "it's"])
    )
    assert_same_rows(
        coverage_df, [("WindowFactory", 1.0), ("x9windowsill", 7 / 12), ("q7z", 0.0)]
    )


def test_dictionary_coverage_matches_brute_force(table):
    rng = random.Random(0)
    words = ["key", "zzq", "qzz", "zqzqzqzqzq"]
    values = [
        "key1234567",
        *["".join(rng.choices([*words, *"zQ7_"], k=6)) for _ in range(200)],
    ]

    def compute_coverage(value: str) -> float:
        matches = [
            (pos, len(word))
            for word in words
            for pos in range(len(value))
            if value.lower().startswith(word, pos)
        ]
        return len(
            {pos + offset for pos, length in matches for offset in range(length)}
        ) / len(value)

    coverage_df = table("value string", zip(values)).select(
        "value", dictionary_coverage("value", words)
    )
    assert_same_rows(
        coverage_df, [(value, compute_coverage(value)) for value in values]
    )


def test_scan_uses_corpus_dictionary_and_stored_reviews(spark, table, tmp_path):
    train_df = table(FILE_SCHEMA, map(made_up_file, range(400)))
    test_files = [made_up_file(n) for n in range(1000, 1300)]
    reviewed_df = find_candidates(train_df).join(
        train_df.selectExpr("doc_id", "is_real as is_secret"), "doc_id"
    )
    reviewed_df.write.parquet(f"{tmp_path}/reviews")
    table(FILE_SCHEMA, test_files).write.parquet(f"{tmp_path}/documents.parquet")
    flagged_ids = {
        row.doc_id
        for row in leaked_secrets(spark, str(tmp_path), f"{tmp_path}/reviews").collect()
        if row[-1]
    }
    expected_ids = {doc_id for doc_id, _, _, is_real in test_files if is_real}
    assert len(flagged_ids & expected_ids) >= 0.95 * max(
        len(flagged_ids), len(expected_ids)
    )


def test_dictionary_contains_most_frequent_words(table):
    texts_df = table(
        "text string",
        [
            ("The cat, the dog and THE cat of mine_9",),
            (None,),
            ("extraordinarily " * 9,),
        ],
    )
    assert get_frequent_words(texts_df, 3) == ["the", "cat", "and"]


def test_handles_edge_case_rows_and_empty_input(table, no_documents, classifier):
    _, text, _, _ = made_up_file(5000)
    rows = [
        (n, edge_case, None, None) for n, edge_case in enumerate(EDGE_CASE_TEXTS)
    ] + [(60, "a1" * 20_000, "a", None)]
    rows += [(50, text, None, None), (None, text, "a", None)] * 2
    report_df = scan_for_secrets(
        with_conflicting_columns(table(FILE_SCHEMA, rows)), classifier
    )
    assert_same_rows(
        report_df.selectExpr("doc_id", "is_secret or length = 40000"),
        [(None, True), (50, True), (60, True)],
    )
    assert scan_for_secrets(no_documents, classifier).collect() == []


@pytest.mark.parametrize(
    "reviews",
    [
        [],
        [
            ("abc", None, None, None, False),
            (None, "", "", "", True),
            ("x", "", "", "", None),
        ],
    ],
)
def test_flags_all_candidates_when_training_data_lacks_a_class(table, reviews):
    untrained_classifier = fit_secret_classifier(table(FINDING_SCHEMA, reviews), [])
    assert (
        scan_for_secrets(table(FILE_SCHEMA, [made_up_file(2)]), untrained_classifier)
        .first()
        .is_secret
    )
