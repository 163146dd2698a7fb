"""Secret scanning: a high-recall regex finds candidate credentials, and a random forest filters out false positives.

The model is trained on manually reviewed findings. Everything runs on built-in Spark functions and MLlib, and
only the small set of candidates is shuffled, never the document text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabloom.functions.columns import ColumnLike, column, with_pushdown_barrier
from tabloom.llm.columns import sanitize_text
from tabloom.llm.secret_features import build_finding_features
from tabloom.plans.lineage import materialize

FINDING_FIELDS = ("value", "before", "after", "path")
CONTEXT_LENGTH = 40
SECRET_THRESHOLD = 0.5

# Candidate credentials, in order: a private key block; a long token with an access key prefix, a digit, or a lowercase
# letter followed by an uppercase one; a value after =, quoted after a colon, or after "password:"; a password in a URL.
CANDIDATE_PATTERNS = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    r"(?<![\w+/-])(?=[\w+/-]{16})(?=A[KS]IA|[\w+/-]*?(?:\d|[a-z][A-Z]))[\w+/-]++={0,2}",
    r"""(?<=[=: "'])(?=[^\s"']{6})(?<=[^=!<>]= ?["']?|: ?["']|(?i:password): ?)[^\s"'=][^\s"']{5,}+""",
    r"(?<=:)(?<=://[\w.-]{1,40}:)[^\s@/]{4,100}+(?=@)",
)
CANDIDATE_PATTERN = "|".join(CANDIDATE_PATTERNS)


@dataclass(frozen=True)
class SecretClassifier:
    """A random forest and the dictionary used for its features. Without a model, every finding counts as a secret."""

    dictionary: Sequence[str]
    forest: RandomForestClassificationModel | None

    def score(self, findings: DataFrame) -> DataFrame:
        """Add the ``probability`` that each finding is a real secret, replacing any existing column of that name."""
        if self.forest is None:
            return findings.withColumn("probability", F.lit(1.0))
        scored = self.forest.transform(
            _with_features(findings.drop("probability"), self.dictionary)
        )
        return scored.select(
            "finding.*", vector_to_array("probability")[1].alias("probability")
        )


def find_candidates(
    docs: DataFrame,
    id_column: ColumnLike = "doc_id",
    text: ColumnLike = "text",
    path: ColumnLike = "source",
) -> DataFrame:
    """Return one row per regex match: ``doc_id``, ``start`` (0-based code point offset) and the ``FINDING_FIELDS``.

    Texts are scanned in full. Null or empty texts have no matches, and a null path is treated as empty. Rows with
    the same id (including null), text and path are deduplicated. A candidate's context stops at adjacent matches.
    """
    texts = docs.select(
        column(id_column), sanitize_text(path), sanitize_text(text)
    ).toDF("doc_id", "path", "text")
    values = with_pushdown_barrier(
        F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0)
    )
    matched = texts.withColumn("values", values).filter(F.size("values") > 0)
    matched = matched.withColumn("text_hash", F.xxhash64("text"))
    matched = matched.withColumn(
        "gaps", with_pushdown_barrier(F.split("text", CANDIDATE_PATTERN, -1))
    )

    # The text is gaps[0], values[0], gaps[1], ..., so a value's end offset is the cumulative sum of those lengths.
    gaps = F.col("gaps")
    context_length = F.lit(CONTEXT_LENGTH)
    candidates = F.transform(
        "values",
        lambda value, index: F.struct(
            index.alias("place"),
            (F.length(gaps[index]) + F.length(value)).alias("stride"),
            value.alias("value"),
            F.right(gaps[index], context_length).alias("before"),
            F.left(gaps[index + 1], context_length).alias("after"),
        ),
    )
    doc_keys = ["doc_id", "path", "text_hash"]
    end_offset = F.sum("stride").over(Window.partitionBy(*doc_keys).orderBy("place"))
    deduplicated = matched.select(*doc_keys, F.inline(candidates)).distinct()
    return deduplicated.select(
        "doc_id", (end_offset - F.length("value")).alias("start"), *FINDING_FIELDS
    )


def fit_secret_classifier(
    reviewed: DataFrame,
    dictionary: Sequence[str],
    label: ColumnLike = "is_secret",
    *,
    max_findings: int = 20_000,
    num_trees: int = 40,
    max_depth: int = 8,
    seed: int = 42,
) -> SecretClassifier:
    """Train a classifier on reviewed findings, which have the ``FINDING_FIELDS`` and a label marking real secrets.

    Training uses a bounded sample: the ``max_findings`` distinct findings with the lowest hashes. Findings without
    a label or a value are ignored. Unless both classes remain, no model is trained and no finding is filtered out.
    """
    labelled = reviewed.select(
        *FINDING_FIELDS, column(label).cast("boolean").cast("double").alias("label")
    )
    labelled = labelled.filter(
        F.col("label").isNotNull() & (F.col("value") != "")
    ).distinct()
    sample = labelled.orderBy(F.xxhash64(F.lit(seed), *labelled.columns)).limit(
        max_findings
    )
    train_df = _with_features(
        sample.repartition(reviewed.sparkSession.sparkContext.defaultParallelism),
        dictionary,
    )
    train_df = materialize(
        train_df.select(
            "finding.label", "features", F.xxhash64("finding").alias("order")
        )
    )
    if train_df.select("label").distinct().count() < 2:
        return SecretClassifier(dictionary, None)
    # Bootstrap sampling depends on row position, so sort the bounded sample to make training deterministic.
    estimator = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, seed=seed
    )
    return SecretClassifier(
        dictionary, estimator.fit(train_df.coalesce(1).sortWithinPartitions("order"))
    )


def scan_for_secrets(
    docs: DataFrame,
    classifier: SecretClassifier,
    id_column: ColumnLike = "doc_id",
    text: ColumnLike = "text",
    path: ColumnLike = "source",
    threshold: float = SECRET_THRESHOLD,
) -> DataFrame:
    """Score each candidate from ``find_candidates``, returning ``doc_id``, ``start``, ``length``, ``value_sha256``,
    ``probability`` and ``is_secret``. Raw values are omitted so that the report does not leak secrets.

    Other columns are ignored. Empty input produces empty output.
    """
    scored = classifier.score(materialize(find_candidates(docs, id_column, text, path)))
    value_columns = [
        F.length("value").cast("long").alias("length"),
        F.sha2("value", 256).alias("value_sha256"),
    ]
    is_secret = F.col("probability") >= threshold
    return scored.select(
        "doc_id", "start", *value_columns, "probability", is_secret.alias("is_secret")
    )


def _with_features(findings: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    """Return each input row as a ``finding`` struct together with its ``features`` vector."""
    fields = findings.select(
        F.struct("*").alias("finding"),
        *[sanitize_text(name).alias(name) for name in FINDING_FIELDS],
    )
    fields = fields.withColumn(
        "value", F.coalesce(F.nullif("value", F.lit("")), F.lit(" "))
    )
    features = F.array(
        *[
            feature.cast("double")
            for feature in build_finding_features(dictionary).values()
        ]
    )
    return fields.select("finding", array_to_vector(features).alias("features"))
