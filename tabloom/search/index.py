"""A persistent search index of texts, normalized embeddings and TF-IDF postings, with sparse and hybrid search.

Points and postings are bucketed by passage, so an update rewrites only the affected buckets. Within a bucket,
postings are partitioned into term groups and sorted by term, so a query reads only the groups containing its
terms, and Parquet page skipping prunes the other terms in those groups.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.columns import isin_integers
from tabloom.functions.text import word_overlap
from tabloom.functions.vectors import l2_normalize
from tabloom.plans.lineage import materialize
from tabloom.plans.sizing import ensure_parallelism
from tabloom.plans.skew import lookup_join
from tabloom.search.dense import dense_search, normalize_embeddings
from tabloom.search.results import PairScorer, top_k_per_question, rerank, rrf_fuse
from tabloom.sources.buckets import BucketedTable, CompanionTables
from tabloom.text.tfidf import Tfidf, fit_tfidf, postings

POSTINGS_TABLE = "postings"
TERM_GROUPS = 8
# Memory overhead per point, excluding its text, terms and vector.
POINT_OVERHEAD_BYTES = 100


@dataclass(frozen=True)
class SearchIndex:
    """One version of a persisted index. The vocabulary and IDF values are fixed at the initial build."""

    table: BucketedTable

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> SearchIndex:
        """Open the current version of the index; raise ``FileNotFoundError`` if there is none."""
        return cls(BucketedTable.open(spark, path))

    @property
    def properties(self) -> Mapping[str, Any]:
        """The index settings, plus any metadata recorded by updates."""
        return self.table.manifest.properties

    @cached_property
    def tfidf(self) -> Tfidf:
        """The fitted TF-IDF model."""
        return Tfidf(**self.properties["tfidf"])

    @property
    def dimensions(self) -> int | None:
        """The embedding dimension, or None for a sparse-only index."""
        return self.properties["dimensions"]

    @property
    def points(self) -> DataFrame:
        """The indexed rows: ``passage_id``, ``passage``, ``dense`` (null if invalid), ``term_ids`` and ``weights``."""
        return self.table.read()

    def postings(self, term_ids: Collection[int] | None = None) -> DataFrame:
        """Read the postings (``term_id``, ``passage_id``, ``weight``), optionally filtered to ``term_ids``."""
        if term_ids is None:
            return self.table.read(POSTINGS_TABLE)
        groups = {term_id % self.properties["term_groups"] for term_id in term_ids}
        return self.table.read(POSTINGS_TABLE, parts=groups).filter(
            isin_integers("term_id", term_ids)
        )

    def update(
        self, passages: DataFrame, deleted: DataFrame | None = None, **metadata: Any
    ) -> SearchIndex:
        """Upsert ``passages``, remove those in ``deleted`` and commit the result as a new version.

        Other points and their weights are unchanged; see ``BucketedTable.merge`` for duplicate ID handling.
        ``metadata`` is merged into ``properties`` in the same commit.
        """
        batch = _points(passages, self.tfidf, self.dimensions)
        companions = _postings_companion(self.properties["term_groups"])
        return SearchIndex(
            self.table.merge(batch, deleted, companions=companions, properties=metadata)
        )

    def compact(self) -> SearchIndex:
        """Rewrite the index as a single version, rebucketed for its current size, so older versions can expire."""
        path = self.table.path
        companions = _postings_companion(self.properties["term_groups"])
        size_estimate = _estimate_index_size(self.points, self.dimensions)
        return SearchIndex(
            BucketedTable.create(
                self.points,
                path,
                "passage_id",
                companions,
                self.properties,
                *size_estimate,
            )
        )


@dataclass(frozen=True)
class CandidateLimits:
    """The maximum number of passages per question at each stage of a hybrid search."""

    dense: int = 10
    sparse: int = 10
    fused: int = 20
    results: int = 10


def build_search_index(
    passages: DataFrame,
    path: str,
    dimensions: int | None,
    stop_words: Sequence[str] = (),
    max_terms: int = 2000,
    term_groups: int = TERM_GROUPS,
) -> SearchIndex:
    """Fit TF-IDF on the passages and write the index to ``path``, superseding any existing index."""
    tfidf = fit_tfidf(passages, "passage", max_terms, stop_words=stop_words)
    properties = {
        "tfidf": asdict(tfidf),
        "dimensions": dimensions,
        "term_groups": term_groups,
    }
    points = _points(passages, tfidf, dimensions)
    companions = _postings_companion(term_groups)
    size_estimate = _estimate_index_size(passages, dimensions)
    return SearchIndex(
        BucketedTable.create(
            points, path, "passage_id", companions, properties, *size_estimate
        )
    )


def sparse_search(questions: DataFrame, index: SearchIndex, k: int = 10) -> DataFrame:
    """Return each question's top ``k`` passages by TF-IDF dot product, reading only the query terms' postings.

    The postings are partitioned by passage before the join. If the questions can be broadcast, each pair's
    score is then fully aggregated within one partition, and only each task's top rows are shuffled.
    """
    weighted = index.tfidf.with_weights(
        questions.select("question_id", "question"), "question"
    )
    question_terms = materialize(
        postings(weighted, "question_id").withColumnRenamed("weight", "emphasis")
    )
    # Safe to collect: the number of distinct term IDs is bounded by the vocabulary size.
    term_ids = question_terms.agg(F.collect_set("term_id")).first()[0]
    matches = lookup_join(
        ensure_parallelism(index.postings(term_ids), by=["passage_id"]),
        question_terms,
        "term_id",
        "inner",
    )
    score = F.sum(F.col("weight") * F.col("emphasis")).alias("score")
    return top_k_per_question(
        matches.groupBy("question_id", "passage_id").agg(score), k
    )


def retrieve_candidates(
    questions: DataFrame,
    index: SearchIndex,
    limits: CandidateLimits = CandidateLimits(),
) -> dict[str, DataFrame]:
    """Return the ``dense`` and ``sparse`` candidate rankings for each question."""
    if index.dimensions is None:
        raise ValueError("This index holds terms alone, and no embeddings")
    embedded = index.points.filter(F.col("dense").isNotNull())
    dense = dense_search(
        normalize_embeddings(questions, "question_id", index.dimensions),
        embedded,
        limits.dense,
    )
    return {"dense": dense, "sparse": sparse_search(questions, index, limits.sparse)}


def retrieve_fused_candidates(
    questions: DataFrame,
    index: SearchIndex,
    limits: CandidateLimits = CandidateLimits(),
) -> DataFrame:
    """Merge each question's dense and sparse candidates with reciprocal rank fusion (RRF)."""
    rankings = retrieve_candidates(questions, index, limits)
    dense = rankings["dense"].withColumnRenamed("score", "dense_score")
    return rrf_fuse([dense, rankings["sparse"]], top=limits.fused, keep=["dense_score"])


def hybrid_search(
    questions: DataFrame,
    index: SearchIndex,
    scorer: PairScorer = word_overlap,
    limits: CandidateLimits = CandidateLimits(),
) -> DataFrame:
    """Run dense and sparse search, fuse the rankings, and rerank only the fused candidates with the costly ``scorer``."""
    return rerank(
        retrieve_fused_candidates(questions, index, limits),
        questions,
        index.points,
        scorer,
        limits.results,
    )


def _points(passages: DataFrame, tfidf: Tfidf, dimensions: int | None) -> DataFrame:
    dense = (
        F.lit(None).cast("array<double>")
        if dimensions is None
        else l2_normalize("embedding", dimensions)
    )
    return tfidf.with_weights(
        ensure_parallelism(passages).select(
            "passage_id", "passage", dense.alias("dense")
        ),
        "passage",
    )


def _estimate_index_size(
    passages: DataFrame, dimensions: int | None
) -> tuple[int, int]:
    """Return the row count and estimated in-memory bytes, assuming terms and weights are as large as the text."""
    num_rows, text_bytes = passages.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length("passage")))
    ).first()
    return num_rows, 2 * text_bytes + num_rows * (
        8 * (dimensions or 0) + POINT_OVERHEAD_BYTES
    )


def _postings_companion(term_groups: int) -> CompanionTables:
    def build_postings(points: DataFrame) -> DataFrame:
        term_group = (F.col("term_id") % term_groups).alias("part")
        return postings(points, "passage_id").select(
            "term_id", "passage_id", "weight", term_group
        )

    return {POSTINGS_TABLE: build_postings}
