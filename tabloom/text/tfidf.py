"""TF-IDF with smoothed IDF, ``ln((1 + N) / (1 + df)) + 1``, and L2-normalized rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    NGram,
    Normalizer,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.columns import ColumnLike, column, constant
from tabloom.functions.text import tokenize
from tabloom.operators.ranking import top_n
from tabloom.plans.concurrency import run_concurrently
from tabloom.plans.sizing import ensure_parallelism

MIN_TOKEN_LENGTH = 2


@dataclass(frozen=True)
class Tfidf:
    """A fitted vocabulary, sorted by code point, and its IDF values. Applying the model requires no shuffle."""

    terms: Sequence[str]
    idf: Sequence[float]
    max_ngram: int = 1
    stop_words: Sequence[str] = ()

    def with_vector(self, df: DataFrame, text_col: str, output_col: str) -> DataFrame:
        """Add the TF-IDF weights of ``text_col`` as a sparse MLlib vector."""
        counts_df = _build_count_vectorizer(df.sparkSession, self.terms).transform(
            _with_terms(df, text_col, self.max_ngram, self.stop_words)
        )
        idf_scaler = ElementwiseProduct(
            scalingVec=list(self.idf), inputCol="_counts", outputCol="_weighted"
        )
        normalized_df = Normalizer(
            inputCol="_weighted", outputCol=output_col
        ).transform(idf_scaler.transform(counts_df))
        return normalized_df.drop("_terms", "_counts", "_weighted")

    def with_weights(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add the TF-IDF weights of ``text_col`` as the parallel arrays ``term_ids`` (ascending) and ``weights``."""
        vectors_df = self.with_vector(df, text_col, "_vector").withColumn(
            "_vector", F.unwrap_udt("_vector")
        )
        return vectors_df.selectExpr(
            "* except (_vector)",
            "_vector.indices as term_ids",
            "_vector.values as weights",
        )

    def term(self, term_id: ColumnLike) -> Column:
        """Look up the vocabulary term for a term id."""
        return constant(list(self.terms), "array<string>")[column(term_id)]


def fit_tfidf(
    train_df: DataFrame,
    text_col: str,
    max_terms: int,
    max_ngram: int = 1,
    stop_words: Sequence[str] = (),
) -> Tfidf:
    """Fit TF-IDF on the ``max_terms`` most frequent words and word n-grams, breaking ties by code point order."""
    # Append each document's distinct terms to its full term list so one aggregation yields term and document frequency.
    exploded_df = _with_terms(
        ensure_parallelism(train_df.select(text_col)), text_col, max_ngram, stop_words
    ).select(
        F.size("_terms").alias("length"),
        F.posexplode(F.concat("_terms", F.array_distinct("_terms"))).alias(
            "place", "term"
        ),
    )
    is_occurrence = F.col("place") < F.col("length")
    counts_df = exploded_df.groupBy("term").agg(
        F.count_if(is_occurrence).alias("occurrences"),
        F.count_if(~is_occurrence).alias("texts"),
    )
    top_terms_df = top_n(counts_df, [F.desc("occurrences"), "term"], max_terms).select(
        "term", "texts"
    )
    vocabulary, num_docs = run_concurrently(
        train_df.sparkSession, top_terms_df.collect, train_df.count
    )
    # MLlib does not support zero-length vectors, so an empty vocabulary gets a placeholder term that never occurs.
    terms, doc_freqs = zip(*sorted(vocabulary) or [("", 0)])
    return Tfidf(
        terms,
        [math.log((1 + num_docs) / (1 + doc_freq)) + 1 for doc_freq in doc_freqs],
        max_ngram,
        tuple(stop_words),
    )


def postings(weighted_df: DataFrame, id_col: str) -> DataFrame:
    """Explode the arrays from ``Tfidf.with_weights`` into one ``weight`` row per ``id_col`` and ``term_id``."""
    return weighted_df.select(
        id_col, F.inline(F.arrays_zip("term_ids", "weights")).alias("term_id", "weight")
    )


def _with_terms(
    df: DataFrame, text_col: str, max_ngram: int, stop_words: Sequence[str]
) -> DataFrame:
    ngram_cols = [f"_{n}_grams" for n in range(1, max_ngram + 1)]
    df = df.withColumn(
        ngram_cols[0], tokenize(text_col, "word", MIN_TOKEN_LENGTH, stop_words)
    )
    for n, ngram_col in enumerate(ngram_cols[1:], 2):
        df = NGram(n=n, inputCol=ngram_cols[0], outputCol=ngram_col).transform(df)
    return df.withColumn("_terms", F.concat(*ngram_cols)).drop(*ngram_cols)


def _build_count_vectorizer(
    spark: SparkSession, terms: Sequence[str]
) -> CountVectorizerModel:
    """Build the model directly: ``CountVectorizerModel.from_vocabulary`` takes seconds sending terms to the JVM one by one."""
    vocabulary = spark._jvm.java.util.regex.Pattern.compile("\n").split(
        "\n".join(terms)
    )
    vectorizer = CountVectorizerModel(
        spark._jvm.org.apache.spark.ml.feature.CountVectorizerModel(vocabulary)
    )
    return vectorizer.setInputCol("_terms").setOutputCol("_counts")
