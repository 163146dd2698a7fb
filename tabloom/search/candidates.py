"""Candidate generation: join questions to the passages that share a term with them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.plans.lineage import materialize
from tabloom.plans.sizing import fits_broadcast
from tabloom.plans.skew import lookup_join


def join_on_shared_terms(
    questions: DataFrame,
    question_terms_col: str,
    passages: DataFrame,
    passage_terms_col: str,
) -> DataFrame:
    """Return one row per question-passage pair whose arrays of distinct terms overlap, with all columns of both.

    The ``shared`` column lists the common terms. If the questions can be broadcast, the corpus is never shuffled:
    the join yields one row per common term, and pairs are deduplicated by keeping the row for the first one.
    Otherwise the term join carries only IDs, and each passage is shuffled once to join it to its questions.
    """
    questions = materialize(questions)
    # Materialize because Spark's size estimate does not account for the rows added by explode.
    question_terms = materialize(
        questions.select("question_id", F.explode(question_terms_col).alias("_term"))
    )
    term_matches = lookup_join(
        passages.withColumn("_term", F.explode_outer(passage_terms_col)),
        question_terms,
        "_term",
        "inner",
    )
    shared_terms = F.array_intersect(passage_terms_col, question_terms_col)
    if fits_broadcast(questions):
        # With plain equality, Spark would infer a not-null filter and compute the passage terms twice to evaluate it.
        is_first_term = F.get(shared_terms, 0).eqNullSafe(F.col("_term"))
        pairs = lookup_join(term_matches, questions, "question_id", "inner").filter(
            is_first_term
        )
    else:
        pair_ids = materialize(
            term_matches.select("question_id", "passage_id").distinct()
        )
        pairs = lookup_join(pair_ids, questions, "question_id").join(
            passages, "passage_id"
        )
    return pairs.withColumn("shared", shared_terms).drop("_term")
