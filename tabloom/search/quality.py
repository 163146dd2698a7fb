"""Evaluate ranked results against relevance judgements."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.operators.sets import union_splits
from tabloom.plans.lineage import materialize
from tabloom.plans.sizing import create_local_df

PAIR_KEYS = ["question_id", "passage_id"]
DEFAULT_CUTOFFS = (1, 3, 5, 10)


def compute_ranking_metrics(
    rankings: Mapping[str, DataFrame],
    judgements: DataFrame,
    ks: Sequence[int] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Compute mean precision@k, mean recall@k and MRR@k for each ``method`` and ``k``.

    ``judgements`` has ``question_id``, ``passage_id`` and ``relevant`` columns. A pair is relevant if any row marks it
    so; unjudged pairs are not relevant. Metrics are averaged over ``judged_questions`` (those with a relevant
    passage), whether or not a method returned results for them, and are null if there are no such questions.
    """
    relevant = materialize(
        judgements.filter(F.col("relevant").cast("boolean"))
        .select(*PAIR_KEYS)
        .dropna()
        .distinct()
    )
    relevant_counts = materialize(
        relevant.groupBy("question_id").agg(F.count("*").alias("relevant_passages"))
    )
    ranked = union_splits(
        {
            method: df.select(*PAIR_KEYS, "result_rank")
            for method, df in rankings.items()
        },
        "method",
    )
    per_question = (
        materialize(ranked.filter(F.col("result_rank") <= max(ks)))
        .join(relevant, PAIR_KEYS)
        .withColumn("k", F.explode(F.lit(list(ks))))
        .filter(F.col("result_rank") <= F.col("k"))
        .groupBy("method", "k", "question_id")
        .agg(F.count("*").alias("hits"), F.min("result_rank").alias("first_hit"))
        .join(relevant_counts, "question_id")
    )
    metrics = {
        "mean_precision": F.col("hits") / F.col("k"),
        "mean_recall": F.col("hits") / F.col("relevant_passages"),
        "mrr": 1 / F.col("first_hit"),
    }
    metric_sums = per_question.groupBy("method", "k").agg(
        *[F.sum(value).alias(name) for name, value in metrics.items()]
    )
    grid_rows = product(rankings, ks, [relevant_counts.count()])
    return (
        create_local_df(
            judgements.sparkSession,
            grid_rows,
            "method string, k int, judged_questions bigint",
        )
        .join(metric_sums, ["method", "k"], "left")
        .withColumns(
            {
                name: F.try_divide(F.zeroifnull(name), "judged_questions")
                for name in metrics
            }
        )
    )
