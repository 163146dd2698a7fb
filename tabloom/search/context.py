"""Pack and truncate retrieved passages to fit a language model's context window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FRAGMENT_SEPARATOR = "\n\n"
ELLIPSIS = "..."
MIN_FRAGMENT_CHARS = 200
CHARS_PER_TOKEN = 4


def pack_context(
    ranked: DataFrame, max_chars: Column | int = 8000, max_fragments: Column | int = 15
) -> DataFrame:
    """Concatenate each question's top-ranked passages into ``context``, up to the character and fragment limits.

    The first passage that does not fit ends the context; it is truncated if more than ``MIN_FRAGMENT_CHARS`` remain
    and dropped otherwise. Also returns ``passage_ids``, ``fragments`` and their total length, ``context_chars``.
    """
    preceding_rows = (
        Window.partitionBy("question_id")
        .orderBy("result_rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_chars = F.lit(max_chars) - F.coalesce(
        F.sum(F.length("passage")).over(preceding_rows), F.lit(0)
    )
    truncated = F.concat(F.left("passage", F.col("room").cast("int")), F.lit(ELLIPSIS))
    fragment = F.when(F.length("passage") <= F.col("room"), F.col("passage")).when(
        F.col("room") > MIN_FRAGMENT_CHARS, truncated
    )
    return (
        ranked.filter(F.col("result_rank") <= max_fragments)
        .withColumn("room", remaining_chars)
        .withColumn("fragment", fragment)
        .filter(F.col("fragment").isNotNull())
        .groupBy("question_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("result_rank", "passage_id", "fragment"))
            ).alias("taken"),
            F.sum(F.length("fragment")).cast("int").alias("context_chars"),
        )
        .select(
            "question_id",
            F.col("taken.passage_id").alias("passage_ids"),
            F.col("taken.fragment").alias("fragments"),
            F.array_join("taken.fragment", FRAGMENT_SEPARATOR).alias("context"),
            "context_chars",
        )
    )


def truncate_to_tokens(
    df: DataFrame,
    context_col: str = "context",
    prompt_col: str | Column = "prompt",
    limit: int = 30_000,
    target: int = 25_000,
) -> DataFrame:
    """Truncate the context in rows where the context and prompt together exceed ``limit`` tokens.

    Keeps the first ``target / tokens`` fraction of its lines. Token counts are estimated from character length.
    Adds the ``tokens``, ``line_count`` and ``kept_lines`` columns.
    """
    tokens = F.col("tokens")
    lines = F.split(context_col, "\n")
    kept_lines = F.when(tokens <= limit, F.col("line_count")).otherwise(
        F.floor(F.col("line_count").cast("bigint") * target / tokens).cast("int")
    )
    truncated = F.array_join(F.slice(lines, 1, F.col("kept_lines")), "\n")
    return (
        df.withColumns(
            {
                "tokens": F.floor(
                    (F.length(context_col) + F.length(prompt_col)) / CHARS_PER_TOKEN
                ),
                "line_count": F.size(lines),
            }
        )
        .withColumn("kept_lines", kept_lines)
        .withColumn(
            context_col,
            F.when(tokens <= limit, F.col(context_col)).otherwise(truncated),
        )
    )
