"""Rank passages by word overlap, exact phrase matches, word proximity and phone number patterns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import (
    ColumnLike,
    any_of,
    column,
    constant,
    count_true_conditions,
    with_pushdown_barrier,
)
from tabloom.functions.text import normalize_query, count_matching_patterns, tokenize
from tabloom.plans.sizing import ensure_parallelism
from tabloom.search.candidates import join_on_shared_terms
from tabloom.search.results import top_k_per_question

# Keywords that indicate a phone number query, and regex patterns that match phone numbers.
PHONE_KEYWORDS = ("телефон", "звонить", "вызвать", "номер", "+7", "8(")
PHONE_PATTERNS = (
    r"\+7[\d\s()-]{10,}",
    r"8[\d\s()-]{10,}",
    r"\d{3}[-\s]\d{2}[-\s]\d{2}",
)

MIN_WORD_LENGTH = 3
MIN_KEYWORD_LENGTH = 4
MIN_PASSAGE_CHARS = 50
KEYWORD_PAIRS = ((0, 1), (0, 2), (0, 3), (1, 2))
MAX_KEYWORD_PAIRS = 3
PHRASE_BONUS = 1000
PROXIMITY_RANGE = 100
PHONE_BONUS = 500
RESULTS, PHONE_RESULTS = 15, 50


def is_phone_query(question: ColumnLike) -> Column:
    """Return whether the raw question text contains any of ``PHONE_KEYWORDS``, ignoring case."""
    lowered = F.lower(column(question))
    return any_of(lowered.contains(keyword) for keyword in PHONE_KEYWORDS)


def keyword_search(
    questions: DataFrame, passages: DataFrame, stop_words: Sequence[str] = ()
) -> DataFrame:
    """Return each question's top passages among those sharing a word with it, with a ``shared_words`` count."""
    text = F.col("text")
    features = {
        "offered": _distinct_words(text),
        "chars": F.length(text),
        "phones": count_matching_patterns(text, PHONE_PATTERNS),
    }
    passage_features = (
        ensure_parallelism(passages.select("passage_id", "passage"))
        .select("passage_id", with_pushdown_barrier(F.lower("passage")).alias("text"))
        .filter(F.length(text) >= MIN_PASSAGE_CHARS)
        .withColumns(features)
    )
    scored = (
        join_on_shared_terms(
            _analysed(questions, stop_words), "words", passage_features, "offered"
        )
        .withColumn("shared_words", F.size("shared"))
        .select(
            "question_id",
            "passage_id",
            "shared_words",
            _score().alias("score"),
            "wants_phone",
        )
    )
    ranked = top_k_per_question(scored, PHONE_RESULTS, ["score", "shared_words"])
    return ranked.filter(F.col("wants_phone") | (F.col("result_rank") <= RESULTS)).drop(
        "wants_phone"
    )


def _distinct_words(text: Column) -> Column:
    return F.array_distinct(tokenize(text, "space", MIN_WORD_LENGTH))


def _analysed(questions: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    keywords = [F.get("key_words", i) for i in range(4)]
    pairs = F.array_compact(
        F.array(
            *[
                F.when(keywords[b].isNotNull(), F.array(keywords[a], keywords[b]))
                for a, b in KEYWORD_PAIRS
            ]
        )
    )
    phrase_variants = F.transform(
        F.slice(pairs, 1, MAX_KEYWORD_PAIRS),
        lambda pair: F.array(
            F.array_join(pair, " "), F.array_join(F.reverse(pair), " ")
        ),
    )
    return (
        questions.withColumn("words", _distinct_words(normalize_query("question")))
        .withColumn(
            "key_words",
            F.filter("words", lambda word: F.length(word) >= MIN_KEYWORD_LENGTH),
        )
        .select(
            "question_id",
            F.array_except("words", constant(list(stop_words), "array<string>")).alias(
                "words"
            ),
            F.flatten(phrase_variants).alias("phrases"),
            keywords[0].alias("first_word"),
            keywords[1].alias("second_word"),
            is_phone_query("question").alias("wants_phone"),
        )
    )


def _score() -> Column:
    text = F.col("text")
    phrase_hits = count_true_conditions(
        text.contains(F.get("phrases", i)) for i in range(2 * MAX_KEYWORD_PAIRS)
    )
    first_pos, second_pos = (
        F.nullif(F.position(word_col, text), F.lit(0))
        for word_col in ("first_word", "second_word")
    )
    proximity = 2 * F.greatest(
        PROXIMITY_RANGE - F.abs(first_pos - second_pos), F.lit(0)
    )
    phone_hits = F.when(F.col("wants_phone"), F.col("phones")).otherwise(0)
    return (
        100 * F.col("shared_words") / F.col("chars")
        + PHRASE_BONUS * phrase_hits
        + proximity
        + PHONE_BONUS * phone_hits
    )
