import math
from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tabloom.functions import dates, numbers, text, vectors
from tabloom.functions.columns import column
from tabloom.functions.routing import Route, route_by_keywords
from tests.odd_rows import NBSP


@pytest.fixture
def evaluate(table):
    """Return a helper that evaluates an expression for each value of a column ``x``."""
    return lambda expression, data_type, values: [
        row[0]
        for row in table(f"x {data_type}", [(value,) for value in values])
        .select(expression)
        .collect()
    ]


def test_column_accepts_special_characters_in_name(table):
    assert table("`a.b c` int", [(1,)]).select(column("a.b c")).first()[0] == 1


def test_parse_decimal_accepts_only_plain_point_or_comma_notation(evaluate):
    values = ["0,5", " -1.25 ", "7", "1e3", ".5", "1,2,3", "1\n", " ", None]
    assert evaluate(numbers.parse_decimal("x"), "string", values) == [
        0.5,
        -1.25,
        7.0,
        *[None] * 6,
    ]
    assert (
        evaluate(numbers.is_unreadable_decimal("x"), "string", values)
        == [False] * 3 + [True] * 4 + [False] * 2
    )


def test_truncate_to_long_returns_null_on_overflow(evaluate):
    values = [0.29 * 100, -2.7, -(2.0**63), 2.0**63, math.nan, math.inf]
    assert evaluate(numbers.truncate_to_long("x"), "double", values) == [
        28,
        -2,
        -(2**63),
        None,
        None,
        None,
    ]


def test_rounded_quotient_rounds_half_to_even(evaluate):
    numerators = [535, 533, 1, 3, -535, -1, 0, 2**53 + 1]
    expected = [float(round(Fraction(n, 200), 2)) for n in numerators]
    assert (
        evaluate(numbers.rounded_quotient("x", F.lit(200), 2), "bigint", numerators)
        == expected
    )
    assert evaluate(
        numbers.rounded_quotient(F.lit(1), "x", 2), "bigint", [0, None]
    ) == [None, None]


def test_clip_score_applies_per_key_cap(evaluate):
    assert evaluate(
        numbers.clip_score("x", F.lit(9), {1: 1}), "double", [0.5, 1.5, 7.0, -1.0]
    ) == [0, 2, 2, 0]
    assert evaluate(numbers.clip_score(F.lit(7.0), "x", {1: 1}), "int", [1, None]) == [
        1,
        2,
    ]


def test_parse_date_accepts_only_valid_dates_in_exact_format(evaluate):
    values = ["29.02.2024", "29.02.2023", "5.3.2024", "2024-03-05", "01.01.0000", None]
    assert evaluate(dates.parse_date("x"), "string", values) == [
        date(2024, 2, 29),
        *[None] * 5,
    ]
    assert evaluate(dates.day_of_month("x"), "string", values[:2]) == [29, None]


def test_format_timestamp_ignores_daylight_saving_time(evaluate):
    dst_gap_time = datetime(2024, 3, 31, 2, 30, 0, 500)
    assert evaluate(dates.format_timestamp("x"), "timestamp_ntz", [dst_gap_time]) == [
        "2024-03-31 02:30:00"
    ]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, ["вид", "été", "b_2", "и", "ё"]),
        ({"min_length": 2, "stop_words": ["вид"]}, ["été", "b_2"]),
        ({"mode": "letters"}, ["вид", "t", "b", "и", "ё"]),
        ({"mode": "space"}, ["вид", "été,", "✈️b_2", "и-ё"]),
    ],
)
def test_tokenize_is_unicode_aware(evaluate, options, expected):
    assert evaluate(
        text.tokenize("x", **options), "string", [f"Вид{NBSP}ÉTÉ, ✈️b_2\tи-Ё", None]
    ) == [expected, []]


def test_strip_markup_removes_tags_without_adding_spaces(evaluate):
    assert evaluate(
        text.strip_markup("x"), "string", [f" a<b>b</b>{NBSP}\n c <", None]
    ) == ["ab c <", None]


def test_text_without_letters_is_replaced_with_placeholder(evaluate):
    assert evaluate(
        text.fill_empty_text("x", r"$1\n"), "string", ["1 2\n", "", None, "1 ё"]
    ) == [r"$1\n"] * 3 + ["1 ё"]


def test_leading_words_are_dropped(evaluate):
    values = [" ab\tb  c d ", "ab cd", "abc", ""]
    assert evaluate(text.drop_leading_words("x", 2), "string", values) == [
        "c d",
        "",
        "",
        "",
    ]


def test_word_overlap_is_relative_to_question(evaluate):
    assert evaluate(
        text.word_overlap("x", F.lit("Да да нет")), "string", ["ДА да, да", "", None]
    ) == [0.5, 0, 0]


def test_count_matching_patterns_counts_each_pattern_once(evaluate):
    assert evaluate(
        text.count_matching_patterns("x", [r"\d", r"\bя\b"]),
        "string",
        ["1 2 я", "яя", None],
    ) == [2, 0, 0]


def test_route_by_keywords_uses_first_matching_route(evaluate):
    routes = [
        Route("part", ("Help me",), "within"),
        Route("exact", ("Hi",), "equals", False),
        Route("any", ("h",)),
    ]
    labels = evaluate(
        route_by_keywords("x", routes, "other"),
        "string",
        ["HELP", "Hi", "hi", ".*", None],
    )
    assert labels == ["part", "exact", "any", "other", "other"]


def test_l2_normalize_returns_null_for_invalid_vectors(evaluate):
    values = [
        [3.0, 4.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0],
        None,
    ]
    assert evaluate(vectors.l2_normalize("x", 2), "array<float>", values) == [
        [0.6, 0.8],
        *[None] * 6,
    ]
