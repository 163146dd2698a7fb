"""Text expressions that support both Cyrillic and Latin scripts.

Whitespace means Unicode whitespace; word characters are Unicode letters, digits and the underscore.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabloom.functions.columns import (
    ColumnLike,
    column,
    constant,
    count_true_conditions,
)
from tabloom.functions.numbers import safe_divide

WORD_CHARACTER = r"[\p{L}\p{N}_]"
# Java lookbehind operates on whole code points only if the pattern contains a supplementary (non-BMP) character.
PRECEDING_WORD_CHARACTER = f"[{WORD_CHARACTER}\N{MATHEMATICAL BOLD CAPITAL A}]"
WORD_START = f"(?<!{PRECEDING_WORD_CHARACTER})(?={WORD_CHARACTER})"
WORD_END = f"(?<={PRECEDING_WORD_CHARACTER})(?!{WORD_CHARACTER})"
WORD_BOUNDARY = f"(?:{WORD_START}|{WORD_END})"
MARKUP_TAG = r"<[^>]+>"
QUERY_PUNCTUATION = ':,.!?()*+-/"'
TOKEN_CHARACTERS = {"word": r"\w", "letters": "[a-zа-яё]", "space": r"\S"}


class RewriteRule(NamedTuple):
    """A regex pattern and its replacement string."""

    pattern: str
    replacement: str = ""


class TextCounts(NamedTuple):
    """Character, word and distinct word counts of a text."""

    chars: Column
    words: Column
    unique_words: Column


def to_unicode_pattern(pattern: str) -> str:
    r"""Make ``\s``, ``\d``, ``\w`` and ``\b`` in ``pattern`` Unicode-aware for Spark.

    Java's Unicode ``\w`` also matches combining marks and variation selectors, so an explicit class is used instead.
    """
    expansions = {r"\w": WORD_CHARACTER, r"\b": WORD_BOUNDARY}
    # A lookahead for the first required character rejects most positions before the expensive boundary check.
    if prefix_match := re.match(r"\\b(\w|\\d|\[[^]\[\\]+])(?![?*{])", pattern):
        pattern = f"(?={prefix_match[1]}){pattern}"
    return "(?U)" + re.sub(
        r"\\.", lambda escape: expansions.get(escape[0], escape[0]), pattern
    )


def apply_rewrite_rules(text: ColumnLike, rules: Iterable[RewriteRule]) -> Column:
    """Apply the regex replacements in order."""
    text = column(text)
    for pattern, replacement in rules:
        text = F.regexp_replace(text, to_unicode_pattern(pattern), replacement)
    return text


def collapse_whitespace(text: ColumnLike) -> Column:
    """Replace each run of whitespace with a single space and trim the result."""
    # The pattern skips single spaces and tests every other character only once.
    return F.trim(apply_rewrite_rules(text, [RewriteRule(r"\s(?:\s+|(?<! ))", " ")]))


def strip_markup(text: ColumnLike) -> Column:
    """Remove ``<...>`` tags without inserting a space, then collapse whitespace."""
    return collapse_whitespace(apply_rewrite_rules(text, [RewriteRule(MARKUP_TAG)]))


def words(text: ColumnLike) -> Column:
    """Split text on whitespace, returning an empty array for null."""
    return _extract_matches(column(text), r"\S+")


def word_count(text: ColumnLike) -> Column:
    """Count whitespace-separated words, returning 0 for null."""
    return F.size(words(text))


def compute_text_counts(text: ColumnLike, ignore_case: bool = True) -> TextCounts:
    """Count characters, words and distinct words."""
    text = column(text)
    tokens = words(F.lower(text) if ignore_case else text)
    return TextCounts(F.length(text), F.size(tokens), F.size(F.array_distinct(tokens)))


def tokenize(
    text: ColumnLike,
    mode: str = "word",
    min_length: int = 1,
    stop_words: Sequence[str] = (),
) -> Column:
    """Extract lowercase runs of word characters (``word``), letters (``letters``) or non-whitespace (``space``)."""
    tokens = _extract_matches(
        F.lower(column(text)), f"{TOKEN_CHARACTERS[mode]}{{{min_length},}}"
    )
    if not stop_words:
        return tokens
    stop_word_array = constant(list(stop_words), "array<string>")
    return F.filter(tokens, lambda token: ~F.array_contains(stop_word_array, token))


def drop_leading_words(text: ColumnLike, count: int) -> Column:
    """Drop the first ``count`` words and join the rest with single spaces."""
    return F.regexp_replace(
        collapse_whitespace(text), f"^(?:[^ ]++ ?){{1,{count}}}", ""
    )


def fill_empty_text(text: ColumnLike, placeholder: str) -> Column:
    """Replace nulls and strings that contain no Latin or Russian letter with ``placeholder``."""
    replacement = placeholder.replace("\\", "\\\\").replace("$", r"\$")
    return F.regexp_replace(
        F.coalesce(column(text), F.lit("")), r"^[^a-zA-Zа-яА-ЯёЁ]*+\z", replacement
    )


def normalize_query(text: ColumnLike) -> Column:
    """Replace punctuation in a query with spaces."""
    return F.translate(column(text), QUERY_PUNCTUATION, " " * len(QUERY_PUNCTUATION))


def lower_ascii(text: ColumnLike) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(column(text), string.ascii_uppercase, string.ascii_lowercase)


def word_overlap(question: ColumnLike, answer: ColumnLike) -> Column:
    """Return the fraction of the question's distinct lowercase words found in the answer, or 0 if it has no words."""
    question_tokens = F.array_distinct(tokenize(question, "space"))
    return safe_divide(
        F.size(F.array_intersect(question_tokens, tokenize(answer, "space"))),
        F.size(question_tokens),
    )


def count_matching_patterns(text: ColumnLike, patterns: Iterable[str]) -> Column:
    """Count how many of the regex patterns match the text."""
    text = column(text)
    return count_true_conditions(
        text.rlike(to_unicode_pattern(pattern)) for pattern in patterns
    )


def digest(text: ColumnLike) -> Column:
    """Return the 32-byte SHA-256 hash, for use as a join key that avoids shuffling the full text."""
    return F.unhex(F.sha2(column(text), 256))


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(to_unicode_pattern(pattern)), 0
    )
