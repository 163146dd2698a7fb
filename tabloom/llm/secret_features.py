"""Features that distinguish leaked credentials from false positives, built as Spark expressions.

A finding consists of the candidate ``value``, the text immediately ``before`` and ``after`` it, and its file ``path``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import ColumnLike, column

MIN_WORD_LENGTH, MAX_WORD_LENGTH = 3, 10

# Keywords that indicate a credential, a non-secret identifier and a placeholder value, respectively.
CREDENTIAL_WORDS = "access api auth authorization bearer credential key pass passwd password private pwd secret token"
IDENTIFIER_WORDS = "build card checksum commit digest etag hash id md order request revision sha trace uuid version"
PLACEHOLDER_WORDS = (
    "changeme dummy example fake here placeholder redacted sample todo xxxx your"
)
# Path keywords that indicate real config files and non-production files (docs, examples, tests), respectively.
CONFIG_PATH_WORDS = "conf config credentials deploy env ini prod production properties secrets settings yaml yml"
NON_PRODUCTION_PATH_WORDS = "doc docs example examples fixture fixtures lock mock readme sample test tests vendor"

CHARACTER_CLASSES = {
    "lower": "[a-z]",
    "upper": "[A-Z]",
    "digit": "[0-9]",
    "other": "[^a-zA-Z0-9]",
}


def get_frequent_words(
    docs: DataFrame, limit: int = 5000, text: ColumnLike = "text"
) -> list[str]:
    """Build a corpus-specific dictionary from the most frequent words of 3 to 10 ASCII letters, lowercased."""
    pattern = (
        f"(?<![a-zA-Z])[a-zA-Z]{{{MIN_WORD_LENGTH},{MAX_WORD_LENGTH}}}+(?![a-zA-Z])"
    )
    words = docs.select(
        F.explode(F.regexp_extract_all(column(text), F.lit(pattern), 0)).alias("word")
    )
    word_counts = words.groupBy(F.lower("word").alias("word")).count()
    return [
        row.word
        for row in word_counts.orderBy(F.desc("count"), "word").limit(limit).collect()
    ]


def build_finding_features(dictionary: Sequence[str]) -> dict[str, Column]:
    """Return feature expressions by name. A finding's four text columns must be non-null and ``value`` non-empty."""
    length = F.length("value")

    def match_ratio(pattern: str) -> Column:
        return F.regexp_count("value", F.lit(pattern)) / length

    class_ratios = {
        f"{name}_share": match_ratio(char_class)
        for name, char_class in CHARACTER_CLASSES.items()
    }
    transitions = {
        f"leaves_{name}": match_ratio(f"{char_class}(?!{char_class}|$)")
        for name, char_class in CHARACTER_CLASSES.items()
    }
    words_before = F.reverse(_split_words("before"))
    words_after = _split_words("after")
    path_words = _split_words("path")
    return {
        "length": length,
        **class_ratios,
        **transitions,
        "repeats_character": match_ratio(r"(.)(?=\1)"),
        "consonant_to_vowel": match_ratio("(?i)[b-df-hj-np-tv-z][aeiou]"),
        "hexadecimal_share": match_ratio("[0-9a-f]"),
        "distinct_characters": F.size(
            F.array_distinct(F.regexp_extract_all("value", F.lit("."), 0))
        ),
        "dictionary_coverage": dictionary_coverage("value", dictionary),
        "holds_placeholder": F.lower("value").rlike(
            PLACEHOLDER_WORDS.replace(" ", "|")
        ),
        "settings_path": _keyword_proximity(path_words, CONFIG_PATH_WORDS) > 0,
        "showcase_path": _keyword_proximity(path_words, NON_PRODUCTION_PATH_WORDS) > 0,
        "is_assigned": F.col("before").rlike(r"""[=:] ?["']?\z"""),
        "credential_word_before": _keyword_proximity(words_before, CREDENTIAL_WORDS),
        "identifier_word_before": _keyword_proximity(words_before, IDENTIFIER_WORDS),
        "placeholder_word_near": F.greatest(
            _keyword_proximity(words_before, PLACEHOLDER_WORDS),
            _keyword_proximity(words_after, PLACEHOLDER_WORDS),
        ),
    }


def dictionary_coverage(column_name: str, dictionary: Sequence[str]) -> Column:
    """Return the fraction of characters in ``column_name`` covered by a dictionary word or built-in keyword."""
    keywords = f"{CREDENTIAL_WORDS} {IDENTIFIER_WORDS} {PLACEHOLDER_WORDS}".split()
    words = sorted(
        word
        for word in {*dictionary, *keywords}
        if re.fullmatch(f"[a-z]{{{MIN_WORD_LENGTH},}}", word)
    )
    # Built as a SQL string because sending thousands of literals to the JVM one by one is slow. At each character,
    # ``stem`` is the run of letters starting there and ``reach`` is how far the matches so far extend from there.
    longest_match_sql = f"""array_max(transform(
        sequence({MIN_WORD_LENGTH}, {MAX_WORD_LENGTH}),
        n -> if(n <= length(stem) and left(stem, n) in ({", ".join(map(repr, words))}), n, 0)))"""
    return F.expr(f"""aggregate(
        transform(regexp_extract_all(lower({column_name}), '(?s)(?=([a-z]{{0,{MAX_WORD_LENGTH}}})).'), stem -> {longest_match_sql}),
        named_struct('covered', 0, 'reach', 0),
        (seen, word) -> named_struct(
            'covered', seen.covered + int(greatest(seen.reach - 1, word) > 0), 'reach', greatest(seen.reach - 1, word)),
        seen -> seen.covered / length({column_name}))""")


def _split_words(column_name: str) -> Column:
    """Split a column into lowercase words, breaking up snake_case and camelCase identifiers."""
    words = F.regexp_extract_all(
        column_name, F.lit(r"\p{Lu}?\p{Ll}+|\p{Lu}+(?!\p{Ll})"), 0
    )
    return F.transform(words, lambda word: F.lower(word))


def _keyword_proximity(words: Column, keywords: str) -> Column:
    """Return the reciprocal of the 1-based position of the first keyword in ``words``, or 0 if there is none."""
    is_keyword = F.transform(
        words, lambda word: F.array_contains(F.split(F.lit(keywords), " "), word)
    )
    return F.zeroifnull(F.try_divide(F.lit(1.0), F.array_position(is_keyword, True)))
