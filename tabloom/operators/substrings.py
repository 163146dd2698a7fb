"""Find or delete rows whose text contains any phrase from a lookup table, without a cross join."""

from __future__ import annotations

from collections.abc import Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.text import lower_ascii
from tabloom.operators.sets import union_all
from tabloom.operators.upkeep import delete_by_key
from tabloom.plans.lineage import materialize
from tabloom.plans.skew import lookup_join

MAX_BROADCAST_CHARACTERS = 1_000_000
PREFIX_LENGTHS = (16, 4, 1)


def delete_rows_containing(
    df: DataFrame,
    text_col: str,
    key: str,
    phrases: DataFrame,
    ignore_ascii_case: bool = True,
    max_broadcast_characters: int = MAX_BROADCAST_CHARACTERS,
) -> DataFrame:
    """Remove rows that contain any ``phrase`` as a literal substring. Empty phrases are ignored.

    Phrases totaling at most ``max_broadcast_characters`` are broadcast as an Aho-Corasick automaton, which scans
    each text once without a shuffle. Larger phrase sets are matched with joins.
    """
    normalize = lower_ascii if ignore_ascii_case else F.col
    patterns, total_chars, prefix_lengths = _prepare_phrases(
        phrases.select(normalize("phrase").alias("phrase"))
    )
    if not total_chars:
        return df
    if total_chars <= max_broadcast_characters:
        return df.where(F.size(_match_phrases(normalize(text_col), patterns)) == 0)
    texts = df.select(key, normalize(text_col).alias("text"))
    return delete_by_key(
        df, _find_matching_keys(texts, key, patterns, prefix_lengths), key
    )


def find_contained_phrases(
    df: DataFrame,
    text_col: str,
    key: str,
    phrases: DataFrame,
    max_broadcast_characters: int = MAX_BROADCAST_CHARACTERS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per match, with the ``key``, the ``keep`` columns and the ASCII-lowercased ``phrase``.

    Phrases are matched as in ``delete_rows_containing``.
    """
    patterns, total_chars, prefix_lengths = _prepare_phrases(
        phrases.select(lower_ascii("phrase").alias("phrase"))
    )
    texts = df.select(key, *keep, lower_ascii(text_col).alias("text"))
    if not total_chars:
        return texts.toDF(key, *keep, "phrase").limit(0)
    if total_chars <= max_broadcast_characters:
        return texts.select(
            key,
            *keep,
            F.explode(_match_phrases(F.col("text"), patterns)).alias("phrase"),
        )
    return (
        _find_matching_keys(texts, key, patterns, prefix_lengths)
        .select(key, *keep, "phrase")
        .distinct()
    )


def _prepare_phrases(phrases: DataFrame) -> tuple[DataFrame, int | None, list[int]]:
    """Return the distinct non-empty phrases, their total length and the prefix lengths they use."""
    patterns = materialize(phrases.where(F.length("phrase") > 0).distinct())
    return (
        patterns,
        *patterns.agg(
            F.sum(F.length("phrase")), F.collect_set(_prefix_length())
        ).first(),
    )


def _match_phrases(text: Column, phrases: DataFrame) -> Column:
    automaton = ahocorasick.Automaton()
    for (phrase,) in phrases.collect():
        automaton.add_word(phrase, phrase)
    automaton.make_automaton()
    broadcast_automaton = phrases.sparkSession.sparkContext.broadcast(automaton)

    @F.pandas_udf("array<string>")
    def find_matches(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda value: list(
                {phrase for _, phrase in broadcast_automaton.value.iter(value or "")}
            )
        )

    return find_matches(text)


def _prefix_length() -> Column:
    return F.coalesce(
        *[F.when(F.length("phrase") >= length, length) for length in PREFIX_LENGTHS]
    )


def _find_matching_keys(
    texts: DataFrame, key: str, phrases: DataFrame, prefix_lengths: Sequence[int]
) -> DataFrame:
    """Join text n-grams to phrase prefixes to find candidate positions, then verify the full substring at each.

    Phrases are deduplicated by prefix and length, so a common prefix does not fan out to every phrase that shares it.
    """
    prefixes = phrases.select(
        F.left("phrase", _prefix_length()).alias("anchor"),
        F.length("phrase").alias("length"),
    ).distinct()
    ngrams = union_all(
        texts.select(
            key,
            F.posexplode(
                F.regexp_extract_all("text", F.lit(f"(?s)(?=(.{{{length}}}))."))
            ).alias("start", "anchor"),
        )
        for length in prefix_lengths
    )
    candidates = (
        lookup_join(ngrams, prefixes, "anchor", "inner")
        .join(texts, key)
        .select(
            *texts.drop("text").columns,
            F.substr("text", F.col("start") + 1, "length").alias("phrase"),
        )
    )
    return lookup_join(materialize(candidates), phrases, "phrase", "semi")
