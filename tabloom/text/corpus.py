"""Cleaning, chunking and length statistics for text extracted from manuals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import ColumnLike, with_pushdown_barrier
from tabloom.functions.text import (
    MARKUP_TAG,
    RewriteRule,
    collapse_whitespace,
    apply_rewrite_rules,
    to_unicode_pattern,
    word_count,
)
from tabloom.operators.summaries import summarize
from tabloom.plans.sizing import ensure_parallelism

# Extraction artifacts, in the order they are removed: document codes, references to pages, figures, tables
# and chapters, and numbering. Tags, URLs, whitespace runs and plus signs are then replaced with a space.
NOISE_RULES = (
    RewriteRule(r"\b[A-ZА-ЯЁ]+[-–—][A-ZА-ЯЁ]+[-–—]\d+[-–—]\d+\b"),
    RewriteRule(r"\bСтр\.?\s*[A-ZА-ЯЁ]/\d+\b"),
    RewriteRule(
        r"(?i)\(?(?:Рис|Табл|Таблица|Схема|График)\.?\s*[A-ZА-ЯЁ]?/?\d+(?:[-–—]\d+)?\)?"
    ),
    RewriteRule(r"\b\d+\s+Стр\.?\s*[A-ZА-ЯЁ]/\d+\b"),
    RewriteRule(r"\.А\s*$"),
    RewriteRule(r"\bстр\.?\s*\d+(?:[-–]\d+)?"),
    RewriteRule(r"\bгд\.?\s*\d+(?:[-–]\d+)?"),
    RewriteRule(r"\bрд\.?\s*\d+(?:[-–]\d+)?"),
    RewriteRule(r"\bрис\.?\s*\d+(?:[-–]\d+)?"),
    RewriteRule(r"\bглав[аыу]?\s*\d+(?:[-–]\d+)?"),
    RewriteRule(r"\b\d+(?:\.\d+)+\b"),
    RewriteRule(r"\b\d+\.(?=\s)"),
    RewriteRule(MARKUP_TAG, " "),
    RewriteRule(r"http\S+", " "),
    RewriteRule(r"\s+", " "),
    RewriteRule(r"\+", " "),
)

# A section starts at each level of a number such as "1.2.", at the Russian word for "chapter" or at a horizontal rule.
SECTION_START_PATTERN = r"\b\d+\.|Глава|-----"

# Remove figure captions, edition lines, page footers, item markers and horizontal rules within a section.
SECTION_RULES = (
    RewriteRule(r"Рис\.\s\d+\s+.*"),
    RewriteRule(r"Издание:\s*\d+;\s*Изменение:\s*\d+"),
    RewriteRule(r"Стр\.\s[A-ZА-Я]/\d-\s\d+"),
    RewriteRule(r"\d\sп\."),
    RewriteRule(r"-----"),
)


def clean_extracted_text(
    text: ColumnLike, rules: Sequence[RewriteRule] = NOISE_RULES
) -> Column:
    """Apply the rewrite rules in order and trim the result. Null becomes an empty string."""
    return F.coalesce(F.trim(apply_rewrite_rules(text, rules)), F.lit(""))


def clean_corpus(
    df: DataFrame,
    text_col: str,
    min_words: int = 10,
    rules: Sequence[RewriteRule] = NOISE_RULES,
) -> DataFrame:
    """Replace ``text_col`` with the cleaned ``display_text``, lowercase ``search_text`` and ``word_count``.

    Passages with fewer than ``min_words`` words, before or after cleaning, are dropped.
    """
    cleaned_text = F.when(
        word_count(text_col) >= min_words, clean_extracted_text(text_col, rules)
    )
    return (
        ensure_parallelism(df)
        .withColumn("display_text", with_pushdown_barrier(cleaned_text))
        .withColumn("search_text", F.lower("display_text"))
        .withColumn("word_count", with_pushdown_barrier(word_count("display_text")))
        .filter(F.col("word_count") >= min_words)
        .drop(text_col)
    )


def chunk_sections(
    df: DataFrame,
    text_col: str,
    min_chars: int = 10,
    start_pattern: str = SECTION_START_PATTERN,
    rules: Sequence[RewriteRule] = SECTION_RULES,
) -> DataFrame:
    """Explode ``text_col`` into one row per cleaned section, replacing it with ``passage`` and a 1-based ``chunk_no``."""
    raw_sections = F.split(
        collapse_whitespace(text_col), to_unicode_pattern(f"(?={start_pattern})")
    )
    cleaned_sections = F.transform(
        raw_sections, lambda section: F.trim(apply_rewrite_rules(section, rules))
    )
    exploded_sections = F.posexplode(
        F.filter(cleaned_sections, lambda section: F.length(section) >= min_chars)
    )
    chunks_df = df.select(
        *[name for name in df.columns if name != text_col],
        exploded_sections.alias("chunk_no", "passage"),
    )
    return chunks_df.withColumn("chunk_no", F.col("chunk_no") + 1)


def compute_length_stats(df: DataFrame, text_col: str) -> DataFrame:
    """Return one row with the passage count and the mean, exact median, minimum and maximum word count."""
    return summarize(
        ensure_parallelism(df.select(text_col)).select(
            word_count(text_col).alias("words")
        ),
        "words",
    ).select(
        F.col("n").alias("passages"),
        F.col("mean").alias("mean_words"),
        F.col("median").alias("median_words"),
        F.col("minimum").cast("int").alias("min_words"),
        F.col("maximum").cast("int").alias("max_words"),
    )
