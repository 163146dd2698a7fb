"""Column expressions on documents, shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabloom.functions.columns import ColumnLike, column

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: ColumnLike) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(text).cast("string"), F.lit("")))


def word_count(text: ColumnLike) -> Column:
    """Count the words delimited by ASCII whitespace. Returns 0 for null."""
    return F.zeroifnull(F.regexp_count(column(text), F.lit(WORD_PATTERN))).cast("long")


def deterministic_uniform(seed: int, *keys: ColumnLike) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed and keys, so retries and reruns reproduce it."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *map(column, keys)), 11
    ) / float(1 << 53)


def crc32_fold(key: ColumnLike, num_folds: int) -> Column:
    """Assign a fold as the CRC-32 of the key's string form modulo ``num_folds``, which other tools can reproduce."""
    return F.crc32(column(key).cast("string").cast("binary")) % num_folds
