"""Numeric parsing, rounding and clamping that tolerate invalid values."""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabloom.functions.columns import ColumnLike, column

DECIMAL_PATTERN = r"^ *-?[0-9]+(?:[.,][0-9]+)? *\z"
INTEGER_PART_PATTERN = r"^ *(-?[0-9]{1,18})(?:\.[0-9]+)? *\z"


def finite_or_null(value: ColumnLike) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = column(value).cast("double")
    return F.when(F.abs(number) < math.inf, number)


def parse_decimal(text: ColumnLike) -> Column:
    """Parse a string such as ``0,5`` or `` -1.25`` as a double; invalid values become null."""
    text = column(text)
    return F.when(
        text.rlike(DECIMAL_PATTERN),
        F.replace(text, F.lit(","), F.lit(".")).try_cast("double"),
    )


def is_unreadable_decimal(text: ColumnLike) -> Column:
    """Return true for malformed decimals; null, empty and space-only strings are not flagged."""
    return F.coalesce(~column(text).rlike(rf"^ *\z|{DECIMAL_PATTERN}"), F.lit(False))


def parse_integer(text: ColumnLike) -> Column:
    """Parse the integer part of an ID such as ``17``, ``017`` or ``17.0``; invalid values become null."""
    return F.regexp_extract(column(text), INTEGER_PART_PATTERN, 1).try_cast("bigint")


def truncate_to_long(value: ColumnLike) -> Column:
    """Truncate toward zero, returning null if the value is not finite or overflows 64 bits."""
    value = column(value)
    return F.when((value >= -(2.0**63)) & (value < 2.0**63), value.try_cast("bigint"))


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide, returning 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def rounded_quotient(
    numerator: ColumnLike, denominator: ColumnLike, decimals: int
) -> Column:
    """Divide two integers exactly and round half to even; return null unless the denominator is positive.

    Floating-point division would round ties such as 2.675 incorrectly, as a double cannot represent them exactly.
    """
    scale = 10**decimals
    scaled = column(numerator).cast("decimal(30,0)") * scale
    divisor = F.when(column(denominator) > 0, column(denominator))
    remainder = F.pmod(scaled, divisor)
    floor = F.call_function("div", scaled - remainder, divisor)
    round_up = (remainder * 2 > divisor) | (
        (remainder * 2 == divisor) & (floor % 2 != 0)
    )
    return (floor + round_up.cast("int")) / scale


def score_sort_key(score: ColumnLike) -> Column:
    """Return a sort key that treats scores as tied if they are equal when rounded to nine decimal places."""
    return F.floor(column(score) * 1e9 + 0.5)


def lookup_value(key: ColumnLike, mapping: Mapping, default: Any) -> Column:
    """Look up ``key`` in a small mapping, returning ``default`` for missing or null keys."""
    key = column(key)
    return F.coalesce(
        *[F.when(key == map_key, value) for map_key, value in mapping.items()],
        F.lit(default),
    )


def clip_score(
    score: ColumnLike, key: ColumnLike, caps: Mapping, default: int = 2
) -> Column:
    """Clamp a raw score to ``[0, caps.get(key, default)]`` and round it half to even."""
    clamped = F.least(
        F.greatest(column(score), F.lit(0)), lookup_value(key, caps, default)
    )
    return F.rint(clamped).cast("int")
