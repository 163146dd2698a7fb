"""Helpers for referencing and combining columns."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = str | Column


def column(value: ColumnLike) -> Column:
    """Reference a column by exact name, which may contain spaces, dots or dashes; return a Column unchanged."""
    return (
        F.col("`" + value.replace("`", "``") + "`") if isinstance(value, str) else value
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; an empty input evaluates to false."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; an empty input evaluates to true."""
    return reduce(operator.and_, conditions, F.lit(True))


def count_true_conditions(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row, treating null as false."""
    return reduce(
        operator.add,
        (F.when(condition, 1).otherwise(0) for condition in conditions),
        F.lit(0),
    )


def isin_integers(col_name: str, values: Iterable[int]) -> Column:
    """Build an ``isin`` predicate for thousands of integers, sent to the JVM as a single SQL string."""
    in_list = ", ".join(f"{value:d}" for value in values)
    return F.expr(f"`{col_name}` in ({in_list})") if in_list else F.lit(False)


def constant(value: Any, data_type: str) -> Column:
    """Build an array or map literal from one JSON string; ``lit`` would send each element separately."""
    return F.from_json(F.lit(json.dumps(value, ensure_ascii=False)), data_type)


def with_pushdown_barrier(expression: Column) -> Column:
    """Wrap an expensive select expression so that predicate pushdown cannot inline it into later filters."""
    return F.explode(F.array(expression))
