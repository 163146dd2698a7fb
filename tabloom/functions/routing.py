"""Label messages by the first keyword rule that matches."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabloom.functions.columns import ColumnLike, any_of, column


@dataclass(frozen=True)
class Route:
    """A rule that assigns ``label`` to text that contains, equals or is a substring of (``within``) any phrase."""

    label: str
    phrases: tuple[str, ...]
    match: Literal["contains", "equals", "within"] = "contains"
    ignore_case: bool = True

    def applies_to(self, text: Column) -> Column:
        """Return whether the rule matches. Phrases are matched literally, ignoring word boundaries."""
        normalized = F.lower(text) if self.ignore_case else text
        predicate = {
            "contains": normalized.contains,
            "equals": normalized.eqNullSafe,
            "within": lambda phrase: F.lit(phrase).contains(normalized),
        }[self.match]
        return any_of(
            predicate(phrase.lower() if self.ignore_case else phrase)
            for phrase in self.phrases
        )


def route_by_keywords(
    text: ColumnLike, routes: Iterable[Route], default: str = "question"
) -> Column:
    """Return the label of the first matching route, or ``default`` if none matches."""
    text = column(text)
    return F.coalesce(
        *[F.when(route.applies_to(text), route.label) for route in routes],
        F.lit(default),
    )
