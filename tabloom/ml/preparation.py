"""Imputation and scaling of numeric columns, using statistics fitted on the training data.

MLlib's imputer and scalers use approximate medians and the sample standard deviation; the statistics here are exact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import compress

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import column
from tabloom.functions.numbers import (
    finite_or_null,
    is_unreadable_decimal,
    parse_decimal,
)
from tabloom.ml.steps import Step
from tabloom.operators.cleaning import get_columns_by_kind
from tabloom.operators.profiling import unpivot_categorical
from tabloom.operators.summaries import Summary, column_moments, column_summaries

FILL_STRATEGIES = ("mean", "median", "mode")

# Maps each scaling method to a function that returns (center, divisor) for a column summary.
SCALINGS = {
    "standard": lambda summary: (summary["mean"], summary["std_pop"]),
    "uncentred": lambda summary: (0.0, summary["std_pop"]),
    "minmax": lambda summary: (
        summary["minimum"],
        summary["maximum"] - summary["minimum"],
    ),
    "robust": lambda summary: (summary["median"], summary["q3"] - summary["q1"]),
    "maxabs": lambda summary: (
        0.0,
        max(abs(summary["minimum"]), abs(summary["maximum"])),
    ),
}


@dataclass
class DecimalParser(Step):
    """Parses the given string columns as numbers, accepting a point or comma as the decimal separator."""

    columns: Sequence[str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns({name: parse_decimal(name) for name in self.columns})


def fit_decimal_reader(train: DataFrame) -> DecimalParser:
    """Fit a parser for the string columns that contain only numbers, at least one with a comma. Free text is skipped."""
    text_cols = get_columns_by_kind(train, "text")
    checks = [
        F.bool_or(column(name).contains(",")) & ~F.bool_or(is_unreadable_decimal(name))
        for name in text_cols
    ]
    return DecimalParser(
        list(compress(text_cols, train.agg(*checks).first())) if text_cols else []
    )


@dataclass
class Imputer(Step):
    """Replaces null strings and null or non-finite numbers with a fixed value per column."""

    fills: Mapping[str, float | str | None]

    @classmethod
    def from_summaries(
        cls,
        summaries: Mapping[str, Summary],
        columns: Sequence[str],
        strategy: str,
        default: float | None = None,
    ) -> Imputer:
        """Build a ``mean``, ``median`` or ``mode`` imputer. Empty columns use ``default`` (0 for ``mode`` if unset)."""
        if strategy not in FILL_STRATEGIES:
            raise ValueError(
                f"strategy must be one of {FILL_STRATEGIES}, not {strategy!r}"
            )
        fallback = 0.0 if default is None and strategy == "mode" else default
        return cls(
            {
                name: summaries[name][strategy] if name in summaries else fallback
                for name in columns
            }
        )

    def filled(self, name: str) -> Column:
        """Return the imputed expression for a column."""
        fill_value = self.fills[name]
        return F.coalesce(
            column(name) if isinstance(fill_value, str) else finite_or_null(name),
            F.lit(fill_value),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns({name: self.filled(name) for name in self.fills})


def fit_imputer(
    train: DataFrame,
    strategy: str = "median",
    columns: Sequence[str] | None = None,
    default: float | None = None,
) -> Imputer:
    """Fit an imputer on the numeric columns. The ``mode`` strategy also covers string columns."""
    numeric_cols, text_cols = (
        [
            name
            for name in get_columns_by_kind(train, kind)
            if columns is None or name in columns
        ]
        for kind in ("numeric", "text")
    )
    numeric_imputer = Imputer.from_summaries(
        column_summaries(train, numeric_cols), numeric_cols, strategy, default
    )
    if strategy != "mode" or not text_cols:
        return numeric_imputer
    counts_df = (
        unpivot_categorical(train, text_cols).groupBy("feature", "value").count()
    )
    modes_df = counts_df.groupBy("feature").agg(
        F.min_by("value", F.struct(-F.col("count"), "value"))
    )
    return Imputer({**numeric_imputer.fills, **dict(modes_df.collect())})


@dataclass
class Scaler(Step):
    """Scales each column as ``(x - center) / divisor``."""

    centers: Mapping[str, float | None]
    divisors: Mapping[str, float]

    @classmethod
    def from_summaries(
        cls, summaries: Mapping[str, Summary], columns: Sequence[str], method: str
    ) -> Scaler:
        """Build a scaler for a method in ``SCALINGS``. A zero divisor is treated as 1; empty columns scale to null."""
        params = {
            name: (
                SCALINGS[method](summaries[name]) if name in summaries else (None, 1.0)
            )
            for name in columns
        }
        return cls(
            {name: center for name, (center, _) in params.items()},
            {name: divisor or 1.0 for name, (_, divisor) in params.items()},
        )

    def scaled(self, name: str, value: Column | None = None) -> Column:
        """Return the scaled expression for a column, or apply that column's scaling to ``value`` if given."""
        return (
            (column(name) if value is None else value) - self.centers[name]
        ) / self.divisors[name]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns({name: self.scaled(name) for name in self.centers})


def fit_scaler(
    train: DataFrame, columns: Sequence[str], method: str = "standard"
) -> Scaler:
    """Fit a ``standard``, ``uncentred`` (standard without centering), ``minmax``, ``robust`` or ``maxabs`` scaler."""
    summaries = (
        column_summaries(train, columns)
        if method == "robust"
        else column_moments(train, columns)
    )
    return Scaler.from_summaries(summaries, columns, method)


@dataclass
class Assembler(Step):
    """Assembles non-null numeric columns, followed by any array columns, into the dense vector ``features``."""

    names: Sequence[str]
    arrays: Sequence[str] = ()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        casts_sql = ", ".join(f"cast(`{name}` as double)" for name in self.names)
        return dataset.withColumn(
            "features",
            array_to_vector(F.concat(F.expr(f"array({casts_sql})"), *self.arrays)),
        )


def add_interaction_features(
    df: DataFrame, formulas: Mapping[str, str], required_cols: Sequence[str]
) -> DataFrame:
    """Add one column per SQL expression. Return ``df`` unchanged if any of ``required_cols`` is missing."""
    if not set(required_cols) <= set(df.columns):
        return df
    return df.withColumns({name: F.expr(formula) for name, formula in formulas.items()})
