"""Significance tests for differences between group means."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabloom.functions.numbers import finite_or_null
from tabloom.operators.summaries import add_missing_features, unpivot_numeric
from tabloom.plans.skew import join_group_stats

MIN_P_VALUE = 1e-300


def t_test(
    df: DataFrame,
    value_col: str,
    group_col: str,
    first: Any,
    second: Any,
    weight_col: str | None = None,
) -> DataFrame:
    """Run a two-sided Student's t-test with pooled variance on group ``first`` minus group ``second``.

    Returns one row with each group's ``n_*`` and ``mean_*``, plus ``t_stat`` and ``p_value``. The last two are null
    if either group is empty or both have zero variance. ``weight_col`` holds optional frequency weights.
    """
    groups = {"first": first, "second": second}
    values = {
        name: F.when(F.col(group_col) == level, finite_or_null(value_col))
        for name, level in groups.items()
    }
    weight = F.lit(1) if weight_col is None else F.col(weight_col)
    sizes = {name: F.sum(F.when(values[name].isNotNull(), weight)) for name in groups}
    means = df.agg(
        *[
            (F.sum(values[name] * weight) / sizes[name]).alias(f"mean_{name}")
            for name in groups
        ]
    )
    deviation = F.coalesce(*[values[name] - F.col(f"mean_{name}") for name in groups])
    has_variance = [F.min(values[name]) < F.max(values[name]) for name in groups]

    moments = join_group_stats(df, means, ()).agg(
        *[F.coalesce(sizes[name], F.lit(0)).alias(f"n_{name}") for name in groups],
        *[F.max(f"mean_{name}").alias(f"mean_{name}") for name in groups],
        F.when(has_variance[0] | has_variance[1], F.sum(weight * deviation**2)).alias(
            "squares"
        ),
    )
    degrees_of_freedom = F.col("n_first") + F.col("n_second") - 2
    inverse_sizes = F.try_divide(F.lit(1), "n_first") + F.try_divide(
        F.lit(1), "n_second"
    )
    standard_error = F.sqrt(F.try_divide("squares", degrees_of_freedom) * inverse_sizes)
    t_stat = F.try_divide(F.col("mean_first") - F.col("mean_second"), standard_error)
    p_value = F.udf(student_p_value, "double", useArrow=True)(
        t_stat, degrees_of_freedom
    )
    return moments.withColumns({"t_stat": t_stat, "p_value": p_value}).drop("squares")


def student_p_value(t_stat: float | None, freedom: int) -> float | None:
    """Return the two-sided p-value of Student's t-distribution with ``freedom`` degrees of freedom.

    Evaluates the regularized incomplete beta function at ``freedom / (freedom + t_stat**2)``.
    """
    if t_stat is None:
        return None
    odds = t_stat**2 / freedom
    if odds == 0:
        return 1.0
    a, x = freedom / 2, 1 / (1 + odds)
    # For large a, subtracting log-gammas loses precision, so use the asymptotic series instead.
    log_gamma_ratio = (
        math.lgamma(a + 0.5) - math.lgamma(a)
        if a < 1e4
        else math.log(a) / 2 - 1 / (8 * a)
    )
    prefactor = math.exp(log_gamma_ratio - a * math.log1p(odds)) * math.sqrt(
        odds * x / math.pi
    )
    if x < (a + 1) / (a + 2.5):
        p_value = prefactor / (a * _beta_continued_fraction(a, 0.5, x))
    else:
        p_value = 1 - prefactor / (0.5 * _beta_continued_fraction(0.5, a, odds * x))
    return p_value if p_value >= MIN_P_VALUE else 0.0


def anova_f(df: DataFrame, columns: Sequence[str], label_col: str) -> DataFrame:
    """Compute the one-way ANOVA ``f_stat`` of each ``feature`` across classes, using its ``n`` finite values.

    The statistic is null if fewer than two classes have values or every class is constant.
    """
    class_stats = (
        unpivot_numeric(df.filter(F.col(label_col).isNotNull()), columns, [label_col])
        .filter(F.col("value").isNotNull())
        .groupBy("feature", label_col)
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("mean"),
            F.when(F.min("value") < F.max("value"), F.var_pop("value")).alias(
                "variance"
            ),
        )
    )
    n = F.col("n")
    window = Window.partitionBy("feature")
    mean_square_between = F.try_divide(
        F.sum(n * (F.col("mean") - F.col("overall")) ** 2), F.count("*") - 1
    )
    mean_square_within = F.try_divide(
        F.sum(n * F.col("variance")), F.sum(n) - F.count("*")
    )
    scores = (
        class_stats.withColumn(
            "overall", F.sum(n * F.col("mean")).over(window) / F.sum(n).over(window)
        )
        .groupBy("feature")
        .agg(
            F.sum(n).alias("n"),
            F.try_divide(mean_square_between, mean_square_within).alias("f_stat"),
        )
    )
    return add_missing_features(scores, columns, ["n"])


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    """Evaluate the incomplete beta continued fraction ``1 + d1 / (1 + d2 / (1 + ...))`` (DLMF 8.17.22)."""
    value = 1.0
    numerator_ratio = 1.0
    denominator_ratio = 0.0
    for step in count(1):
        m = step // 2
        term = (
            (-(a + m) * (a + b + m) if step % 2 else m * (b - m))
            * x
            / ((a + step - 1) * (a + step))
        )
        numerator_ratio = 1 + term / numerator_ratio
        denominator_ratio = 1 / (1 + term * denominator_ratio)
        value *= numerator_ratio * denominator_ratio
        if step % 2 and not abs(numerator_ratio * denominator_ratio - 1) > 1e-14:
            return value
