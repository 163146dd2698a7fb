"""The phi-K coefficient of association between columns of mixed types (Baak et al., 2020)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import column, constant
from tabloom.functions.numbers import finite_or_null, safe_divide
from tabloom.operators.distributions import EDGE_TOLERANCE
from tabloom.plans.lineage import materialize
from tabloom.plans.sizing import create_local_df, ensure_parallelism
from tabloom.plans.skew import lookup_join

NORMAL_RANGE = 5.0
QUADRATURE_NODES, QUADRATURE_WEIGHTS = np.polynomial.legendre.leggauss(64)
BISECTION_STEPS = 30


def phik_matrix(
    df: DataFrame,
    columns: Sequence[str],
    interval_columns: Sequence[str],
    bins: int = 10,
    against: str | None = None,
) -> DataFrame:
    """Return ``n``, Pearson's ``chi2`` and ``phik`` in [0, 1] per column pair, with ``col_a`` sorted before ``col_b``.

    Interval columns are split into equal-width bins; the rest are treated as categorical. The statistics are null
    if either column has a single category. If ``against`` is set, only pairs that include that column are computed.
    """
    names = sorted(columns)
    pairs = [
        (a, b)
        for a, b in combinations(range(len(names)), 2)
        if against in (None, names[a], names[b])
    ]
    cells_df = materialize(
        _contingency_cells(_with_bins(df, interval_columns, bins), names, pairs)
    )
    non_null_df = cells_df.filter(F.col("a").isNotNull() & F.col("b").isNotNull())

    with_margins_df = cells_df
    for side in "ab":
        margins_df = non_null_df.groupBy("pair", side).agg(
            F.sum("count").alias(f"total_{side}")
        )
        with_margins_df = lookup_join(with_margins_df, margins_df, ["pair", side])

    count = F.when(F.col("a").isNotNull() & F.col("b").isNotNull(), F.col("count"))
    pair_stats_df = with_margins_df.groupBy("pair").agg(
        F.sum(count).alias("n"),
        F.sum((count / F.col("total_a")) * (count / F.col("total_b"))).alias("fit"),
        *[
            F.count_distinct(F.when(count.isNotNull(), F.col(side))).alias(
                f"levels_{side}"
            )
            for side in "ab"
        ],
    )
    chi2 = F.when(
        F.least("levels_a", "levels_b") > 1,
        F.greatest(F.col("n") * (F.col("fit") - 1), F.lit(0.0)),
    )
    pair_rows = [(pair_id, names[a], names[b]) for pair_id, (a, b) in enumerate(pairs)]
    pairs_df = create_local_df(
        df.sparkSession, pair_rows, "pair int, col_a string, col_b string"
    )
    return pairs_df.join(pair_stats_df, "pair", "left").select(
        "col_a",
        "col_b",
        F.zeroifnull("n").alias("n"),
        chi2.alias("chi2"),
        F.udf(phik_from_chi2, "double", useArrow=True)(
            chi2, "n", "levels_a", "levels_b"
        ).alias("phik"),
    )


def phik_from_chi2(chi2: float | None, n: int, rows: int, columns: int) -> float | None:
    """Find by bisection the correlation at which a binned bivariate normal matches the noise-corrected chi-square."""
    if chi2 is None:
        return None
    noise_pedestal = (rows - 1) * (columns - 1)
    max_chi2 = n * (min(rows, columns) - 1)
    if chi2 <= noise_pedestal or max_chi2 <= noise_pedestal:
        return 0.0
    target = (
        (chi2 - noise_pedestal)
        / (max_chi2 - noise_pedestal)
        * _bivariate_normal_chi2(1.0, rows, columns)
    )
    low, high = 0.0, 1.0
    for _ in range(BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _bivariate_normal_chi2(middle, rows, columns) < target
            else (low, middle)
        )
    return (low + high) / 2


def _bivariate_normal_chi2(rho: float, rows: int, columns: int) -> float:
    """Return the chi-square per observation of a bivariate normal on a uniform grid, relative to independence."""
    h, k = (
        np.linspace(-NORMAL_RANGE, NORMAL_RANGE, num_bins + 1)
        for num_bins in (rows, columns)
    )
    expected = np.outer(
        *(
            np.diff([math.erf(edge / math.sqrt(2)) / 2 for edge in edges])
            for edges in (h, k)
        )
    )

    # The joint CDF exceeds the CDF under independence by an integral over angles from 0 to asin(rho).
    half_angle = math.asin(rho) / 2
    angles = half_angle * (QUADRATURE_NODES + 1)
    squares = np.add.outer(h**2, k**2)[..., None]
    products = np.outer(h, k)[..., None]
    integrand = np.exp(
        (2 * products * np.sin(angles) - squares) / (2 * np.cos(angles) ** 2)
    )
    excess = integrand @ QUADRATURE_WEIGHTS * half_angle / (2 * math.pi)
    return float(np.sum(np.diff(np.diff(excess, axis=0), axis=1) ** 2 / expected))


def _with_bins(df: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    if not columns:
        return df
    bounds = df.agg(
        *[
            F.array(F.min(finite_or_null(name)), F.max(finite_or_null(name)))
            for name in columns
        ]
    ).first()
    bin_exprs = {}
    for name, (low, high) in zip(columns, bounds):
        position = safe_divide(
            (finite_or_null(name) - F.lit(low)) * bins,
            F.lit(high).cast("double") - F.lit(low),
        )
        bin_exprs[name] = F.when(
            finite_or_null(name).isNotNull(),
            F.least(F.floor(position + EDGE_TOLERANCE), F.lit(bins - 1)),
        )
    return df.withColumns(bin_exprs)


def _contingency_cells(
    df: DataFrame, names: Sequence[str], pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Compute the cell counts of all contingency tables in a single aggregation."""
    values = F.array(*[column(name).cast("string") for name in names]).alias("values")
    positions = F.posexplode(constant(pairs, "array<array<int>>")).alias(
        "pair", "positions"
    )
    a, b = (F.col("values")[F.col("positions")[side]] for side in (0, 1))
    return (
        ensure_parallelism(df.select(values))
        .select("values", positions)
        .groupBy("pair", a.alias("a"), b.alias("b"))
        .count()
    )
