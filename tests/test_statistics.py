import math

import numpy as np
import pandas as pd
import pytest

from tabloom.jobs.risk.exploration import patients_quartiles_approx
from tabloom.operators import association, significance, summaries
from tests.support import assert_same_rows, read_pandas_table


def test_summaries_are_exact_when_group_spans_multiple_partitions(table, as_if_large):
    values = np.concatenate(
        [1e9 + np.random.default_rng(0).normal(size=801), np.full(400, 1e9)]
    )
    summary = summaries.summarize(
        table("x double", values[:, None].tolist()), "x"
    ).first()
    assert (summary.n, summary.mode) == (1201, 1e9)
    assert [summary.q1, summary.median, summary.q3] == np.quantile(
        values, [0.25, 0.5, 0.75]
    ).tolist()
    assert summary.std == pytest.approx(values.std(ddof=1), rel=1e-9)


def test_summaries_handle_empty_single_value_and_constant_columns(table):
    df = table(
        "none double, one double, same double",
        [(None, 2.0, 0.1), (math.nan, None, 0.1), (None, None, 0.1)],
    )
    expected = [("one", 1, 2.0, None, *[2.0] * 5), ("same", 3, 0.1, 0.0, *[0.1] * 5)]
    assert_same_rows(summaries.describe(df, df.columns), expected, tolerance=0)
    assert summaries.summarize(df.limit(0), "one").first()[:2] == (0, None)


def test_approximate_quartiles_are_within_rank_error(spark, data_dir):
    patients = read_pandas_table(data_dir, "patients")
    rows = patients_quartiles_approx(spark, data_dir).collect()
    assert len(rows) == 22
    for row in rows:
        values = np.sort(patients[row.feature][np.isfinite(patients[row.feature])])
        for quantile, estimate in zip((0.25, 0.5, 0.75), (row.q1, row.median, row.q3)):
            low = math.floor((quantile - 0.001) * row.n) - 1
            high = math.ceil((quantile + 0.001) * row.n)
            assert values[low] <= estimate <= values[high]
        assert (row.n, row.outliers) == (
            len(values),
            ((values < row.low_fence) | (values > row.high_fence)).sum(),
        )


@pytest.mark.parametrize("t", [0.0, 0.01, 0.7, 1.7, -3.0, 40.0, 1e6])
def test_p_values_match_closed_forms(t):
    assert significance.student_p_value(t, 1) == pytest.approx(
        2 * math.atan2(1, abs(t)) / math.pi, rel=1e-9
    )
    root = math.sqrt(t * t + 2)
    assert significance.student_p_value(t, 2) == pytest.approx(
        2 / (root * (root + abs(t))), rel=1e-9, abs=0
    )
    assert significance.student_p_value(t, 10**9) == pytest.approx(
        math.erfc(abs(t) / math.sqrt(2)), rel=1e-5, abs=0
    )


@pytest.mark.parametrize(
    "rows",
    [[], [("a", 1.0), ("a", 2.0), ("a", 4.0)], [("a", 0.1)] * 3 + [("b", 0.3)] * 3],
)
def test_t_test_returns_null_for_missing_group_or_zero_variance(table, rows):
    (result,) = significance.t_test(
        table("side string, x double", rows), "x", "side", "a", "b"
    ).collect()
    assert (result.t_stat, result.p_value) == (None, None)


def test_anova_is_undefined_for_zero_within_class_variance(table):
    rows = [
        (0, 1.0, 0.1, None),
        (0, 3.0, 0.1, None),
        (1, 5.0, 0.3, None),
        (1, 7.0, 0.3, None),
    ]
    df = table("label int, x double, flat double, none double", rows)
    scores = significance.anova_f(df, ["x", "flat", "none"], "label")
    assert_same_rows(scores, [("x", 4, 8.0), ("flat", 4, None), ("none", 0, None)])


def chi_square(observed: np.ndarray) -> float:
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    return float(((observed - expected) ** 2 / expected).sum())


def bivariate_normal_cell_probs(rho: float, rows: int, columns: int) -> np.ndarray:
    """Compute the cell probabilities of a bivariate normal on [-5, 5]² by midpoint integration."""
    x = (np.arange(6000) + 0.5) / 600 - 5
    edges = (np.linspace(-5, 5, columns + 1) - rho * x[:, None]) / max(
        math.sqrt(1 - rho**2), 1e-9
    )
    slices = (
        np.diff(np.vectorize(math.erf)(edges / math.sqrt(2)))
        / 2
        * np.exp(-(x[:, None] ** 2) / 2)
    )
    return slices.reshape(rows, -1, columns).sum(axis=1) / (
        600 * math.sqrt(2 * math.pi)
    )


@pytest.mark.parametrize(
    ("rho", "rows", "columns"), [(0.1, 2, 2), (0.5, 3, 10), (0.8, 10, 10), (0.97, 5, 8)]
)
def test_phik_recovers_bivariate_normal_correlation(rho, rows, columns):
    independent_probs = bivariate_normal_cell_probs(0, rows, columns)
    chi2_rho, chi2_max = (
        (
            (bivariate_normal_cell_probs(r, rows, columns) - independent_probs) ** 2
            / independent_probs
        ).sum()
        for r in (rho, 1)
    )
    noise_pedestal = (rows - 1) * (columns - 1)
    chi2 = (
        noise_pedestal
        + (1000 * (min(rows, columns) - 1) - noise_pedestal) * chi2_rho / chi2_max
    )
    assert association.phik_from_chi2(chi2, 1000, rows, columns) == pytest.approx(
        rho, abs=1e-3
    )


def test_phik_for_perfectly_correlated_independent_and_constant_columns(table):
    df = table(
        "a int, copy double, other int, same int",
        [(n % 4, n % 4 / 3, n // 4 % 3, 1) for n in range(120)],
    )
    phik_by_column = {
        row.col_b: row.phik
        for row in association.phik_matrix(
            df, df.columns, ["copy"], against="a"
        ).collect()
    }
    assert phik_by_column == {
        "copy": pytest.approx(1, abs=1e-3),
        "other": 0,
        "same": None,
    }
