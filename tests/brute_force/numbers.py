from __future__ import annotations

import re
from itertools import product

import numpy as np
import pandas as pd

from tests.support import read_pandas_table

LABEL = "heart_attack_risk"
GENDER_CODES = {"Male": 1, "1": 1, "1.0": 1, "Female": 0, "0": 0, "0.0": 0}


def decimal(text: str | None) -> float:
    is_numeric = text is not None and re.fullmatch(r" *-?[0-9]+([.,][0-9]+)? *", text)
    return float(text.replace(",", ".")) if is_numeric else np.nan


def load_numeric_patients(data_dir: str) -> pd.DataFrame:
    patients = (
        read_pandas_table(data_dir, "patients")
        .set_index("row_id")
        .sort_index()
        .drop(columns="id")
    )
    patients = patients.assign(
        age=patients.age.map(decimal), bmi=patients.bmi.map(decimal)
    )
    return (
        patients.assign(gender=patients.gender.map(GENDER_CODES))
        .astype(float)
        .replace([np.inf, -np.inf], np.nan)
    )


def to_rows(table: pd.DataFrame) -> list[tuple]:
    return list(table.astype(object).where(table.notna(), None).itertuples(name=None))


def patients_impute(data_dir: str) -> list[tuple]:
    features = load_numeric_patients(data_dir).drop(columns=["gender", LABEL])
    fill_values = {
        "mean": features.mean(),
        "median": features.median(),
        "mode": features.mode().iloc[0],
    }
    return [
        (row[0], strategy, *row[1:])
        for strategy, values in fill_values.items()
        for row in to_rows(features.fillna(values))
    ]


def patients_mask_outliers(data_dir: str) -> list[tuple]:
    patients = load_numeric_patients(data_dir)
    measurement_cols = [
        "cholesterol",
        "heart_rate",
        "exercise_hours_per_week",
        "sedentary_hours_per_day",
        "income",
    ]
    measurement_cols += [
        "triglycerides",
        *patients.loc[:, "sleep_hours_per_day":].drop(columns=["gender", LABEL]),
    ]
    values = patients[measurement_cols]
    q1 = values.quantile(0.25)
    q3 = values.quantile(0.75)
    is_outlier = (values < q1 - 1.5 * (q3 - q1) - 1e-9) | (
        values > q3 + 1.5 * (q3 - q1) + 1e-9
    )
    return to_rows(values.mask(is_outlier).assign(masked=is_outlier.sum(axis=1)))


def patients_greedy_selection(data_dir: str) -> list[tuple]:
    patients = load_numeric_patients(data_dir).drop(columns=["age", "bmi", "gender"])
    abs_corr = patients[patients[LABEL].isin([0, 1])].corr().abs()
    selected, rows = [], []
    for feature, label_corr in (
        abs_corr[LABEL].drop(LABEL).sort_values(ascending=False).items()
    ):
        collinear = [other for other in selected if abs_corr[feature][other] > 0.9]
        if not 0.01 <= label_corr <= 0.9:
            rows.append((feature, label_corr, "out_of_range", None))
        elif collinear:
            rows.append((feature, label_corr, "collinear", collinear[0]))
        else:
            rows.append((feature, label_corr, "kept", None))
            selected.append(feature)
    return rows


def risk_prepare_features(data_dir: str) -> list[tuple]:
    df = load_numeric_patients(data_dir)
    df = df[df[LABEL].isin([0, 1]) & df.gender.notna()]
    df = df.fillna(df.median()).drop_duplicates()
    exercise = df.exercise_hours_per_week
    sedentary = df.sedentary_hours_per_day
    features = df.drop(columns=LABEL).assign(
        bmi_diabetes=df.bmi * df.diabetes,
        pressure_product=df.systolic_blood_pressure * df.diastolic_blood_pressure,
        lifestyle_score=(exercise / (sedentary + 0.001)).where(
            sedentary + 0.001 != 0, 0
        ),
        trig_sedentary=df.triglycerides * sedentary,
        exercise_age1=exercise * df.age,
        bmi_exercise1=df.bmi * exercise,
        cardiac_markers2=df.ck_mb + df.troponin,
        chol_income=df.cholesterol * df.income,
    )
    features = features.loc[:, ~np.tril(features.corr().abs() > 0.9, -1).any(axis=1)]
    features = features.loc[:, features.corrwith(df[LABEL]).abs().between(0.03, 0.9)]
    return [
        (*index, value)
        for index, value in ((features - features.mean()) / features.std(ddof=0))
        .stack()
        .items()
    ]


def hr_linear_regression(data_dir: str) -> list[tuple]:
    """Fit least squares, solving the non-negative case by trying every subset of coefficients fixed at zero."""
    train = read_pandas_table(data_dir, "employees").query(
        "dataset == 'train_satisfaction'"
    )
    flags = {
        name: train[name].map({"yes": 1, "no": 0})
        for name in ("last_year_promo", "last_year_violations")
    }
    terms = ["employment_years", "supervisor_evaluation", "salary", *flags, "intercept"]
    matrix = train.assign(**flags, intercept=1)[
        [*terms, "job_satisfaction_rate"]
    ].to_numpy(float)
    matrix = matrix[np.isfinite(matrix).all(axis=1)]
    x, y = matrix[:, :-1], matrix[:, -1]
    rows = []
    for with_intercept, non_negative in product((True, False), repeat=2):
        fits = []
        for free_mask in product((True, False) if non_negative else (True,), repeat=5):
            term_mask, coefficients = np.array([*free_mask, with_intercept]), np.zeros(
                6
            )
            coefficients[term_mask] = np.linalg.lstsq(x[:, term_mask], y)[0]
            if not non_negative or (coefficients[:5] >= 0).all():
                fits.append(
                    (
                        float(np.sqrt(np.mean((x @ coefficients - y) ** 2))),
                        coefficients.tolist(),
                    )
                )
        rmse, coefficients = min(fits)
        rows += [
            (with_intercept, non_negative, term, value, rmse)
            for term, value in zip(terms, coefficients)
        ]
    return rows


def patients_standard_cleaning(data_dir: str) -> list[tuple]:
    raw_df = read_pandas_table(data_dir, "patients").set_index("row_id").sort_index()
    numeric_df = load_numeric_patients(data_dir)
    text_df = (
        raw_df[["age", "bmi", "gender"]].fillna("").map(lambda text: text.strip(" "))
    )
    valid_df = numeric_df[
        ((text_df == "") | numeric_df[text_df.columns].notna()).all(axis=1)
    ]
    return to_rows(
        valid_df.fillna(valid_df.drop(columns=LABEL).median())
        .drop_duplicates()
        .astype({LABEL: "Int64"})
    )
