"""Column definitions and field parsing for patient records."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.columns import constant
from tabloom.functions.numbers import is_unreadable_decimal, parse_decimal, lookup_value
from tabloom.sources.catalog import load_table

LABEL = "heart_attack_risk"

# Maps feature columns, in table order, to their headers in uploaded files.
HEADERS = {
    "age": "Age",
    "cholesterol": "Cholesterol",
    "heart_rate": "Heart rate",
    "diabetes": "Diabetes",
    "family_history": "Family History",
    "smoking": "Smoking",
    "obesity": "Obesity",
    "alcohol_consumption": "Alcohol Consumption",
    "exercise_hours_per_week": "Exercise Hours Per Week",
    "diet": "Diet",
    "previous_heart_problems": "Previous Heart Problems",
    "medication_use": "Medication Use",
    "stress_level": "Stress Level",
    "sedentary_hours_per_day": "Sedentary Hours Per Day",
    "income": "Income",
    "bmi": "BMI",
    "triglycerides": "Triglycerides",
    "physical_activity_days_per_week": "Physical Activity Days Per Week",
    "sleep_hours_per_day": "Sleep Hours Per Day",
    "blood_sugar": "Blood sugar",
    "ck_mb": "CK-MB",
    "troponin": "Troponin",
    "gender": "Gender",
    "systolic_blood_pressure": "Systolic blood pressure",
    "diastolic_blood_pressure": "Diastolic blood pressure",
}
FEATURES = tuple(HEADERS)
NUMERIC_FEATURES = tuple(name for name in FEATURES if name != "gender")
TEXT_STORED_FEATURES = ("age", "bmi")
NUMBER_STORED_FEATURES = tuple(
    name for name in NUMERIC_FEATURES if name not in TEXT_STORED_FEATURES
)
GENDER_CODES = {"Male": 1, "1": 1, "1.0": 1, "Female": 0, "0": 0, "0.0": 0}

# SQL expressions for the risk model's interaction features, followed by their input columns.
INTERACTIONS = {
    "bmi_diabetes": "bmi * diabetes",
    "pressure_product": "systolic_blood_pressure * diastolic_blood_pressure",
    "lifestyle_score": "try_divide(exercise_hours_per_week, sedentary_hours_per_day + 0.001)",
    "trig_sedentary": "triglycerides * sedentary_hours_per_day",
    "exercise_age1": "exercise_hours_per_week * age",
    "bmi_exercise1": "bmi * exercise_hours_per_week",
    "cardiac_markers2": "ck_mb + troponin",
    "chol_income": "cholesterol * income",
}
INTERACTION_INPUTS = tuple(
    name
    for name in FEATURES
    if name in re.findall(r"\w+", " ".join(INTERACTIONS.values()))
)


def load_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``patients`` table."""
    return load_table(spark, data_dir, "patients")


def filter_labelled(patients: DataFrame) -> DataFrame:
    """Return the records whose risk label is 0 or 1."""
    return patients.filter(F.col(LABEL).isin(0, 1))


def parse_features(
    records: DataFrame, text_columns: Sequence[str] = TEXT_STORED_FEATURES
) -> DataFrame:
    """Encode gender and parse ``text_columns`` as numbers, collecting parse errors in ``problems``."""
    raw_values = F.array(*text_columns)
    numbers = {name: parse_decimal(name) for name in text_columns}
    return with_parsed_features(
        records, numbers, raw_values, F.transform(raw_values, is_unreadable_decimal)
    )


def with_parsed_features(
    records: DataFrame, numbers: Mapping[str, Column], raw: Column, unreadable: Column
) -> DataFrame:
    """Encode gender and set the columns in ``numbers``, given arrays of their raw text and parse failure flags.

    Each entry in ``problems`` has the ``column_name`` (the upload header), the ``problem`` and the ``raw_value``.
    Blank fields are treated as missing values, not errors.
    """
    headers = constant([HEADERS[name] for name in numbers], "array<string>")
    gender = F.col("gender")
    number_errors = F.transform(
        unreadable,
        lambda failed, i: F.when(
            failed, _build_problem_struct(headers[i], "not_a_number", raw[i])
        ),
    )
    is_unknown_gender = (F.trim(gender) != "") & ~gender.isin(*GENDER_CODES)
    gender_error = F.when(
        is_unknown_gender,
        _build_problem_struct(F.lit(HEADERS["gender"]), "unknown_gender", gender),
    )
    validated_df = records.withColumn(
        "problems", F.array_compact(F.concat(number_errors, F.array(gender_error)))
    )
    return validated_df.withColumns(
        {**numbers, "gender": lookup_value(gender, GENDER_CODES, None)}
    )


def _build_problem_struct(header: Column, problem: str, raw_value: Column) -> Column:
    return F.struct(
        header.alias("column_name"),
        F.lit(problem).alias("problem"),
        raw_value.alias("raw_value"),
    )
