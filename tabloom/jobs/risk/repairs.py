"""Data cleaning jobs for patient records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.numbers import is_unreadable_decimal, parse_decimal
from tabloom.jobs import job
from tabloom.jobs.risk.records import (
    FEATURES,
    GENDER_CODES,
    INTERACTION_INPUTS,
    INTERACTIONS,
    LABEL,
    NUMERIC_FEATURES,
    TEXT_STORED_FEATURES,
    load_patients,
    parse_features,
)
from tabloom.ml.encoding import fit_label_encoder
from tabloom.ml.preparation import (
    FILL_STRATEGIES,
    DecimalParser,
    Imputer,
    fit_imputer,
    add_interaction_features,
)
from tabloom.ml.steps import FunctionEstimator, build_cleaning_pipeline, save_pipeline
from tabloom.operators.cleaning import (
    blanks_to_null,
    drop_duplicates,
    float_to_int,
    project,
    validate_records,
)
from tabloom.operators.outliers import mask_outliers_iqr
from tabloom.operators.sets import union_splits
from tabloom.operators.summaries import column_summaries
from tabloom.plans.lineage import make_run_path

MEASUREMENT_COLUMNS = (
    "cholesterol",
    "heart_rate",
    "exercise_hours_per_week",
    "sedentary_hours_per_day",
    "income",
    "triglycerides",
    "sleep_hours_per_day",
    "blood_sugar",
    "ck_mb",
    "troponin",
    "systolic_blood_pressure",
    "diastolic_blood_pressure",
)


@job
def patients_fix_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse numbers with decimal commas, convert floats to integers, and list the columns that failed to parse."""
    unparseable_columns = F.array_compact(
        F.array(
            *[
                F.when(is_unreadable_decimal(name), name)
                for name in TEXT_STORED_FEATURES
            ]
        )
    )
    parsed_df = load_patients(spark, data_dir).select(
        "row_id",
        *[parse_decimal(name).alias(name) for name in TEXT_STORED_FEATURES],
        unparseable_columns.alias("unreadable"),
        *[parse_decimal(name).alias(f"{name}_pct") for name in TEXT_STORED_FEATURES],
        "stress_level",
        F.col("physical_activity_days_per_week").alias("activity_days"),
    )
    return float_to_int(
        float_to_int(parsed_df, ["age_pct", "bmi_pct"], "multiply"),
        ["stress_level", "activity_days"],
    )


@job
def patients_impute(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing values with each of the mean, median and mode strategies, and save the three ``imputers``."""
    records = parse_features(load_patients(spark, data_dir)).select(
        "row_id", *NUMERIC_FEATURES
    )
    summaries = column_summaries(records, NUMERIC_FEATURES)
    imputers = {
        strategy: Imputer.from_summaries(summaries, NUMERIC_FEATURES, strategy)
        for strategy in FILL_STRATEGIES
    }
    save_pipeline(
        spark, imputers, f"{out_dir or make_run_path(spark, 'patient-fills')}/imputers"
    )
    imputed_df = union_splits(
        {
            strategy: imputer.transform(records)
            for strategy, imputer in imputers.items()
        },
        "strategy",
    )
    return imputed_df.select("row_id", "strategy", *NUMERIC_FEATURES)


@job
def patients_mask_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace IQR outliers in the measurement columns with null, and count them per record."""
    return mask_outliers_iqr(
        load_patients(spark, data_dir).select("row_id", *MEASUREMENT_COLUMNS),
        MEASUREMENT_COLUMNS,
    )


@job
def risk_interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gender code and eight interaction features for each record; missing inputs produce null."""
    records = blanks_to_null(
        parse_features(load_patients(spark, data_dir)), INTERACTION_INPUTS
    )
    features_df = add_interaction_features(records, INTERACTIONS, INTERACTION_INPUTS)
    return project(
        features_df,
        keep=["row_id", "gender", *INTERACTIONS],
        rename={"gender": "gender_code"},
    )


@job
def patients_standard_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard cleaning pipeline: drop invalid records, then parse, encode, impute and deduplicate."""
    gender_synonyms = {
        text: "Male" if code else "Female" for text, code in GENDER_CODES.items()
    }
    steps = {
        "drop the patient id": partial(project, drop=["id"]),
        "drop unreadable records": _get_valid_records,
        "read decimal text": DecimalParser(TEXT_STORED_FEATURES),
        "code the gender": FunctionEstimator(
            fit_label_encoder, name="gender", synonyms=gender_synonyms
        ),
        "fill gaps": FunctionEstimator(
            fit_imputer, strategy="median", columns=FEATURES
        ),
        "drop repeated records": partial(
            drop_duplicates, subset=[*FEATURES, LABEL], order_by="row_id"
        ),
    }
    patients = load_patients(spark, data_dir)
    return build_cleaning_pipeline(steps).fit(patients).transform(patients)


def _get_valid_records(patients: DataFrame) -> DataFrame:
    gender = F.col("gender")
    checks = {
        **{name: ~is_unreadable_decimal(name) for name in TEXT_STORED_FEATURES},
        "gender": gender.isin(*GENDER_CODES),
    }
    validated_df = validate_records(
        patients.withColumn("gender", F.when(F.trim(gender) != "", gender)),
        checks,
        FEATURES,
    )
    return validated_df.filter(F.size("errors") == 0).drop("errors")
