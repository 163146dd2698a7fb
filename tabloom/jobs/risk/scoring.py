"""Validation and scoring of uploaded patient records with a saved risk model."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from tabloom.functions.columns import constant
from tabloom.functions.numbers import is_unreadable_decimal, parse_decimal, lookup_value
from tabloom.jobs import job
from tabloom.jobs.risk.records import (
    HEADERS,
    NUMERIC_FEATURES,
    parse_features,
    with_parsed_features,
)
from tabloom.jobs.risk.training import get_or_train_default_model
from tabloom.ml.metrics import prediction_summary
from tabloom.ml.steps import load_pipeline
from tabloom.operators.sets import union_all
from tabloom.plans.concurrency import run_concurrently
from tabloom.plans.lineage import materialize, make_run_path
from tabloom.sources.catalog import load_uploads
from tabloom.sources.files import publish_files, read_files
from tabloom.sources.json_records import (
    parse_json_object,
    write_json,
    write_predictions_json,
)
from tabloom.sources.snapshots import write_table, write_tables
from tabloom.sources.uploads import (
    CsvLayout,
    accepted_uploads,
    as_csv_files,
    parse_csv_uploads,
    refused_uploads,
    upload_records,
)

PATIENT_CSV_LAYOUT = CsvLayout(
    sep=",",
    headers={"id": "id", **HEADERS},
    required=(
        "age",
        "bmi",
        "diabetes",
        "systolic_blood_pressure",
        "diastolic_blood_pressure",
    ),
)
# Variant fields preserve each value's JSON type, distinguishing the number 1e-3 from the string "1e-3".
PATIENT_JSON_SCHEMA = StructType(
    [StructField(header, VariantType()) for header in HEADERS.values()]
)
RISK_LEVELS = {1: "Высокий риск", 0: "Низкий риск"}


def score_records(records: DataFrame, model: Transformer) -> DataFrame:
    """Add ``status``, ``probability`` and ``prediction``; the last two are null for records with ``problems``."""
    is_valid = F.size("problems") == 0
    return model.transform(records).withColumns(
        {
            "status": F.when(is_valid, "scored").otherwise("rejected"),
            **{
                name: F.when(is_valid, F.col(name))
                for name in ("probability", "prediction")
            },
        }
    )


@job
def risk_validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List validation errors in uploaded patient files: wrong file type, missing required columns, invalid values."""
    parsed_df = parse_csv_uploads(
        load_uploads(spark, data_dir, "risk_csv"), PATIENT_CSV_LAYOUT
    )
    validated_df = parse_features(parsed_df, NUMERIC_FEATURES).drop(
        *PATIENT_CSV_LAYOUT.headers
    )
    invalid_df = materialize(
        validated_df.filter(F.col("error").isNotNull() | (F.size("problems") > 0))
    )
    required_headers = constant(
        [HEADERS[name] for name in PATIENT_CSV_LAYOUT.required], "array<string>"
    )
    file_errors = refused_uploads(invalid_df).select(
        "file_path",
        F.explode_outer(F.array_intersect("missing_headers", required_headers)).alias(
            "column_name"
        ),
        F.when(F.col("error") == "missing_columns", "missing_column")
        .otherwise("not_csv")
        .alias("problem"),
    )
    return union_all(
        [invalid_df.select("file_path", "record_no", F.inline("problems")), file_errors]
    )


def score_csv_uploads(files: DataFrame, model_path: str, out_dir: str) -> DataFrame:
    """Score the records in valid patient CSV files, using the record number as the ID if there is no id column.

    Writes ``scores``, plus ``predictions_csv``, ``predictions_json`` and ``risk_counts`` for every accepted file,
    even one with no scored records. Rejections and their reasons go to ``refused_files`` and ``rejected_records``.
    """
    spark = files.sparkSession
    model = load_pipeline(spark, model_path)
    parsed_df = materialize(parse_csv_uploads(files, PATIENT_CSV_LAYOUT))
    is_id_column_missing = F.array_contains("missing_headers", "id")
    patient_id = F.when(is_id_column_missing, F.col("record_no")).otherwise(
        F.col("id").try_cast("bigint")
    )
    scored_df = score_records(
        parse_features(upload_records(parsed_df), NUMERIC_FEATURES), model
    ).select(
        "file_path",
        "record_no",
        patient_id.alias("id"),
        "status",
        "probability",
        "prediction",
        "problems",
    )
    scores = write_table(scored_df, f"{out_dir}/scores")

    accepted_files = accepted_uploads(parsed_df)
    predictions = union_all(
        [scores.filter(F.col("status") == "scored"), accepted_files]
    )
    reports = {
        "risk_counts": accepted_files.join(
            prediction_summary(scores, ["file_path"]), "file_path", "left"
        ).fillna(0),
        "refused_files": refused_uploads(parsed_df),
        "rejected_records": scores.select(
            "file_path", "record_no", "id", F.inline("problems")
        ),
    }
    run_concurrently(
        spark,
        lambda: write_tables(out_dir, reports),
        lambda: publish_files(
            as_csv_files(predictions, ["id", "prediction"]),
            f"{out_dir}/predictions_csv",
        ),
        lambda: write_predictions_json(
            predictions, f"{out_dir}/predictions_json", "file_path", "id", "record_no"
        ),
    )
    return scores.drop("problems")


@job
def score_csv_folder(
    spark: SparkSession, input_dir: str, model_path: str, out_dir: str
) -> DataFrame:
    """Score a folder of patient CSV files with a saved model."""
    return score_csv_uploads(read_files(spark, input_dir), model_path, out_dir)


@job
def risk_score_csv_uploads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Score the stored patient CSV uploads; without ``model_path``, use the default model, training it if needed."""
    out_dir = out_dir or make_run_path(spark, "risk-csv")
    model_path = model_path or get_or_train_default_model(spark, data_dir, out_dir)
    return score_csv_uploads(
        load_uploads(spark, data_dir, "risk_csv"), model_path, out_dir
    )


def score_json_requests(files: DataFrame, model_path: str, out_dir: str) -> DataFrame:
    """Score JSON files of one patient each, writing the results as a ``scores`` table and as JSON ``replies``."""
    model = load_pipeline(files.sparkSession, model_path)
    fields = {name: F.col(f"request.`{header}`") for name, header in HEADERS.items()}
    requests = files.select(
        "file_path",
        parse_json_object("file_bytes", PATIENT_JSON_SCHEMA).alias("request"),
    ).select(
        "file_path",
        F.col("request").isNotNull().alias("well_formed"),
        fields["gender"].cast("string").alias("gender"),
        F.array(*[fields[name] for name in NUMERIC_FEATURES]).alias("values"),
    )
    records = with_parsed_features(
        requests.withColumn("numbers", F.transform("values", _parse_json_number)),
        numbers={
            name: F.get("numbers", index) for index, name in enumerate(NUMERIC_FEATURES)
        },
        raw=F.col("values").cast("array<string>"),
        unreadable=F.transform(
            "values",
            lambda item: ~_is_number(item) & is_unreadable_decimal(item.cast("string")),
        ),
    )
    is_well_formed = F.col("well_formed")
    responses = score_records(records, model).select(
        "file_path",
        F.when(is_well_formed, F.col("status")).otherwise("malformed").alias("status"),
        *[
            F.when(is_well_formed, F.col(name)).alias(name)
            for name in ("probability", "prediction")
        ],
        F.when(is_well_formed, lookup_value("prediction", RISK_LEVELS, None)).alias(
            "risk_level"
        ),
    )
    scores = write_table(responses, f"{out_dir}/scores")
    write_json(scores, f"{out_dir}/replies")
    return scores


@job
def risk_score_json_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Classify stored JSON requests as high or low risk; without ``model_path``, load or train the default model."""
    out_dir = out_dir or make_run_path(spark, "risk-json")
    model_path = model_path or get_or_train_default_model(spark, data_dir, out_dir)
    return score_json_requests(
        load_uploads(spark, data_dir, "risk_json"), model_path, out_dir
    )


def _is_number(value: Column) -> Column:
    return F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")


def _parse_json_number(value: Column) -> Column:
    return F.when(_is_number(value), value.try_cast("double")).otherwise(
        parse_decimal(value.cast("string"))
    )
