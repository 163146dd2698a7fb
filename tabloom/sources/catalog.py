"""Schemas and readers for the raw input tables, each a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "employees": """
        id bigint, dataset string, dept string, job_level string, workload string, employment_years int,
        last_year_promo string, last_year_violations string, supervisor_evaluation int, salary bigint,
        job_satisfaction_rate double, quit string""",
    "patients": """
        row_id bigint, id bigint, age string, cholesterol double, heart_rate double, diabetes double,
        family_history double, smoking double, obesity double, alcohol_consumption double,
        exercise_hours_per_week double, diet int, previous_heart_problems double, medication_use double,
        stress_level double, sedentary_hours_per_day double, income double, bmi string, triglycerides double,
        physical_activity_days_per_week double, sleep_hours_per_day double, blood_sugar double, ck_mb double,
        troponin double, gender string, systolic_blood_pressure double, diastolic_blood_pressure double,
        heart_attack_risk int""",
    "rooms": "row_id bigint, hotel_id string, supplier_room_name string, unmatched int",
    "exam_answers": """
        row_id bigint, exam_id string, question_id string, question_no int, question_text string,
        picture_link string, grade int, transcript string, audio_link string""",
    "upload_files": "file_path string, channel string, uploaded_at timestamp_ntz, file_bytes binary",
    "lexicon": "entry_id bigint, list_name string, term string, canonical string, tag string",
    "text_storage": "id bigint, passage string, embedding array<float>",
    "questions": """
        question_id bigint, user_id bigint, asked_at timestamp_ntz, question string, embedding array<float>""",
    "chat_messages": """
        message_id bigint, user_id bigint, sent_at timestamp_ntz, message_text string,
        attachment struct<file_name: string, mime_type: string, pages: array<string>>""",
    "crew": """
        user_id bigint, surname string, first_name string, city string, chat_link string, last_date string,
        tab_number bigint, has_access int, messaging int, check_permissions int, night_notify int,
        plan_notify int, autoconfirm int, time_depart string, time_arrive string, crew_position string,
        oke string, plan_remind int""",
    "day_off": """
        id bigint, slot_date string, tab_number bigint, oke string, surname string, first_name string,
        crew_position string, remark string""",
    "crew_requests": """
        request_id bigint, user_id bigint, requested_at timestamp_ntz, kind string, slot_date string,
        remark string, field_name string, new_value string""",
    "rerank_model": "model_id bigint, model_bytes binary, tokenizer_bytes binary",
}
# By default, the file stream source ignores files that are a week or more older than the newest file.
UNLIMITED_FILE_AGE = "36500d"


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw table with its declared schema, failing fast if the table does not exist."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a raw table as a file stream that picks up both existing and new files."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    # The file stream source accepts a single file only through a glob pattern.
    return reader.parquet(f"{data_dir}/{{{table_name}}}.parquet")


def load_uploads(spark: SparkSession, data_dir: str, channel: str) -> DataFrame:
    """Load the files uploaded through ``channel``."""
    return load_table(spark, data_dir, "upload_files").filter(
        F.col("channel") == channel
    )


def load_word_list(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    """Load the lexicon entries for ``list_name``."""
    return load_table(spark, data_dir, "lexicon").filter(
        F.col("list_name") == list_name
    )
