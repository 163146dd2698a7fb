from __future__ import annotations

import csv
import io
import json
import math
import re
import wave
from tabloom.jobs.risk.records import HEADERS as RISK_HEADERS
from tests.brute_force.numbers import GENDER_CODES, decimal
from tests.support import records

EXAM_FIELDS = (
    "exam_id",
    "question_id",
    "question_no",
    "question_text",
    "transcript",
    "audio_link",
)
RISK_REQUIRED_FIELDS = (
    "Age",
    "BMI",
    "Diabetes",
    "Systolic blood pressure",
    "Diastolic blood pressure",
)


def load_uploads(data_dir: str, channel: str) -> dict[str, bytes]:
    files = records(data_dir, "upload_files")
    return {
        row["file_path"]: row["file_bytes"]
        for row in files
        if row["channel"] == channel
    }


def open_csv(content: bytes, sep: str, *encodings: str) -> csv.DictReader | None:
    for encoding in encodings:
        try:
            return csv.DictReader(
                io.StringIO(content.decode(encoding), newline=""), delimiter=sep
            )
        except UnicodeDecodeError:
            pass
    return None


def parse_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch(r"-?\d+", text) else None


def get_field_error(header: str, text: str | None) -> str | None:
    if not (text or "").strip(" "):
        return None
    if header == "Gender":
        return None if text in GENDER_CODES else "unknown_gender"
    return "not_a_number" if math.isnan(decimal(text)) else None


def risk_validate_uploads(data_dir: str) -> list[tuple]:
    rows = []
    for path, content in load_uploads(data_dir, "risk_csv").items():
        reader = open_csv(content, ",", "utf-8")
        if not path.endswith(".csv") or reader is None:
            rows.append((path, None, None, "not_csv", None))
        elif missing_headers := [
            header
            for header in RISK_REQUIRED_FIELDS
            if header not in (reader.fieldnames or [])
        ]:
            rows += [
                (path, None, header, "missing_column", None)
                for header in missing_headers
            ]
        else:
            for record_no, record in enumerate(reader):
                field_errors = [
                    (header, get_field_error(header, record.get(header)))
                    for header in RISK_HEADERS.values()
                ]
                rows += [
                    (path, record_no, header, error, record[header])
                    for header, error in field_errors
                    if error
                ]
    return rows


def validate_csv_uploads(data_dir: str) -> list[tuple]:
    """Return ``file_path``, ``record_no``, ``id`` and ``status`` for each uploaded patient record."""
    invalid_keys = {error[:2] for error in risk_validate_uploads(data_dir)}
    return [
        (
            path,
            n,
            parse_int(record["id"]) if "id" in record else n,
            "rejected" if (path, n) in invalid_keys else "scored",
        )
        for path, content in load_uploads(data_dir, "risk_csv").items()
        if (path, None) not in invalid_keys
        for n, record in enumerate(open_csv(content, ",", "utf-8"))
    ]


def validate_json_uploads(data_dir: str) -> list[tuple]:
    """Return ``file_path`` and ``status`` for each JSON request."""

    def is_valid_field(header: str, value) -> bool:
        if type(value) in (int, float):
            return header != "Gender" or value in (0, 1)
        return value is None or (
            isinstance(value, str) and not get_field_error(header, value)
        )

    def get_status(content: bytes) -> str:
        try:
            request = json.loads(content.decode("utf-8"))
        except ValueError:
            return "malformed"
        if not isinstance(request, dict):
            return "malformed"
        is_valid = all(
            is_valid_field(header, request.get(header))
            for header in RISK_HEADERS.values()
        )
        return "scored" if is_valid else "rejected"

    return [
        (path, get_status(content))
        for path, content in load_uploads(data_dir, "risk_json").items()
    ]


def exam_audio_durations(data_dir: str) -> list[tuple]:
    files = {
        row["file_path"]: row["file_bytes"] for row in records(data_dir, "upload_files")
    }

    def read_duration(link: str | None) -> tuple[str, float]:
        if link not in files:
            return "no_link" if link is None else "not_found", 0.0
        try:
            with wave.open(io.BytesIO(files[link])) as audio:
                num_channels, sample_width, frame_rate, num_frames, *_ = (
                    audio.getparams()
                )
                if (
                    len(audio.readframes(num_frames))
                    == num_frames * num_channels * sample_width
                ):
                    return "ok", num_frames / frame_rate
        except (wave.Error, EOFError, ZeroDivisionError):
            pass
        return "unreadable", 0.0

    return [
        (row["row_id"], *read_duration(row["audio_link"]))
        for row in records(data_dir, "exam_answers")
    ]


def exam_answer_features(data_dir: str) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return re.sub("<[^>]+>", "", text or "").split()

    answer_rows = records(data_dir, "exam_answers")
    answers = [" ".join(tokenize(row["transcript"])) for row in answer_rows]
    answers = [
        answer if re.search("[a-zа-яё]", answer.lower()) else "пустой ответ"
        for answer in answers
    ]
    mean_length = sum(map(len, answers)) / len(answers)
    rows = []
    for row, answer, (_, _, seconds) in zip(
        answer_rows, answers, exam_audio_durations(data_dir)
    ):
        question_words = {word.lower() for word in tokenize(row["question_text"])}
        overlap = sum(word in answer.lower().split() for word in question_words) / max(
            len(question_words), 1
        )
        char_count = len(answer)
        unique_words = len(set(answer.split()))
        repeats_question = int(overlap >= 0.5)
        length_factor = 1 if char_count > mean_length else -1
        speech_rate = char_count / (seconds + 1e-6)
        metrics = (
            unique_words / (char_count + 1e-6),
            speech_rate,
            5 + 1.5 * (length_factor + speech_rate - repeats_question),
            2 * char_count * speech_rate,
        )
        rows.append(
            (
                row["row_id"],
                answer,
                overlap,
                repeats_question,
                char_count,
                char_count / mean_length,
                length_factor,
                unique_words,
                *metrics,
            )
        )
    return rows
