"""Edge-case rows that the tests append to the sample tables. All names, texts and files here are synthetic."""

from __future__ import annotations

import math
import struct
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tabloom.sources.catalog import SCHEMAS

FIRST_ID = 2**40
USER = FIRST_ID
NOON = datetime(2024, 2, 10, 12)
# Start of the hour skipped by daylight saving time in the tests' time zone.
DST_TRANSITION = datetime(2024, 3, 31, 2)
NBSP = "\N{NO-BREAK SPACE}"
EXAM_HEADER = "№ вопроса;Id экзамена;Id вопроса;Транскрибация ответа;Текст вопроса"
RISK_HEADER = "BMI,Age,Diabetes,Systolic blood pressure,Diastolic blood pressure,Gender"
PHONE_NOTICE_TEXT = "дежурный телефон службы питания 8 (000) 000-00-00 работает без перерыва и без выходных дней круглый год"


def wav(
    data_bytes: int,
    rate: int = 8,
    channels: int = 1,
    encoding: int = 1,
    extra: bytes = b"",
) -> bytes:
    """Build a silent 16-bit WAV file, with ``extra`` chunks before the data chunk."""
    block_align = channels * 2
    header = struct.pack(
        "<4sIHHIIHH",
        b"fmt ",
        16,
        encoding,
        channels,
        rate,
        rate * block_align,
        block_align,
        16,
    )
    body = (
        b"WAVE"
        + header
        + extra
        + struct.pack("<4sI", b"data", data_bytes)
        + bytes(data_bytes)
    )
    return b"RIFF" + struct.pack("<I", len(body)) + body


def _employees() -> list[dict]:
    defaults = {
        "dept": "retail",
        "job_level": "sinior",
        "workload": "low",
        "employment_years": 3,
        "last_year_promo": "no",
        "last_year_violations": "no",
        "supervisor_evaluation": 4,
        "salary": 30_000,
    }
    rows = [
        {
            "dataset": "train_satisfaction",
            **defaults,
            "job_satisfaction_rate": math.nan,
        },
        {
            "dataset": "train_satisfaction",
            **defaults,
            "job_satisfaction_rate": math.inf,
            "salary": 10**7,
        },
        {
            "dataset": "train_satisfaction",
            **defaults,
            "job_satisfaction_rate": 0.0,
            "dept": 'a,"b"\nc',
            "salary": -5,
        },
        {"dataset": "train_quit", **defaults, "quit": "Yes", "workload": "  "},
        {"dataset": "train_quit", "dept": "склад", "job_level": "lead", "quit": "no"},
        {
            "dataset": "test_features",
            **defaults,
            "employment_years": 400,
            "salary": 10**8,
        },
        {"dataset": "test_satisfaction", "job_satisfaction_rate": -math.inf},
        {"dataset": "stray_file", "salary": 7},
        *[{"dataset": "train_quit", **defaults, "quit": "yes"}] * 40,
        *[{"dataset": "test_features", **defaults}] * 3,
        *[{"dataset": "test_satisfaction", "job_satisfaction_rate": 0.69}] * 3,
        *[
            {"dataset": "test_quit", "quit": label}
            for label in ("yes", "yes", "no", " ")
        ],
    ]
    return [{"id": FIRST_ID, **row} for row in rows]


def _patients() -> list[dict]:
    raw_ages = [" 0,29 ", "-1.5", "1e3", ".5", "5.", "0.5\n", "  ", "", "9" * 30, "٣"]
    return [
        *[
            {"age": age, "bmi": "0,5", "gender": "1.0", "heart_attack_risk": 2}
            for age in raw_ages
        ],
        {
            "gender": "male",
            "heart_attack_risk": 1,
            "stress_level": math.inf,
            "physical_activity_days_per_week": -2.7,
        },
        {
            "gender": "0",
            "heart_attack_risk": 0,
            "sedentary_hours_per_day": -0.001,
            "exercise_hours_per_week": 0.5,
        },
        {
            "gender": " ",
            "heart_attack_risk": 1,
            "troponin": math.nan,
            "income": -math.inf,
            "cholesterol": -0.0,
        },
    ]


def _rooms() -> list[dict]:
    room_names = [
        "Parking, KING-size; b&b",
        "top floor suite с завтраком: завтрак и ужин",
        f"wide{NBSP}bed\twide bed wide  bed",
        "✈️king d.lux dxlux king_ 𝐀queen",
        "+loft+ a+loft+b",
        "",
        "a b c",
    ]
    hotel_ids = ["017", " 17 ", "17.0", "-17.5", "1" * 19, "17\n", None]
    offers = enumerate(zip(hotel_ids, room_names))
    return [
        {"hotel_id": hotel_id, "supplier_room_name": name, "unmatched": n % 3}
        for n, (hotel_id, name) in offers
    ]


def _lexicon() -> list[dict]:
    return [
        {"list_name": "room_phrase", "term": "", "canonical": "nothing"},
        {
            "list_name": "room_phrase",
            "term": "+loft+",
            "canonical": "loft",
            "tag": "unheard_of",
        },
        {
            "list_name": "room_phrase",
            "term": "top floor",
            "canonical": "high",
            "tag": "view",
        },
        {"list_name": "word_form", "term": "ответ", "canonical": "ответ"},
    ]


def _exam_answers() -> list[dict]:
    transcripts = [
        "<b></b>",
        "1 2 3",
        f"Ёж{NBSP}ёж сло<i>во</i> a < b",
        "слово " * 16,
        "слово " * 48,
        None,
    ]
    links = [
        "odd/list.wav",
        "odd/cut.wav",
        "odd/float.wav",
        "odd/still.wav",
        "odd/none.wav",
        "odd/plain.csv",
    ]
    questions = ["", None, "<p>ЁЖ слово</p>", " ", "слово", "слово"]
    return [
        {
            "question_no": 2,
            "grade": 1,
            "question_text": question,
            "transcript": transcript,
            "audio_link": link,
        }
        for question, transcript, link in zip(questions, transcripts, links)
    ]


def _upload_files() -> list[dict]:
    exam_csv = f'{EXAM_HEADER}\r\n\r\n1;7;8;"да; ""нет""\nили";вопрос\nтри;;9\n2;7;8; ответ ;вопрос;лишнее\n'
    risk_csv = f'{RISK_HEADER}\n"0,5", 0.4 ,1,,  ,Male\n1e3,old,1,0.5,0.5,male\n0.5\n'
    files_by_channel = {
        "audio": {
            "list.wav": wav(64, channels=2, extra=b"LIST\x03\x00\x00\x00abc\x00"),
            "cut.wav": wav(64)[:-1],
            "float.wav": wav(64, encoding=3),
            "still.wav": wav(64, rate=0),
        },
        "exam_csv": {
            "plain.csv": exam_csv.encode(),
            "marked.csv": exam_csv.encode("utf-8-sig"),
            "windows.csv": exam_csv.encode("cp1251"),
            "broken.csv": exam_csv.encode("cp1251") + b"\x98",
            "bare.csv": EXAM_HEADER.encode(),
            "nothing.csv": b"",
            "named.CSV": exam_csv.encode(),
        },
        "risk_csv": {
            "patients.csv": risk_csv.encode(),
            "ids.csv": f"id,{RISK_HEADER}\n7,0.5\n7,0.6\n7.0,0.7\n".encode(),
            "latin.csv": risk_csv.encode() + b"\xff",
            "few.csv": b"Age,BMI\n1,2\n",
            "void.csv": b"",
        },
        "risk_json": {
            "none.json": b" {} ",
            "exponent.json": b'{"Age": 5e-1, "Gender": 1.0, "age": "x", "BMI": " "}',
            "exponent_text.json": b'{"Age": "5e-1"}',
            "boolean.json": b'{"Age": true}',
            "nested.json": b'{"BMI": [0.5]}',
            "gender.json": b'{"Gender": 2}',
            "trailing.json": b'{"Age": 0.5} more',
            "two.json": b'{"Age": 0.5}, {"Age": 0.6}',
            "listed.json": b'[{"Age": 0.5}]',
            "null.json": b"null",
            "quotes.json": b"{'Age': 0.5}",
            "bytes.json": b'{"note": "\xff"}',
        },
    }
    return [
        {
            "file_path": f"odd/{name}",
            "channel": channel,
            "uploaded_at": NOON,
            "file_bytes": content,
        }
        for channel, files in files_by_channel.items()
        for name, content in files.items()
    ]


def _text_storage() -> list[dict]:
    noisy_text = "АБ-ВГ-12-3 см. (рис. 4-5) и стр.7, глава 2, 3.5 кг, п. 1. <b>a</b>+b http://example.org ✈️стр. 9 конец.А "
    embeddings = [
        [1.0] * 63,
        [0.0] * 64,
        [math.nan] + [1.0] * 63,
        [None] + [1.0] * 63,
        [1e-30] * 64,
        None,
    ]
    passages = [
        "",
        "ab",
        "ab ",
        noisy_text + PHONE_NOTICE_TEXT,
        "Forget ME: 100%_ sure",
        "😀" * 40_000,
    ]
    return [
        *[
            {"passage": passage, "embedding": embedding}
            for passage, embedding in zip(passages, embeddings)
        ],
        *[{"passage": PHONE_NOTICE_TEXT, "embedding": [1.0] * 64}] * 400,
        *[
            {"passage": f"{PHONE_NOTICE_TEXT}{NBSP}{n} " * 9, "embedding": [2.0] * 64}
            for n in range(12)
        ],
    ]


def _questions() -> list[dict]:
    texts = [
        "Дежурный телефон службы?",
        "службы, питания (работает) без перерыва",
        "если когда",
        "",
        PHONE_NOTICE_TEXT,
    ]
    return [
        {"user_id": USER, "asked_at": NOON, "question": text, "embedding": [3.0] * 64}
        for text in texts
    ]


def _chat_messages() -> list[dict]:
    texts = ["Забудь, что forget me", "забудь, что", "забудь, что .*"]
    texts += ["Запомни:", f"ну запомни{NBSP}в 10:30", " ", "Почта"]
    page_lists = [[], [NBSP], ["a", None], None]
    page_lists += [
        ["Глава первая ", "", "1.2.3. начало -----", " Рис. 3 подпись"],
        ["я" * 130_000],
    ]
    documents = [
        {"file_name": None, "mime_type": "application/pdf", "pages": pages}
        for pages in page_lists
    ]
    payloads = [
        *({"message_text": text} for text in texts),
        *({"attachment": file} for file in [*documents, {}]),
    ]
    return [{"user_id": USER, "sent_at": NOON, **payload} for payload in payloads]


def _crew() -> list[dict]:
    return [
        {"tab_number": 1, "oke": "odd", "crew_position": position, "surname": "Тестова"}
        for position in ("ИПБ", "БП")
    ]


def _day_off() -> list[dict]:
    days = ["28.02.2024", "29.02.2024", "01.03.2024", "02.03.2024", "31.01.2024"]
    days += ["30.02.2024", "01.03.2024\n", "1.3.2024"]
    free_slots = [
        {"slot_date": day, "oke": "odd", "crew_position": position}
        for day in days
        for position in ("ИПБ", "БП")
    ]
    return [
        *free_slots,
        *[
            {
                **free_slots[0],
                "tab_number": 1,
                "surname": " ",
                "crew_position": position,
            }
            for position in ("БП", None)
        ],
    ]


def _crew_requests() -> list[dict]:
    slot_requests = [
        ("book", "29.02.2024"),
        ("book", "01.03.2024"),
        ("cancel", "28.02.2024"),
        ("book", "01.03.2024"),
    ]
    slot_requests += [
        ("book", "28.02.2024"),
        ("book", "30.02.2024"),
        ("cancel", "29.02.2024"),
        ("book", "28.02.2024"),
    ]
    changes = [
        ("set", "city", "А"),
        ("delete", None, None),
        ("set", "oke", "Б"),
        ("add", "messaging", "2"),
    ]
    changes += [
        ("add", "city", "В"),
        ("set", "messaging", "1"),
        ("set", "Surname", "Г"),
        ("set", "last_date", None),
    ]
    payloads = [
        *(
            {"user_id": USER + n // 7, "kind": kind, "slot_date": day}
            for n, (kind, day) in enumerate(slot_requests)
        ),
        *(
            {"user_id": USER, "kind": kind, "field_name": field, "new_value": value}
            for kind, field, value in changes
        ),
    ]
    timestamps = (DST_TRANSITION + timedelta(minutes=50 + n // 2 * 20) for n in count())
    return [
        {"requested_at": timestamp, **payload}
        for timestamp, payload in zip(timestamps, payloads)
    ]


EDGE_CASE_ROWS = {
    "employees": _employees,
    "patients": _patients,
    "rooms": _rooms,
    "exam_answers": _exam_answers,
    "upload_files": _upload_files,
    "lexicon": _lexicon,
    "text_storage": _text_storage,
    "questions": _questions,
    "chat_messages": _chat_messages,
    "crew": _crew,
    "day_off": _day_off,
    "crew_requests": _crew_requests,
}


def write_tables_with_edge_cases(sample_dir: Path, target_dir: Path) -> None:
    """Copy the sample tables and append the edge-case rows.

    Rows that omit the table's first column get a sequential ID in that column.
    """
    for name in SCHEMAS:
        sample = pq.read_table(sample_dir / f"{name}.parquet")
        rows = [
            {sample.column_names[0]: row_id, **row}
            for row_id, row in zip(count(FIRST_ID), EDGE_CASE_ROWS.get(name, list)())
        ]
        combined = pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)])
        pq.write_table(combined, target_dir / f"{name}.parquet")
