"""Extract room offer features with a user-defined row function."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tabloom.jobs import job
from tabloom.operators.hooks import OutputSpec, RowAnalyser, apply_rows
from tabloom.plans.sizing import ensure_parallelism
from tabloom.sources.catalog import load_table

WORD_PATTERN = re.compile("[a-zа-яё]+")
# Exclude the separators U+001C to U+001F, which Python treats as whitespace but Unicode does not.
AREA_PATTERN = re.compile(r"(?<![0-9])([0-9]{1,4})[^\S\x1c-\x1f]*(?:sqm|кв\.м)")
NAME_OUTPUTS = {
    "tokens": OutputSpec("array<string>", []),
    "repeat_share": OutputSpec("double", 0.0),
    "script": OutputSpec("string", "unknown"),
    "area_sqm": OutputSpec("int"),
    "has_note": OutputSpec("boolean", False),
}


def describe_name(room: Mapping[str, Any]) -> dict[str, Any]:
    """Extract token, script, area and bracketed-note features from a room name; raises if it has no words."""
    name = room["supplier_room_name"].lower()
    words = WORD_PATTERN.findall(name)
    area_match = AREA_PATTERN.search(name)
    unique_tokens = list(dict.fromkeys(words))
    letters = "".join(words)
    return {
        "tokens": unique_tokens,
        "repeat_share": (len(words) - len(unique_tokens)) / len(words),
        "script": (
            "latin"
            if letters.isascii()
            else "mixed" if min(letters).isascii() else "cyrillic"
        ),
        "area_sqm": area_match and int(area_match[1]),
        "has_note": "(" in name or "[" in name,
    }


@job
def rooms_row_hook(
    spark: SparkSession,
    data_dir: str,
    function: RowAnalyser = describe_name,
    outputs: Mapping[str, OutputSpec] = NAME_OUTPUTS,
    keep: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Apply ``function`` to each raw room row and add its ``outputs``; rows flagged as ``failed`` get the defaults.

    ``keep`` lists the input columns to return alongside the output columns.
    """
    rooms_df = ensure_parallelism(load_table(spark, data_dir, "rooms"))
    return apply_rows(
        rooms_df, function, rooms_df.columns, outputs, failed="failed"
    ).select(*keep, *outputs, "failed")
