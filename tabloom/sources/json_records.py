"""Strict JSON parsing, flattening of keyed JSON maps, and JSON Lines output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tabloom.functions.columns import ColumnLike, column
from tabloom.sources.snapshots import new_version

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
SENTINEL_FIELD = "_seal"


def read_json_records(
    spark: SparkSession, path: str, schema: StructType | str, multi_line: bool = False
) -> DataFrame:
    """Read JSON objects with an explicit schema: one per line, or one per file with ``multi_line``."""
    return (
        spark.read.schema(schema)
        .options(**STRICT_JSON_OPTIONS)
        .json(path, multiLine=multi_line)
    )


def parse_json_object(content: ColumnLike, schema: StructType) -> Column:
    """Parse bytes containing exactly one UTF-8 JSON object into a struct; return null for any other input.

    If a variant field's value is not a valid variant, such as an object with duplicate keys, the field falls back
    to the value's JSON text.
    """
    text = F.try_validate_utf8(column(content).cast("string"))
    # from_json ignores trailing content, so detect it by wrapping the text in an array that must end with a sentinel.
    # The sentinel is the hash of the text, so the input cannot spoof it.
    sentinel = F.sha2(text, 256)
    string_schema = StructType(
        [StructField(name, StringType()) for name in (*schema.names, SENTINEL_FIELD)]
    )
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(f',{{"{SENTINEL_FIELD}":"'), sentinel, F.lit('"}]')
    )
    parse_results = F.struct(
        F.from_json(wrapped_json, ArrayType(string_schema), STRICT_JSON_OPTIONS).alias(
            "texts"
        ),
        F.from_json(text, schema, STRICT_JSON_OPTIONS).alias("typed"),
    )

    def to_validated_struct(parsed: Column) -> Column:
        raw_objects, fields = parsed["texts"], []
        for field in schema:
            value = parsed["typed"][field.name]
            if field.dataType == VariantType():
                value = F.coalesce(value, raw_objects[0][field.name].cast("variant"))
            fields.append(value.alias(field.name))
        is_single_object = (
            (F.size(raw_objects) == 2)
            & F.get(raw_objects, 0).isNotNull()
            & (F.get(raw_objects, 1)[SENTINEL_FIELD] == sentinel)
        )
        return F.when(is_single_object, F.struct(*fields))

    return F.transform(F.array(parse_results), to_validated_struct)[0]


def explode_json_map(
    df: DataFrame, json_col: str, key_col: str, value_schema: str
) -> DataFrame:
    """Explode JSON of the form ``{key: {field: value}}`` into one row per key, with the key as the first column.

    ``value_schema`` is the DDL schema of the inner objects. Malformed JSON fails the job.
    """
    parsed_map = F.from_json(
        json_col,
        MapType(StringType(), StructType.fromDDL(value_schema)),
        {"mode": "FAILFAST"},
    )
    other_cols = [name for name in df.columns if name != json_col]
    return df.select(
        F.explode(parsed_map).alias(key_col, "_fields"), *other_cols
    ).select(key_col, "_fields.*", *other_cols)


def write_json(df: DataFrame, path: str) -> str:
    """Write ``df`` as JSON Lines to a new version under ``path`` and return the version folder."""
    with new_version(df.sparkSession, path) as folder:
        df.write.json(folder, ignoreNullFields=False)
    return folder


def write_predictions_json(
    df: DataFrame, path: str, upload_col: str, id_col: str, order_by: str
) -> str:
    """Write one JSON object per upload, with ``predictions`` keyed by string id and their ``total`` count.

    Grouping by ``upload_col`` bounds each object by the size of its input file. For duplicate ids, the last row by
    ``order_by`` is kept; rows with a null id only count toward ``total``. A row with a null prediction is a
    placeholder that ensures its upload appears in the output.
    """
    predictions_df = df.groupBy(
        upload_col, F.col(id_col).cast("string").alias(id_col)
    ).agg(
        F.max_by("prediction", order_by).alias("prediction"),
        F.count("prediction").alias("rows"),
    )
    map_entry = F.when(F.col(id_col).isNotNull(), F.struct(id_col, "prediction"))
    responses_df = predictions_df.groupBy(upload_col).agg(
        F.map_from_entries(F.array_sort(F.collect_list(map_entry))).alias(
            "predictions"
        ),
        F.sum("rows").alias("total"),
    )
    return write_json(responses_df, path)
