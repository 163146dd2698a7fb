"""Custom ``pyspark.ml`` pipeline stages and pipeline persistence."""

from __future__ import annotations

import dataclasses
import importlib
import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabloom.plans.concurrency import run_concurrently
from tabloom.sources import filesystem
from tabloom.sources.snapshots import get_latest_folder, new_version

STATE_FILE = "state.json"

TableFunction = Callable[[DataFrame], DataFrame]


class Step(Transformer):
    """Base class for dataclass transformers whose fields hold all of their fitted state."""

    def __post_init__(self) -> None:
        Transformer.__init__(self)


class FunctionEstimator(Estimator):
    """Wraps a fit function as an estimator, e.g. ``FunctionEstimator(fit_imputer, strategy="median")``."""

    def __init__(self, function: Callable[..., Transformer], **kwargs: Any) -> None:
        super().__init__()
        self.function = partial(function, **kwargs)

    def _fit(self, dataset: DataFrame) -> Transformer:
        return self.function(dataset)


@dataclass
class CustomStep(Step):
    """Wraps a user-defined DataFrame function as a named stage. It holds a callable, so it cannot be saved."""

    name: str
    function: TableFunction

    def _transform(self, dataset: DataFrame) -> DataFrame:
        try:
            return dataset.transform(self.function)
        except Exception as error:
            error.add_note(f"In the step {self.name!r}")
            raise


def build_cleaning_pipeline(
    steps: Mapping[str, TableFunction | Transformer | Estimator],
) -> Pipeline:
    """Build a pipeline that runs the named steps in order, fitting each on the output of the previous one."""
    return Pipeline(
        stages=[
            CustomStep(name, step) if callable(step) else step
            for name, step in steps.items()
        ]
    )


def save_pipeline(spark: SparkSession, model: Any, path: str) -> None:
    """Save a fitted step, or a pipeline of steps and MLlib models, as a new version under ``path``.

    Small state is stored in one JSON file; Spark writes DataFrames, record arrays and MLlib models alongside it.
    """
    with new_version(spark, path) as version_dir:
        pending_writes: list[Callable[[], None]] = []
        state = _encode(model, "pipeline", version_dir, pending_writes)
        run_concurrently(spark, *pending_writes)
        filesystem.write_text(
            spark, f"{version_dir}/{STATE_FILE}", json.dumps(state, ensure_ascii=False)
        )


def load_pipeline(spark: SparkSession, path: str) -> Any:
    """Load the latest version saved under ``path``. Raise ``FileNotFoundError`` if there is none."""
    version_dir = get_latest_folder(spark, path)
    return _decode(
        json.loads(filesystem.read_text(spark, f"{version_dir}/{STATE_FILE}")),
        spark,
        version_dir,
    )


def _encode(
    value: Any, name: str, version_dir: str, pending_writes: list[Callable[[], None]]
) -> Any:
    def encode_items(items: Mapping[str, Any]) -> dict:
        return {
            key: _encode(item, key, version_dir, pending_writes)
            for key, item in items.items()
        }

    artifact_name = f"{len(pending_writes)}-{name}"
    class_name = f"{type(value).__module__}.{type(value).__name__}"
    if isinstance(value, DataFrame):
        pending_writes.append(
            partial(value.write.parquet, f"{version_dir}/{artifact_name}")
        )
        return {"table": artifact_name, "schema": value.schema.jsonValue()}
    if isinstance(value, np.ndarray):
        columns = {
            "position": np.arange(len(value)),
            **{field: value[field].copy() for field in value.dtype.names},
        }
        return {
            "records": _encode(
                SparkSession.active().createDataFrame(pa.table(columns)),
                name,
                version_dir,
                pending_writes,
            )
        }
    if isinstance(value, PipelineModel):
        return {"class": class_name, "fields": encode_items({"stages": value.stages})}
    if isinstance(value, MLWritable):
        pending_writes.append(partial(value.save, f"{version_dir}/{artifact_name}"))
        return {"class": class_name, "model": artifact_name}
    if dataclasses.is_dataclass(value):
        fields = {
            field.name: getattr(value, field.name)
            for field in dataclasses.fields(value)
        }
        return {"class": class_name, "fields": encode_items(fields)}
    if isinstance(value, Mapping):
        return {"items": encode_items(value)}
    if isinstance(value, (list, tuple)):
        return [_encode(item, name, version_dir, pending_writes) for item in value]
    return value


def _decode(state: Any, spark: SparkSession, version_dir: str) -> Any:
    def decode_items(items: Mapping[str, Any]) -> dict:
        return {key: _decode(item, spark, version_dir) for key, item in items.items()}

    if isinstance(state, list):
        return [_decode(item, spark, version_dir) for item in state]
    if not isinstance(state, dict):
        return state
    if "items" in state:
        return decode_items(state["items"])
    if "records" in state:
        table = (
            _decode(state["records"], spark, version_dir)
            .toArrow()
            .sort_by("position")
            .drop_columns("position")
        )
        return np.asarray(table.to_pandas().to_records(index=False))
    if "table" in state:
        return spark.read.schema(StructType.fromJson(state["schema"])).parquet(
            f"{version_dir}/{state['table']}"
        )

    module_name, _, class_name = state["class"].rpartition(".")
    saved_class = getattr(importlib.import_module(module_name), class_name)
    if not (
        dataclasses.is_dataclass(saved_class) or issubclass(saved_class, MLReadable)
    ):
        raise ValueError(f"{state['class']} is not something that a pipeline can hold")
    if "model" in state:
        return saved_class.load(f"{version_dir}/{state['model']}")
    return saved_class(**decode_items(state["fields"]))
