"""Built-in jobs, organized into one package per domain.

A job takes a SparkSession and the raw table directory (see ``tabloom.sources.catalog``) and returns its main
result. Jobs that also write models, tables or reports take an ``out_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``. The ``sql`` directories hold independent DuckDB reference queries for the tests.
"""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a CLI job under its own name."""
    _JOBS[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Discover all batch and streaming jobs and return them keyed by name."""
    for package in map(importlib.import_module, ("tabloom.jobs", "tabloom.streaming")):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(_JOBS)
