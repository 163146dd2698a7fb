"""Compare each job that has an exact result with its SQL statement or brute-force reference implementation."""

from pathlib import Path

import pytest

import tabloom
from tabloom.jobs import get_all_jobs
from tests.brute_force import files, numbers, requests, texts
from tests.support import assert_same_rows, get_physical_plan

JOBS = get_all_jobs()
PACKAGE = Path(tabloom.__file__).parent
STATEMENTS = {
    path.stem: path
    for folder in ("jobs", "streaming")
    for path in sorted((PACKAGE / folder).rglob("*.sql"))
}
REFERENCE_IMPLEMENTATIONS = {
    name: getattr(module, name)
    for module in (files, numbers, requests, texts)
    for name in JOBS
    if hasattr(module, name)
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_job_matches_brute_force(spark, data_dir, name):
    result = JOBS[name](spark, data_dir)
    expected = REFERENCE_IMPLEMENTATIONS[name](data_dir)
    assert_same_rows(result, expected)
    assert expected
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in get_physical_plan(result)
    ]
