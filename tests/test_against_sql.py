"""Test that each job with a reference SQL query returns the same rows as that query."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

import meterhouse
from meterhouse.catalog import JOBS
from tests.compare import assert_same_rows, run_reference_sql

JOBS_WITH_REFERENCE_SQL = sorted(
    {path.stem for path in Path(meterhouse.__file__).parent.rglob("*.sql")}
    & JOBS.keys()
)

# Together, these jobs cover every operator that splits skewed groups.
ORDERING_JOBS = (
    "fct_status_interval",
    "overlap_removal_strict",
    "shift_sessionize",
    "status_event_build",
    "sequential_ids",
    "mart_driver_scorecard",
)


@pytest.fixture(scope="class")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected test cases concurrently, since each is too small to saturate Spark."""

    def run_job(name: str, source_dir: str):
        return JOBS[name](spark, source_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", ["dq_freshness", "dq_column_rules", "dq_join_evidence", "load_seed_bands"]
)
def test_empty_tables(spark, empty_dir, name):
    assert_same_rows(JOBS[name](spark, empty_dir), run_reference_sql(empty_dir, name))
