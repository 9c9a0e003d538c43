"""Tests that every job with a DuckDB reference query returns exactly the same rows as that query."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfwright.cli import JOBS
from tests.comparison import assert_same_rows, run_sql


def get_job_sql(job_name: str) -> str | None:
    module = f"{JOBS[job_name].__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), f"{job_name.upper()}_SQL", None
    )


JOBS_WITH_SQL = [name for name in JOBS if get_job_sql(name)]
GATED_JOBS = ["catalog_import", "catalog_reimport", "completion_gate", "image_import"]
CASES = [
    *(
        (name, dataset)
        for dataset in ("messy", "sample", "empty")
        for name in JOBS_WITH_SQL
    ),
    *((name, "messy_but_valid") for name in GATED_JOBS),
]


@pytest.fixture(scope="module")
def reports(request, spark, data_dirs):
    """Yield report futures for the selected cases. Query planning dominates small jobs, so they run concurrently."""

    def run_job(name, data):
        return JOBS[name](spark, data_dirs[data]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "reports" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["data"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_job_matches_reference_sql(reports, data_dirs, name, data):
    expected = run_sql(data_dirs[data], get_job_sql(name))
    assert expected.num_rows or data == "empty"
    assert_same_rows(reports[name, data].result(), expected)
