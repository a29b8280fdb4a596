"""Check every job against its documented schema and, where available, its reference SQL."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from duebook import catalog
from tests.support import assert_same_rows, run_sql, write_tables

JOBS = catalog.jobs()
JOBS_WITH_REFERENCE_SQL = [
    name for name, job in JOBS.items() if catalog.get_reference_sql(job)
]


@pytest.fixture(scope="module")
def inputs(spark, spread_spark, samples, unruly_dir, tmp_path_factory):
    return {
        "sample": (spark, str(samples / "sf0.01")),
        "unruly": (spread_spark, unruly_dir),
        "empty": (spark.newSession(), write_tables(tmp_path_factory.mktemp("empty"))),
    }


@pytest.fixture(scope="module")
def runs(request, inputs):
    """Submit the jobs for all selected tests and yield their futures, keyed by (job, dataset).

    Jobs run concurrently because a single small job underutilises Spark.
    """

    def run_job(job_name, dataset):
        result_df = JOBS[job_name](*inputs[dataset])
        return result_df.dtypes, result_df.toArrow()

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
@pytest.mark.parametrize("data", ["sample", "unruly"])
def test_output_matches_reference_sql(runs, inputs, name, data):
    expected = run_sql(inputs[data][1], catalog.get_reference_sql(JOBS[name]))
    _, actual = runs[name, data].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("data", ["empty"])
def test_empty_input_returns_documented_schema_and_no_rows(runs, name, data):
    job_docs = (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")
    documented_schema = re.search(
        rf"### {name}\n.*?- Result:([^#]*)", job_docs, re.DOTALL
    )[1]
    dtypes, result = runs[name, data].result()
    assert dtypes == re.findall(r"`(\w+) (\S+)`", documented_schema)
    assert result.num_rows == 0
