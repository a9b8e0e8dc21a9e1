"""Tests comparing each job with its reference SQL on sample, messy and empty extracts."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tallyhouse.jobs import discover_jobs
from tallyhouse.statements import get_job_sql
from tests.comparing import assert_results_equal, run_sql
from tests.samples import write_extracts, write_messy_extracts

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": f"{data_dir}/sf0.001",
        "messy": write_messy_extracts(tmp_path_factory.mktemp("messy"), seed=1),
        "empty": write_extracts(tmp_path_factory.mktemp("empty"), calendar=[]),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected jobs concurrently, since a single job leaves most cores idle."""

    def run_job(name: str, extracts: str) -> pa.Table:
        return JOBS[name](spark.newSession(), folders[extracts]).toArrow()

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["extracts"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("extracts", ["sample", "messy", "empty"])
def test_job_runs_and_matches_reference_sql_if_defined(
    results, folders, name, extracts
):
    result = results[name, extracts].result()
    if reference_sql := get_job_sql(JOBS[name]):
        assert_results_equal(result, run_sql(folders[extracts], reference_sql))
