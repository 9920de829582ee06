"""Tests that all jobs match their reference SQL and handle empty input."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from roadrhythm.cli import get_all_jobs
from roadrhythm.schemas import TABLES
from roadrhythm.sql_checks import build_check_sql, find_sql_files
from tests.builders import write_tables
from tests.compare import assert_same_rows, run_sql

JOBS = get_all_jobs()
JOBS_WITH_SQL = sorted(JOBS.keys() & find_sql_files())
# These jobs use a fallback when a lookup table is too large to broadcast.
JOBS_WITH_LOOKUPS = [
    "imputed_volumes",
    "area_features",
    "area_member_fit",
    "linked_area_groups",
    "daily_vehicle_counts",
    "section_summary",
    "section_outliers",
    "probe_passage_validation",
]


@pytest.fixture(scope="module")
def run_selected(spark, request) -> Callable[[str, Iterable[str]], dict[str, Future]]:
    """Return a runner for this session's selected jobs, which run concurrently as each is small."""
    callspecs = (getattr(item, "callspec", None) for item in request.session.items)
    selected_jobs = {callspec.params.get("name") for callspec in callspecs if callspec}

    def run_jobs(input_dir: str, job_names: Iterable[str]) -> dict[str, Future]:
        def run_job(name: str) -> pa.Table:
            return JOBS[name](spark, input_dir).toArrow()

        with ThreadPoolExecutor(4) as pool:
            return {
                name: pool.submit(run_job, name)
                for name in job_names
                if name in selected_jobs
            }

    return run_jobs


@pytest.fixture(scope="module")
def results(run_selected, dataset) -> dict[str, Future]:
    return run_selected(dataset, JOBS_WITH_SQL)


@pytest.fixture(scope="module")
def empty_results(run_selected, tmp_path_factory) -> dict[str, Future]:
    input_dir = write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLES, ())
    )
    return run_selected(input_dir, JOBS)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(dataset, results, name):
    expected = run_sql(dataset, build_check_sql(name))
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize("name", JOBS_WITH_LOOKUPS)
def test_job_matches_reference_sql_without_broadcast(
    spark, awkward, no_broadcast, name
):
    assert_same_rows(
        JOBS[name](spark, awkward), run_sql(awkward, build_check_sql(name))
    )


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_empty_result(empty_results, name):
    assert empty_results[name].result().num_rows == 0
