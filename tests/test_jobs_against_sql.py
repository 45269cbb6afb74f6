"""Verify that every job with a reference SQL query returns the same rows as DuckDB."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from blotter import catalog
from blotter.session import scoped_settings
from tests.support import LARGE_TABLE_SETTINGS, assert_matches_sql

# Data directory fixture and session settings for each comparison.
SETUPS = {
    "sample": ("sample_dir", {}),
    "awkward": ("awkward_dir", {}),
    "awkward_as_if_large": ("awkward_dir", LARGE_TABLE_SETTINGS),
    "empty": ("empty_dir", {}),
}


def get_reference_sql(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


def compare(session, job, data_dir, settings):
    with scoped_settings(session, settings):
        assert_matches_sql(job(session, data_dir), data_dir, get_reference_sql(job))


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield futures for the selected comparisons, run concurrently because small jobs leave most cores idle."""
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {}
    for item in request.session.items:
        if item.module is request.module:
            job = item.callspec.params["job"]
            setup = item.callspec.params["setup"]
            fixture_name, settings = SETUPS[setup]
            data_dir = request.getfixturevalue(fixture_name)
            futures[job, setup] = pool.submit(
                compare, spark.newSession(), job, data_dir, settings
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setup", SETUPS)
@pytest.mark.parametrize(
    "job", [job for job in catalog.discover_jobs().values() if get_reference_sql(job)]
)
def test_job_matches_reference_sql(comparisons, job, setup):
    comparisons[job, setup].result()
