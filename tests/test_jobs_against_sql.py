"""Every job with a reference SQL query returns exactly the same rows as that query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from keywarden.jobs.catalog import JOBS, get_reference_sql
from keywarden.operators.skew import HOT_KEY_ROWS_SETTING
from tests.helpers import assert_matches_sql, settings

SETTINGS = {
    "sample_dir": {},
    # Force salted shuffle joins and use a time zone with daylight saving.
    "awkward_dir": {
        HOT_KEY_ROWS_SETTING: 3,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.session.timeZone": "America/New_York",
    },
    "empty_dir": {},
}


@pytest.fixture(scope="module", params=SETTINGS)
def comparisons(request, spark):
    """Compare the selected jobs to their SQL on one dataset, concurrently as they mostly block."""
    data_dir = request.getfixturevalue(request.param)
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["comparisons"] == request.param
    ]

    def compare_to_sql(job):
        assert_matches_sql(job(spark, data_dir), data_dir, get_reference_sql(job))

    with settings(spark, SETTINGS[request.param]), ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(compare_to_sql, JOBS[name]) for name in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_reference_sql(job)]
)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
