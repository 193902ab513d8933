"""Test that every job with reference SQL returns the same rows and column types as that query."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from carecensus.catalog import jobs
from carecensus.session import session_conf
from carecensus.settings import BROADCAST_BYTES
from tests.support import (
    LARGE_INPUT_CONF,
    assert_matches_sql,
    get_physical_plan,
    get_job_sql,
)

JOBS_WITH_SQL = {name: job for name, job in jobs().items() if get_job_sql(job)}

SCENARIOS = {
    "sample": ("sample_dir", {}),
    "awkward": ("awkward_dir", {}),
    "hot_keys": ("awkward_dir", LARGE_INPUT_CONF),
    "hot_keys_with_broadcast": (
        "awkward_dir",
        {**LARGE_INPUT_CONF, BROADCAST_BYTES.key: "1000000"},
    ),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def comparisons(request, spark):
    """Run a scenario's selected comparisons concurrently, since one job leaves most cores idle."""
    fixture_name, conf = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(fixture_name)

    def check_job(job):
        result_df = job(spark, data_dir)
        assert not re.search(
            "Cartesian|NestedLoop|EvalPython", get_physical_plan(result_df)
        )
        assert_matches_sql(result_df, data_dir, get_job_sql(job))

    def check_plan_and_write(writer, *args, **options):
        assert not re.search(
            "Cartesian|NestedLoop|BatchEvalPython", get_physical_plan(writer._df)
        )
        return original_write(writer, *args, **options)

    original_write = DataFrameWriter.parquet
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )
    job_names = [case["name"] for case in cases if case["comparisons"] == request.param]
    with (
        pytest.MonkeyPatch.context() as patch,
        session_conf(spark, conf),
        ThreadPoolExecutor(6) as pool,
    ):
        if request.param == "sample":
            # Many jobs return materialized results, so check the physical plans of their writes.
            patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        yield {name: pool.submit(check_job, JOBS_WITH_SQL[name]) for name in job_names}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
