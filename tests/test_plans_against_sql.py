"""Tests that each plan with a reference SQL query returns the same result as DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark import inheritable_thread_target

from tests.support import LARGE_DATA_CONF, assert_matches_sql, plan_of, session_settings
from tillbook.plans import (
    customers_sql,
    deliveries_sql,
    loads_sql,
    marts_sql,
    quality_sql,
    reports_sql,
    streams_sql,
    transfers_sql,
    upkeep_sql,
)
from tillbook.plans.catalogue import PLANS

SQL_MODULES = (
    loads_sql,
    deliveries_sql,
    marts_sql,
    transfers_sql,
    quality_sql,
    reports_sql,
    customers_sql,
    streams_sql,
    upkeep_sql,
)
STATEMENTS = {
    name: getattr(module, name.upper())
    for module in SQL_MODULES
    for name in PLANS
    if hasattr(module, name.upper())
}
RUNNABLE_PLANS = {**PLANS}


@contextmanager
def running_plans(request, spark, data_dir, plans=RUNNABLE_PLANS):
    """Run a test class's selected plans concurrently, since a single plan leaves most cores idle.

    Yields a function that waits for a plan and returns its rows and physical plan, or re-raises its error.
    """

    def run_plan(name):
        result_df = plans[name](spark, data_dir)
        return result_df.toArrow(), plan_of(result_df)

    selected_tests = (item for item in request.session.items if item.cls is request.cls)
    plan_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(run_plan), name)
            for name in plan_names
        }
        yield lambda name: futures[name].result()
        pool.shutdown(cancel_futures=True)


class TestOnTheSampleChain:
    @pytest.fixture(scope="class")
    @staticmethod
    def outcome(request, spark, small_dir):
        with running_plans(request, spark, small_dir) as get_result:
            yield get_result

    @pytest.mark.parametrize("name", STATEMENTS)
    def test_matches_reference_sql(self, outcome, small_dir, name):
        rows, _ = outcome(name)
        assert_matches_sql(rows, STATEMENTS[name], small_dir)


class TestOnAwkwardRowsFarFromUtcWithoutBroadcasts:
    @pytest.fixture(scope="class")
    @staticmethod
    def outcome(request, spark, awkward_dir):
        settings = {
            **LARGE_DATA_CONF,
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
        with session_settings(spark, settings), running_plans(
            request, spark, awkward_dir
        ) as get_result:
            yield get_result

    @pytest.mark.parametrize("name", STATEMENTS)
    def test_matches_reference_sql(self, outcome, awkward_dir, name):
        rows, _ = outcome(name)
        assert len(rows) > 0
        assert_matches_sql(rows, STATEMENTS[name], awkward_dir)
