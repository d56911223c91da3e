"""Tests for retrying releases, backfills and rollbacks after a partial failure."""

import pytest

from tests.stops import stopping_after
from tests.support import utc_datetime, collect_rows, make_sales_df
from tillbook.jobs.corrections import CustomerBackfill, roll_back
from tillbook.jobs.release import ReleaseStore
from tillbook.jobs.warehouse import Warehouse

NOW = utc_datetime("2024-03-01")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_backfill_retry_releases_pending_sales_exactly_once(
    spark, tmp_path, warehouse, dimensions
):
    job = CustomerBackfill(warehouse, str(tmp_path / "backfill"), dimensions)
    job.take_in(
        make_sales_df(spark, {}, {"customer_id": None}, {"customer_id": 9}), "sales"
    )
    with stopping_after(CustomerBackfill, "_merge"):
        job.release(dimensions.customers, "late")
    job.release(dimensions.customers, "late")
    assert collect_rows(warehouse.customer_mart.read(), "total_sales") == [(10,)]
    assert collect_rows(job.held.read(), "customer_id") == [(None,), (9,)]
    assert job.customers.read().count() == 2
