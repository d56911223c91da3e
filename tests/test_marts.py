"""Tests for data mart business rules and the refresh and publish jobs."""

from dataclasses import replace
from decimal import Decimal

import pytest

from tests.support import make_df, collect_rows, make_sales_df
from tillbook import schemas
from tillbook.jobs.refresh import IncrementalCustomerMart
from tillbook.operators import enrich, marts


def test_enrichment_keeps_duplicates_drops_unmatched_keys_and_disambiguates_addresses(
    spark, dimensions
):
    unmatched_sales = [{"customer_id": None}, {"store_id": 99}, {"sales_person_id": 99}]
    enriched_df = enrich.enrich_sales(
        make_sales_df(spark, {}, {}, *unmatched_sales), dimensions
    )
    addresses = collect_rows(
        enriched_df, "address", "store_address", "sales_person_address"
    )
    assert addresses == [("Home Lane", "Market Street", "Staff Road")] * 2


def test_customer_mart_handles_null_names_months_and_costs(spark, dimensions):
    max_cost_sale = {"total_cost": "9999999999999999.99"}
    undated_sale = {"customer_id": 2, "sales_date": None, "total_cost": None}
    mart_df = marts.customer_mart(
        make_sales_df(spark, max_cost_sale, max_cost_sale, undated_sale), dimensions
    )
    assert collect_rows(mart_df) == [
        (1, "Ada Vale", "Home Lane", None, "2024-01", Decimal("19999999999999999.98")),
        (2, None, None, None, None, None),
    ]


@pytest.mark.parametrize(
    ("totals", "scheme", "incentives"),
    [
        (["100.50", "100.50", "7"], marts.DEFAULT_SCHEME, ["1.01", "1.01", "0"]),
        (["-0.50", "-9", None], marts.DEFAULT_SCHEME, ["-0.01", "0", "0"]),
        ([None, None, None], marts.DEFAULT_SCHEME, ["0", "0", "0"]),
        (
            ["30", "20", "10"],
            marts.IncentiveScheme(Decimal("0.5"), 2),
            ["15", "10", "0"],
        ),
    ],
)
def test_sales_team_mart_computes_incentives(
    spark, dimensions, totals, scheme, incentives
):
    sales = [
        {"sales_person_id": 100 + i, "total_cost": total}
        for i, total in enumerate(totals)
    ]
    mart_df = marts.sales_team_mart(make_sales_df(spark, *sales), dimensions, scheme)
    actual = [
        amount for _, amount in collect_rows(mart_df, "sales_person_id", "incentive")
    ]
    assert actual == [Decimal(amount) for amount in incentives]


def test_incremental_merge_is_idempotent_and_skips_unaffected_partitions(
    spark, tmp_path, dimensions
):
    mart = IncrementalCustomerMart(spark, str(tmp_path))
    first_batch_df = make_sales_df(spark, {}, {"sales_date": "2023-12-01"})
    second_batch_df = make_sales_df(spark, {"total_cost": 5}, {"customer_id": 2})
    mart.merge(first_batch_df, dimensions, "first")
    december_files = mart.table.read([202312]).inputFiles()
    for batch_df, batch_id in [
        (second_batch_df, "second"),
        (second_batch_df, "second"),
        (first_batch_df, "first"),
    ]:
        mart.merge(batch_df, dimensions, batch_id)
    changes = collect_rows(mart.read_changes("second"), "change", "total_sales")
    assert changes == [("inserted", 10), ("kept", 10), ("updated", 15)]
    assert mart.table.read([202312]).inputFiles() == december_files


def test_late_arriving_sale_rewrites_only_one_bucket(spark, tmp_path, dimensions):
    customer_rows = [{"customer_id": customer_id} for customer_id in range(200)]
    dimensions = replace(
        dimensions, customers=make_df(spark, schemas.CUSTOMER_SCHEMA, customer_rows)
    )
    initial_sales_df = make_sales_df(spark, *customer_rows)
    IncrementalCustomerMart(spark, str(tmp_path), buckets=8).merge(
        initial_sales_df, dimensions
    )
    mart = IncrementalCustomerMart(spark, str(tmp_path))
    files_before = set(mart.read().inputFiles())
    mart.merge(make_sales_df(spark, {}), dimensions)
    files_after = set(mart.read().inputFiles())
    assert (len(files_before), len(files_after), len(files_after - files_before)) == (
        8,
        8,
        1,
    )
    assert collect_rows(mart.read().groupBy("total_sales").count()) == [
        (10, 199),
        (20, 1),
    ]
