"""Tests that synthetic data and audit samples are consistent, uniform and reproducible."""

from collections import Counter
from dataclasses import replace
from datetime import date
from decimal import Decimal
from math import ceil, sqrt

import pytest
from pyspark.sql import functions as F

from tests.support import collect_rows, make_sales_df
from tillbook import schemas
from tillbook.operators import sampling
from tillbook.operators.generate import SalesGenerator
from tillbook.sources.dataset import Dataset

DAY = date(2025, 2, 1)


def assert_count_close(count, expected):
    assert abs(count - expected) <= 5 * sqrt(expected)


def assert_uniform(values, num_categories):
    counts = Counter(values)
    assert len(counts) == num_categories
    for count in counts.values():
        assert_count_close(count, len(values) / num_categories)


def test_generated_sales_depend_on_seed_but_not_partitioning(
    spark, small_dir, as_if_large
):
    dataset = Dataset(spark, small_dir)
    repartitioned_dimensions = replace(
        dataset.dimensions(), customers=dataset.customers().repartition(7)
    )
    generator = SalesGenerator(dataset.dimensions(), dataset.products())
    repartitioned_generator = SalesGenerator(
        repartitioned_dimensions, dataset.products().repartition(3)
    )
    rows = collect_rows(generator.generate(200, DAY, DAY, seed=1))
    assert collect_rows(repartitioned_generator.generate(200, DAY, DAY, seed=1)) == rows
    assert collect_rows(generator.generate(200, DAY, DAY, seed=2)) != rows


@pytest.mark.parametrize("rate", [Decimal("0.01"), Decimal("0.3"), Decimal(1)])
def test_sample_size_is_exact_per_stratum(spark, awkward_dir, rate):
    def get_stratum(row):
        return row[1], row[3] and row[3].replace(day=1)

    sales_df = Dataset(spark, awkward_dir).sales()
    population = collect_rows(sales_df, *schemas.INGESTED_SALE_SCHEMA.names)
    stratum_sizes = Counter(map(get_stratum, population))
    sample = collect_rows(sampling.draw_audit_sample(sales_df, rate))
    assert Counter(map(get_stratum, sample)) == {
        key: ceil(n * rate) for key, n in stratum_sizes.items()
    }
    assert all(row[-1] == stratum_sizes[get_stratum(row)] for row in sample)
    assert Counter(row[:-1] for row in sample) <= Counter(population)


def test_sample_depends_on_seed_but_not_row_order(spark, awkward_dir, as_if_large):
    sales_df = Dataset(spark, awkward_dir).sales()
    sample = collect_rows(sampling.draw_audit_sample(sales_df, seed=1))
    assert (
        collect_rows(
            sampling.draw_audit_sample(sales_df.repartition(5, "price"), seed=1)
        )
        == sample
    )
    assert collect_rows(sampling.draw_audit_sample(sales_df, seed=2)) != sample


def test_duplicate_and_unique_rows_are_sampled_at_same_rate(spark):
    (default_sale,) = make_sales_df(spark, {}).drop("customer_id").collect()
    literal_cols = [
        F.lit(default_sale[field.name]).cast(field.dataType)
        for field in schemas.STORED_SALE_SCHEMA[1:]
    ]
    customer_id = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    sales_df = (
        spark.range(300_000)
        .select(customer_id, *literal_cols)
        .toDF(*schemas.STORED_SALE_SCHEMA.names)
    )
    sample_counts = Counter(
        collect_rows(sampling.draw_audit_sample(sales_df), "customer_id")
    )
    assert sample_counts.total() == 3_000
    assert_count_close(sample_counts.pop((0,)), 1_000)
    assert set(sample_counts.values()) == {1}
