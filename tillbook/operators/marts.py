"""The customer mart and the sales-team mart.

Both include only sales whose customer, store and seller exist in the dimensions. Sales are
aggregated by key before names and addresses are joined, keeping those out of the large shuffle.
Sales with a null date are grouped under a null month.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.dimensions import Dimensions
from tillbook.functions.dates import month_label, month_start, utc_date
from tillbook.functions.money import coalesce_zero, total
from tillbook.functions.text import full_name
from tillbook.operators.enrich import filter_known_keys
from tillbook.operators.joins import broadcast_if_small, join_lookup


@dataclass(frozen=True)
class IncentiveScheme:
    """The top ``places`` sellers per store and month earn ``rate`` times their total sales."""

    rate: Decimal = Decimal("0.01")
    places: int = 1

    def wins(self, total_column: str) -> Column:
        """Return whether a seller ranks within the top ``places``. Tied sellers share a rank."""
        store_month_window = Window.partitionBy("store_id", "sales_month")
        rank = F.rank().over(
            store_month_window.orderBy(F.desc_nulls_last(total_column))
        )
        return (rank <= self.places) & F.col(total_column).isNotNull()

    def payout(self, total_column: str) -> Column:
        """Return the incentive rounded to cents (half away from zero), or 0 if not eligible."""
        incentive = F.round(F.col(total_column) * F.lit(self.rate), 2)
        return coalesce_zero(F.when(self.wins(total_column), incentive))


DEFAULT_SCHEME = IncentiveScheme()
MART_UNION_KEY = ("mart", "store_id", "person_id", "sales_month")


def customer_mart(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return each customer's monthly spend, with their name, address and phone number."""
    totals = (
        filter_known_keys(sales, dimensions, "store_id", "sales_person_id")
        .groupBy("customer_id", month_start("sales_date").alias("month"))
        .agg(total().alias("total_sales"))
    )
    customers = dimensions.customers.select(
        "customer_id", full_name().alias("full_name"), "address", "phone_number"
    )
    return (
        totals.join(broadcast_if_small(customers), "customer_id")
        .withColumn("sales_date_month", month_label("month"))
        .select(*schemas.CUSTOMER_MART_SCHEMA.names)
    )


def build_customer_mart_from_enriched(enriched: DataFrame) -> DataFrame:
    """Build the customer mart from already enriched sales, with one row per customer and month.

    Aggregating a string column forces a sort-based aggregation. Sales are therefore pre-aggregated
    with the customer attributes as grouping keys, so only the partial sums are sorted.
    """
    attributes = ("first_name", "last_name", "address", "phone_number")
    return (
        enriched.groupBy(
            "customer_id", month_start("sales_date").alias("month"), *attributes
        )
        .agg(F.sum("total_cost").alias("total_cost"))
        .groupBy("customer_id", "month")
        .agg(
            total().alias("total_sales"),
            *[F.any_value(name).alias(name) for name in attributes]
        )
        .withColumn("full_name", full_name())
        .withColumn("sales_date_month", month_label("month"))
        .select(*schemas.CUSTOMER_MART_SCHEMA.names)
    )


def compute_seller_totals(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return each seller's total sales per store and month, with their name."""
    totals = _aggregate_by_seller_month(sales, dimensions, total().alias("total_sales"))
    seller_names = dimensions.keyed("sales_person_id").select(
        "sales_person_id", full_name().alias("full_name")
    )
    joined = totals.join(broadcast_if_small(seller_names), "sales_person_id")
    return joined.select(*schemas.SELLER_TOTALS.names)


def sales_team_mart(
    sales: DataFrame, dimensions: Dimensions, scheme: IncentiveScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Return each seller's total sales and incentive per store and month."""
    return compute_seller_totals(sales, dimensions).withColumn(
        "incentive", scheme.payout("total_sales")
    )


def union_marts(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Union both marts into one table keyed by ``MART_UNION_KEY``. Missing columns are null."""
    renames = {"customer_id": "person_id", "sales_date_month": "sales_month"}
    customers = customers.withColumnsRenamed(renames).withColumn(
        "mart", F.lit("customer")
    )
    sellers = sellers.withColumnRenamed("sales_person_id", "person_id")
    return sellers.select(F.lit("sales_team").alias("mart"), "*").unionByName(
        customers.drop("address", "phone_number"), allowMissingColumns=True
    )


def incentive_restatement(
    sales: DataFrame,
    dimensions: Dimensions,
    scheme: IncentiveScheme = DEFAULT_SCHEME,
    closing_day: int = 3,
) -> DataFrame:
    """Compute incentive adjustments for late-arriving sales loaded after month-end close.

    A month closes, and its incentives are paid, at 00:00 UTC on ``closing_day`` of the next month.
    """
    is_on_time = utc_date("loaded_at") < F.date_add(
        F.last_day("sales_date"), closing_day
    )
    totals = _aggregate_by_seller_month(
        sales.filter(F.col("sales_date").isNotNull()),
        dimensions,
        total(F.when(is_on_time, F.col("total_cost"))).alias("at_close"),
        total().alias("in_full"),
    )
    return (
        totals.select(
            "store_id",
            "sales_person_id",
            "sales_month",
            scheme.payout("at_close").alias("paid_incentive"),
            scheme.payout("in_full").alias("final_incentive"),
        )
        .withColumn(
            "adjustment",
            coalesce_zero(F.col("final_incentive") - F.col("paid_incentive")),
        )
        .filter(F.col("adjustment") != 0)
    )


def with_customer_month_total(sales: DataFrame) -> DataFrame:
    """Add the customer's monthly total to each sale, using null-safe key matching.

    A window would send the walk-in account's whole month to one task, so the totals are aggregated
    first and joined back to avoid the skew.
    """
    join_keys = ["customer_id", "_month"]
    with_month = sales.withColumn("_month", month_start("sales_date"))
    totals = with_month.groupBy(*join_keys).agg(
        month_label("_month").alias("sales_date_month"), total().alias("month_total")
    )
    salt_by = ["sales_date", "total_cost"]
    return join_lookup(
        with_month, totals, join_keys, "left", null_safe=True, salt_by=salt_by
    ).drop("_month")


def _aggregate_by_seller_month(
    sales: DataFrame, dimensions: Dimensions, *measures: Column
) -> DataFrame:
    """Aggregate sales with known dimension keys by store, seller and ``sales_month``."""
    return (
        filter_known_keys(
            sales, dimensions, "customer_id", "store_id", "sales_person_id"
        )
        .groupBy(
            "store_id",
            "sales_person_id",
            month_start("sales_date").alias("sales_month"),
        )
        .agg(*measures)
        .withColumn("sales_month", month_label("sales_month"))
    )
