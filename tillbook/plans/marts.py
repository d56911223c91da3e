"""Enrich sales, then build, incrementally refresh and publish the data marts."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.jobs import publish
from tillbook.jobs.refresh import IncrementalCustomerMart, IncrementalSalesTeamMart
from tillbook.jobs.warehouse import CUSTOMER_MART_TABLE, SALES_TEAM_MART_TABLE
from tillbook.operators import enrich, marts
from tillbook.runtime import run_concurrently, new_scratch_path
from tillbook.sources.database import Database, DatabaseTable, embedded_database
from tillbook.sources.dataset import Dataset
from tillbook.sources.files import FolderTable, Table

NEW_SALES_SINCE = datetime(2024, 12, 1, tzinfo=UTC)
EARLIER_SNAPSHOT_AT = datetime(2024, 7, 1, 0, 0, 0, 750_000, UTC)
LATEST_SNAPSHOT_AT = datetime(2025, 3, 1, 0, 0, 0, 250_000, UTC)


def join_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join sales to the customer dimension."""
    data = Dataset(spark, data_dir)
    return enrich.join_customer(
        data.sales().select(*enrich.SALE_COLUMNS), data.customers()
    )


def join_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join sales to the store dimension."""
    data = Dataset(spark, data_dir)
    return enrich.join_store(data.sales().select(*enrich.SALE_COLUMNS), data.stores())


def join_sales_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join sales to the sales-team dimension."""
    data = Dataset(spark, data_dir)
    return enrich.join_sales_team(
        data.sales().select(*enrich.SALE_COLUMNS), data.sales_team()
    )


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join sales to the customer, store and sales-team dimensions."""
    data = Dataset(spark, data_dir)
    return enrich.enrich_sales(data.sales(), data.dimensions())


def enrich_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the product ID and list price to every sale, and flag products sold after expiry."""
    data = Dataset(spark, data_dir)
    return enrich.enrich_product(data.sales(), data.products())


def customer_month_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the customer's monthly total to every sale."""
    sales = Dataset(spark, data_dir).sales()
    return marts.with_customer_month_total(
        sales.select("customer_id", "store_id", "sales_date", "total_cost")
    )


def customer_monthly_mart(
    spark: SparkSession, data_dir: str, table: Table | None = None
) -> DataFrame:
    """Append each customer's monthly spend to the customer mart."""
    data = Dataset(spark, data_dir)
    mart = marts.customer_mart(data.sales(), data.dimensions())
    return _append(mart, table, CUSTOMER_MART_TABLE)


def distinct_mart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate enriched sales into customer mart rows without writing them."""
    return marts.build_customer_mart_from_enriched(enrich_sales(spark, data_dir))


def sales_team_monthly_mart(
    spark: SparkSession, data_dir: str, table: Table | None = None
) -> DataFrame:
    """Append each seller's monthly sales and incentive to the sales-team mart."""
    data = Dataset(spark, data_dir)
    mart = marts.sales_team_mart(data.sales(), data.dimensions())
    return _append(mart, table, SALES_TEAM_MART_TABLE)


def incentive_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incentive adjustments caused by sales that arrived after month-end close."""
    data = Dataset(spark, data_dir)
    return marts.incentive_restatement(data.sales(), data.dimensions())


def refresh_customer_mart(
    spark: SparkSession, data_dir: str, new_since: datetime = NEW_SALES_SINCE
) -> DataFrame:
    """Build the customer mart from earlier loads, then merge in newer loads incrementally."""
    data = Dataset(spark, data_dir)
    sales = data.sales()
    dimensions = data.dimensions()
    is_new = F.col("loaded_at") >= new_since
    mart = IncrementalCustomerMart(spark, new_scratch_path(spark, CUSTOMER_MART_TABLE))
    mart.merge(sales.filter(~is_new), dimensions, "earlier")
    mart.merge(sales.filter(is_new), dimensions, "new")
    return mart.read_changes("new")


def refresh_sales_team_mart(
    spark: SparkSession, data_dir: str, new_since: datetime = NEW_SALES_SINCE
) -> DataFrame:
    """Build the sales-team mart from earlier loads, then merge in newer loads incrementally."""
    data = Dataset(spark, data_dir)
    sales = data.sales()
    dimensions = data.dimensions()
    is_new = F.col("loaded_at") >= new_since
    mart = IncrementalSalesTeamMart(
        spark, new_scratch_path(spark, SALES_TEAM_MART_TABLE)
    )
    mart.merge(sales.filter(~is_new), dimensions, "earlier")
    mart.merge(sales.filter(is_new), dimensions, "new")
    return mart.read()


def publish_partitioned_mart(
    spark: SparkSession, data_dir: str, new_since: datetime = NEW_SALES_SINCE
) -> DataFrame:
    """Publish seller totals by month and store, then overwrite the partitions with new sales."""
    data = Dataset(spark, data_dir)
    sales = data.sales()
    dimensions = data.dimensions()
    is_new = F.col("loaded_at") >= new_since
    mart = publish.PartitionedSellerMart(
        spark, new_scratch_path(spark, "seller-totals")
    )
    mart.publish(sales.filter(~is_new), dimensions, publication=1)
    mart.republish(sales.filter(is_new), sales, dimensions, publication=2)
    return mart.table.read()


def publish_mart_snapshots(
    spark: SparkSession,
    data_dir: str,
    earlier_at: datetime = EARLIER_SNAPSHOT_AT,
    latest_at: datetime = LATEST_SNAPSHOT_AT,
) -> DataFrame:
    """Publish two customer mart snapshots: one as of ``earlier_at`` and one with all sales."""
    data = Dataset(spark, data_dir)
    sales = data.sales()
    dimensions = data.dimensions()
    location = f"{new_scratch_path(spark, 'snapshots')}/customer_data_mart"
    snapshots = publish.Snapshots(spark, location, schemas.CUSTOMER_MART_SCHEMA)
    earlier_mart = marts.customer_mart(
        sales.filter(F.col("loaded_at") < earlier_at), dimensions
    )
    run_concurrently(
        spark,
        lambda: snapshots.publish(earlier_mart, earlier_at),
        lambda: snapshots.publish(marts.customer_mart(sales, dimensions), latest_at),
    )
    return snapshots.read_all()


def database_mart_append(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Append the customer mart to a database table, quarantining rows that exceed column limits."""
    data = Dataset(spark, data_dir)
    table = DatabaseTable(
        spark, database or embedded_database(spark), CUSTOMER_MART_TABLE
    )
    quarantine = FolderTable(
        spark, new_scratch_path(spark, "oversized"), publish.RELATIONAL_MART
    )
    mart = marts.customer_mart(data.sales(), data.dimensions())
    publish.append_mart_to_database(mart, table, quarantine)

    stored_rows = table.read(split_by="customer_id").withColumn(
        "outcome", F.lit("stored")
    )
    return stored_rows.unionByName(
        quarantine.read().withColumn("outcome", F.lit("rejected"))
    )


def _append(mart: DataFrame, table: Table | None, name: str) -> DataFrame:
    """Append the mart to ``table`` (a new scratch table by default) and read the table back."""
    if table is None:
        spark = mart.sparkSession
        table = FolderTable(
            spark, f"{new_scratch_path(spark, 'marts')}/{name}", mart.schema
        )
    table.append(mart)
    return table.read()
