"""Data quality checks, cleansing and sampling for the sales table."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.operators import products, profiling, quality, sampling
from tillbook.runtime import new_scratch_path
from tillbook.sources.dataset import Dataset
from tillbook.sources.files import FolderTable


def preview_rows(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """Return the most recently loaded sales."""
    return profiling.get_latest_rows(Dataset(spark, data_dir).sales(), rows)


def remove_reloaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated sales table that keeps only the latest load of each file."""
    deduplicated_table = FolderTable(
        spark, new_scratch_path(spark, "repaired-sales"), schemas.STORED_SALE_SCHEMA
    )
    deduplicated_table.write(
        quality.keep_latest_loads(Dataset(spark, data_dir).sales())
    )
    return deduplicated_table.read()


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's ingestion lag and the sales that arrived after month-end close."""
    return quality.summarise_late_arrivals(Dataset(spark, data_dir).sales())


def missing_store_days(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 1, 1),
    last_day: date = date(2024, 12, 31),
) -> DataFrame:
    """Find date ranges in which an open store has no sales, a sign of missing deliveries."""
    data = Dataset(spark, data_dir)
    return quality.find_sales_gaps(data.sales(), data.stores(), first_day, last_day)


def unmatched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foreign keys missing from the dimensions, with the sales that enrichment would drop."""
    data = Dataset(spark, data_dir)
    return quality.find_unmatched_keys(data.sales(), data.dimensions())


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored sales with the marts by month, breaking down any difference."""
    data = Dataset(spark, data_dir)
    return quality.reconcile_with_marts(data.sales(), data.dimensions())


def sales_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source file's incomplete, miscalculated, misdated and duplicate rows."""
    data = Dataset(spark, data_dir)
    return quality.count_rule_violations(data.sales(), data.dimensions())


def unbacked_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returns that exceed the customer's purchases of the product as of the return date."""
    return quality.unbacked_returns(Dataset(spark, data_dir).sales())


def product_name_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List product names that match no catalogue entry, with suggested corrections."""
    data = Dataset(spark, data_dir)
    return products.suggest_name_corrections(data.sales(), data.products())


def sales_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every sales column by load month to detect data drift."""
    return profiling.profile_by_load_month(Dataset(spark, data_dir).sales())


def store_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a store's revenue is an outlier for that day of the week."""
    return quality.find_outlier_store_days(Dataset(spark, data_dir).sales())


def stratified_audit_sample(
    spark: SparkSession, data_dir: str, rate: Decimal = Decimal("0.01"), seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of sales, stratified by store and month, for a manual audit."""
    return sampling.draw_audit_sample(Dataset(spark, data_dir).sales(), rate, seed)
