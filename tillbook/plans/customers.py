"""Customer analytics reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import customers, households
from tillbook.sources.dataset import Dataset

AS_OF = date(2024, 12, 31)


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    thresholds: customers.SegmentThresholds = customers.DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Segment customers by recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_segments(
        Dataset(spark, data_dir).sales(), as_of, thresholds
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer migrations between spend tiers from one quarter to the next."""
    return customers.count_tier_migrations(Dataset(spark, data_dir).sales())


def customer_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by lifetime spend to show sales concentration."""
    return customers.rank_by_lifetime_spend(Dataset(spark, data_dir).sales())


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per customer, including their favourites."""
    dataset = Dataset(spark, data_dir)
    return customers.build_customer_profiles(dataset.sales(), dataset.customers())


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention over time for each monthly signup cohort."""
    dataset = Dataset(spark, data_dir)
    return customers.compute_cohort_retention(dataset.sales(), dataset.customers())


def customer_lifecycle_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed customers per store and month."""
    return customers.count_lifecycle_stages(Dataset(spark, data_dir).sales())


def customer_purchase_gaps(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each customer's purchase intervals and flag those who are overdue."""
    return customers.compute_purchase_intervals(Dataset(spark, data_dir).sales(), as_of)


def customer_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share a phone number or address into households and total their spend."""
    dataset = Dataset(spark, data_dir)
    return households.assign_households(dataset.customers(), dataset.sales())
