"""Replay tables through the streaming jobs, stopping and restarting for each batch."""

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.functions.paths import is_inbox_file
from tillbook.jobs.load import Load
from tillbook.operators.enrich import SALE_COLUMNS
from tillbook.plans.loads import create_scratch_bucket, create_scratch_warehouse
from tillbook.runtime import new_scratch_path
from tillbook.sources.dataset import Dataset
from tillbook.streaming.daily_sales import LOAD_STORE_DAY, DailySalesStream
from tillbook.streaming.ingest import LandingStream
from tillbook.streaming.job import StreamingJob
from tillbook.streaming.marts import CustomerMartStream, IncentiveLeaderboardStream
from tillbook.streaming.overdue import OverdueFileStream
from tillbook.streaming.replay import split_into_batches, replay
from tillbook.streaming.spells import CustomerSessionStream


def stream_ingest(spark: SparkSession, data_dir: str, deliveries: int = 3) -> DataFrame:
    """Ingest each inbox file exactly once, in arrival order."""
    inbox_df = Dataset(spark, data_dir).objects().filter(is_inbox_file())
    bucket = create_scratch_bucket(spark)
    job = LandingStream(
        Load(bucket, create_scratch_warehouse(spark)),
        new_scratch_path(spark, "landing"),
    )
    for batch_df in split_into_batches(inbox_df, "modified_at", deliveries):
        bucket.restore(batch_df)
        job.poll()
    return job.read().select(*schemas.INGESTED_SALE_SCHEMA.names)


def stream_customer_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the customer mart incrementally, correcting earlier months for late-arriving sales."""
    data = Dataset(spark, data_dir)
    job = CustomerMartStream(
        spark, new_scratch_path(spark, "customer-mart"), data.dimensions()
    )
    return _replay_sales(job, data, *SALE_COLUMNS)


def stream_incentive_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a leaderboard of the top sellers per store and month."""
    data = Dataset(spark, data_dir)
    job = IncentiveLeaderboardStream(
        spark, new_scratch_path(spark, "incentive-board"), data.dimensions()
    )
    return _replay_sales(job, data, *SALE_COLUMNS)


def stream_store_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily store totals, counting only the latest load of each file."""
    job = DailySalesStream(spark, new_scratch_path(spark, "daily-sales"))
    return _replay_sales(
        job, Dataset(spark, data_dir), *LOAD_STORE_DAY.names, "quantity", "total_cost"
    )


def stream_customer_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's purchases, merging sessions bridged by late-arriving sales."""
    job = CustomerSessionStream(spark, new_scratch_path(spark, "spells"))
    return _replay_sales(
        job, Dataset(spark, data_dir), "customer_id", "sales_date", "total_cost"
    )


def stream_overdue_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each registered file that did not finish processing within an hour."""
    job = OverdueFileStream(spark, new_scratch_path(spark, "overdue-files"))
    return replay(job, Dataset(spark, data_dir).ledger(), "id")


def _replay_sales(job: StreamingJob, data: Dataset, *columns: str) -> DataFrame:
    sales_df = data.sales().select(*dict.fromkeys([*columns, "loaded_at"]))
    return replay(job, sales_df, "loaded_at")
