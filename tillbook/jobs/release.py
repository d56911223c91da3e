"""Publish both marts as one atomic, timestamped release."""

import uuid
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.frames import union_all
from tillbook.functions.dates import truncate_to_seconds
from tillbook.functions.money import total
from tillbook.jobs.warehouse import Warehouse
from tillbook.runtime import run_concurrently, get_task_slots
from tillbook.sources.files import FolderTable
from tillbook.storage import Folder

# Maps each dataset in a release to its schema and partition columns.
DATASETS = {
    "customer_data_mart": (schemas.CUSTOMER_MART_SCHEMA, ()),
    "sales_data_mart": (schemas.SALES_TEAM_MART, ()),
    "sales_partition_data": (schemas.SALES_TEAM_MART, ("sales_month", "store_id")),
}


class ReleaseStore:
    """Stores releases under ``location``, each identified by its timestamp in epoch milliseconds.

    Each attempt writes to its own folders. A release becomes visible once a commit marker points to
    a fully written attempt, so a failed attempt is never read and is safe to retry.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = Folder(spark, location)

    def publish(self, warehouse: Warehouse, published_at: datetime) -> int:
        """Publish the marts and return the ``snapshot_ms``. Existing releases are never overwritten."""
        snapshot_ms = int(truncate_to_seconds(published_at).timestamp()) * 1000
        if self._folder.exists(_marker_path(snapshot_ms)):
            raise FileExistsError(
                f"{self._folder.location} has a release {snapshot_ms} already."
            )
        attempt_id = str(uuid.uuid4())
        sales_team_df = warehouse.sales_team_mart.read()
        partitioned_df = sales_team_df.repartition(
            get_task_slots(self._spark), "sales_month", "store_id"
        )
        datasets = zip(
            DATASETS,
            (warehouse.customer_mart.read(), sales_team_df, partitioned_df),
            strict=True,
        )
        tables = [
            (self._table(name, snapshot_ms, attempt_id), df) for name, df in datasets
        ]
        run_concurrently(
            self._spark, *[partial(table.write, df) for table, df in tables]
        )
        self._folder.write(_marker_path(snapshot_ms), attempt_id)
        return snapshot_ms

    def read(self, snapshot_ms: int, dataset: str) -> DataFrame:
        """Read one dataset from a release."""
        if not self._folder.exists(_marker_path(snapshot_ms)):
            raise FileNotFoundError(
                f"{self._folder.location} has no release {snapshot_ms}."
            )
        return self._table(
            dataset, snapshot_ms, self._folder.read(_marker_path(snapshot_ms))
        ).read()

    def control_totals(self, snapshot_ms: int) -> DataFrame:
        """Read a release back and compute row counts and totals per dataset, month and store."""

        def read_normalized(dataset: str) -> DataFrame:
            df = self.read(snapshot_ms, dataset)
            missing_columns = {"store_id", "incentive"}.difference(df.columns)
            return (
                df.withColumns(
                    {
                        "dataset": F.lit(dataset),
                        **dict.fromkeys(missing_columns, F.lit(None)),
                    }
                )
                .withColumnRenamed("sales_date_month", "sales_month")
                .select(
                    "dataset", "sales_month", "store_id", "total_sales", "incentive"
                )
            )

        sum_exprs = [total(name).alias(name) for name in ("total_sales", "incentive")]
        return (
            union_all(map(read_normalized, DATASETS))
            .groupBy("dataset", "sales_month", "store_id")
            .agg(F.count("*").alias("mart_rows"), *sum_exprs)
            .select(F.lit(snapshot_ms).cast("long").alias("snapshot_ms"), "*")
        )

    def _table(self, dataset: str, snapshot_ms: int, attempt_id: str) -> FolderTable:
        schema, partition_columns = DATASETS[dataset]
        location = f"{self._folder.location}/{dataset}/snapshot_ms={snapshot_ms}/attempt={attempt_id}"
        return FolderTable(
            self._spark, location, schema, partition_by=partition_columns
        )


def _marker_path(snapshot_ms: int) -> str:
    return f"releases/{snapshot_ms}"
