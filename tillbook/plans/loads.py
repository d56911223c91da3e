"""Run the load jobs against scratch copies of the bucket, the ledger and the sales table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.frames import empty_frame
from tillbook.functions.money import total
from tillbook.functions.paths import is_inbox_file, is_json
from tillbook.jobs import ingest
from tillbook.jobs.load import Load
from tillbook.jobs.warehouse import Warehouse
from tillbook.operators.headers import check_headers, is_accepted, build_manifest
from tillbook.operators.ledger import get_file_states, max_id_subquery
from tillbook.operators.marts import union_marts
from tillbook.runtime import run_concurrently, new_scratch_path
from tillbook.sources.bucket import Bucket, read_snapshot_inbox
from tillbook.sources.dataset import Dataset

RUN_STARTED_AT = datetime(2025, 2, 10, 6, 0, 0, 600_000, UTC)
RUN_FINISHED_AT = datetime(2025, 2, 10, 6, 30, tzinfo=UTC)


def create_scratch_bucket(spark: SparkSession) -> Bucket:
    """Create an empty bucket in the scratch space."""
    return Bucket(spark, new_scratch_path(spark, "bucket"))


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the scratch space."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def copy_inbox(data: Dataset) -> Bucket:
    """Restore the dataset's inbox snapshot as files in a new scratch bucket."""
    return create_scratch_bucket(data.spark).restore(
        data.objects().filter(is_inbox_file())
    )


def copy_ledger(data: Dataset) -> Warehouse:
    """Copy the dataset's ledger into a new scratch warehouse."""
    warehouse = create_scratch_warehouse(data.spark)
    warehouse.ledger.table.append(data.ledger())
    return warehouse


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in the inbox and flag which are CSV files."""
    return build_manifest(copy_inbox(Dataset(spark, data_dir)).list_files())


def csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the column names of every CSV file in the inbox, reading only its header."""
    bucket = copy_inbox(Dataset(spark, data_dir))
    checked_files = ingest.check_files(bucket, bucket.list_files())
    header_columns = checked_files.select(
        "path", F.posexplode("columns").alias("position", "column_name")
    )
    return header_columns.withColumn("position", F.col("position") + 1)


def quarantine_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move invalid files to the error folder, and return the recorded rejection reasons."""
    bucket = copy_inbox(Dataset(spark, data_dir))
    warehouse = create_scratch_warehouse(spark)
    delivery = ingest.inspect_delivery(bucket, warehouse, bucket.list_files())
    ingest.quarantine_files(bucket, warehouse, delivery)
    return warehouse.rejected_files.read().drop("modified_at")


def ingest_sales(
    spark: SparkSession, data_dir: str, started_at: datetime = RUN_STARTED_AT
) -> DataFrame:
    """Validate inbox files, quarantine invalid ones, register the rest and union their sales."""
    data = Dataset(spark, data_dir)
    bucket, warehouse = run_concurrently(
        spark, lambda: copy_inbox(data), lambda: copy_ledger(data)
    )
    try:
        return ingest.ingest(bucket, warehouse, started_at)
    except ingest.NothingToLoad:
        return empty_frame(spark, schemas.INGESTED_SALE_SCHEMA)


def ingest_json_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSON Lines files into the same schema as CSV files."""
    json_files = Dataset(spark, data_dir).objects().filter(is_inbox_file() & is_json())
    return ingest.ingest_json(
        create_scratch_bucket(spark).restore(json_files),
        create_scratch_warehouse(spark),
    )


def archive_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move inbox files to the processed or error folder, then list the bucket's contents."""
    bucket = create_scratch_bucket(spark).restore(Dataset(spark, data_dir).objects())
    moved_files = ingest.archive_inbox(bucket)
    return (
        bucket.list_files(prefix="")
        .join(moved_files, "path", "left")
        .select(
            "path", F.coalesce("former_path", "path").alias("former_path"), "size_bytes"
        )
    )


def landing_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load end to end into an empty warehouse, and return the union of both marts."""
    data = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    Load(copy_inbox(data), warehouse, data.dimensions()).run()
    return union_marts(warehouse.customer_mart.read(), warehouse.sales_team_mart.read())


def resume_failed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume interrupted loads, and report each file's stored row count, sales total and status."""
    data = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    bucket, _, _ = run_concurrently(
        spark,
        lambda: copy_inbox(data),
        lambda: warehouse.ledger.table.append(data.ledger()),
        lambda: warehouse.sales.add(data.sales()),
    )
    load_result = Load(bucket, warehouse, archive=False).run()

    loaded_files = load_result.select("path", F.lit(True)).toDF(
        "source_file", "loaded_now"
    )
    file_states = get_file_states(warehouse.ledger.read()).withColumnRenamed(
        "file_location", "source_file"
    )
    return (
        warehouse.sales.table.read()
        .groupBy("source_file")
        .agg(F.count("*").alias("sale_rows"), total().alias("total_sales"))
        .join(loaded_files, "source_file", "left")
        .join(file_states, "source_file", "left")
        .fillna({"loaded_now": False})
        .select("source_file", "sale_rows", "total_sales", "loaded_now", "status")
    )


def ledger_register(
    spark: SparkSession, data_dir: str, started_at: datetime = RUN_STARTED_AT
) -> DataFrame:
    """Register each accepted file as started, and return the new ledger rows."""
    data = Dataset(spark, data_dir)
    ledger = copy_ledger(data).ledger
    ledger.register(
        check_headers(read_snapshot_inbox(data.objects())).filter(is_accepted()),
        started_at,
    )
    return ledger.read().filter(F.col("id") > max_id_subquery(data.ledger()))


def ledger_complete(
    spark: SparkSession, data_dir: str, finished_at: datetime = RUN_FINISHED_AT
) -> DataFrame:
    """Mark the registered inbox files as completed, and return every file's state."""
    data = Dataset(spark, data_dir)
    ledger = copy_ledger(data).ledger
    ledger.complete(data.objects().filter(is_inbox_file()), finished_at)
    return get_file_states(ledger.read())
