"""Reports on the bucket snapshot and the file ledger. None of them move files."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.paths import is_inbox_file
from tillbook.operators import csv_lines, deliveries, headers, ledger
from tillbook.plans.loads import create_scratch_warehouse
from tillbook.runtime import materialize
from tillbook.sources.bucket import read_snapshot_inbox
from tillbook.sources.dataset import Dataset


def validate_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each inbox file's extension and header, and record the rejected files."""
    checked_files = materialize(
        _check_inbox_headers(spark, data_dir).drop("text"), "checked-files"
    )
    create_scratch_warehouse(spark).rejected_files.append(
        headers.rejected_files(checked_files)
    )
    return headers.build_header_report(checked_files)


def union_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid sales from all header layouts, as a dry run that writes nothing."""
    return csv_lines.valid_sales(_parse_inbox_lines(spark, data_dir))


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines from accepted files, with the rejection reason."""
    quarantine = create_scratch_warehouse(spark).rejected_lines
    quarantine.append(csv_lines.rejected_lines(_parse_inbox_lines(spark, data_dir)))
    return quarantine.read()


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivery's files and lines by outcome, and report whether it is ready to load."""
    return deliveries.summarise_delivery(_check_inbox_headers(spark, data_dir))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each accepted file's column types to detect schema mismatches."""
    return deliveries.infer_file_column_types(_check_inbox_headers(spark, data_dir))


def header_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: each header layout's data volume and first and last seen times."""
    return deliveries.summarise_header_layouts(_check_inbox_headers(spark, data_dir))


def extra_column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by the names and values of extra columns, such as the payment mode."""
    return deliveries.summarise_extra_columns(_check_inbox_headers(spark, data_dir))


def duplicate_file_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with duplicate content, which would be double-counted in the marts."""
    return deliveries.find_duplicate_files(Dataset(spark, data_dir).objects())


def load_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored row counts and totals against each accepted inbox file."""
    sales = Dataset(spark, data_dir).sales()
    return deliveries.load_completeness(_check_inbox_headers(spark, data_dir), sales)


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that the next run must load, oldest first."""
    return ledger.build_load_queue(
        _check_inbox_headers(spark, data_dir), Dataset(spark, data_dir).ledger()
    )


def ledger_unfinished(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inbox files that were registered but never completed, indicating a failed run."""
    data = Dataset(spark, data_dir)
    return ledger.find_unfinished_files(
        data.objects().filter(is_inbox_file()), data.ledger()
    )


def ledger_daily_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily run counts, load durations, and registered, retried and completed files."""
    return ledger.summarise_daily_activity(Dataset(spark, data_dir).ledger())


def ledger_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger with sales, flagging unrecorded, unfinished, empty or reloaded files."""
    data = Dataset(spark, data_dir)
    return ledger.reconcile_with_sales(data.ledger(), data.sales())


def _check_inbox_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return headers.check_headers(
        read_snapshot_inbox(Dataset(spark, data_dir).objects())
    )


def _parse_inbox_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lines.parse_text(
        deliveries.get_accepted_text_blocks(_check_inbox_headers(spark, data_dir))
    )
