"""Post-load mart corrections: backfills for late-arriving customers and load rollbacks."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.dimensions import Dimensions
from tillbook.functions.dates import truncate_to_seconds
from tillbook.jobs.warehouse import Warehouse
from tillbook.operators import ledger, marts
from tillbook.operators.enrich import join_dimension, filter_known_keys
from tillbook.operators.joins import join_lookup, join_null_safe
from tillbook.runtime import materialize, run_concurrently
from tillbook.sources.files import FolderTable
from tillbook.sources.monthly import MonthlyTable

CORRECTION_SCHEMA = schemas.build_schema(
    mart=schemas.STRING,
    store_id=schemas.LONG,
    person_id=schemas.LONG,
    sales_month=schemas.STRING,
    change=schemas.STRING,
    old_total=schemas.TOTAL,
    new_total=schemas.TOTAL,
    old_incentive=schemas.TOTAL,
    new_incentive=schemas.TOTAL,
)


class CustomerBackfill:
    """Holds sales with unknown customers and backfills the marts when those customers arrive.

    The known ``customers`` and the ``held`` sales are stored under ``location``. Each step is
    idempotent per ``step_name``: rerunning it, even after a failure, never drops or duplicates data.
    """

    def __init__(self, warehouse: Warehouse, location: str, dimensions: Dimensions):
        spark = warehouse.spark
        date_col = F.col("sales_date")
        self.customers = FolderTable(
            spark, f"{location}/customers", schemas.CUSTOMER_SCHEMA
        )
        self.held = MonthlyTable(
            spark, f"{location}/held_sales", schemas.STORED_SALE_SCHEMA, date_col
        )
        self._warehouse = warehouse
        self._dimensions = dimensions

    def take_in(self, sales: DataFrame, step_name: str) -> None:
        """Merge matched sales into the marts and hold those where only the customer is unknown."""
        dimensions = self._merge(sales, step_name)
        unmatched_df = join_dimension(
            sales, dimensions.keys("customer_id"), "customer_id", "left_anti"
        )
        pending_df = filter_known_keys(
            unmatched_df, dimensions, "store_id", "sales_person_id"
        )
        self.held.current().update(pending_df, step=(step_name, 0))

    def release(self, new_customers: DataFrame, step_name: str) -> DataFrame:
        """Store new customers, move their held sales into the marts and return those sales."""
        self.customers.append_missing(new_customers, "customer_id")
        held_version = self.held.current()
        customer_ids = new_customers.select("customer_id")
        matched_df = join_dimension(
            held_version.read(held_version.parts()),
            customer_ids,
            "customer_id",
            "left_semi",
        )
        self._merge(matched_df, step_name)
        months = held_version.parts_of(matched_df)
        remaining_df = join_dimension(
            held_version.read(months), customer_ids, "customer_id", "left_anti"
        )
        held_version.update(remaining_df, months, (step_name, 0))
        return matched_df

    def _merge(self, sales: DataFrame, step_name: str) -> Dimensions:
        dimensions = replace(self._dimensions, customers=self.customers.read())
        target_marts = (self._warehouse.customer_mart, self._warehouse.sales_team_mart)
        merge_tasks = [
            partial(mart.merge, sales, dimensions, step_name) for mart in target_marts
        ]
        run_concurrently(self._warehouse.spark, *merge_tasks)
        return dimensions


def roll_back(
    warehouse: Warehouse,
    dimensions: Dimensions,
    period: tuple[datetime, datetime],
    run_time: datetime,
    report_location: str,
) -> DataFrame:
    """Roll back every file with a load in ``period`` (end exclusive) and mark it for reload.

    Returns the mart corrections written to ``report_location``. Only the affected months are
    recomputed. The files' sales are deleted last, so an interrupted rollback finds the same files
    again; retry it with the same ``run_time``.
    """
    table = warehouse.sales.table
    loaded_at = F.col("loaded_at")
    run_time = truncate_to_seconds(run_time)
    version = table.current()
    is_faulty = F.bool_or((loaded_at >= period[0]) & (loaded_at < period[1])).alias(
        "is_faulty"
    )
    sales_by_file = version.read(version.parts()).groupBy("source_file")
    file_summary_df = sales_by_file.agg(
        is_faulty, F.collect_set(table.month).alias("months")
    )
    faulty_files = materialize(file_summary_df.filter("is_faulty"), "withdrawn-files")
    months = {
        month
        for (month,) in faulty_files.select(F.explode("months")).distinct().collect()
    }
    remaining_df = join_lookup(
        version.read(months), faulty_files, ["source_file"], "left_anti"
    )
    staged_sales = version.draft_copy(remaining_df)

    corrections = MonthlyTable(
        warehouse.spark, report_location, CORRECTION_SCHEMA, F.col("sales_month")
    )
    target_marts = (warehouse.customer_mart, warehouse.sales_team_mart)
    before_df = marts.union_marts(*[mart.read(months) for mart in target_marts])
    after_df = marts.union_marts(
        marts.customer_mart(staged_sales.rows, dimensions),
        marts.sales_team_mart(
            staged_sales.rows, dimensions, warehouse.sales_team_mart.scheme
        ),
    )
    corrections.current().update(
        _diff_marts(before_df, after_df), step=(run_time.isoformat(), 0)
    )
    rebuild_tasks = [
        partial(mart.rebuild, staged_sales.rows, dimensions, months)
        for mart in target_marts
    ]
    run_concurrently(warehouse.spark, *rebuild_tasks)

    is_from_this_run = ledger.has_status(ledger.REGISTERED) & (
        F.col("created_date") == run_time
    )
    paths = faulty_files.select(F.col("source_file").alias("path"))
    file_states = ledger.get_file_states(
        ledger.prefilter_events_for_files(paths, warehouse.ledger.read())
    )
    registered_paths = file_states.filter(is_from_this_run).select(
        F.col("file_location").alias("path")
    )
    warehouse.ledger.register(
        paths.join(registered_paths, "path", "left_anti"), run_time
    )
    version.commit([staged_sales], replacing=months)
    return corrections.read()


def _diff_marts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    measures = F.struct(F.col("total_sales").alias("total"), "incentive")
    old_df = before_df.select(*marts.MART_UNION_KEY, measures.alias("old"))
    new_df = after_df.select(*marts.MART_UNION_KEY, measures.alias("new"))
    changed_df = join_null_safe(old_df, new_df, marts.MART_UNION_KEY, "left").filter(
        ~F.equal_null("old", "new")
    )
    amount_columns = {
        name: F.col(name.replace("_", ".")) for name in CORRECTION_SCHEMA.names[-4:]
    }
    change_type = F.when(F.isnull("new"), "deleted").otherwise("updated")
    return changed_df.withColumns({"change": change_type, **amount_columns})
