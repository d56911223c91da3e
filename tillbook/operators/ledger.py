"""The file ledger: an append-only log where each file's highest-id event is its current state."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.dates import utc_date, truncate_to_seconds
from tillbook.functions.paths import base_name, is_csv
from tillbook.operators.headers import is_accepted
from tillbook.operators.joins import fits_broadcast, join_null_safe
from tillbook.operators.ranking import number_rows
from tillbook.runtime import get_task_slots

REGISTERED = "A"
FINISHED = "I"


def has_status(status: str) -> Column:
    """Return a null-safe predicate for an exact status match; a null status yields false."""
    return F.col("status").eqNullSafe(status)


def get_file_states(ledger: DataFrame) -> DataFrame:
    """Return the latest event and the ``events`` count for each file location."""
    state_columns = ("file_name", "created_date", "updated_date", "status")
    return (
        ledger.filter(F.col("file_location").isNotNull())
        .groupBy("file_location")
        .agg(
            *[F.max_by(name, "id").alias(name) for name in state_columns],
            F.count("*").alias("events")
        )
    )


def prefilter_events_for_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Filter the ledger to ``files`` if they can be broadcast, to avoid shuffling all of it."""
    locations = files.select(F.col("path").alias("file_location"))
    if not fits_broadcast(locations):
        return ledger
    return ledger.join(F.broadcast(locations), "file_location", "left_semi")


def find_unfinished_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the CSV ``files`` still in the registered state, which indicates a failed run."""
    started_at = F.when(has_status(REGISTERED), F.col("created_date"))
    return (
        ledger.groupBy(F.col("file_location").alias("path"))
        .agg(
            F.max_by("status", "id").alias("status"),
            F.count_if(has_status(REGISTERED)).alias("attempts"),
            F.min(started_at).alias("first_started"),
            F.max(started_at).alias("last_started"),
        )
        .filter(has_status(REGISTERED))
        .join(files.filter(is_csv()).select("path"), "path", "left_semi")
        .withColumn("file_name", base_name("path"))
        .select("path", "file_name", "attempts", "first_started", "last_started")
    )


def with_state(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add each file's ``status`` and ``events`` count; both are null if it is not in the ledger."""
    return files.join(_states_by_path(ledger), "path", "left")


def is_pending() -> Column:
    """Return a predicate for accepted files that have not finished loading."""
    return is_accepted() & ~has_status(FINISHED)


def build_load_queue(checked_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return pending files, labelled ``new`` or ``retry`` and numbered oldest upload first."""
    reason = F.when(F.col("events").isNull(), "new").otherwise("retry")
    pending_files = (
        with_state(checked_files, ledger)
        .filter(is_pending())
        .select("path", reason.alias("reason"), "size_bytes", "modified_at")
    )
    return number_rows(pending_files, ["modified_at", "path"], "queue_position").drop(
        "modified_at"
    )


def build_registration_events(files: DataFrame, started_at: datetime) -> DataFrame:
    """Build events, without ids, recording that a run has started loading each of ``files``."""
    return files.select(
        base_name("path").alias("file_name"),
        F.col("path").alias("file_location"),
        F.lit(truncate_to_seconds(started_at)).alias("created_date"),
        F.lit(None).cast(schemas.TIMESTAMP).alias("updated_date"),
        F.lit(REGISTERED).alias("status"),
    )


def build_completion_events(
    files: DataFrame, ledger: DataFrame, finished_at: datetime
) -> DataFrame:
    """Build completion events, without ids, for the ``files`` currently in the registered state."""
    return (
        get_file_states(prefilter_events_for_files(files, ledger))
        .filter(has_status(REGISTERED))
        .join(
            files.select(F.col("path").alias("file_location")),
            "file_location",
            "left_semi",
        )
        .withColumns(
            {
                "updated_date": F.lit(truncate_to_seconds(finished_at)),
                "status": F.lit(FINISHED),
            }
        )
        .drop("events")
    )


def max_id_subquery(ledger: DataFrame) -> Column:
    """Return the maximum id as a scalar subquery, or 0 for an empty ledger."""
    return F.coalesce(ledger.agg(F.max("id")).scalar(), F.lit(0))


def with_new_ids(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Assign unique ids above the ledger's maximum id. Expects one event per file location.

    Ids may have gaps, so events are numbered in parallel in hash buckets with interleaved ids.
    """
    num_buckets = get_task_slots(events.sparkSession)
    bucket = F.pmod(F.xxhash64("file_location"), F.lit(num_buckets))
    row_num = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy("file_location"))
        .cast("long")
    )
    return events.select(
        (max_id_subquery(ledger) + (row_num - 1) * num_buckets + bucket + 1).alias(
            "id"
        ),
        "*",
    )


def summarise_daily_activity(ledger: DataFrame) -> DataFrame:
    """Aggregate runs, events, retries and load times by the run's UTC start date.

    A retry is any registration of a file after its first. Load time is measured from run start to
    file completion, in whole seconds; null and negative durations are ignored.
    """
    events = ledger.withColumn("run_date", utc_date("created_date"))
    is_attempt = has_status(REGISTERED) & F.col("file_location").isNotNull()
    counts = events.groupBy("run_date").agg(
        F.count_distinct("created_date").alias("runs"),
        F.count_if(has_status(REGISTERED)).alias("registered"),
        F.count_if(has_status(FINISHED)).alias("finished"),
        F.count_if(~has_status(REGISTERED) & ~has_status(FINISHED)).alias(
            "other_events"
        ),
        F.count_if(is_attempt).alias("attempts"),
    )
    first_attempts = (
        events.filter(is_attempt)
        .groupBy("file_location")
        .agg(F.min_by("run_date", "id").alias("run_date"))
        .groupBy("run_date")
        .agg(F.count("*").alias("first_attempts"))
    )
    with_retries = (
        join_null_safe(counts, first_attempts, ["run_date"], "left")
        .withColumn(
            "retries", F.col("attempts") - F.coalesce("first_attempts", F.lit(0))
        )
        .drop("attempts", "first_attempts")
    )
    return join_null_safe(
        with_retries, _compute_load_time_percentiles(events), ["run_date"], "left"
    )


def reconcile_with_sales(ledger: DataFrame, sales: DataFrame) -> DataFrame:
    """Reconcile each file's ledger state with its stored sales and classify any discrepancy."""
    stored_counts = sales.groupBy(F.col("source_file").alias("path")).agg(
        F.count("*").alias("stored_rows"), F.count_distinct("loaded_at").alias("loads")
    )
    finding = (
        F.when(F.col("events").isNull(), "not_in_ledger")
        .when(~has_status(FINISHED), "unfinished")
        .when(F.col("stored_rows") == 0, "no_rows")
        .when(F.col("loads") > 1, "loaded_again")
        .otherwise("ok")
    )
    return (
        _states_by_path(ledger)
        .join(stored_counts, "path", "full")
        .fillna(0, ["stored_rows", "loads"])
        .select("path", "status", "stored_rows", "loads", finding.alias("finding"))
    )


def _states_by_path(ledger: DataFrame) -> DataFrame:
    return get_file_states(ledger).select(
        F.col("file_location").alias("path"), "status", "events"
    )


def _compute_load_time_percentiles(events: DataFrame) -> DataFrame:
    """Compute exact percentiles from a histogram to avoid sorting a day's events in one task."""
    seconds = F.unix_seconds("updated_date") - F.unix_seconds("created_date")
    day_window = Window.partitionBy("run_date")
    histogram = (
        events.filter(has_status(FINISHED) & (seconds >= 0))
        .groupBy("run_date", seconds.alias("seconds"))
        .count()
        .withColumn("so_far", F.sum("count").over(day_window.orderBy("seconds")))
        .withColumn("in_all", F.sum("count").over(day_window))
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("so_far") * 100 >= F.col("in_all") * percent, F.col("seconds"))
        )

    return histogram.groupBy("run_date").agg(
        percentile(50).alias("median_seconds"),
        percentile(95).alias("p95_seconds"),
        F.max("seconds").alias("max_seconds"),
    )
