"""Tests for streaming jobs: per-batch updates, out-of-order data and recovery after a failure."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests import awkward
from tests.stops import stopping_after
from tests.support import (
    DEFAULT_SALE,
    arrow_table,
    assert_matches_sql,
    utc_datetime,
    collect_rows,
)
from tillbook import schemas
from tillbook.plans import streams_sql
from tillbook.sources.dataset import TABLE_SCHEMAS, Dataset
from tillbook.storage import Folder
from tillbook.streaming.daily_sales import DailySalesStream
from tillbook.streaming.marts import CustomerMartStream, IncentiveLeaderboardStream
from tillbook.streaming.overdue import OverdueFileStream
from tillbook.streaming.spells import CustomerSessionStream


class FileStreamSource:
    """A source directory for a streaming job, with one Parquet file written per batch."""

    def __init__(self, job, tmp_path, schema=schemas.STORED_SALE_SCHEMA):
        self.job = job
        self.schema = schema
        self.folder = tmp_path / "feed"
        self.folder.mkdir()

    def deliver(self, rows):
        file_name = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(arrow_table(self.schema, rows), self.folder / file_name)
        self.job.catch_up(
            self.job.spark.readStream.schema(self.schema).parquet(str(self.folder))
        )
        return self.job.read()

    def sell(self, *overrides):
        return self.deliver([{**DEFAULT_SALE, **override} for override in overrides])


@pytest.mark.parametrize(
    ("kind", "table", "sql"),
    [
        (CustomerMartStream, "sales_history", streams_sql.STREAM_CUSTOMER_MART),
        (
            IncentiveLeaderboardStream,
            "sales_history",
            streams_sql.STREAM_INCENTIVE_LEADERS,
        ),
        (DailySalesStream, "sales_history", streams_sql.STREAM_STORE_DAILY_SALES),
        (CustomerSessionStream, "sales_history", streams_sql.STREAM_CUSTOMER_SPELLS),
        (OverdueFileStream, "file_ledger", streams_sql.STREAM_OVERDUE_FILES),
    ],
    ids=["customer_mart", "incentive_board", "daily_sales", "spells", "overdue_files"],
)
def test_handles_unordered_batches_and_crash_after_write(
    spark, awkward_dir, tmp_path, kind, table, sql
):
    needs_dimensions = kind in (CustomerMartStream, IncentiveLeaderboardStream)
    job_args = [Dataset(spark, awkward_dir).dimensions()] if needs_dimensions else []
    source = FileStreamSource(
        kind(spark, str(tmp_path / "job"), *job_args), tmp_path, TABLE_SCHEMAS[table]
    )
    rows = awkward.tables()[table]
    random.Random(0).shuffle(rows)

    source.deliver(rows[0::3])
    with stopping_after(Folder, "replace"):
        source.deliver(rows[1::3])
    assert_matches_sql(source.deliver(rows[2::3]).toArrow(), sql, awkward_dir)


def test_return_promotes_seller_with_no_new_sales_to_leader(
    spark, tmp_path, dimensions
):
    source = FileStreamSource(
        IncentiveLeaderboardStream(spark, str(tmp_path / "job"), dimensions), tmp_path
    )
    leaderboard_df = source.sell(
        {"total_cost": 300}, {"sales_person_id": 101, "total_cost": 200}
    )
    assert collect_rows(leaderboard_df, "sales_person_id", "incentive") == [(100, 3)]
    assert collect_rows(
        source.sell({"total_cost": -150}), "sales_person_id", "incentive"
    ) == [(101, 2)]


def test_reload_retracts_previous_load_from_all_months(spark, tmp_path):
    source = FileStreamSource(DailySalesStream(spark, str(tmp_path / "job")), tmp_path)
    reloaded_sale = {"sales_date": "2024-02-01", "loaded_at": "2024-02-02"}
    assert source.sell({}, {"sales_date": None}).count() == 2
    assert collect_rows(source.sell(reloaded_sale)) == [
        (10, date(2024, 2, 1), 1, 1, 2, 10)
    ]
    assert collect_rows(source.sell({}, reloaded_sale)) == [
        (10, date(2024, 2, 1), 2, 1, 4, 20)
    ]


def test_late_arriving_sale_merges_two_sessions(spark, tmp_path):
    source = FileStreamSource(
        CustomerSessionStream(spark, str(tmp_path / "job")), tmp_path
    )
    days = ["2024-01-01", "2024-03-01", "2024-04-01"]
    assert source.sell(*[{"sales_date": day} for day in days]).count() == 3
    assert collect_rows(source.sell({"sales_date": "2024-01-31"})) == [
        (1, date(2024, 1, 1), date(2024, 3, 1), 3, 30),
        (1, date(2024, 4, 1), date(2024, 4, 1), 1, 10),
    ]


def test_on_time_completion_clears_alert_for_matching_attempt_only(spark, tmp_path):
    source = FileStreamSource(
        OverdueFileStream(spark, str(tmp_path / "job")), tmp_path, schemas.LEDGER_SCHEMA
    )
    first_attempt = {
        "file_location": "a.csv",
        "created_date": "2024-01-31 06:00",
        "status": "A",
    }
    retry = {**first_attempt, "created_date": "2024-02-01 06:00"}
    assert source.deliver([first_attempt, retry]).count() == 2
    alerts_df = source.deliver(
        [{**retry, "status": "I", "updated_date": "2024-02-01 07:00"}]
    )
    assert [
        (ts.month, alert)
        for ts, alert in collect_rows(alerts_df, "created_date", "alert")
    ] == [(1, "never_finished")]


def test_in_progress_file_alerts_only_after_deadline_without_state_store(
    spark, tmp_path
):
    job = OverdueFileStream(spark, str(tmp_path / "job"))
    event = {
        "file_location": "a.csv",
        "created_date": "2024-01-31 06:00",
        "status": "A",
    }
    FileStreamSource(job, tmp_path, schemas.LEDGER_SCHEMA).deliver([event])
    assert job.read(as_of=utc_datetime("2024-01-31 07:00")).count() == 0
    assert job.read(as_of=utc_datetime("2024-01-31 07:00:01")).count() == 1
    assert not (tmp_path / "job" / "checkpoint" / "state").exists()
