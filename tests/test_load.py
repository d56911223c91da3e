"""Tests for the ingest and load jobs, including interruptions between steps."""

import logging

import pytest
from tests.support import (
    csv_file,
    csv_line,
    utc_datetime,
    run_sql,
    collect_rows,
)
from tillbook.operators.ledger import get_file_states
from tillbook.plans import loads
from tillbook.plans.shared_sql import CHECKED_FILES_CTE

NOW = utc_datetime("2024-03-01 06:00:00.6")
# The malformed lines are synthetic test data.
DELIVERY = {
    "sales_data/a.csv": csv_file(csv_line(), csv_line(), "cut off", "cut off"),
    "sales_data/x/a.csv": csv_file(csv_line(sales_date="2024-02-01", total_cost=700)),
    "sales_data/notes.txt": "hello",
}


def get_file_statuses(warehouse):
    return dict(
        collect_rows(
            get_file_states(warehouse.ledger.read()), "file_location", "status"
        )
    )


def test_registration_appends_one_row_per_valid_file(spark, awkward_dir):
    new_entries_df = loads.ledger_register(spark, awkward_dir)
    valid_files_sql = f"WITH {CHECKED_FILES_CTE} SELECT path FROM checked WHERE verdict = 'accepted' ORDER BY 1"
    columns = ("file_location", "file_name", "created_date", "updated_date", "status")
    assert collect_rows(new_entries_df, *columns) == [
        (path, path.rpartition("/")[2], utc_datetime("2025-02-10 06:00"), None, "A")
        for (path,) in run_sql(awkward_dir, valid_files_sql)
    ]
    ids = collect_rows(new_entries_df, "id")
    assert len(set(ids)) == len(ids)
    assert ids[:1] > run_sql(awkward_dir, "SELECT max(id) FROM file_ledger")
