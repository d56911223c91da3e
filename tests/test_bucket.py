"""Tests for listing, reading and moving files in a bucket."""

import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.support import make_df, read_files, collect_rows, write_files
from tillbook import schemas
from tillbook.functions.paths import INBOX_PREFIX, PROCESSED_PREFIX
from tillbook.sources.bucket import Bucket

FILES = {path: text for path, text in awkward.FILES.items() if not path.endswith("/")}


@pytest.mark.parametrize("folders_per_walk", [1, 3, 64])
def test_listing_finds_hidden_empty_and_nested_files(spark, tmp_path, folders_per_walk):
    files_df = Bucket(spark, write_files(tmp_path, FILES)).list_files(
        INBOX_PREFIX, folders_per_walk
    )
    expected = [
        (path, len(text.encode()))
        for path, text in FILES.items()
        if path.startswith(INBOX_PREFIX)
    ]
    assert collect_rows(files_df, "path", "size_bytes") == sorted(expected)


def test_move_from_inbox_can_be_retried_after_partial_move(spark, tmp_path):
    files = {
        "sales_data/x/a.csv": "waiting",
        "sales_data_processed/b.csv": "moved already",
    }
    paths = [{"path": "sales_data/x/a.csv"}, {"path": "sales_data/b.csv"}]
    bucket = Bucket(spark, write_files(tmp_path, files))
    bucket.move_from_inbox(
        make_df(spark, schemas.LISTED_FILE_SCHEMA, paths), F.lit(PROCESSED_PREFIX)
    )
    assert read_files(tmp_path) == {
        "sales_data_processed/x/a.csv": "waiting",
        "sales_data_processed/b.csv": "moved already",
    }
