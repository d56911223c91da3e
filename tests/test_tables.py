"""Tests for table storage: file formats, save modes, versioned commits and compaction."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import make_df, collect_rows, make_sales_df
from tillbook import schemas
from tillbook.jobs.warehouse import StoredSales
from tillbook.sources.files import FolderTable
from tillbook.sources.monthly import MonthlyTable, ConcurrentModificationError, Version
from tillbook.storage import Folder

TEXTS = [
    None,
    "",
    " x ",
    '"',
    '""',
    "\\",
    '\\"',
    "a,b",
    "a\rb",
    "a\r\nb",
    "\n",
    "\\N",
    "\0",
    "茶",
]
NOTE_SCHEMA = schemas.build_schema(
    id=schemas.LONG, day=schemas.DATE, text=schemas.STRING
)


def make_notes_df(spark, *rows):
    return make_df(
        spark,
        NOTE_SCHEMA,
        [dict(zip(NOTE_SCHEMA.names, row, strict=False)) for row in rows],
    )


@pytest.fixture
def monthly(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path), NOTE_SCHEMA, F.col("day"))
    table.current().update(
        make_notes_df(spark, (1, "2024-01-05"), (2, "2024-02-05"), (3, None))
    )
    return table


@pytest.mark.parametrize("file_format", ["csv", "json", "orc", "parquet"])
def test_rows_round_trip_in_every_file_format(spark, tmp_path, file_format):
    text_rows = [{"product_name": text, "additional_column": text} for text in TEXTS]
    sales_df = make_sales_df(
        spark, *text_rows, {"loaded_at": "2024-01-01 00:00:00.123456"}
    )
    table = FolderTable(
        spark, str(tmp_path / "t"), schemas.STORED_SALE_SCHEMA, file_format
    )
    table.write(sales_df)
    assert collect_rows(table.read()) == collect_rows(sales_df)


def test_save_modes(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path / "t"), NOTE_SCHEMA)
    assert table.read().count() == 0
    for note_id, mode in enumerate(["append", "overwrite", "append", "ignore"]):
        table.write(make_notes_df(spark, (note_id,)), mode)
    with pytest.raises(AnalysisException):
        table.write(make_notes_df(spark, (9,)))
    assert collect_rows(table.read(), "id") == [(1,), (2,)]


def test_append_missing_respects_duplicate_counts(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path / "t"), NOTE_SCHEMA)
    table.append_missing(make_notes_df(spark, (1,), (2,)), "id")
    table.append_missing(make_notes_df(spark, (1,), (1,), (3,)), "id")
    assert collect_rows(table.read(), "id") == [(1,), (1,), (2,), (3,)]


def test_update_overwrites_or_clears_only_specified_partitions(spark, monthly):
    snapshot_df = monthly.read()
    version = monthly.current().update(
        make_notes_df(spark, (4, "2024-02-09"), (5, None)), [202401, 202402]
    )
    assert version.changed == [0, 202401, 202402]
    assert monthly.months() == {0, 202402}
    assert collect_rows(monthly.read(), "id") == [(3,), (4,), (5,)]
    assert collect_rows(monthly.read([202402]), "id") == [(4,)]
    assert collect_rows(snapshot_df, "id") == [(1,), (2,), (3,)]


def test_update_is_idempotent_per_step(spark, monthly):
    for step in (("a", 1), ("b", 1), ("a", 1), ("a", 0)):
        version = monthly.current().update(
            make_notes_df(spark, (4, "2024-03-01")), step=step
        )
        assert version.changed == [202403]
    assert monthly.read([202403]).count() == 2


def test_commits_reuse_single_pointer_file_without_directory_listing(
    monthly, tmp_path, monkeypatch
):
    files_before = sorted(tmp_path.rglob("*"))
    monkeypatch.delattr(Folder, "matches")
    for _ in range(100):
        monthly.current().commit([])
    monthly.current().commit([], replacing=[0])
    assert monthly.months() == {202401, 202402}
    assert sorted(tmp_path.rglob("*")) == files_before


def test_pointer_file_is_replaced_on_hadoop_only_file_system(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.own.link./tables", tmp_path.as_uri()
    )
    folder = Folder(spark, "viewfs://own/tables")
    for text in ("first", "second"):
        folder.replace("pointer", text)
        assert folder.read("pointer") == text
    assert folder.matches("*") == ["pointer"]


def test_commit_on_stale_version_raises_without_data_loss(spark, monthly):
    stale_version = monthly.current()
    monthly.current().update(make_notes_df(spark, (4, "2024-01-09")))
    with pytest.raises(ConcurrentModificationError):
        stale_version.update(stale_version.read([202401]), replacing=[202401])
    assert collect_rows(monthly.read([202401]), "id") == [(1,), (4,)]


def test_staged_write_is_not_visible_until_committed(spark, monthly):
    version = monthly.current()
    staged = version.draft(
        make_notes_df(spark, (4, "2024-01-09"), (5, "2024-01-09")), F.col("id") == 5
    )
    assert monthly.read().count() == 3
    version.commit([staged])
    assert collect_rows(monthly.read([202401]), "id") == [(1,), (4,)]
    assert collect_rows(staged.set_aside, "id") == [(5,)]


@pytest.mark.parametrize("months", [30, 110])
def test_stored_sales_writes_use_concurrent_output_writers(
    spark, tmp_path, monkeypatch, months
):
    days = [date(2010 + n // 12, n % 12 + 1, 1) for n in range(months)]
    history = [
        {"sales_date": day, "source_file": name} for name in "aab" for day in days
    ]
    sales = StoredSales(spark, str(tmp_path))
    staged_reload = sales.table.current().draft(make_sales_df(spark, history[-1]))
    original_write, writer_limits = Version._write, []

    def spy_write(version, df):
        config_key = "spark.sql.maxConcurrentOutputFileWriters"
        writer_limits.append(
            (df.sparkSession.conf.get(config_key), spark.conf.get(config_key))
        )
        return original_write(version, df.coalesce(1))

    monkeypatch.setattr(Version, "_write", spy_write)
    assert len(sales.add(make_sales_df(spark, *history))) == months
    sales.replace_files(spark.sql("SELECT 'b' AS path"), staged_reload)
    assert writer_limits == [("100", "0")] * 2
    actual = collect_rows(sales.table.read(), "source_file", "sales_date")
    assert actual == sorted([*(("a", day) for day in days * 2), ("b", days[-1])])


def test_compaction_preserves_rows_and_returns_obsolete_directories(spark, tmp_path):
    sales = StoredSales(spark, str(tmp_path))
    sales.add(make_sales_df(spark, {}, {"sales_date": None}))
    sales.add(make_sales_df(spark, {"total_cost": 7}))
    rows_before = collect_rows(sales.table.read())
    assert [path.rpartition("/")[2] for path in sales.compact()] == ["part=202401"] * 2
    assert collect_rows(sales.table.read()) == rows_before
