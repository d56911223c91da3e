"""End-to-end CLI tests, from argument parsing to exit code."""

import re
from pathlib import Path

import pytest

from tests.support import (
    csv_file,
    csv_line,
    read_files,
    collect_rows,
    make_sales_df,
    write_files,
)
from tillbook.cli import main
from tillbook.jobs.release import ReleaseStore
from tillbook.jobs.warehouse import Warehouse
from tillbook.plans.catalogue import PLANS
from tillbook.sources.dataset import Dataset

pytestmark = pytest.mark.usefixtures("spark")


def run(*words, **options):
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    return main([*words, *flags])


@pytest.fixture
def places(tmp_path):
    bucket = write_files(
        tmp_path / "bucket", {"sales_data/a.csv": csv_file(csv_line())}
    )
    return {"bucket": bucket, "warehouse": str(tmp_path / "warehouse")}


def test_ingest_writes_sales_and_fails_on_empty_inbox(spark, places, tmp_path):
    assert run("ingest", **places, output=tmp_path / "out", format="json") == 0
    assert spark.read.json(str(tmp_path / "out")).count() == 1
    assert run("archive", bucket=places["bucket"]) == 0
    assert run("ingest", **places) == 1


def test_rebuild_populates_marts_from_imported_sales(spark, places, awkward_dir):
    warehouse = Warehouse(spark, places["warehouse"])
    warehouse.sales.add(make_sales_df(spark, {}, {"sales_date": None}))
    assert run("rebuild", warehouse=places["warehouse"], data=awkward_dir) == 0
    for mart in (warehouse.customer_mart, warehouse.sales_team_mart):
        assert mart.table.months() == {0, 202401}


def test_snapshot_and_export_write_partitions_after_inventory_load(
    spark, places, awkward_dir, tmp_path
):
    write_files(tmp_path / "bucket", {"sales_data/unlisted.csv": csv_file(csv_line())})
    spark.sql("SELECT 'sales_data/a.csv' AS path").write.parquet(
        str(tmp_path / "inventory")
    )
    assert (
        run("load", **places, data=awkward_dir, inventory=tmp_path / "inventory") == 0
    )
    common_options = {"warehouse": places["warehouse"], "output": tmp_path / "out"}
    assert run("snapshot", **common_options, run_time="1970-01-01T00:00:01Z") == 0
    assert run("export", **common_options) == 0
    for partition_dir in (
        "customer_data_mart/snapshot_ms=1000",
        "sales_team_data_mart/snapshot_ms=1000",
        "sales_month=2024-01/store_id=10",
    ):
        assert collect_rows(
            spark.read.parquet(f"{tmp_path}/out/{partition_dir}"), "total_sales"
        ) == [(10,)]


def test_load_rollback_preserves_published_release(
    spark, places, awkward_dir, tmp_path, capsys
):
    warehouse_options = {"warehouse": places["warehouse"]}
    releases_dir = str(tmp_path / "releases")
    assert run("load", **places, data=awkward_dir, run_time="2024-03-01T06:00Z") == 0
    assert (
        run(
            "release",
            **warehouse_options,
            output=releases_dir,
            run_time="1970-01-01T00:00:01Z",
        )
        == 0
    )
    assert capsys.readouterr().out == "1000\n"

    rollback_options = {
        **warehouse_options,
        "data": awkward_dir,
        "output": tmp_path / "corrections",
    }
    rollback_options |= {"until": "2024-03-02T00:00Z", "run_time": "2024-03-03T00:00Z"}
    with pytest.raises(SystemExit):
        run("roll-back", **rollback_options, since="2024-03-01")
    assert run("roll-back", **rollback_options, since="2024-03-01T07:00+01:00") == 0
    warehouse = Warehouse(spark, places["warehouse"])
    assert (
        warehouse.sales.table.read().count()
        == warehouse.customer_mart.read().count()
        == 0
    )
    assert collect_rows(warehouse.ledger.read(), "status") == [("A",), ("A",), ("I",)]
    released_df = ReleaseStore(spark, releases_dir).read(1000, "customer_data_mart")
    assert collect_rows(released_df, "total_sales") == [(10,)]


def test_compact_prints_compacted_directories(spark, places, capsys):
    stored_sales = Warehouse(spark, places["warehouse"]).sales
    for _ in range(2):
        stored_sales.add(make_sales_df(spark, {}))
    assert run("compact", warehouse=places["warehouse"], max_folders=1) == 0
    assert (
        capsys.readouterr().out.count("part=202401")
        == stored_sales.table.read().count()
        == 2
    )


def test_watch_polls_once_by_default(places, awkward_dir):
    assert run("watch", **places, data=awkward_dir) == 0
    assert list(read_files(places["bucket"])) == ["sales_data_processed/a.csv"]


def test_protect_requires_secrets_and_round_trips_with_restore(
    spark, awkward_dir, tmp_path, monkeypatch
):
    encrypted_dir = tmp_path / "sealed"
    decrypted_dir = tmp_path / "clear"
    # Dummy secrets for this test only.
    monkeypatch.setenv("TILLBOOK_PASSPHRASE", "made-up passphrase")
    monkeypatch.setenv("TILLBOOK_IV", "made-up iv bytes")
    with pytest.raises(ValueError, match="salt"):
        run("protect", data=awkward_dir, output=encrypted_dir)
    monkeypatch.setenv("TILLBOOK_SALT", "made-up salt")
    assert run("protect", data=awkward_dir, output=encrypted_dir) == 0
    assert (
        run(
            "restore",
            table=encrypted_dir,
            report=tmp_path / "report",
            output=decrypted_dir,
        )
        == 0
    )
    original_df = Dataset(spark, awkward_dir).customers()
    assert collect_rows(
        spark.read.parquet(str(decrypted_dir)), "address"
    ) == collect_rows(original_df, "address")


def test_plans_are_listed_and_run(small_dir, capsys):
    assert run("plans") == 0
    assert len(capsys.readouterr().out.splitlines()) == len(PLANS)
    assert run("run", "batch_summary", data=small_dir) == 0
    assert "listed_files" in capsys.readouterr().out


def test_every_plan_is_documented():
    text = (Path(__file__).parents[1] / "docs" / "plans.md").read_text()
    assert re.findall(r"^\| `(\w+)` \|", text, re.MULTILINE) == list(PLANS)
