"""Command-line interface. Paths and times are arguments; secrets come from environment variables."""

import argparse
import inspect
import logging
import os
import time
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal
from typing import get_args

from pyspark.sql import DataFrame

from tillbook import schemas
from tillbook.dimensions import Dimensions
from tillbook.functions.paths import is_inbox_file
from tillbook.jobs import corrections, ingest, protection, publish
from tillbook.jobs.load import Load, rebuild_marts, utc_now
from tillbook.jobs.release import ReleaseStore
from tillbook.jobs.warehouse import (
    CUSTOMER_MART_TABLE,
    SALES_TEAM_MART_TABLE,
    Warehouse,
)
from tillbook.operators.protect import Cipher
from tillbook.plans.catalogue import PLANS
from tillbook.session import get_or_create_session
from tillbook.sources import relational
from tillbook.sources.bucket import Bucket
from tillbook.sources.database import Database, DatabaseTable
from tillbook.sources.dataset import Dataset
from tillbook.sources.files import FolderTable
from tillbook.streaming.ingest import LandingStream

log = logging.getLogger("tillbook")

SETTING_PARSERS = {
    str: str,
    int: int,
    Decimal: Decimal,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}
LOCATION_HELP = {
    "bucket": "the folder that holds the inbox, sales_data/",
    "warehouse": "the folder of the ledger, the quarantine, the stored sales and the marts",
    "data": "the folder of the source tables, such as dim_customer.parquet",
    "table": "a protected customer table",
    "output": "the folder to write to",
    "report": "a folder for the list of rows that could not be handled",
}
ROLLBACK_TIME_HELP = {
    "since": "the start of the faulty period, with zone",
    "until": "its end, which is excluded",
    "run-time": "stamped on the ledger; give the same to finish a stopped rollback",
}
DATABASE_HELP = "in the database that TILLBOOK_JDBC_URL names"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(options)
    except ingest.NothingToLoad as exc:
        log.error("Nothing to load: %s.", exc)
        return 1
    return 0


def _ingest(options: argparse.Namespace) -> None:
    """Union the valid inbox files into one table; fail if there are none."""
    bucket = Bucket(get_or_create_session(), options.bucket)
    _write_or_show(
        ingest.ingest(bucket, _warehouse(options), options.run_time or utc_now()),
        options,
    )


def _load(options: argparse.Namespace) -> None:
    """Load new and partially processed files, update both marts and archive the files."""
    files = None
    if options.inventory:
        inventory_df = (
            get_or_create_session()
            .read.schema(schemas.LISTED_FILE_SCHEMA)
            .parquet(options.inventory)
        )
        files = inventory_df.filter(is_inbox_file()).dropDuplicates(["path"])
    _build_load_job(
        options, (lambda: options.run_time) if options.run_time else utc_now
    ).run(files)


def _watch(options: argparse.Namespace) -> None:
    """Load files as they arrive, resuming where the previous run stopped."""
    stream = LandingStream(
        _build_load_job(options, utc_now), f"{options.warehouse}/landing_stream"
    )
    stream.poll()
    while options.every:
        time.sleep(options.every)
        stream.poll()


def _archive(options: argparse.Namespace) -> None:
    """Move all inbox files to the processed and error folders, without loading them."""
    ingest.archive_inbox(Bucket(get_or_create_session(), options.bucket))


def _rebuild(options: argparse.Namespace) -> None:
    """Recompute both marts from the stored sales, e.g. after the dimensions have changed."""
    warehouse = Warehouse(get_or_create_session(), options.warehouse)
    rebuild_marts(
        warehouse,
        _dimensions(options),
        options.months or warehouse.sales.table.months(),
    )


def _roll_back(options: argparse.Namespace) -> None:
    """Roll back the files loaded in a period, mark them for reload and report the mart corrections."""
    warehouse = _warehouse(options)
    period = (options.since, options.until)
    corrections.roll_back(
        warehouse, _dimensions(options), period, options.run_time, options.output
    )


def _compact(options: argparse.Namespace) -> None:
    """Compact the small folders of the sales table and print the obsolete folders."""
    for folder in Warehouse(get_or_create_session(), options.warehouse).sales.compact(
        options.max_folders
    ):
        print(folder)


def _publish(options: argparse.Namespace) -> None:
    """Publish both marts to the database at TILLBOOK_JDBC_URL, overwriting the selected months."""
    spark = get_or_create_session()
    database = _get_database()
    warehouse = Warehouse(spark, options.warehouse)
    for name, mart, layout in (
        (CUSTOMER_MART_TABLE, warehouse.customer_mart, publish.CUSTOMER_LAYOUT),
        (SALES_TEAM_MART_TABLE, warehouse.sales_team_mart, publish.SALES_TEAM_LAYOUT),
    ):
        months = options.months or mart.table.months()
        table = DatabaseTable(spark, database, name)
        quarantine = layout.quarantine(spark, f"{options.report}/{name}")
        publish.replace_months_in_database(
            mart.read(months), months, table, quarantine, layout
        )


def _snapshot(options: argparse.Namespace) -> None:
    """Publish a snapshot of each mart to a timestamped folder."""
    spark = get_or_create_session()
    now = options.run_time or utc_now()
    warehouse = Warehouse(spark, options.warehouse)
    for name, mart in (
        ("customer_data_mart", warehouse.customer_mart.read()),
        ("sales_team_data_mart", warehouse.sales_team_mart.read()),
    ):
        publish.Snapshots(spark, f"{options.output}/{name}", mart.schema).publish(
            mart, now
        )


def _release(options: argparse.Namespace) -> None:
    """Publish both marts as one atomic release and print its ID."""
    spark = get_or_create_session()
    now = options.run_time or utc_now()
    print(
        ReleaseStore(spark, options.output).publish(
            Warehouse(spark, options.warehouse), now
        )
    )


def _export(options: argparse.Namespace) -> None:
    """Export seller totals partitioned by month and store, overwriting those partitions."""
    spark = get_or_create_session()
    totals = Warehouse(spark, options.warehouse).sales_team_mart.read(options.months)
    publish.PartitionedSellerMart(spark, options.output).publish_totals(
        totals, options.publication
    )


def _protect(options: argparse.Namespace) -> None:
    """Encrypt customer contact details using TILLBOOK_PASSPHRASE, _SALT and _IV."""
    cipher = _build_cipher(options)
    customers = Dataset(get_or_create_session(), options.data).customers()
    protection.encrypt_contacts(customers, cipher, options.output)


def _restore(options: argparse.Namespace) -> None:
    """Decrypt a table written by the protect command."""
    cipher = _build_cipher(options)
    encrypted_df = (
        get_or_create_session()
        .read.schema(protection.PROTECTED_CUSTOMER_SCHEMA)
        .parquet(options.table)
    )
    _write_or_show(
        protection.decrypt_contacts(encrypted_df, cipher, options.report), options
    )


def _run(options: argparse.Namespace) -> None:
    """Run a plan against a folder of source tables."""
    plan = PLANS[options.plan]
    settings = dict(_parse_setting(plan, assignment) for assignment in options.set)
    if "cipher" in inspect.signature(plan).parameters:
        settings["cipher"] = _build_cipher(options)
    _write_or_show(plan(get_or_create_session(), options.data, **settings), options)


def _plans(options: argparse.Namespace) -> None:
    """List the available plans."""
    for name, plan in PLANS.items():
        print(f"{name:28}{inspect.getdoc(plan).splitlines()[0]}")


def _parse_setting(plan: Callable, assignment: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE`` using the type annotation of the matching plan parameter."""
    name, _, text = assignment.partition("=")
    annotation = inspect.get_annotations(plan).get(name)
    for value_type in get_args(annotation) or [annotation]:
        if value_type in SETTING_PARSERS:
            return name, SETTING_PARSERS[value_type](text)
    raise ValueError(
        f"{plan.__name__} has no setting {name} that can be given as text."
    )


def _zoned_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo is None:
        raise argparse.ArgumentTypeError(
            f"{text} needs a time zone, such as Z or +01:00"
        )
    return timestamp


def _build_load_job(options: argparse.Namespace, clock: Callable[[], datetime]) -> Load:
    bucket = Bucket(get_or_create_session(), options.bucket)
    return Load(bucket, _warehouse(options), _dimensions(options), clock=clock)


def _warehouse(options: argparse.Namespace) -> Warehouse:
    spark = get_or_create_session()
    table_name = options.ledger_table
    ledger = (
        relational.ledger_table(spark, _get_database(), table_name)
        if table_name
        else None
    )
    return Warehouse(spark, options.warehouse, ledger)


def _dimensions(options: argparse.Namespace) -> Dimensions:
    if options.database_dimensions:
        return relational.read_dimensions(get_or_create_session(), _get_database())
    return Dataset(get_or_create_session(), options.data).dimensions()


def _get_database() -> Database:
    credentials = {
        key: _get_secret(f"JDBC_{key.upper()}") for key in ("user", "password")
    }
    return Database(
        _get_secret("JDBC_URL"),
        {key: value for key, value in credentials.items() if value},
    )


def _get_secret(name: str) -> str:
    return os.environ.get(f"TILLBOOK_{name}", "")


def _build_cipher(options: argparse.Namespace) -> Cipher:
    return Cipher(
        _get_secret("PASSPHRASE"),
        _get_secret("SALT"),
        _get_secret("IV"),
        options.cipher_mode,
    )


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output is None:
        df.show(truncate=False)
    else:
        table = FolderTable(df.sparkSession, options.output, df.schema, options.format)
        table.write(df, options.mode)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *locations: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for location in locations:
            subparser.add_argument(
                f"--{location}", required=True, help=LOCATION_HELP[location]
            )
        return subparser

    ingest_parser = add_command("ingest", _ingest, "bucket", "warehouse")
    load_parser = add_command("load", _load, "bucket", "warehouse")
    watch_parser = add_command("watch", _watch, "bucket", "warehouse")
    add_command("archive", _archive, "bucket")
    rebuild_parser = add_command("rebuild", _rebuild, "warehouse")
    rollback_parser = add_command("roll-back", _roll_back, "warehouse", "output")
    compact_parser = add_command("compact", _compact, "warehouse")
    publish_parser = add_command("publish", _publish, "warehouse", "report")
    snapshot_parser = add_command("snapshot", _snapshot, "warehouse", "output")
    release_parser = add_command("release", _release, "warehouse", "output")
    export_parser = add_command("export", _export, "warehouse", "output")
    protect_parser = add_command("protect", _protect, "data", "output")
    restore_parser = add_command("restore", _restore, "table", "report")
    run_parser = add_command("run", _run, "data")
    add_command("plans", _plans)

    run_parser.add_argument("plan", choices=PLANS, metavar="PLAN")
    run_parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    compact_parser.add_argument(
        "--max-folders", type=int, default=32, help="allowed per month"
    )
    watch_parser.add_argument(
        "--every", type=float, help="seconds between looks; default: look once"
    )
    load_parser.add_argument(
        "--inventory", help="a table of the inbox's paths; default: list them"
    )
    export_parser.add_argument(
        "--publication", type=int, default=1, help="stamped on the rows"
    )
    for name, help_text in ROLLBACK_TIME_HELP.items():
        rollback_parser.add_argument(
            f"--{name}", type=_zoned_time, required=True, help=help_text
        )
    for subparser in (load_parser, watch_parser, rebuild_parser, rollback_parser):
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--data", help=LOCATION_HELP["data"])
        source_group.add_argument(
            "--database-dimensions", action="store_true", help=DATABASE_HELP
        )
    for subparser in (ingest_parser, load_parser, watch_parser, rollback_parser):
        subparser.add_argument(
            "--ledger-table", help=f"{DATABASE_HELP}; default: in the warehouse"
        )
    for subparser in (rebuild_parser, publish_parser, export_parser):
        subparser.add_argument(
            "--months", type=int, nargs="+", metavar="YYYYMM", help="default: all"
        )
    for subparser in (ingest_parser, load_parser, snapshot_parser, release_parser):
        subparser.add_argument(
            "--run-time", type=datetime.fromisoformat, help="with zone; default: now"
        )
    for subparser in (protect_parser, restore_parser, run_parser):
        subparser.add_argument("--cipher-mode", choices=("CBC", "GCM"), default="CBC")
    for subparser in (ingest_parser, restore_parser, run_parser):
        subparser.add_argument(
            "--output", help="the folder to write to; default: show the first rows"
        )
        subparser.add_argument(
            "--format", choices=("csv", "json", "orc", "parquet"), default="parquet"
        )
        subparser.add_argument(
            "--mode", choices=("errorifexists", "append"), default="errorifexists"
        )
    return parser
