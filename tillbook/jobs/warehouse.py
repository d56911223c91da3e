"""Warehouse tables maintained by the load jobs under a single root location."""

from collections import Counter
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.jobs.refresh import IncrementalCustomerMart, IncrementalSalesTeamMart
from tillbook.operators import ledger
from tillbook.operators.joins import join_lookup
from tillbook.operators.marts import DEFAULT_SCHEME, IncentiveScheme
from tillbook.sources.files import FolderTable, Table
from tillbook.sources.monthly import StagedWrite, MonthlyTable, part_of

CUSTOMER_MART_TABLE = "customers_data_mart"
SALES_TEAM_MART_TABLE = "sales_team_data_mart"

FILE_MONTH_SCHEMA = schemas.build_schema(
    source_file=schemas.STRING, month=schemas.INTEGER
)


class Ledger:
    """Append-only ledger of file load events, backed by a folder or a database table."""

    def __init__(self, table: Table):
        self.table = table

    def read(self) -> DataFrame:
        """Return all ledger events."""
        return self.table.read()

    def register(self, files: DataFrame, started_at: datetime) -> None:
        """Record that a run has started processing the files."""
        self._append(ledger.build_registration_events(files, started_at))

    def complete(self, files: DataFrame, finished_at: datetime) -> None:
        """Mark the files as completed, ignoring unregistered ones. Idempotent."""
        self._append(ledger.build_completion_events(files, self.read(), finished_at))

    def _append(self, events: DataFrame) -> None:
        self.table.append(ledger.with_new_ids(events, self.read()))


class StoredSales:
    """Loaded sales partitioned by sale month, with an index from source file to months.

    The index is written before the commit, so it may list extra months but never misses one.
    """

    def __init__(self, spark: SparkSession, location: str):
        date_col = F.col("sales_date")
        self.table = MonthlyTable(
            spark, f"{location}/sales", schemas.STORED_SALE_SCHEMA, date_col
        )
        self._index = FolderTable(
            spark, f"{location}/sales_file_months", FILE_MONTH_SCHEMA
        )

    def add(self, sales: DataFrame) -> set[int]:
        """Append sales as is (e.g. a backfill from another system) and return their months."""
        staged = self.table.current().draft_copy(sales)
        self._add_to_index(staged)
        return set(self.table.current().commit([staged]).changed)

    def replace_files(self, files: DataFrame, staged: StagedWrite) -> set[int]:
        """Replace all stored rows from ``files`` with the staged sales.

        Rows from new files are appended. Only months that a previous load of these files may have
        written to are rewritten. Returns the rewritten months.
        """
        paths = files.select(F.col("path").alias("source_file"))
        previous_loads = self._index.read().join(paths, "source_file", "left_semi")
        stale_months = {
            month for (month,) in previous_loads.select("month").distinct().collect()
        }
        self._add_to_index(staged)
        snapshot = self.table.current()
        staged_writes = [staged]
        if stale_months:
            retained = join_lookup(
                snapshot.read(stale_months), paths, ["source_file"], "left_anti"
            )
            staged_writes.append(snapshot.draft_copy(retained))
        snapshot.commit(staged_writes, replacing=stale_months)
        return stale_months

    def compact(self, max_folders: int = 1) -> list[str]:
        """Compact months with more than ``max_folders`` folders and return the replaced paths."""
        snapshot = self.table.current()
        folder_counts = Counter(map(part_of, snapshot.folders))
        if not (
            fragmented_months := {
                month for month, count in folder_counts.items() if count > max_folders
            }
        ):
            return []
        compacted = snapshot.update(snapshot.read(fragmented_months), fragmented_months)
        replaced_folders = set(snapshot.folders).difference(compacted.folders)
        return sorted(
            f"{self.table.folder.location}/{folder}" for folder in replaced_folders
        )

    def _add_to_index(self, staged: StagedWrite) -> None:
        month = self.table.month.alias("month")
        self._index.append(staged.rows.select("source_file", month).distinct())


class Warehouse:
    """Provides access to the ledger, quarantine tables, sales table and both data marts.

    The ledger is stored under ``location`` unless a separate ``ledger_table`` is given.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        ledger_table: Table | None = None,
        scheme: IncentiveScheme = DEFAULT_SCHEME,
    ):
        def open_table(name: str, schema: StructType) -> FolderTable:
            return FolderTable(spark, f"{location}/{name}", schema)

        self.spark = spark
        self.ledger = Ledger(
            ledger_table or open_table("file_ledger", schemas.LEDGER_SCHEMA)
        )
        self.loaded_files = open_table("loaded_files", schemas.LISTED_FILE_SCHEMA)
        self.rejected_files = open_table("rejected_files", schemas.REJECTED_FILE_SCHEMA)
        self.rejected_lines = open_table("rejected_lines", schemas.REJECTED_LINE_SCHEMA)
        self.sales = StoredSales(spark, location)
        self.customer_mart = IncrementalCustomerMart(
            spark, f"{location}/{CUSTOMER_MART_TABLE}"
        )
        self.sales_team_mart = IncrementalSalesTeamMart(
            spark, f"{location}/{SALES_TEAM_MART_TABLE}", scheme
        )
