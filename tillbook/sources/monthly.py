"""Parquet tables partitioned by month, with a pointer file that lists the current directories.

Overwriting a directory in place would destroy the rows that an interrupted job needs for a retry.
Instead, Spark writes new directories and the pointer is then updated atomically.
"""

import json
import uuid
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.frames import conform_to_schema, empty_frame
from tillbook.runtime import checkpoint, with_isolated_defaults
from tillbook.storage import Folder

POINTER_FILE = "current.json"
UNDATED_PARTITION = 0
EXCLUDED_PARTITION = -1
BUCKET_MULTIPLIER = 10**10
# A task writing to more partitions than this sorts its remaining rows, spilling to disk if needed.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "100"}

type Step = tuple[str, int]


class ConcurrentModificationError(RuntimeError):
    """Another job modified the table after this one read it. Nothing was committed; retry."""


@dataclass(frozen=True)
class StagedWrite:
    """Rows that are written but not yet committed, along with the rows excluded from the commit."""

    folders: list[str]
    rows: DataFrame
    set_aside: DataFrame


class MonthlyTable:
    """A table partitioned by the month of ``day``, a date or ``yyyy-MM`` string column.

    Months are integers such as 202401; rows with a null date go to month 0. With ``bucket_by``,
    each month is also hash-bucketed on that column to limit how much a small update rewrites.
    The number of ``buckets`` is fixed when the table is first written.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        day: Column,
        bucket_by: str | None = None,
        buckets: int = 1,
    ):
        self.spark = spark
        self.schema = schema
        self.bucket_by = bucket_by
        self.buckets = buckets
        self.folder = Folder(spark, location)
        day = day.cast("date")
        self.month = F.coalesce(
            F.year(day) * 100 + F.month(day), F.lit(UNDATED_PARTITION)
        )

    def current(self) -> "Version":
        """Return the current version. Read-modify-write jobs must read and write through it."""
        if not self.folder.exists(POINTER_FILE):
            return Version(self, self.buckets)
        return Version(self, **json.loads(self.folder.read(POINTER_FILE)))

    def read(self, months: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the given months (all by default), unaffected by later updates."""
        version = self.current()
        return version.read(version.parts(months))

    def months(self) -> set[int]:
        """Return the months that contain rows."""
        return set(map(_get_partition_month, self.current().parts()))


@dataclass(frozen=True)
class Version:
    """A point-in-time snapshot of a table, as recorded in its pointer file.

    A partition (``part``) is one bucket of one month; without bucketing, its ID is the month.
    ``changed`` lists the partitions modified by the last update, and ``progress`` holds the last
    step committed from each source.
    """

    table: MonthlyTable
    buckets: int
    folders: list[str] = field(default_factory=list)
    changed: list[int] = field(default_factory=list)
    progress: dict[str, int] = field(default_factory=dict)

    @property
    def part(self) -> Column:
        """The column expression for a row's partition ID."""
        if self.table.bucket_by is None:
            return self.table.month
        bucket = F.pmod(F.xxhash64(self.table.bucket_by), F.lit(self.buckets))
        return bucket * BUCKET_MULTIPLIER + self.table.month

    def parts(self, months: Collection[int] | None = None) -> set[int]:
        """Return the IDs of the existing partitions in the given months (all by default)."""
        partitions = map(part_of, self.folders)
        return {
            partition
            for partition in partitions
            if months is None or _get_partition_month(partition) in months
        }

    def parts_of(self, df: DataFrame) -> set[int]:
        """Collect the partition IDs of ``df``. The result is bounded by months times buckets."""
        return {partition for (partition,) in df.select(self.part).distinct().collect()}

    def read(self, partitions: Collection[int]) -> DataFrame:
        """Read the given partitions."""
        return self._scan(
            [f for f in self.folders if part_of(f) in partitions], self.table.schema
        )

    def includes(self, step: Step | None) -> bool:
        """Return whether a source's step, such as ``("batch", 7)``, is already committed."""
        return step is not None and step[1] <= self.progress.get(step[0], -1)

    def update(
        self, df: DataFrame, replacing: Collection[int] = (), step: Step | None = None
    ) -> "Version":
        """Drop the partitions in ``replacing`` and add ``df``. No-op if ``step`` is committed."""
        if self.includes(step):
            return self
        # Rebalancing avoids small files while still splitting a large partition across tasks.
        partitioned_df = conform_to_schema(df, self.table.schema).withColumn(
            "part", self.part
        )
        return self._switch(
            self._write(partitioned_df.hint("rebalance", "part")), replacing, step
        )

    def merge(
        self,
        incoming_df: DataFrame,
        key_columns: Sequence[str],
        *aggregations: Column,
        step: Step | None = None,
    ) -> "Version":
        """Upsert ``incoming_df`` on ``key_columns``, combining rows with ``aggregations``.

        The aggregations can identify incoming rows by ``is_new``. Only the affected partitions are
        read and rewritten, in one shuffle. No-op if ``step`` is already committed.
        """
        if self.includes(step):
            return self
        incoming_df = conform_to_schema(incoming_df, self.table.schema)
        affected_partitions = set()
        if self.folders:
            incoming_df = checkpoint(incoming_df)
            affected_partitions = self.parts_of(incoming_df)
        combined_df = (
            self.read(affected_partitions)
            .withColumn("is_new", F.lit(False))
            .unionByName(incoming_df.withColumn("is_new", F.lit(True)))
            .withColumn("part", self.part)
        )
        merged_df = (
            combined_df.repartition("part")
            .groupBy("part", *key_columns)
            .agg(*aggregations)
        )
        conformed_df = conform_to_schema(
            merged_df, StructType([*self.table.schema, merged_df.schema["part"]])
        )
        return self._switch(self._write(conformed_df), affected_partitions, step)

    def draft(
        self, df: DataFrame, exclude_condition: Column | bool = False
    ) -> StagedWrite:
        """Stage ``df`` without a shuffle for a later :meth:`commit`.

        Rows matching ``exclude_condition`` are written in the same pass but never committed.
        """
        partition = F.when(F.lit(exclude_condition), EXCLUDED_PARTITION).otherwise(
            self.part
        )
        staged_folders = self._write(df.withColumn("part", partition))
        included_folders = [
            folder for folder in staged_folders if part_of(folder) != EXCLUDED_PARTITION
        ]
        excluded_folders = [
            folder for folder in staged_folders if part_of(folder) == EXCLUDED_PARTITION
        ]
        return StagedWrite(
            included_folders,
            self._scan(included_folders, self.table.schema),
            self._scan(excluded_folders, df.schema),
        )

    def draft_copy(self, df: DataFrame) -> StagedWrite:
        """Stage rows read from a table, without a shuffle or a sort.

        Sorting by partition expands a task's compressed input roughly 30x. Concurrent writers
        avoid the sort by sending each row directly to its partition's open file.
        """
        return self.draft(
            with_isolated_defaults(
                conform_to_schema(df, self.table.schema), CONCURRENT_WRITER_SETTINGS
            )
        )

    def commit(
        self, staged_writes: Iterable[StagedWrite], replacing: Collection[int] = ()
    ) -> "Version":
        """Drop the partitions in ``replacing`` and commit the staged writes."""
        return self._switch(
            [f for staged in staged_writes for f in staged.folders], replacing, None
        )

    def _write(self, df: DataFrame) -> list[str]:
        batch_dir = f"data/{uuid.uuid4().hex}"
        df.write.partitionBy("part").parquet(
            f"{self.table.folder.location}/{batch_dir}"
        )
        return self.table.folder.matches(f"{batch_dir}/part=*")

    def _switch(
        self, new_folders: list[str], replacing: Collection[int], step: Step | None
    ) -> "Version":
        pointer = {
            "buckets": self.buckets,
            "folders": [f for f in self.folders if part_of(f) not in replacing]
            + new_folders,
            "changed": sorted({*replacing, *map(part_of, new_folders)}),
            "progress": self.progress | dict([step] if step else []),
        }
        if self.table.current().folders != self.folders:
            raise ConcurrentModificationError(self.table.folder.location)
        self.table.folder.replace(POINTER_FILE, json.dumps(pointer, indent=1))
        return Version(self.table, **pointer)

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        spark = self.table.spark
        location = self.table.folder.location
        if not folders:
            return empty_frame(spark, schema)
        return spark.read.schema(schema).parquet(
            *[f"{location}/{folder}" for folder in folders]
        )


def part_of(folder: str) -> int:
    """Parse the partition ID from a partition directory path."""
    return int(folder.rpartition("=")[2])


def _get_partition_month(part: int) -> int:
    return part - round(part / BUCKET_MULTIPLIER) * BUCKET_MULTIPLIER
