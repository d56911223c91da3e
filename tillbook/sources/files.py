"""Tables stored as directories of CSV, JSON, ORC or Parquet files."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillbook.frames import conform_to_schema, empty_frame
from tillbook.runtime import setting_defaults
from tillbook.storage import Folder

# Spark's defaults truncate timestamps to milliseconds, trim whitespace and escape with backslashes.
_LOSSLESS_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {
    "csv": {**_LOSSLESS_CSV_OPTIONS, **_LOSSLESS_TIMESTAMP_OPTIONS},
    "json": _LOSSLESS_TIMESTAMP_OPTIONS,
}

# CSV stores null as an empty field and an empty string as "". The reader distinguishes them only
# if nullValue is a sentinel that never occurs in the data.
READ_OPTIONS = {
    "csv": {**_LOSSLESS_CSV_OPTIONS, "multiLine": "true", "nullValue": uuid.uuid4().hex}
}

# Discover nested partitions in a single Spark job instead of one job per top-level directory.
_PARALLEL_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2"
}


class Table(Protocol):
    """Interface for a sink that jobs append to, backed by a directory or a database table."""

    def append(self, df: DataFrame) -> None:
        """Append rows, raising if the write fails."""

    def read(self) -> DataFrame:
        """Read all rows."""


@dataclass(frozen=True)
class FolderTable:
    """A file-based table with an explicit schema. Data round-trips losslessly in every format.

    ``options`` holds additional Spark reader and writer options, such as ``compression``.
    """

    spark: SparkSession
    location: str
    schema: StructType
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        return Folder(self.spark, self.location).exists()

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        if not self.exists():
            return empty_frame(self.spark, self.schema)
        with setting_defaults(
            self.spark, _PARALLEL_LISTING_SETTINGS if len(self.partition_by) > 1 else {}
        ):
            return self._load(self.spark.read)

    def read_stream(self) -> DataFrame:
        """Read the table as a stream. It must already exist and be append-only."""
        return self._load(self.spark.readStream)

    def write(self, df: DataFrame, mode: str = "errorifexists") -> None:
        """Write with a Spark save mode. ``overwrite`` replaces only the partitions in ``df``."""
        options = {**WRITE_OPTIONS.get(self.file_format, {}), **self.options}
        conform_to_schema(df, self.schema).write.option(
            "partitionOverwriteMode", "dynamic"
        ).save(
            self.location,
            self.file_format,
            mode,
            list(self.partition_by) or None,
            **options
        )

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing data."""
        self.write(df, "append")

    def append_missing(self, df: DataFrame, lookup_column: str) -> None:
        """Append the rows not already written by a previous attempt, preserving duplicate counts.

        Only existing rows that match an incoming row on ``lookup_column`` are compared.
        """
        df = conform_to_schema(df, self.schema)
        if self.exists():
            existing_df = self.read().join(
                df.select(lookup_column).distinct(), lookup_column, "semi"
            )
            df = df.exceptAll(existing_df.select(*self.schema.names))
        self.append(df.hint("rebalance"))

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        options = {**READ_OPTIONS.get(self.file_format, {}), **self.options}
        df = reader.load(self.location, self.file_format, self.schema, **options)
        return df.select(*self.schema.names)
