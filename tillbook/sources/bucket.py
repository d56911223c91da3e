"""The landing bucket: a directory tree whose files are listed, read and moved by Spark tasks.

The file listing is a DataFrame and is never collected to the driver. Filters and joins on it
determine which files are read, so rejected or finished files are never read past the header.
"""

from collections.abc import Callable, Iterable
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.frames import conform_to_schema, union_all
from tillbook.functions.delimited import strip_header, extract_header
from tillbook.functions.paths import (
    INBOX_PREFIX,
    is_csv,
    is_file,
    is_inbox_file,
    is_normalized_path,
    destination_path,
)
from tillbook.runtime import materialize, resolve_shared_location, get_task_slots
from tillbook.sources.bucket_files import BucketFiles, for_each_row

MIN_BLOCK_BYTES = 128 * 1024
MAX_BLOCK_BYTES = 8 * 1024 * 1024
BLOCKS_PER_TASK = 16
MIN_TASK_BYTES = 1024 * 1024


def read_snapshot_inbox(snapshot_df: DataFrame) -> DataFrame:
    """Return the inbox files of a bucket snapshot, each split into ``header`` and body ``text``.

    Reports can read this directly; only jobs that move files need a real :class:`Bucket`.
    """
    content = F.col("content")
    return snapshot_df.where(is_inbox_file()).select(
        "path",
        F.octet_length(content).cast("long").alias("size_bytes"),
        "modified_at",
        F.when(is_csv(), extract_header(content)).alias("header"),
        strip_header(content).alias("text"),
    )


class Bucket:
    """The files under ``location``, identified by relative path.

    Object stores allow non-normalized keys such as ``a//b`` or ``a/../b``, which resolve to a
    different file as paths. These are listed so they can be rejected, but never opened or moved.
    """

    def __init__(
        self, spark: SparkSession, location: str, block_bytes: int = MAX_BLOCK_BYTES
    ):
        self.spark = spark
        self.location = resolve_shared_location(spark, location)
        self.block_bytes = block_bytes
        self._unwritten: list[DataFrame] = []

    def list_files(
        self, prefix: str = INBOX_PREFIX, max_dirs_per_walk: int = 64
    ) -> DataFrame:
        """Return the path, size and upload time of every file currently under ``prefix``.

        Each task walks a limited number of directories and returns the rest to be redistributed,
        so the listing stays parallel even when the inbox is skewed towards one sender.
        """

        def walk(storage: BucketFiles, root: dict) -> Iterable[dict]:
            dir_queue = [root["path"]]
            for parent in islice(dir_queue, max_dirs_per_walk):
                for key, info in storage.entries(parent):
                    if info.is_file:
                        yield {
                            "path": key,
                            "size_bytes": info.size,
                            "modified_at": info.mtime,
                        }
                    else:
                        dir_queue.append(f"{key}/")
            yield from (
                {"path": pending_dir} for pending_dir in dir_queue[max_dirs_per_walk:]
            )

        pending_dirs_df = self.spark.range(1, numPartitions=1).select(
            F.lit(prefix).alias("path")
        )
        listing_dfs = []
        while True:
            listing_dfs.append(
                materialize(
                    self._per_row(pending_dirs_df, walk, schemas.LISTED_FILE_SCHEMA),
                    "listing",
                )
            )
            pending_dirs_df = listing_dfs[-1].where(~is_file())
            if pending_dirs_df.isEmpty():
                unwritten_dfs = [
                    df.where(F.col("path").startswith(prefix)) for df in self._unwritten
                ]
                return union_all([*listing_dfs, *unwritten_dfs]).where(is_file())
            pending_dirs_df = self._spread(pending_dirs_df)

    def read_headers(self, files_df: DataFrame) -> DataFrame:
        """Add each CSV file's ``header`` and the ``text_offset`` at which its data lines start.

        Skips files that were removed after being listed, and refreshes the size and upload time
        of the rest.
        """

        def read_header(storage: BucketFiles, file: dict) -> Iterable[dict]:
            if not file["is_plain"]:
                yield file
            elif (info := storage.info(file["path"])).size is not None:
                header, offset = (
                    storage.header(file["path"]) if file["is_csv"] else (None, 0)
                )
                metadata = {"size_bytes": info.size, "modified_at": info.mtime}
                yield {**file, **metadata, "header": header, "text_offset": offset}

        schema = schemas.build_schema(
            files_df.schema, header=schemas.STRING, text_offset=schemas.LONG
        )
        flag_columns = {"is_csv": is_csv(), "is_plain": is_normalized_path()}
        return self._per_row(
            self._spread(files_df.withColumns(flag_columns)), read_header, schema
        )

    def find_namesakes(self, files_df: DataFrame, area: Column) -> DataFrame:
        """Add ``has_namesake``: whether moving an inbox file to ``area`` would overwrite a file."""

        def check_collision(storage: BucketFiles, file: dict) -> Iterable[dict]:
            yield {**file, "has_namesake": storage.size(file["new_path"]) is not None}

        schema = schemas.build_schema(files_df.schema, has_namesake=schemas.BOOLEAN)
        destinations_df = files_df.withColumn("new_path", destination_path(area))
        return self._per_row(self._spread(destinations_df), check_collision, schema)

    def read_text(self, files_df: DataFrame, offset: Column) -> DataFrame:
        """Read each file from ``offset`` into rows whose ``text`` is a block of complete lines.

        Blocks are distributed independently, so a large file is read and parsed in parallel. Only
        the byte ranges are shuffled. Each block keeps the other columns of ``files_df``, which
        avoids a join to look up a line's header. Every CR is replaced with LF.
        """
        total_bytes = files_df.agg(F.sum("size_bytes")).first()[0] or 0
        usable_slots = min(
            get_task_slots(self.spark),
            total_bytes // min(MIN_TASK_BYTES, self.block_bytes),
        )
        num_tasks = max(
            1, usable_slots, total_bytes // (BLOCKS_PER_TASK * MAX_BLOCK_BYTES)
        )
        target_block_bytes = total_bytes // (BLOCKS_PER_TASK * num_tasks)
        block_bytes = min(max(target_block_bytes, MIN_BLOCK_BYTES), self.block_bytes)

        def read_block(storage: BucketFiles, block: dict) -> Iterable[dict]:
            text = storage.block(
                block["path"], block["start"], block["start"] + block_bytes
            )
            yield {**block, "text": text.replace(b"\r", b"\n")}

        block_offsets = F.sequence(
            offset.cast("long"), F.col("size_bytes") - 1, F.lit(block_bytes)
        )
        byte_ranges_df = (
            files_df.where(is_normalized_path() & (F.col("size_bytes") > offset))
            .withColumn("start", F.explode(block_offsets))
            .repartition(num_tasks, "path", "start")
        )
        blocks_df = self._per_row(
            byte_ranges_df,
            read_block,
            schemas.build_schema(files_df.schema, text=schemas.BINARY),
        )
        return blocks_df.withColumn("text", F.col("text").cast("string"))

    def move_from_inbox(self, files_df: DataFrame, area: Column) -> None:
        """Move inbox files to ``area``, preserving subdirectories. Safe to retry if interrupted."""

        def move_file(storage: BucketFiles, file: dict) -> None:
            storage.move(file["path"], file["new_path"])

        moves_df = files_df.where(is_normalized_path()).select(
            "path", destination_path(area).alias("new_path")
        )
        self._apply(self._spread(moves_df), move_file)

    def restore(self, snapshot_df: DataFrame) -> "Bucket":
        """Restore a bucket snapshot as files. Non-normalized keys are listed but not written."""

        def write_file(storage: BucketFiles, file: dict) -> Iterable[dict]:
            if file["is_plain"]:
                storage.write(file["path"], file["content"])
            else:
                yield file

        files_df = snapshot_df.where(is_file()).withColumn(
            "is_plain", is_normalized_path()
        )
        if self._apply(
            files_df.select("path", F.col("content").cast("binary"), "is_plain"),
            write_file,
        ):
            unwritten_df = files_df.where(~is_normalized_path()).withColumn(
                "size_bytes", F.octet_length("content")
            )
            self._unwritten.append(
                materialize(
                    conform_to_schema(unwritten_df, schemas.LISTED_FILE_SCHEMA),
                    "odd-keys",
                )
            )
        return self

    def _spread(self, files_df: DataFrame) -> DataFrame:
        return files_df.repartition(get_task_slots(self.spark), "path")

    def _apply(self, files_df: DataFrame, func: Callable) -> int:
        """Apply ``func`` to every file and return the number of rows it yields."""
        return self._per_row(
            files_df, func, schemas.build_schema(path=schemas.STRING)
        ).count()

    def _per_row(self, df: DataFrame, func: Callable, schema: StructType) -> DataFrame:
        return df.mapInArrow(
            for_each_row(self.location, func, to_arrow_schema(schema)), schema
        )
