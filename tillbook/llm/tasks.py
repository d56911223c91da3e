"""Helpers for running batch functions in Spark tasks and materializing intermediate results."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache, lru_cache
from pathlib import Path
from threading import Lock
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.arrays import chunk_slices
from tillbook.runtime import materialize, new_scratch_path, setting_defaults
from tillbook.storage import Folder

type Columns = Mapping[str, Any]

# The arrays derived from a batch of text use about 20x its size in memory.
MAX_BATCH_BYTES = 4 << 20
STEP_SPARK_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
# Prevent concurrent jobs from shipping the library twice: Spark rejects a second copy.
_code_distribution_lock = Lock()


def to_utf8_bytes(column: str) -> Column:
    """Cast a column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_batches(
    frame: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each partition's Arrow batches to produce batches of named columns."""
    with _code_distribution_lock:
        ship_library(frame.sparkSession.sparkContext)
    output_schema = arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Accessing this stage's cache evicts the previous stage's.
        get_stage_cache()
        return (
            pa.record_batch(dict(columns), schema=output_schema)
            for columns in work(batches)
        )

    return frame.mapInArrow(map_partition, schema)


def map_texts(
    frame: DataFrame,
    work: Callable[[pa.RecordBatch, list[bytes]], Columns],
    schema: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Apply ``work`` to size-limited batches of rows and their full binary ``text`` values.

    Columns in ``schema`` that ``work`` does not return are passed through from the input.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, texts in split_text_batches(batches, max_batch_bytes):
            yield {**dict(zip(batch.column_names, batch.columns)), **work(batch, texts)}

    return map_batches(frame, process_batches, schema)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_batch_bytes: int = MAX_BATCH_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Split batches into chunks of bounded ``text`` size. Individual texts are never split."""
    for batch in batches:
        for chunk in chunk_slices(
            pc.binary_length(batch["text"]).to_numpy() + 32, max_batch_bytes
        ):
            yield batch[chunk], batch["text"][chunk].to_pylist()


def get_stage_cache() -> dict:
    """Return a worker-local cache shared by consecutive tasks of the same stage."""
    task_context = TaskContext.get()
    return _get_cache_for_stage(task_context and task_context.stageId())


def store_step(frame: DataFrame, step_name: str) -> DataFrame:
    """Materialize a step's result in shared scratch storage and clean up its shuffle files."""
    with setting_defaults(frame.sparkSession, STEP_SPARK_CONF):
        return materialize(frame, step_name)


@cache
def ship_library(context: SparkContext) -> None:
    """Distribute the library to executors so tasks can import it without installing it."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        # Running from an archive that has already been submitted to Spark.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    folder = Folder(spark, new_scratch_path(spark, "library"))
    folder.write(f"{package_dir.name}.zip", buffer.getvalue())
    context.addPyFile(f"{folder.location}/{package_dir.name}.zip")


@lru_cache(maxsize=1)
def _get_cache_for_stage(stage: int | None) -> dict:
    return {}
