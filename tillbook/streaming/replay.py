"""Replay a table through a streaming job for backfills or testing."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.runtime import new_scratch_path
from tillbook.sources.files import FolderTable
from tillbook.streaming.job import StreamingJob


def split_into_batches(
    df: DataFrame, order_column: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into equal-width ranges of ``order_column``, a non-null timestamp or ID."""
    order_key = F.col(order_column)
    min_value, max_value = df.agg(
        F.min(order_key).cast("long"), F.max(order_key).cast("long")
    ).first()
    if min_value == max_value or num_batches == 1:
        return [df]
    boundaries = [
        F.lit(min_value + (max_value - min_value) * i // num_batches).cast(
            df.schema[order_column].dataType
        )
        for i in range(1, num_batches)
    ]
    inner_conditions = [
        (order_key >= low) & (order_key < high) for low, high in pairwise(boundaries)
    ]
    return [
        df.filter(condition)
        for condition in (
            order_key < boundaries[0],
            *inner_conditions,
            order_key >= boundaries[-1],
        )
    ]


def replay(
    job: StreamingJob, df: DataFrame, order_column: str, num_batches: int = 3
) -> DataFrame:
    """Replay ``df`` unchanged in batches ordered by ``order_column`` and return the job's output.

    The job stops after each batch and resumes from its checkpoint for the next.
    """
    source_table = FolderTable(
        job.spark, new_scratch_path(job.spark, "replay"), df.schema
    )
    for batch_df in split_into_batches(df, order_column, num_batches):
        source_table.append(batch_df)
        job.catch_up(source_table.read_stream())
    return job.read()
