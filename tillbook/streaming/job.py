"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.runtime import temporary_scratch
from tillbook.sources.monthly import Step


class StreamingJob(ABC):
    """Updates tables from a stream. The tables and checkpoint are stored under ``location``.

    Spark replays the last micro-batch after an interruption, so :meth:`store` must be idempotent.
    Sales can arrive weeks late and must still be counted, so no watermark could safely evict
    state from Spark's state store. State is kept in the tables instead.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with ``trigger_interval`` (e.g. ``"1 minute"``), else ``availableNow``."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.location}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Resume from the checkpoint, process all available data and stop."""
        self.start(stream_df).awaitTermination()

    @abstractmethod
    def store(self, batch_df: DataFrame, step: Step) -> None:
        """Process one micro-batch. A replayed batch has the same ``step``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's output as of the last micro-batch."""

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(self.spark):
            self.store(batch_df, ("batch", batch_id))
