"""Monitor the ledger for file loads that miss their SLA."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.frames import filter_not_null
from tillbook.functions.dates import utc_date
from tillbook.operators.ledger import FINISHED, REGISTERED, has_status
from tillbook.sources.monthly import MonthlyTable, Step
from tillbook.streaming.job import StreamingJob

ATTEMPT = schemas.build_schema(
    file_location=schemas.STRING, created_date=schemas.TIMESTAMP
)
ALERT = schemas.build_schema(
    ATTEMPT, finished_at=schemas.TIMESTAMP, alert=schemas.STRING
)
STORED_ATTEMPT = schemas.build_schema(ALERT, is_registered=schemas.BOOLEAN)


class OverdueFileStream(StreamingJob):
    """Maintains an alert for each file load attempt that is ``never_finished`` or ``slow``.

    A state table matches each attempt's registration and completion events, which may arrive in
    either order. Its months are split into ``buckets`` by file. Completing within the SLA clears
    the attempt's alert.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        allowed_seconds: int = 3_600,
        buckets: int = 4,
    ):
        super().__init__(spark, location)
        self.allowed_seconds = allowed_seconds
        partition_spec = utc_date("created_date"), "file_location", buckets
        self.attempts = MonthlyTable(
            spark, f"{location}/attempts", STORED_ATTEMPT, *partition_spec
        )

    def store(self, batch_df: DataFrame, step: Step) -> None:
        is_finished = has_status(FINISHED) & (
            F.col("updated_date") >= F.col("created_date")
        )
        incoming_df = (
            filter_not_null(batch_df, *ATTEMPT.names)
            .groupBy(*ATTEMPT.names)
            .agg(
                F.min(F.when(is_finished, F.col("updated_date"))).alias("finished_at"),
                F.lit(None).alias("alert"),
                F.bool_or(has_status(REGISTERED)).alias("is_registered"),
            )
        )
        finished_at = F.min("finished_at")
        is_registered = F.bool_or("is_registered")
        alert = F.when(finished_at.isNull(), "never_finished").when(
            self._is_too_late(finished_at), "slow"
        )
        self.attempts.current().merge(
            incoming_df,
            ATTEMPT.names,
            finished_at.alias("finished_at"),
            F.when(is_registered, alert).alias("alert"),
            is_registered.alias("is_registered"),
            step=step,
        )

    def read(self, as_of: datetime | None = None) -> DataFrame:
        """Read the alerts. If ``as_of`` is given, exclude attempts still within the SLA then."""
        alerts_df = filter_not_null(self.attempts.read(), "alert").select(*ALERT.names)
        return (
            alerts_df
            if as_of is None
            else alerts_df.filter(self._is_too_late(F.lit(as_of)))
        )

    def _is_too_late(self, timestamp: Column) -> Column:
        elapsed_micros = F.unix_micros(timestamp) - F.unix_micros("created_date")
        return elapsed_micros > self.allowed_seconds * 1_000_000
