"""Incremental sessionization of customer visits from streaming sales."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.frames import filter_not_null
from tillbook.functions.money import sum_or_zero
from tillbook.runtime import checkpoint
from tillbook.sources.monthly import MonthlyTable, Step, Version
from tillbook.streaming.job import StreamingJob

CUSTOMER_SESSION = schemas.build_schema(
    customer_id=schemas.LONG,
    first_day=schemas.DATE,
    last_day=schemas.DATE,
    sale_rows=schemas.LONG,
    total_sales=schemas.TOTAL,
)


class CustomerSessionStream(StreamingJob):
    """Groups visits at most ``max_gap`` days apart into sessions. Late sales may merge sessions.

    Spark's session windows either drop late rows or emit all sessions after every batch. This job
    instead partitions sessions by end month, in ``buckets`` by customer, and rewrites only the
    partitions containing a session that the batch could affect.
    """

    def __init__(
        self, spark: SparkSession, location: str, max_gap: int = 30, buckets: int = 4
    ):
        super().__init__(spark, location)
        self.max_gap = max_gap
        end_date = F.col("last_day")
        self.spells = MonthlyTable(
            spark,
            f"{location}/spells",
            CUSTOMER_SESSION,
            end_date,
            "customer_id",
            buckets,
        )

    def store(self, batch_df: DataFrame, step: Step) -> None:
        visits_df = (
            filter_not_null(batch_df, "customer_id", "sales_date")
            .groupBy("customer_id", F.col("sales_date").alias("first_day"))
            .agg(F.count("*").alias("sale_rows"), sum_or_zero().alias("total_sales"))
            .withColumn("last_day", F.col("first_day"))
        )
        incoming_df = checkpoint(merge_sessions(visits_df, self.max_gap))
        version = self.spells.current()
        affected_partitions = self._parts_within_reach(version, incoming_df)
        merged_df = merge_sessions(
            incoming_df.unionByName(version.read(affected_partitions)), self.max_gap
        )
        version.update(merged_df, affected_partitions, step)

    def read(self) -> DataFrame:
        return self.spells.read()

    def _parts_within_reach(self, version: Version, incoming_df: DataFrame) -> set[int]:
        date_ranges_df = incoming_df.groupBy(F.col("customer_id").alias("visitor")).agg(
            F.date_sub(F.min("first_day"), self.max_gap).alias("since"),
            F.date_add(F.max("last_day"), self.max_gap).alias("until"),
        )
        overlap_condition = (
            (F.col("customer_id") == F.col("visitor"))
            & (F.col("last_day") >= F.col("since"))
            & (F.col("first_day") <= F.col("until"))
        )
        earliest_end_df = date_ranges_df.agg(F.min("since").alias("last_day"))
        (earliest_month,) = earliest_end_df.select(self.spells.month).first()
        candidate_partitions = version.parts(
            [month for month in self.spells.months() if month >= earliest_month]
        )
        return version.parts_of(
            version.read(candidate_partitions).join(
                date_ranges_df, overlap_condition, "left_semi"
            )
        )


def merge_sessions(sessions_df: DataFrame, max_gap: int) -> DataFrame:
    """Merge each customer's sessions that overlap or are at most ``max_gap`` days apart."""
    customer_window = Window.partitionBy("customer_id").orderBy("first_day", "last_day")
    max_previous_end = F.max("last_day").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn(
            "starts_anew", F.datediff("first_day", max_previous_end) > max_gap
        )
        .withColumn("spell", F.count_if("starts_anew").over(customer_window))
        .groupBy("customer_id", "spell")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum("sale_rows").alias("sale_rows"),
            sum_or_zero("total_sales").alias("total_sales"),
        )
        .drop("spell")
    )
