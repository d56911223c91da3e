"""Daily sales totals per store, from a stream in which reruns can redeliver a file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.money import total
from tillbook.operators.joins import join_lookup
from tillbook.runtime import checkpoint, materialize
from tillbook.sources.files import FolderTable
from tillbook.sources.monthly import MonthlyTable, Step, Version
from tillbook.streaming.job import StreamingJob

FILE_LOAD = schemas.build_schema(
    source_file=schemas.STRING, loaded_at=schemas.TIMESTAMP
)
LOAD_PARTITION = schemas.build_schema(FILE_LOAD, part=schemas.LONG)
LOAD_STORE_DAY = schemas.build_schema(
    FILE_LOAD, store_id=schemas.LONG, sales_date=schemas.DATE
)
LOAD_CONTRIBUTION = schemas.build_schema(
    LOAD_STORE_DAY,
    sale_rows=schemas.LONG,
    units=schemas.LONG,
    total_sales=schemas.TOTAL,
)
STORE_DAILY_SALES = schemas.build_schema(
    store_id=schemas.LONG,
    sales_date=schemas.DATE,
    sale_rows=schemas.LONG,
    files=schemas.LONG,
    units=schemas.LONG,
    total_sales=schemas.TOTAL,
)


class DailySalesStream(StreamingJob):
    """Aggregates only the latest load of each file, even when loads arrive out of order.

    Each load's contribution per store and day is persisted so that a superseded load can be
    retracted. Months are split into ``buckets`` by store, and a log of the partitions written by
    each load determines which ones a batch can affect.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int = 4):
        super().__init__(spark, location)
        partition_spec = F.col("sales_date"), "store_id", buckets
        self.loads = FolderTable(spark, f"{location}/loads", LOAD_PARTITION)
        self.contributions = MonthlyTable(
            spark, f"{location}/contributions", LOAD_CONTRIBUTION, *partition_spec
        )
        self.days = MonthlyTable(
            spark, f"{location}/store_days", STORE_DAILY_SALES, *partition_spec
        )

    def store(self, batch_df: DataFrame, step: Step) -> None:
        version = self.contributions.current()
        if not version.includes(step):
            version = self._merge_contributions(version, batch_df, step)
        affected_partitions = set(version.changed)
        daily_sales_df = (
            version.read(affected_partitions)
            .groupBy("store_id", "sales_date")
            .agg(F.count("*").alias("files"), *_build_sum_aggregations())
        )
        self.days.current().update(daily_sales_df, affected_partitions, step)

    def read(self) -> DataFrame:
        return self.days.read()

    def _merge_contributions(
        self, version: Version, batch_df: DataFrame, step: Step
    ) -> Version:
        incoming_df = checkpoint(
            batch_df.groupBy(*LOAD_STORE_DAY.names).agg(
                F.count("*").alias("sale_rows"),
                F.sum("quantity").alias("units"),
                total().alias("total_sales"),
            )
        )
        self.loads.append(
            incoming_df.select(*FILE_LOAD.names, version.part.alias("part")).distinct()
        )
        files_df = materialize(
            self.loads.read()
            .join(
                incoming_df.select("source_file").distinct(), "source_file", "left_semi"
            )
            .groupBy("source_file")
            .agg(
                F.max("loaded_at").alias("latest"), F.collect_set("part").alias("parts")
            ),
            "arrived-files",
        )
        affected_partitions = {
            partition
            for (partition,) in files_df.select(F.explode("parts")).distinct().collect()
        }

        combined_df = incoming_df.unionByName(version.read(affected_partitions))
        merged_df = (
            join_lookup(combined_df, files_df.drop("parts"), ["source_file"], "left")
            .filter(F.col("latest").isNull() | (F.col("loaded_at") == F.col("latest")))
            .groupBy(*LOAD_STORE_DAY.names)
            .agg(*_build_sum_aggregations())
        )
        return version.update(merged_df, affected_partitions, step)


def _build_sum_aggregations() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("sale_rows", "units", "total_sales")]
