"""Incrementally update the customer mart and incentive leaderboard from streaming sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.dimensions import Dimensions
from tillbook.frames import filter_not_null
from tillbook.jobs.refresh import IncrementalCustomerMart, IncrementalSalesTeamMart
from tillbook.operators.marts import DEFAULT_SCHEME, IncentiveScheme
from tillbook.sources.monthly import MonthlyTable, Step
from tillbook.streaming.job import StreamingJob

TOP_SELLER = schemas.build_schema(
    store_id=schemas.LONG,
    sales_month=schemas.STRING,
    sales_person_id=schemas.LONG,
    total_sales=schemas.TOTAL,
    incentive=schemas.TOTAL,
)


class CustomerMartStream(StreamingJob):
    """Upserts each micro-batch into the customer mart.

    The mart itself holds the state. A streaming aggregation would duplicate every customer-month
    in the state store indefinitely, since any month can still receive late-arriving sales.
    """

    def __init__(self, spark: SparkSession, location: str, dimensions: Dimensions):
        super().__init__(spark, location)
        self.dimensions = dimensions
        self.mart = IncrementalCustomerMart(spark, f"{location}/mart")

    def store(self, batch_df: DataFrame, step: Step) -> None:
        self.mart.merge(batch_df, self.dimensions, *step)

    def read(self) -> DataFrame:
        return self.mart.read()


class IncentiveLeaderboardStream(StreamingJob):
    """Maintains a monthly leaderboard of each store's top sellers and their projected incentives.

    The full sales team mart is also maintained, since a product return can move a seller with no
    sales in the batch into first place.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        dimensions: Dimensions,
        scheme: IncentiveScheme = DEFAULT_SCHEME,
    ):
        super().__init__(spark, location)
        self.dimensions = dimensions
        self.mart = IncrementalSalesTeamMart(spark, f"{location}/mart", scheme)
        self.board = MonthlyTable(
            spark, f"{location}/board", TOP_SELLER, F.col("sales_month")
        )

    def store(self, batch_df: DataFrame, step: Step) -> None:
        mart_version = self.mart.merge(
            filter_not_null(batch_df, "sales_date"), self.dimensions, *step
        )
        ranked_df = mart_version.read(mart_version.changed).withColumn(
            "leads", self.mart.scheme.wins("total_sales")
        )
        self.board.current().update(
            ranked_df.filter("leads"), mart_version.changed, step
        )

    def read(self) -> DataFrame:
        return self.board.read()
