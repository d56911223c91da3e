"""Incremental marts that merge in new sales without rescanning historical sales.

A batch of sales can be identified by an ``increment_id``, plus an increasing ``sequence_number``
if it is part of a series. This makes the merge idempotent: replaying an increment is a no-op.
"""

from collections.abc import Collection
from dataclasses import replace
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.dimensions import Dimensions
from tillbook.functions.money import total
from tillbook.operators import marts
from tillbook.operators.joins import estimate_size_bytes
from tillbook.runtime import checkpoint
from tillbook.sources.monthly import MonthlyTable, Version

MERGE_KEY = ("customer_id", "sales_date_month")
OVERWRITE_COLUMNS = ("full_name", "address", "phone_number", "last_increment")
AUDITED_MART_SCHEMA = schemas.build_schema(
    schemas.CUSTOMER_MART_SCHEMA,
    first_increment=schemas.STRING,
    last_increment=schemas.STRING,
)
# The overhead of one extra file is roughly the cost of rewriting this many bytes.
FILE_COST_BYTES = 128 * 1024
MAX_BUCKETS = 4096


class IncrementalCustomerMart:
    """The customer mart, with audit columns for the first and last increment to write each row.

    Each month is split into ``buckets`` by customer. The default bucket count scales with the square
    root of the customer dimension's size, balancing file count against the data rewritten for one
    late-arriving sale.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        month_col = F.col("sales_date_month")
        self.table = MonthlyTable(
            spark, location, AUDITED_MART_SCHEMA, month_col, "customer_id"
        )
        self._buckets = buckets

    def read(self, months: Collection[int] | None = None) -> DataFrame:
        """Read the current mart, optionally limited to the given months."""
        return self.table.read(months).select(*schemas.CUSTOMER_MART_SCHEMA.names)

    def read_changes(self, increment_id: str) -> DataFrame:
        """Read the mart, labelling each row as inserted, updated or kept by the latest increment."""
        change_type = (
            F.when(F.col("first_increment") == increment_id, "inserted")
            .when(F.col("last_increment") == increment_id, "updated")
            .otherwise("kept")
        )
        return self.table.read().select(
            *schemas.CUSTOMER_MART_SCHEMA.names, change_type.alias("change")
        )

    def merge(
        self,
        sales: DataFrame,
        dimensions: Dimensions,
        increment_id: str = "",
        sequence_number: int = 0,
    ) -> None:
        """Merge sales of any age into their monthly totals, rewriting only the affected buckets."""
        self._current(dimensions).merge(
            self._totals(
                sales,
                dimensions,
                (
                    f"{increment_id}-{sequence_number}"
                    if sequence_number
                    else increment_id
                ),
            ),
            MERGE_KEY,
            total("total_sales").alias("total_sales"),
            F.min_by("first_increment", "is_new").alias("first_increment"),
            *[F.max_by(name, "is_new").alias(name) for name in OVERWRITE_COLUMNS],
            step=(increment_id, sequence_number) if increment_id else None,
        )

    def rebuild(
        self, sales: DataFrame, dimensions: Dimensions, months: Collection[int]
    ) -> None:
        """Overwrite ``months`` with totals from ``sales``, which must be all sales for those months."""
        version = self._current(dimensions)
        version.update(self._totals(sales, dimensions, ""), version.parts(months))

    def _current(self, dimensions: Dimensions) -> Version:
        version = self.table.current()
        if version.folders:
            return version
        estimated_buckets = isqrt(
            estimate_size_bytes(dimensions.customers) // FILE_COST_BYTES
        )
        return replace(
            version,
            buckets=self._buckets or min(max(estimated_buckets, 1), MAX_BUCKETS),
        )

    @staticmethod
    def _totals(
        sales: DataFrame, dimensions: Dimensions, increment_id: str
    ) -> DataFrame:
        audit_columns = dict.fromkeys(
            ("first_increment", "last_increment"), F.lit(increment_id)
        )
        return marts.customer_mart(sales, dimensions).withColumns(audit_columns)


class IncrementalSalesTeamMart:
    """The sales team mart. New sales or returns can reassign an incentive to another seller."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        scheme: marts.IncentiveScheme = marts.DEFAULT_SCHEME,
    ):
        self.table = MonthlyTable(
            spark, location, schemas.SALES_TEAM_MART, F.col("sales_month")
        )
        self.scheme = scheme

    def read(self, months: Collection[int] | None = None) -> DataFrame:
        """Read the current mart, optionally limited to the given months."""
        return self.table.read(months)

    def merge(
        self,
        sales: DataFrame,
        dimensions: Dimensions,
        increment_id: str = "",
        sequence_number: int = 0,
    ) -> Version:
        """Merge sales into their monthly totals and recompute incentives for the affected months."""
        version = self.table.current()
        step = (increment_id, sequence_number) if increment_id else None
        if version.includes(step):
            return version
        new_totals = marts.compute_seller_totals(sales, dimensions)
        months = set()
        if version.folders:
            new_totals = checkpoint(new_totals)
            months = version.parts_of(new_totals)
        existing_totals = (
            version.read(months).drop("incentive").withColumn("is_new", F.lit(False))
        )
        merged_totals = (
            existing_totals.unionByName(new_totals.withColumn("is_new", F.lit(True)))
            .groupBy("store_id", "sales_person_id", "sales_month")
            .agg(
                F.max_by("full_name", "is_new").alias("full_name"),
                total("total_sales").alias("total_sales"),
            )
            .withColumn("incentive", self.scheme.payout("total_sales"))
        )
        return version.update(merged_totals, months, step)

    def rebuild(
        self, sales: DataFrame, dimensions: Dimensions, months: Collection[int]
    ) -> None:
        """Overwrite ``months`` with totals from ``sales``, which must be all sales for those months."""
        self.table.current().update(
            marts.sales_team_mart(sales, dimensions, self.scheme), months
        )
