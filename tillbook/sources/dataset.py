"""The retail chain's source tables, read from one directory with explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.dimensions import Dimensions

DIMENSION_SCHEMAS = {
    "dim_customer": schemas.CUSTOMER_SCHEMA,
    "dim_store": schemas.STORE_SCHEMA,
    "dim_sales_team": schemas.SALES_TEAM_SCHEMA,
    "dim_product": schemas.PRODUCT_SCHEMA,
}
TABLE_SCHEMAS = {
    "landing_files": schemas.BUCKET_OBJECT_SCHEMA,
    "sales_history": schemas.STORED_SALE_SCHEMA,
    "file_ledger": schemas.LEDGER_SCHEMA,
    **DIMENSION_SCHEMAS,
}


@dataclass(frozen=True)
class Dataset:
    """A directory of tables, each stored as a file or subdirectory named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read one of the tables in ``TABLE_SCHEMAS``."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def sales(self) -> DataFrame:
        """Read the sales history written by previous runs."""
        return self.table("sales_history")

    def ledger(self) -> DataFrame:
        """Read the ledger of file loads."""
        return self.table("file_ledger")

    def objects(self) -> DataFrame:
        """Read the landing bucket snapshot: each object's key, upload time and content."""
        return self.table("landing_files")

    def customers(self) -> DataFrame:
        """Read the customer dimension."""
        return self.table("dim_customer")

    def stores(self) -> DataFrame:
        """Read the store dimension."""
        return self.table("dim_store")

    def sales_team(self) -> DataFrame:
        """Read the sales team dimension: sellers and their managers."""
        return self.table("dim_sales_team")

    def products(self) -> DataFrame:
        """Read the product dimension."""
        return self.table("dim_product")

    def dimensions(self) -> Dimensions:
        """Read the customer, store and sales team dimensions."""
        return Dimensions(self.customers(), self.stores(), self.sales_team())
