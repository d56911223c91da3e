"""Dimension tables of the sales star schema, independent of their data source."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Dimensions:
    """The three dimensions a sale must match to be included in the marts."""

    customers: DataFrame
    stores: DataFrame
    sales_team: DataFrame

    def keyed(self, foreign_key: str) -> DataFrame:
        """Return the dimension referenced by ``foreign_key``, with its key renamed to match."""
        dimension = {
            "customer_id": self.customers,
            "store_id": self.stores,
            "sales_person_id": self.sales_team,
        }[foreign_key]
        return dimension.withColumnRenamed("id", foreign_key)

    def keys(self, foreign_key: str) -> DataFrame:
        """Return the key column of the dimension referenced by ``foreign_key``."""
        return self.keyed(foreign_key).select(foreign_key)
