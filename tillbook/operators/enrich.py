"""Enrich sales with dimension attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.dimensions import Dimensions
from tillbook.operators.joins import join_lookup

SALE_COLUMNS = (
    "customer_id",
    "store_id",
    "sales_date",
    "sales_person_id",
    "total_cost",
)


def join_dimension(
    sales: DataFrame, dimension: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join sales to a dimension on ``join_key``.

    Only the customer dimension grows with sales volume, so only its join is salted. Put it first
    when chaining joins, so that hot key detection runs on the unjoined sales.
    """
    salt_by = _get_salt_columns(sales, join_key) if join_key == "customer_id" else ()
    return join_lookup(sales, dimension, [join_key], how, salt_by=salt_by)


def filter_known_keys(
    sales: DataFrame, dimensions: Dimensions, *foreign_keys: str
) -> DataFrame:
    """Keep the sales whose ``foreign_keys`` all exist in their dimensions."""
    for key in foreign_keys:
        sales = join_dimension(sales, dimensions.keys(key), key, "left_semi")
    return sales


def join_customer(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's name and contact details, dropping unmatched sales."""
    details = customers.select(
        "customer_id", "first_name", "last_name", "address", "pincode", "phone_number"
    )
    return join_dimension(sales, details, "customer_id")


def join_store(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the store's address and manager, dropping unmatched sales."""
    details = stores.select(
        F.col("id").alias("store_id"),
        F.col("address").alias("store_address"),
        "store_manager_name",
    )
    return join_dimension(sales, details, "store_id")


def join_sales_team(sales: DataFrame, sales_team: DataFrame) -> DataFrame:
    """Add the seller's details, dropping unmatched sales.

    Columns that would collide with customer columns are prefixed with ``sales_person_``.
    """
    columns_to_prefix = ("id", "first_name", "last_name", "address", "pincode")
    details = sales_team.select(
        "manager_id",
        "is_manager",
        "joining_date",
        *[F.col(name).alias(f"sales_person_{name}") for name in columns_to_prefix],
    )
    return join_dimension(sales, details, "sales_person_id")


def enrich_sales(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add customer, store and seller details, keeping only sales that match all three.

    Customers, the only dimension that may need a shuffle, are joined while rows are still narrow.
    """
    enriched = join_customer(sales.select(*SALE_COLUMNS), dimensions.customers)
    enriched = join_sales_team(
        join_store(enriched, dimensions.stores), dimensions.sales_team
    )
    detail_columns = [name for name in enriched.columns if name not in SALE_COLUMNS]
    return enriched.select(*SALE_COLUMNS, *detail_columns)


def with_product(sales: DataFrame, products: DataFrame, how: str) -> DataFrame:
    """Join sales to the product catalogue, deduplicated by name by keeping the highest id."""
    attributes = ("current_price", "old_price", "updated_date", "expiry_date")
    catalogue = products.groupBy(F.col("name").alias("product_name")).agg(
        F.max("id").alias("product_id"),
        *[F.max_by(name, "id").alias(name) for name in attributes],
    )
    salt_by = _get_salt_columns(sales, "product_name")
    return join_lookup(sales, catalogue, ["product_name"], how, salt_by=salt_by)


def enrich_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product id, list price and a sold-after-expiry flag, keeping unmatched sales."""
    return with_product(sales, products, "left").select(
        *schemas.DELIVERED_SALE_SCHEMA.names,
        "product_id",
        F.col("current_price").cast(schemas.MONEY).alias("list_price"),
        (F.col("sales_date") > F.col("expiry_date")).alias("sold_after_expiry"),
    )


def _get_salt_columns(sales: DataFrame, join_key: str) -> list[str]:
    return [name for name in SALE_COLUMNS if name != join_key and name in sales.columns]
