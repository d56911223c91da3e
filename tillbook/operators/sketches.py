"""Approximate aggregates from mergeable sketches whose size does not grow with sales volume."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.frames import filter_not_null, make_struct
from tillbook.functions.dates import month_label, month_start
from tillbook.functions.money import sum_or_zero
from tillbook.operators.joins import join_null_safe
from tillbook.operators.ranking import number_rows
from tillbook.runtime import checkpoint, materialize

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
CUSTOMER_SKETCH_BITS = 14
# 2^17 registers give 0.3%, which allows for an overlap combining the errors of three estimates.
OVERLAP_SKETCH_BITS = 17
MERGE_SALT_BUCKETS = 256
QUANTILE_ACCURACY = 2_000
DOUBLE_PRECISION_LIMIT = 1e13

CUSTOMER_SKETCH_SCHEMA = schemas.build_schema(
    store_id=schemas.LONG,
    sales_month=schemas.STRING,
    sale_rows=schemas.LONG,
    sketch=schemas.BINARY,
)
ENTITY_COLUMNS = {
    "customer": "customer_id",
    "product": "product_name",
    "sales_person": "sales_person_id",
}


def build_customer_sketches(sales: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of customers per store and month, for storage."""
    return (
        filter_not_null(sales, "customer_id", "store_id", "sales_date")
        .groupBy("store_id", month_start("sales_date").alias("sales_month"))
        .agg(
            F.count("*").alias("sale_rows"),
            F.hll_sketch_agg("customer_id", CUSTOMER_SKETCH_BITS).alias("sketch"),
        )
        .withColumn("sales_month", month_label("sales_month"))
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers from sketches by store and month, store, month and overall."""
    levels = F.lit(["store_month", "store", "month", "all"])
    return (
        sketches.cube("store_id", "sales_month")
        .agg(
            F.get(levels, F.grouping_id().cast("int")).alias("level"),
            F.sum("sale_rows").alias("sale_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
        )
        .select("level", "store_id", "sales_month", "sale_rows", "customers")
    )


def estimate_basket_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate basket value percentiles per store and for the whole chain (null ``store_id``).

    A basket is one customer's purchases in one store on one day. The relative rank error is at
    most 1 / ``QUANTILE_ACCURACY``.
    """
    basket_keys = ("customer_id", "store_id", "sales_date")
    probabilities = [percentile / 100 for percentile in percentiles]
    basket_totals = (
        filter_not_null(sales, *basket_keys)
        .groupBy(*basket_keys)
        .agg(sum_or_zero().alias("value"))
    )
    double_value = F.col("value").cast("double")
    quantiles = checkpoint(
        basket_totals.rollup("store_id")
        .agg(
            F.count("*").alias("baskets"),
            F.percentile_approx(double_value, probabilities, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select(
            "store_id", "baskets", F.posexplode("estimates").alias("at", "estimate")
        )
    )

    # The sketch stores doubles. If one is too large for cent precision, look up the exact total.
    basket_value = F.col("estimate").cast(schemas.TOTAL)
    if not quantiles.filter(F.abs("estimate") >= DOUBLE_PRECISION_LIMIT).isEmpty():
        join_keys = ["store_id", "estimate"]
        exact_values = (
            basket_totals.filter(F.abs(double_value) >= DOUBLE_PRECISION_LIMIT)
            .withColumn("estimate", double_value)
            .groupingSets([join_keys, ["estimate"]], *join_keys)
            .agg(F.min("value").alias("original"))
        )
        quantiles = join_null_safe(quantiles, exact_values, join_keys, "left")
        basket_value = F.coalesce("original", basket_value)
    percentile = F.get(F.lit(list(percentiles)), "at").alias("percentile")
    return quantiles.select(
        "store_id", percentile, "baskets", basket_value.alias("basket_value")
    )


def find_heavy_hitters(
    sales: DataFrame, share: float = 0.005, tolerance: float = 0.0005
) -> DataFrame:
    """Find the customers, products and sellers that appear in at least ``share`` of all rows.

    One scan builds three frequent-items sketches. The count error is at most ``tolerance`` of all
    rows, so no heavy hitter is missed and no item below ``share - 2 * tolerance`` is reported.
    """
    if not 0 < tolerance < share:
        raise ValueError("The tolerance must lie between 0 and the share.")
    k = ceil(2 / (share - tolerance))
    max_items_tracked = max(ceil(4 / tolerance), k)
    partial_sketches = _group_with_salt(sales).agg(
        F.count("*").alias("rows"),
        *[
            F.expr(f"approx_top_k_accumulate({column}, {max_items_tracked})").alias(
                column
            )
            for column in ENTITY_COLUMNS.values()
        ],
    )

    def estimate_top_k(column: str) -> Column:
        combine_sql = f"approx_top_k_combine({column}, {max_items_tracked})"
        top_items = F.expr(f"approx_top_k_estimate({combine_sql}, {k})")
        return top_items.cast("array<struct<member:string,estimated_rows:bigint>>")

    top_k_structs = [
        make_struct(kind=F.lit(kind), top=estimate_top_k(column))
        for kind, column in ENTITY_COLUMNS.items()
    ]
    # Grouping by a constant keeps empty partitions out of the merge, which cannot handle them.
    return (
        partial_sketches.groupBy(F.lit(True))
        .agg(
            F.sum("rows").alias("total_rows"), F.array(*top_k_structs).alias("leaders")
        )
        .select("total_rows", F.inline("leaders"))
        .select("kind", F.inline("top"), "total_rows")
        .filter(F.col("member").isNotNull())
        .filter(F.col("estimated_rows") >= F.col("total_rows") * (share - tolerance))
    )


def estimate_store_overlap(sales: DataFrame, stores_per_block: int = 64) -> DataFrame:
    """Estimate the size of the customer union and intersection for every pair of stores.

    Each store has one sketch. Stores are assigned to blocks round-robin and each block pair is
    processed locally, so a sketch is shuffled once per block rather than once per store pair.
    """
    sketches = materialize(
        _group_with_salt(filter_not_null(sales, "customer_id", "store_id"), "store_id")
        .agg(F.hll_sketch_agg("customer_id", OVERLAP_SKETCH_BITS).alias("sketch"))
        .groupBy("store_id")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .withColumn("customers", F.hll_sketch_estimate("sketch")),
        "store-sketches",
    )
    num_blocks = max(ceil(sketches.count() / stores_per_block), 1)
    block = F.col("place") % num_blocks
    other_block = F.col("other_block")
    store_struct = F.struct("store_id", "sketch", "customers", block.alias("block"))
    block_pairs = (
        sketches.join(
            number_rows(sketches.select("store_id"), ["store_id"], "place"), "store_id"
        )
        .withColumn(
            "other_block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        .groupBy(
            F.least(block, other_block).alias("low"),
            F.greatest(block, other_block).alias("high"),
        )
        .agg(F.collect_list(store_struct).alias("stores"))
    )
    matches_block_pair = F.col("a.block") + F.col("b.block") == F.col("low") + F.col(
        "high"
    )
    union_size = F.col("either_customers")
    intersection_size = F.col("a.customers") + F.col("b.customers") - union_size
    return (
        block_pairs.withColumn("a", F.explode("stores"))
        .withColumn("b", F.explode("stores"))
        .filter(matches_block_pair & (F.col("a.store_id") < F.col("b.store_id")))
        .withColumn(
            "either_customers",
            F.hll_sketch_estimate(F.hll_union("a.sketch", "b.sketch")),
        )
        .select(
            F.col("a.store_id").alias("store_a"),
            F.col("b.store_id").alias("store_b"),
            union_size,
            F.greatest(F.least(intersection_size, union_size), F.lit(0)).alias(
                "shared_customers"
            ),
        )
    )


def _group_with_salt(sales: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` and a salt, so no task merges a large sketch from every input partition."""
    return sales.withColumn(
        "lane", F.spark_partition_id() % MERGE_SALT_BUCKETS
    ).groupBy("lane", *keys)
