"""Market basket analysis. A basket is what one customer buys in one store on one day."""

from dataclasses import dataclass
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.frames import compute_once, filter_not_null, make_struct, union_all
from tillbook.operators.cooccurrence import count_pairs
from tillbook.operators.joins import broadcast_if_small, join_lookup
from tillbook.runtime import checkpoint, materialize

BASKET_KEY = ("customer_id", "store_id", "sales_date")


@dataclass(frozen=True)
class Baskets:
    """All baskets as arrays of product codes, with their ``count`` and a ``names`` lookup table."""

    contents: DataFrame
    count: int
    names: DataFrame

    def per_product(self) -> DataFrame:
        """Count the baskets containing each product ``code``."""
        codes = self.contents.select(F.explode("products").alias("code"))
        return codes.groupBy("code").agg(F.count("*").alias("baskets"))


def collect_baskets(sales: DataFrame, min_baskets: int) -> Baskets:
    """Group purchases into baskets, omitting products too rare to reach ``min_baskets``."""
    purchases = filter_not_null(sales, *BASKET_KEY, "product_name").filter(
        F.col("quantity") > 0
    )
    candidates = (
        purchases.groupBy("product_name").count().filter(F.col("count") >= min_baskets)
    )
    encoded = candidates.select(
        "product_name", F.monotonically_increasing_id().alias("code")
    )
    names = materialize(encoded, "product-codes")
    # The collected set is bounded by the catalogue size, however many rows the basket has.
    contents = materialize(
        join_lookup(purchases, names, ["product_name"], "left", salt_by=BASKET_KEY)
        .groupBy(*BASKET_KEY)
        .agg(F.sort_array(F.collect_set("code")).alias("products"))
        .select("products"),
        "baskets",
    )
    return Baskets(contents, contents.count(), names)


def compute_pair_affinity(sales: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Compute confidence and lift for product pairs that share at least ``min_baskets`` baskets."""
    baskets = collect_baskets(sales, min_baskets)
    product_counts = baskets.per_product().join(
        broadcast_if_small(baskets.names), "code"
    )
    products = materialize(product_counts, "product-baskets")
    product = make_struct(name=F.col("product_name"), baskets=F.col("baskets"))
    pair_count = F.col("baskets")

    pairs = count_pairs(baskets.contents, "code_1", "code_2").filter(
        pair_count >= min_baskets
    )
    for side in (1, 2):
        details = products.select("code", product).toDF(f"code_{side}", f"item_{side}")
        pairs = pairs.join(broadcast_if_small(details), f"code_{side}")
    a = F.least("item_1", "item_2")
    b = F.greatest("item_1", "item_2")
    return pairs.select(
        a["name"].alias("product_a"),
        b["name"].alias("product_b"),
        pair_count,
        (pair_count / a["baskets"]).alias("confidence_a_to_b"),
        (pair_count / b["baskets"]).alias("confidence_b_to_a"),
        (pair_count / a["baskets"] * baskets.count / b["baskets"]).alias("lift"),
    )


def find_frequent_itemsets(
    sales: DataFrame,
    min_support: Fraction = Fraction(1, 200),
    min_baskets: int = 2,
    max_size: int = 4,
) -> DataFrame:
    """Find itemsets of two to ``max_size`` products with support of at least ``min_support``.

    Only frequent itemsets are extended, one product at a time. Spark's FP-growth cannot limit the
    itemset size, so a few large, similar baskets would make it enumerate all their subsets.
    """
    baskets = collect_baskets(sales, min_baskets)
    is_frequent = F.col("baskets") >= max(
        min_baskets, ceil(baskets.count * min_support)
    )

    projected = _filter_frequent_products(
        baskets.contents, baskets.per_product().filter(is_frequent)
    )
    item_columns = [f"item_{position}" for position in range(1, max_size + 1)]
    levels = []
    for size in range(2, max_size + 1):
        candidates = count_pairs(projected, *item_columns[size - 2 : size])
        itemsets = materialize(candidates.filter(is_frequent), "frequent-sets")
        levels.append(
            itemsets.select(F.array(*item_columns[:size]).alias("codes"), "baskets")
        )
        if size == max_size or itemsets.isEmpty():
            break
        projected = _project_baskets_by_prefix(projected, itemsets, item_columns[:size])
        if size + 1 < max_size:
            projected = checkpoint(projected)

    named_itemsets = (
        union_all(levels)
        .withColumn("code", F.explode("codes"))
        .join(broadcast_if_small(baskets.names), "code")
        .groupBy("codes", "baskets")
        .agg(F.sort_array(F.collect_list("product_name")).alias("names"))
    )
    return named_itemsets.select(
        *[F.get("names", i).alias(f"product_{i + 1}") for i in range(max_size)],
        F.size("names").alias("set_size"),
        "baskets",
        (F.col("baskets") / baskets.count).alias("support"),
    )


def _filter_frequent_products(
    baskets: DataFrame, frequent_products: DataFrame
) -> DataFrame:
    """Remove infrequent products and drop baskets left with fewer than two.

    The number of collected codes is at most mean basket size / minimum support, a few hundred.
    """
    codes = [code for (code,) in frequent_products.select("code").collect()]
    filtered = compute_once(
        baskets, rest=F.filter("products", lambda code: code.isin(codes))
    )
    return filtered.filter(F.size("rest") > 1).select(F.col("rest").alias("products"))


def _project_baskets_by_prefix(
    baskets: DataFrame, itemsets: DataFrame, item_columns: list[str]
) -> DataFrame:
    """Return one row per basket and prefix in ``itemsets``, with the products extending the prefix.

    A prefix is an itemset without its last item. Any two products in a row form a candidate one
    item larger than the itemset, so counting pairs per prefix gives the next level's counts.
    """
    *prefix, last = item_columns
    extensions = itemsets.groupBy(*prefix).agg(F.collect_list(last).alias("endings"))
    with_prefix = baskets.filter(F.size("products") > 2).withColumn(
        prefix[-1], F.explode("products")
    )
    extendable = extensions.filter(F.size("endings") > 1)
    matched = join_lookup(with_prefix, extendable, prefix, salt_by=["products"])
    projected = compute_once(matched, rest=F.array_intersect("products", "endings"))
    return projected.filter(F.size("rest") > 1).select(
        *prefix, F.col("rest").alias("products")
    )
