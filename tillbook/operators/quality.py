"""Checks and repairs of stored sales."""

import operator
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.dimensions import Dimensions
from tillbook.frames import filter_not_null, make_struct, union_all
from tillbook.functions.dates import month_label, month_start, utc_date
from tillbook.functions.digests import DIGEST_COLUMNS, row_digest
from tillbook.functions.money import total, sum_or_zero
from tillbook.operators.enrich import join_dimension
from tillbook.operators.joins import broadcast_if_small, join_lookup
from tillbook.runtime import materialize

DIMENSION_KEYS = {
    "customer": "customer_id",
    "store": "store_id",
    "sales_team": "sales_person_id",
}


def keep_latest_loads(sales: DataFrame) -> DataFrame:
    """Undo double loads by keeping, of each file, only the rows of its latest load.

    Few files are loaded twice. Their list is stored first, so that it can be broadcast on its
    true size and the sales need no shuffle.
    """
    reloaded = (
        sales.groupBy("source_file")
        .agg(F.min("loaded_at").alias("earliest"), F.max("loaded_at").alias("latest"))
        .filter(F.col("earliest") < F.col("latest"))
        .drop("earliest")
    )
    return (
        join_lookup(
            sales, materialize(reloaded, "reloaded-files"), ["source_file"], "left"
        )
        .filter(F.col("latest").isNull() | (F.col("loaded_at") == F.col("latest")))
        .select(*sales.columns)
    )


def summarise_late_arrivals(sales: DataFrame) -> DataFrame:
    """Each store's sales by the days that they took to arrive, and what missed its month.

    ``after_month_end`` is the money loaded in a later calendar month than it was taken in.
    """
    loaded_on = utc_date("loaded_at")
    lag = F.datediff(loaded_on, "sales_date")
    band = (
        F.when(F.col("sales_date").isNull(), "undated")
        .when(lag < 0, "future")
        .when(lag <= 2, "0-2")
        .when(lag <= 7, "3-7")
        .when(lag <= 30, "8-30")
        .otherwise("over_30")
    )
    missed_month = F.when(loaded_on > F.last_day("sales_date"), F.col("total_cost"))
    return sales.groupBy("store_id", band.alias("lag_band")).agg(
        F.count("*").alias("sale_rows"),
        F.max(lag).alias("max_lag_days"),
        sum_or_zero().alias("total_sales"),
        sum_or_zero(missed_month).alias("after_month_end"),
    )


def find_sales_gaps(
    sales: DataFrame, stores: DataFrame, first: date, last: date
) -> DataFrame:
    """Stretches of the period in which an open store has no sales at all.

    They are the gaps between selling days. A marker on the day after the period closes the last
    gap, so no calendar has to be generated.
    """
    opening = stores.select(
        F.col("id").alias("store_id"),
        F.greatest("store_opening_date", F.lit(first)).alias("opens"),
    )
    selling_days = (
        sales.filter(F.col("sales_date").between(first, last))
        .select("store_id", "sales_date")
        .distinct()
        .join(broadcast_if_small(opening), "store_id")
        .filter(F.col("sales_date") >= F.col("opens"))
    )
    markers = opening.withColumn("sales_date", F.date_add(F.lit(last), 1))
    previous_day = F.lag("sales_date").over(
        Window.partitionBy("store_id").orderBy("sales_date")
    )
    return (
        selling_days.unionByName(markers)
        .select(
            "store_id",
            F.coalesce(F.date_add(previous_day, 1), "opens").alias("first_day"),
            F.date_sub("sales_date", 1).alias("last_day"),
        )
        .withColumn("missing_days", F.datediff("last_day", "first_day") + 1)
        .filter(F.col("missing_days") > 0)
    )


def find_unmatched_keys(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """The keys, null included, that a dimension lacks, with the sales that depend on them.

    A sale that fails several dimensions counts under each. The sales are read once and summed by
    each key, so only the sums meet the dimensions.
    """
    keys = [
        make_struct(dimension=F.lit(dimension), missing_key=F.col(key))
        for dimension, key in DIMENSION_KEYS.items()
    ]
    known = union_all(
        dimensions.keys(key).select(F.inline(F.array(named)))
        for key, named in zip(DIMENSION_KEYS.values(), keys, strict=True)
    )
    return (
        sales.select(F.inline(F.array(*keys)), "sales_date", "total_cost")
        .groupBy(*known.columns)
        .agg(
            F.count("*").alias("sale_rows"),
            total().alias("total_sales"),
            F.min("sales_date").alias("first_sale"),
            F.max("sales_date").alias("last_sale"),
        )
        .join(known.withColumn("is_known", F.lit(True)), known.columns, "left")
        .filter(F.isnull("is_known"))
        .drop("is_known")
    )


def reconcile_with_marts(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Split each month's stored sales into what reaches the marts and what each join loses.

    A sale is lost to the first of customer, store and seller that is unknown, so the parts add up.
    """
    for dimension, key in DIMENSION_KEYS.items():
        known = dimensions.keys(key).withColumn(f"in_{dimension}", F.lit(True))
        sales = join_dimension(sales, known, key, "left")
    fate = (
        F.when(F.col("in_customer").isNull(), "lost_to_customer")
        .when(F.col("in_store").isNull(), "lost_to_store")
        .when(F.col("in_sales_team").isNull(), "lost_to_seller")
        .otherwise("mart_total")
    )
    per_fate = sales.groupBy(
        month_start("sales_date").alias("month"), fate.alias("fate")
    ).agg(F.count("*").alias("rows"), total().alias("amount"))
    fates = ("mart_total", "lost_to_customer", "lost_to_store", "lost_to_seller")
    return per_fate.groupBy(month_label("month").alias("sales_month")).agg(
        F.sum("rows").alias("stored_rows"),
        F.sum(F.when(F.col("fate") == "mart_total", F.col("rows")).otherwise(0)).alias(
            "mart_rows"
        ),
        sum_or_zero("amount").alias("stored_total"),
        *[
            sum_or_zero(F.when(F.col("fate") == f, F.col("amount"))).alias(f)
            for f in fates
        ],
    )


def count_rule_violations(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Count, per source file, the rows that break each business rule.

    A sale is too early if it predates its customer, store or seller. A comparison with a null or
    an unknown key finds no fault. Repeats are rows that equal another in all but the load time.
    """
    day = F.col("sales_date")
    price = F.col("price")
    quantity = F.col("quantity")
    gaps = [F.col(name).isNull() for name in schemas.DELIVERED_SALE_SCHEMA.names]
    faults = {
        "incomplete_rows": reduce(operator.or_, gaps),
        "wrong_totals": F.col("total_cost") != price * quantity,
        "non_positive": (price <= 0) | (quantity <= 0),
        "future_dates": day > utc_date("loaded_at"),
    }
    beginnings = {
        "customer_id": "customer_joining_date",
        "store_id": "store_opening_date",
        "sales_person_id": "joining_date",
    }
    flagged = sales.withColumns(faults)
    for key, beginning in beginnings.items():
        flagged = join_dimension(
            flagged, dimensions.keyed(key).select(key, beginning), key, "left"
        )
    counts = flagged.groupBy("source_file").agg(
        F.count("*").alias("sale_rows"),
        *[F.count_if(name).alias(name) for name in faults],
        F.count_if(day < F.greatest(*beginnings.values())).alias("too_early"),
    )
    digests = sales.withColumns(row_digest(schemas.SALE_SCHEMA.names)).select(
        "source_file", *DIGEST_COLUMNS
    )
    different = digests.distinct().groupBy("source_file").count()
    repeats = (F.col("sale_rows") - F.col("count")).alias("repeated_rows")
    return counts.join(different, "source_file").select(*counts.columns, repeats)


def unbacked_returns(sales: DataFrame) -> DataFrame:
    """Days on which a customer has returned more of a product than they had bought by then.

    They point to refunds without a receipt, or to a purchase whose file never arrived. Only the
    few customers and products with any return are followed, one row per day.
    """
    key = ["customer_id", "product_name"]
    quantity = F.col("quantity")
    moves = filter_not_null(sales, *key, "sales_date", "quantity")
    with_returns = materialize(
        moves.filter(quantity < 0).select(*key).distinct(), "returned"
    )
    history = Window.partitionBy(*key).orderBy("sales_date")
    return (
        join_lookup(
            moves, with_returns, key, "left_semi", salt_by=["sales_date", "quantity"]
        )
        .groupBy(*key, "sales_date")
        .agg(
            F.sum(quantity).alias("net_units"),
            (-F.sum(F.when(quantity < 0, quantity))).alias("returned_units"),
            F.max(F.when(quantity > 0, F.col("sales_date"))).alias("last_purchase"),
        )
        .select(
            *key,
            "sales_date",
            "returned_units",
            (-F.sum("net_units").over(history)).alias("excess_units"),
            F.max("last_purchase").over(history).alias("last_purchase"),
        )
        .filter((F.col("returned_units") > 0) & (F.col("excess_units") > 0))
    )


def find_outlier_store_days(
    sales: DataFrame, deviations: int = 6, min_peers: int = 8
) -> DataFrame:
    """Days whose takings lie many median deviations from the store's median for that weekday.

    Medians are not pulled along by the very outliers that they are meant to expose. The windows
    hold one row per day, so the calendar bounds them.
    """
    days = (
        filter_not_null(sales, "store_id", "sales_date")
        .groupBy("store_id", "sales_date")
        .agg(sum_or_zero().alias("day_total"), F.weekday("sales_date").alias("weekday"))
    )
    peers = Window.partitionBy("store_id", "weekday")
    is_high = F.col("day_total") > F.col("usual_total")
    return (
        days.withColumn("peers", F.count("*").over(peers))
        .transform(_with_lower_median, "day_total", "usual_total", peers)
        .withColumn("distance", F.abs(F.col("day_total") - F.col("usual_total")))
        .transform(_with_lower_median, "distance", "usual_deviation", peers)
        .filter(F.col("peers") >= min_peers)
        .filter(F.col("distance") > F.col("usual_deviation") * deviations)
        .withColumn("direction", F.when(is_high, "high").otherwise("low"))
        .drop("weekday", "peers", "distance")
    )


def _with_lower_median(
    days: DataFrame, column: str, name: str, peers: WindowSpec
) -> DataFrame:
    is_middle = F.row_number().over(peers.orderBy(column)) == F.ceil(F.col("peers") / 2)
    marked = days.withColumn(name, F.when(is_middle, F.col(column)))
    return marked.withColumn(name, F.max(name).over(peers).cast(schemas.TOTAL))
