"""Sales trends over time and across reporting levels.

Every window here runs over rows already aggregated by day or month. Its size is bounded by the
date range and the number of stores, however many sales a store, product or customer has.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.frames import filter_not_null, make_struct
from tillbook.functions.dates import month_label, month_start
from tillbook.functions.money import safe_divide, total, sum_or_zero
from tillbook.functions.text import ascii_lower
from tillbook.operators.joins import broadcast_if_small

LEVEL_COLUMNS = {
    "product": "product_name",
    "store": "store_id",
    "sales_person": "sales_person_id",
}
PAYMENT_MODES = ("cash", "card", "wallet", "voucher", "upi")
# Represents undated sales, since collect_set skips nulls. It cannot collide with a month start.
SENTINEL_MONTH = date.max


def compare_month_over_month(sales: DataFrame) -> DataFrame:
    """Compare monthly sales per product, store and seller with the previous calendar month.

    The previous total is null if that month had no sales. Null keys form their own group.
    """
    level = F.coalesce(
        *[F.when(F.grouping(key) == 0, name) for name, key in LEVEL_COLUMNS.items()]
    )
    totals = (
        filter_not_null(sales, "sales_date")
        .withColumn("month", month_start("sales_date"))
        .groupingSets(
            [["month", key] for key in LEVEL_COLUMNS.values()],
            "month",
            *LEVEL_COLUMNS.values(),
        )
        .agg(level.alias("level"), total().alias("total_sales"))
        .withColumn(
            "member",
            F.coalesce(*[F.col(key).cast("string") for key in LEVEL_COLUMNS.values()]),
        )
    )
    history_window = Window.partitionBy("level", "member").orderBy("month")
    is_consecutive = F.lag("month").over(history_window) == F.add_months("month", -1)
    current = F.col("total_sales")
    previous = F.col("previous_total")
    return totals.withColumn(
        "previous_total", F.when(is_consecutive, F.lag(current).over(history_window))
    ).select(
        "level",
        "member",
        month_label("month").alias("sales_month"),
        current,
        previous,
        (current - previous).cast(schemas.TOTAL).alias("change"),
        safe_divide(current, previous).alias("ratio"),
    )


def compare_year_over_year(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Compare each store's monthly and year-to-date sales with the prior year.

    Growth is reported only for stores that were open for the entire prior-year month. Each
    monthly total is also shifted forward twelve months, so months without sales this year still
    count towards the prior year-to-date total.
    """
    month = F.col("month")
    amount = F.col("amount")
    null_amount = F.lit(None).cast(schemas.TOTAL)
    entries = F.array(
        make_struct(month=month, current=amount, prior=null_amount),
        make_struct(month=F.add_months(month, 12), current=null_amount, prior=amount),
    )
    aligned_totals = (
        filter_not_null(sales, "store_id", "sales_date")
        .groupBy("store_id", month_start("sales_date").alias("month"))
        .agg(sum_or_zero().alias("amount"))
        .select("store_id", F.inline(entries))
        .repartition("store_id")
        .groupBy("store_id", "month")
        .agg(total("current").alias("total_sales"), total("prior").alias("prior_total"))
    )
    opening_dates = stores.select(F.col("id").alias("store_id"), "store_opening_date")
    ytd_window = Window.partitionBy("store_id", F.year(month)).orderBy(month)
    current = F.col("total_sales")
    prior = F.col("prior_total")
    is_comparable = (
        F.col("store_opening_date") <= F.add_months(month, -12)
    ).eqNullSafe(True)
    return (
        aligned_totals.join(broadcast_if_small(opening_dates), "store_id")
        .select(
            "store_id",
            month_label(month).alias("sales_month"),
            current,
            F.sum(current).over(ytd_window).cast(schemas.TOTAL).alias("year_to_date"),
            prior,
            F.sum(prior)
            .over(ytd_window)
            .cast(schemas.TOTAL)
            .alias("prior_year_to_date"),
            is_comparable.alias("comparable"),
            F.when(
                is_comparable & (prior > 0), safe_divide(current - prior, prior)
            ).alias("growth"),
        )
        .filter(current.isNotNull())
    )


def cube(sales: DataFrame) -> DataFrame:
    """Aggregate sales by every combination of store, product and month, with all subtotals.

    ``level`` is a bitmask of the rolled-up dimensions (store = 4, product = 2, month = 1), which
    distinguishes a subtotal from a null in the data.
    """
    sales_with_month = sales.withColumn(
        "month", F.coalesce(month_start("sales_date"), F.lit(SENTINEL_MONTH))
    )
    totals = sales_with_month.groupBy("product_name", "store_id", "month").agg(
        F.count("*").alias("sale_rows"),
        F.sum("quantity").alias("units"),
        total().alias("total_sales"),
    )
    per_product = _store_month_subtotals(sales_with_month, totals, ["product_name"])
    all_products = _store_month_subtotals(sales_with_month, totals, [])
    all_products = all_products.withColumn("level", F.col("level") + 2)
    return per_product.unionByName(all_products, allowMissingColumns=True).select(
        "level",
        "store_id",
        "product_name",
        month_label(F.nullif("month", F.lit(SENTINEL_MONTH))).alias("sales_month"),
        "sale_rows",
        "units",
        "total_sales",
        "customers",
    )


def _store_month_subtotals(
    sales: DataFrame, totals: DataFrame, group_by: list[str]
) -> DataFrame:
    """Compute the store and month cube within each group of the ``group_by`` columns.

    A distinct count would shuffle every customer's rows once per level. Instead, each customer is
    flagged once per group at each level, and the flags are summed like any additive measure. Those
    rows are nearly as numerous as the sales, so they carry only keys; ``totals`` has the sums.
    """
    keys = [*group_by, "store_id", "month"]
    customer_rows = (
        filter_not_null(sales, "customer_id").select("customer_id", *keys).distinct()
    )
    customer_window = Window.partitionBy("customer_id", *group_by).orderBy("store_id")
    # Collecting each customer's few months into a set avoids a second sort by month.
    months_seen = F.collect_set("month").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = customer_rows.withColumns(
        {
            "level_0": F.lit(True),
            "level_1": F.row_number().over(customer_window)
            == F.rank().over(customer_window),
            "level_4": ~F.array_contains(months_seen, F.col("month")),
            "level_5": F.row_number().over(customer_window) == 1,
        }
    )
    flag_columns = {level: f"level_{level}" for level in (0, 1, 4, 5)}
    sums = [
        F.sum("sale_rows").alias("sale_rows"),
        F.sum("units").alias("units"),
        total("total_sales").alias("total_sales"),
    ]
    level = F.grouping("store_id") * 4 + F.grouping("month")
    customer_count = F.coalesce(
        *[F.when(level == level_id, F.sum(c)) for level_id, c in flag_columns.items()]
    )
    return (
        flagged.groupBy(*keys)
        .agg(*[F.count_if(c).alias(c) for c in flag_columns.values()])
        .unionByName(totals, allowMissingColumns=True)
        .groupingSets(
            [keys, [*group_by, "store_id"], [*group_by, "month"], group_by], *keys
        )
        .agg(
            level.alias("level"), *sums, F.zeroifnull(customer_count).alias("customers")
        )
    )


def compute_rolling_store_sales(sales: DataFrame) -> DataFrame:
    """Compute trailing 7-day and 28-day sales and 28-day customers per store and sales date.

    A customer emits +1 on the first visit of an active period and -1 at 28 days after its last
    visit. A running sum of these deltas gives exact distinct counts without exploding each visit
    into 28 rows.
    """
    visits = (
        filter_not_null(sales, "store_id", "sales_date")
        .groupBy("store_id", "customer_id", F.unix_date("sales_date").alias("day"))
        .agg(sum_or_zero().alias("amount"))
    )
    day = F.col("day")
    has_customer_id = F.col("customer_id").isNotNull()
    customer_window = Window.partitionBy("store_id", "customer_id").orderBy(day)

    def is_period_boundary(adjacent_day: Column) -> Column:
        return has_customer_id & (
            adjacent_day.isNull() | (F.abs(adjacent_day - day) > 28)
        )

    deltas = F.array(
        make_struct(
            day=day, amount=F.col("amount"), customers=F.col("enters").cast("int")
        ),
        F.when(
            F.col("leaves"),
            make_struct(day=day + 28, amount=F.lit(None), customers=F.lit(-1)),
        ),
    )
    daily_totals = (
        visits.withColumn(
            "enters", is_period_boundary(F.lag(day).over(customer_window))
        )
        .withColumn("leaves", is_period_boundary(F.lead(day).over(customer_window)))
        .select("store_id", F.inline(deltas))
        .filter(day.isNotNull())
        .groupBy("store_id", day)
        .agg(total("amount").alias("day_total"), F.sum("customers").alias("customers"))
    )
    store_window = Window.partitionBy("store_id").orderBy(day)

    def rolling_sum(num_days: int) -> Column:
        return (
            F.sum("day_total")
            .over(store_window.rangeBetween(1 - num_days, 0))
            .cast(schemas.TOTAL)
        )

    return daily_totals.select(
        "store_id",
        F.date_from_unix_date(day).alias("sales_date"),
        "day_total",
        rolling_sum(7).alias("total_7d"),
        rolling_sum(28).alias("total_28d"),
        F.sum("customers").over(store_window).alias("customers_28d"),
    ).filter(F.col("day_total").isNotNull())


def compute_payment_mix(sales: DataFrame) -> DataFrame:
    """Break down each store's monthly sales by the payment mode parsed from ``additional_column``.

    The mode is the first comma-separated token that matches a known mode, ignoring case and
    padding. It is ``unknown`` if none matches, and ``not_sent`` if the file had no extra columns.
    """
    extra_values = F.col("additional_column")
    mode_pattern = rf"(?i)(?:\A|,) *+({'|'.join(PAYMENT_MODES)}) *+(?:,|\z)"
    raw_mode_totals = sales.groupBy(
        "store_id",
        month_start("sales_date").alias("month"),
        F.regexp_extract(extra_values, mode_pattern, 1).alias("written"),
    ).agg(F.count("*").alias("rows"), total().alias("amount"))

    raw_mode = F.col("written")
    mode = (
        F.when(raw_mode.isNull(), "not_sent")
        .when(raw_mode == "", "unknown")
        .otherwise(raw_mode)
    )
    monthly_row_count = F.sum("sale_rows").over(
        Window.partitionBy("store_id", "sales_month")
    )
    return (
        raw_mode_totals.withColumn("sales_month", month_label("month"))
        .repartition("store_id", "sales_month")
        .groupBy("store_id", "sales_month", ascii_lower(mode).alias("payment_mode"))
        .agg(F.sum("rows").alias("sale_rows"), total("amount").alias("total_sales"))
        .withColumn("row_share", safe_divide(F.col("sale_rows"), monthly_row_count))
    )
