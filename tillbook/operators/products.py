"""Product reports. Windows run over aggregates, so the product or day count bounds their size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.frames import filter_not_null
from tillbook.functions.dates import month_label, month_start
from tillbook.functions.money import safe_divide, total, sum_or_zero
from tillbook.functions.text import ascii_lower
from tillbook.operators.periods import find_modal_value_periods


def rank_top_products(sales: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` products by revenue per store and month, with their revenue share."""
    totals = (
        filter_not_null(sales, "store_id", "product_name", "sales_date")
        .groupBy("store_id", month_start("sales_date").alias("month"), "product_name")
        .agg(
            sum_or_zero().alias("total_sales"),
            F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
        )
    )
    rank_window = Window.partitionBy("store_id", "month").orderBy(
        F.desc("total_sales"), "product_name"
    )
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        totals.withColumns(
            {
                "position": F.row_number().over(rank_window),
                "takings": F.sum("total_sales").over(full_window),
            }
        )
        .filter(F.col("position") <= top_n)
        .select(
            "store_id",
            month_label("month").alias("sales_month"),
            "position",
            "product_name",
            "total_sales",
            "units",
            safe_divide(F.col("total_sales"), F.col("takings")).alias("share"),
        )
    )


def classify_abc(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign ABC classes to each store's products by cumulative revenue share.

    A product is class A if higher-ranked products account for less than ``a_percent``, so the top
    product always is. Products without a positive total are excluded; ties are broken by name.
    """
    totals = (
        filter_not_null(sales, "store_id", "product_name")
        .groupBy("store_id", "product_name")
        .agg(total().alias("total_sales"))
        .filter(F.col("total_sales") > 0)
    )
    rank_window = Window.partitionBy("store_id").orderBy(
        F.desc("total_sales"), "product_name"
    )
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_total = F.col("so_far")
    store_total = F.col("takings")
    preceding_total_x100 = (running_total - F.col("total_sales")) * 100
    abc_class = (
        F.when(preceding_total_x100 < store_total * a_percent, "A")
        .when(preceding_total_x100 < store_total * b_percent, "B")
        .otherwise("C")
    )
    return totals.withColumns(
        {
            "so_far": F.sum("total_sales").over(rank_window).cast(schemas.TOTAL),
            "takings": F.sum("total_sales").over(full_window).cast(schemas.TOTAL),
        }
    ).select(
        *totals.columns,
        safe_divide(running_total, store_total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def build_price_history(sales: DataFrame) -> DataFrame:
    """Return each product's price history as validity periods of its most common daily price."""
    return find_modal_value_periods(sales, "product_name", "price")


def suggest_name_corrections(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return product names in sales that are missing from the catalogue, with a suggested match.

    The suggestion is the latest entry that differs only in ASCII case and whitespace, if any.
    """

    def normalise_name(column: str) -> Column:
        return ascii_lower(F.trim(F.regexp_replace(column, "[ \t]+", " "))).alias(
            "spelling"
        )

    unmatched = (
        filter_not_null(sales, "product_name")
        .groupBy("product_name")
        .agg(F.count("*").alias("sale_rows"), total().alias("total_sales"))
        .select("*", normalise_name("product_name"))
        .join(
            products.select(F.col("name").alias("product_name")),
            "product_name",
            "left_anti",
        )
    )
    candidates = products.groupBy(normalise_name("name")).agg(
        F.max("id").alias("product_id"), F.max_by("name", "id").alias("catalogue_name")
    )
    return unmatched.join(candidates, "spelling", "left").drop("spelling")


def estimate_price_elasticities(sales: DataFrame, min_rows: int = 30) -> DataFrame:
    """Fit a least-squares regression of ln(quantity) on ln(price) for each product.

    The regression aggregates merge partial moments, so no task has to hold all of a product's rows.
    """
    price = F.col("price")
    quantity = F.col("quantity")
    has_variance = (F.min(price) < F.max(price)) & (F.min(quantity) < F.max(quantity))
    return (
        filter_not_null(sales, "product_name")
        .filter((price > 0) & (quantity > 0))
        .withColumns({"x": F.ln(price), "y": F.ln(quantity)})
        .groupBy("product_name")
        .agg(
            F.count("*").alias("sale_rows"),
            F.regr_slope("y", "x").alias("elasticity"),
            F.regr_intercept("y", "x").alias("intercept"),
            F.regr_r2("y", "x").alias("r_squared"),
            has_variance.alias("varies"),
        )
        .filter(F.col("varies") & (F.col("sale_rows") >= min_rows))
        .drop("varies")
    )
