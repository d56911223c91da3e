"""Seller performance metrics for incentive schemes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.frames import filter_not_null
from tillbook.functions.dates import month_label, month_start, utc_date
from tillbook.functions.money import safe_divide, total, sum_or_zero
from tillbook.operators.enrich import with_product
from tillbook.operators.graphs import find_ancestors
from tillbook.operators.joins import broadcast_if_small
from tillbook.operators.periods import find_modal_value_periods


def compute_discounts(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each seller's monthly discounts against the list price effective on the sale date.

    The old price applies before the product's last update, and the current price from then on.
    Returns and sales without a list price are excluded.
    """
    price = F.col("price")
    quantity = F.col("quantity")
    list_price = F.col("list_price")
    purchases = filter_not_null(sales, "sales_date", "sales_person_id", "price").filter(
        quantity > 0
    )
    is_before_update = F.col("sales_date") < utc_date("updated_date")
    effective_price = F.when(is_before_update, F.col("old_price")).otherwise(
        F.col("current_price")
    )
    is_discounted = price < list_price
    return (
        with_product(purchases, products, "inner")
        .withColumn("list_price", effective_price)
        .filter(list_price.isNotNull())
        .groupBy("sales_person_id", month_start("sales_date").alias("sales_month"))
        .agg(
            F.count("*").alias("sale_rows"),
            F.count_if(is_discounted).alias("discounted_rows"),
            total(list_price * quantity).alias("list_value"),
            sum_or_zero(F.when(is_discounted, (list_price - price) * quantity)).alias(
                "discount"
            ),
        )
        .withColumn("sales_month", month_label("sales_month"))
        .withColumn(
            "discount_rate", safe_divide(F.col("discount"), F.col("list_value"))
        )
    )


def build_scorecard(sales: DataFrame, sales_team: DataFrame) -> DataFrame:
    """Compute each seller's monthly sales, returns, active days, customers and chain-wide rank.

    A customer counts as new for every seller who served them on their first day with the chain.
    """
    dated_sales = filter_not_null(sales, "sales_date")
    keys = ["sales_person_id", "month"]
    month = month_start("sales_date").alias("month")
    returned_amount = F.when(F.col("quantity") < 0, F.col("total_cost"))
    seller_ids = sales_team.select(F.col("id").alias("sales_person_id"))
    monthly_sales = (
        dated_sales.groupBy("sales_person_id", "sales_date")
        .agg(total().alias("sold"), total(returned_amount).alias("returned"))
        .groupBy("sales_person_id", month)
        .agg(
            sum_or_zero("sold").alias("total_sales"),
            sum_or_zero("returned").alias("returned_sales"),
            F.count("*").alias("active_days"),
        )
        .join(broadcast_if_small(seller_ids), "sales_person_id")
    )
    # A customer has at most one row per seller and month in this window.
    first_sale_date = F.min("first_served").over(Window.partitionBy("customer_id"))
    customer_counts = (
        filter_not_null(dated_sales, "customer_id")
        .groupBy("customer_id", "sales_person_id", month)
        .agg(F.min("sales_date").alias("first_served"))
        .withColumn("is_new", F.col("first_served") == first_sale_date)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("customers"), F.count_if("is_new").alias("new_customers")
        )
    )
    chain_rank = F.rank().over(
        Window.partitionBy("month").orderBy(F.desc("total_sales"))
    )
    return monthly_sales.join(customer_counts, keys, "left").select(
        "sales_person_id",
        month_label("month").alias("sales_month"),
        "total_sales",
        "returned_sales",
        "active_days",
        *[
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("customers", "new_customers")
        ],
        chain_rank.cast("long").alias("chain_rank"),
    )


def build_store_history(sales: DataFrame) -> DataFrame:
    """Infer each seller's store assignments and transfers, which the team table does not record."""
    return find_modal_value_periods(sales, "sales_person_id", "store_id")


def roll_up_team_sales(sales: DataFrame, sales_team: DataFrame) -> DataFrame:
    """Roll up monthly sales for each person and all their direct and indirect reports.

    The hierarchy is defined by ``manager_id`` alone. People in a cycle all have the same team.
    """
    reporting_lines = sales_team.select("id", "manager_id").toDF("node", "parent")
    team_members = find_ancestors(reporting_lines).toDF("sales_person_id", "person_id")
    team_sizes = team_members.groupBy("person_id").agg(F.count("*").alias("team_size"))
    own_amount = F.when(F.col("sales_person_id") == F.col("person_id"), F.col("amount"))
    return (
        sales.groupBy("sales_person_id", month_start("sales_date").alias("month"))
        .agg(total().alias("amount"))
        .join(broadcast_if_small(team_members), "sales_person_id")
        .groupBy("person_id", "month")
        .agg(
            sum_or_zero(own_amount).alias("own_sales"),
            sum_or_zero("amount").alias("team_sales"),
        )
        .join(broadcast_if_small(team_sizes), "person_id")
        .select(
            "person_id",
            month_label("month").alias("sales_month"),
            "team_size",
            "own_sales",
            "team_sales",
        )
    )
