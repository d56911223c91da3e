"""Customer segments, value and purchase patterns.

Sales are always pre-aggregated before partitioning by customer. This limits skew: the walk-in
account's rows in a task are bounded by the date range, not by its share of the sales.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.frames import filter_not_null, make_struct
from tillbook.functions.dates import month_label, month_index, month_start
from tillbook.functions.money import coalesce_zero, safe_divide, total, sum_or_zero
from tillbook.functions.text import full_name
from tillbook.operators.joins import broadcast_if_small
from tillbook.operators.ranking import with_running_totals

FAVOURITE_COLUMNS = {
    "favourite_store": "store_id",
    "favourite_product": "product_name",
    "favourite_seller": "sales_person_id",
}


@dataclass(frozen=True)
class SegmentThresholds:
    """Inclusive thresholds for scores of 3 and 2 on each RFM metric."""

    recency_days: tuple[int, int] = (30, 90)
    sale_rows: tuple[int, int] = (40, 10)
    total_sales: tuple[int, int] = (8_000, 2_000)


DEFAULT_THRESHOLDS = SegmentThresholds()


def filter_customer_sales_as_of(sales: DataFrame, as_of: date) -> DataFrame:
    """Return sales with a non-null customer id dated on or before ``as_of``."""
    return filter_not_null(sales, "customer_id").filter(F.col("sales_date") <= as_of)


def compute_rfm_segments(
    sales: DataFrame, as_of: date, thresholds: SegmentThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Score each customer from 1 to 3 on recency, frequency and monetary value (RFM)."""
    conditions = {
        "recency_score": [
            F.col("recency_days") <= bound for bound in thresholds.recency_days
        ],
        "frequency_score": [
            F.col("sale_rows") >= bound for bound in thresholds.sale_rows
        ],
        "spend_score": [
            F.col("total_sales") >= bound for bound in thresholds.total_sales
        ],
    }
    scores = {
        name: F.when(top, 3).when(middle, 2).otherwise(1)
        for name, (top, middle) in conditions.items()
    }
    return (
        filter_customer_sales_as_of(sales, as_of)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("sales_date")).alias("recency_days"),
            F.count("*").alias("sale_rows"),
            sum_or_zero().alias("total_sales"),
        )
        .withColumns(scores)
        .withColumn("segment", F.concat_ws("", *scores))
    )


def count_tier_migrations(
    sales: DataFrame, high_threshold: int = 5_000, middle_threshold: int = 1_000
) -> DataFrame:
    """Count the customers who move between spend tiers from one quarter to the next.

    The thresholds are inclusive lower bounds for the ``high`` and ``middle`` tiers. Lower spend is
    ``low``, and no sales is ``none``. Quarters with no sales to any customer are excluded.
    """
    quarter, spend = F.col("quarter"), F.col("spend")
    customer_window = Window.partitionBy("customer_id").orderBy(quarter)
    active_prev_quarter = F.lag(quarter).over(customer_window) == F.add_months(
        quarter, -3
    )
    active_next_quarter = (
        F.lead(quarter).over(customer_window).eqNullSafe(F.add_months(quarter, 3))
    )
    active_event = make_struct(
        quarter_start=quarter, before=F.col("before"), after=spend
    )
    lapse_event = make_struct(
        quarter_start=F.add_months(quarter, 3), before=spend, after=F.lit(None)
    )

    def assign_tier(amount: Column) -> Column:
        upper_tiers = F.when(amount >= high_threshold, "high").when(
            amount >= middle_threshold, "middle"
        )
        return upper_tiers.when(amount.isNotNull(), "low").otherwise("none")

    has_sales = F.bool_or(F.col("to_tier") != "none").over(
        Window.partitionBy("quarter_start")
    )
    return (
        filter_not_null(sales, "customer_id", "sales_date")
        .groupBy("customer_id", F.trunc("sales_date", "quarter").alias("quarter"))
        .agg(sum_or_zero().alias("spend"))
        .withColumn(
            "before", F.when(active_prev_quarter, F.lag(spend).over(customer_window))
        )
        .withColumn("leaves", ~active_next_quarter)
        .select(F.inline(F.array(active_event, F.when(F.col("leaves"), lapse_event))))
        .filter(F.col("quarter_start").isNotNull())
        .groupBy(
            "quarter_start",
            assign_tier(F.col("before")).alias("from_tier"),
            assign_tier(F.col("after")).alias("to_tier"),
        )
        .agg(
            F.count("*").alias("customers"),
            coalesce_zero(sum_or_zero("after") - sum_or_zero("before")).alias(
                "spend_change"
            ),
        )
        .withColumn("has_sales", has_sales)
        .filter("has_sales")
        .drop("has_sales")
    )


def rank_by_lifetime_spend(sales: DataFrame) -> DataFrame:
    """Rank customers by lifetime spend, with deciles and running totals.

    Ties go to the lower id. Refunds can push ``cumulative_share`` above 1 before the last row.
    """
    by_customer = filter_not_null(sales, "customer_id").groupBy("customer_id")
    ranked = with_running_totals(
        by_customer.agg(sum_or_zero().alias("total_sales")),
        [F.desc("total_sales"), "customer_id"],
        position=F.lit(1),
        sales=F.col("total_sales"),
    )
    return ranked.select(
        "customer_id",
        "total_sales",
        "position",
        F.expr("10 * (position - 1) DIV all_position + 1").cast("int").alias("decile"),
        F.col("sales").cast(schemas.TOTAL).alias("cumulative_sales"),
        safe_divide(F.col("sales"), F.col("all_sales")).alias("cumulative_share"),
    )


def build_customer_profiles(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Build one profile per customer with first and last purchase, total spend and favourites.

    A favourite is the most frequent value; ties go to the smallest. Rows are first counted per
    customer and value, which spreads the skewed walk-in account over many tasks.
    """
    customer_sales = filter_not_null(sales, "customer_id")
    partials = customer_sales.groupBy("customer_id", "sales_date").agg(
        total().alias("spend")
    )
    for column in FAVOURITE_COLUMNS.values():
        counts = (
            filter_not_null(customer_sales, column)
            .groupBy("customer_id", column)
            .count()
        )
        candidate = make_struct(rank=-F.col("count"), value=F.col(column)).alias(column)
        partials = partials.unionByName(
            counts.select("customer_id", candidate), allowMissingColumns=True
        )
    customer_stats = partials.groupBy("customer_id").agg(
        F.min("sales_date").alias("first_sale"),
        F.max("sales_date").alias("last_sale"),
        F.count("sales_date").alias("visit_days"),
        F.count("product_name").alias("products"),
        total("spend").alias("total_sales"),
        *[
            F.min(column)["value"].alias(name)
            for name, column in FAVOURITE_COLUMNS.items()
        ],
    )
    return (
        customers.select("customer_id", full_name().alias("full_name"))
        .join(customer_stats, "customer_id", "left")
        .fillna(0, ["visit_days", "products", "total_sales"])
    )


def compute_cohort_retention(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and sales for each joining-month cohort.

    ``retention`` is a share of the whole cohort, including customers who never bought. Sales
    before the joining month are excluded.
    """
    members = filter_not_null(customers, "customer_joining_date").select(
        "customer_id", month_start("customer_joining_date").alias("cohort")
    )
    cohort_sizes = members.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    return (
        filter_not_null(sales, "sales_date")
        .groupBy("customer_id", month_start("sales_date").alias("month"))
        .agg(total().alias("spend"))
        .join(broadcast_if_small(members), "customer_id")
        .filter(F.col("month") >= F.col("cohort"))
        .groupBy("cohort", "month")
        .agg(
            F.count("*").alias("active_customers"),
            sum_or_zero("spend").alias("total_sales"),
        )
        .join(broadcast_if_small(cohort_sizes), "cohort")
        .select(
            month_label("cohort").alias("cohort_month"),
            (month_index("month") - month_index("cohort")).alias("month_offset"),
            "cohort_size",
            "active_customers",
            safe_divide(F.col("active_customers"), F.col("cohort_size")).alias(
                "retention"
            ),
            "total_sales",
        )
    )


def count_lifecycle_stages(sales: DataFrame) -> DataFrame:
    """Count new, retained, returning and lapsed customers per store and month.

    New customers have no earlier purchase at the store, retained ones bought there the previous
    month, and returning ones only before that. Lapsed ones bought the previous month but not this.
    """
    month = F.col("month")
    activity_window = Window.partitionBy("store_id", "customer_id").orderBy(month)
    last_active = F.lag(month).over(activity_window)
    next_month = F.add_months(month, 1)
    stage = (
        F.when(last_active.isNull(), "new")
        .when(last_active == F.add_months(month, -1), "retained")
        .otherwise("returning")
    )
    lapse_event = F.when(
        F.col("lapses"), make_struct(month=next_month, stage=F.lit("lapsed"))
    )
    stages = ("new", "retained", "returning", "lapsed")
    return (
        filter_not_null(sales, "customer_id", "store_id", "sales_date")
        .select("store_id", "customer_id", month_start("sales_date").alias("month"))
        .distinct()
        .withColumn("stage", stage)
        .withColumn(
            "lapses", ~F.lead(month).over(activity_window).eqNullSafe(next_month)
        )
        .select("store_id", F.inline(F.array(F.struct(month, "stage"), lapse_event)))
        .filter(month.isNotNull())
        .groupBy("store_id", month.alias("sales_month"))
        .agg(
            *[
                F.count_if(F.col("stage") == name).alias(f"{name}_customers")
                for name in stages
            ]
        )
        .withColumn("sales_month", month_label("sales_month"))
    )


def compute_purchase_intervals(sales: DataFrame, as_of: date) -> DataFrame:
    """Summarise the days between visits for each repeat customer.

    A customer is overdue when the time since their last visit exceeds twice their median gap.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("sales_date")
    return (
        filter_customer_sales_as_of(sales, as_of)
        .select("customer_id", "sales_date")
        .distinct()
        .withColumn(
            "gap", F.datediff("sales_date", F.lag("sales_date").over(customer_window))
        )
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("visit_days"),
            F.avg("gap").alias("mean_gap"),
            F.median("gap").alias("median_gap"),
            F.max("gap").alias("max_gap"),
            F.datediff(F.lit(as_of), F.max("sales_date")).alias("days_since_last"),
        )
        .filter(F.col("visit_days") >= 2)
        .withColumn("overdue", F.col("days_since_last") > 2 * F.col("median_gap"))
    )
