"""Forecast daily unit demand per store for the coming weeks.

The forecast is the store's share of chain-wide units times the chain's baseline for that weekday.
Using a share cancels out seasonality common to all stores, and chain-wide totals stabilise the
forecast for small stores. The full history is used, with exponentially decaying weights. All stores
are fitted together using aggregations, and every window partition has at most one row per day.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.frames import filter_not_null
from tillbook.functions.money import safe_divide
from tillbook.runtime import materialize

HALF_LIFE_DAYS = 90
# A gap longer than this multiple of a store's median gap between sales days counts as a closure.
CLOSURE_GAPS = 7


def aggregate_daily_units(
    sales: DataFrame, start_date: date, horizon_days: int
) -> DataFrame:
    """Sum units per store and day, covering all history through the end of the forecast horizon."""
    is_before_horizon_end = F.col("sales_date") < start_date + timedelta(horizon_days)
    valid_sales = filter_not_null(sales, "store_id", "quantity").filter(
        is_before_horizon_end
    )
    totals = valid_sales.groupBy("store_id", "sales_date").agg(
        F.sum("quantity").alias("units")
    )
    return materialize(totals, "daily-units")


def forecast_demand(
    units: DataFrame, stores: DataFrame, start_date: date, horizon_days: int
) -> DataFrame:
    """Forecast each store's units for ``horizon_days`` from ``start_date``, using only prior days."""
    history = units.withColumn(
        "age", F.datediff(F.lit(start_date), "sales_date")
    ).filter("age > 0")
    chain_totals = history.groupBy("age").agg(
        F.greatest(F.sum("units"), F.lit(0)).alias("chain_units")
    )
    horizon = F.sequence(
        F.lit(start_date), F.lit(start_date + timedelta(horizon_days - 1))
    )
    return (
        stores.select(F.col("id").alias("store_id"))
        .join(_compute_store_shares(history, chain_totals), "store_id", "left")
        .withColumn("sales_date", F.explode(horizon))
        .withColumn("weekday", F.weekday("sales_date"))
        .join(
            F.broadcast(_compute_weekday_baseline(chain_totals, start_date)),
            "weekday",
            "left",
        )
        .join(units, ["store_id", "sales_date"], "left")
        .select(
            "store_id",
            "sales_date",
            F.coalesce("units", F.lit(0)).alias("actual_units"),
            (F.greatest("share", F.lit(0.0)) * F.zeroifnull("usual")).alias(
                "predicted_units"
            ),
        )
    )


def compute_holdout_error(
    forecast: DataFrame, units: DataFrame, start_date: date
) -> dict[str, float]:
    """Sum the squared errors of the forecast and of a naive baseline that repeats the prior week."""
    weekday = F.weekday("sales_date").alias("weekday")
    actual = F.col("actual_units")
    last_week = units.filter(F.datediff(F.lit(start_date), "sales_date").between(1, 7))
    metrics = (
        forecast.select("*", weekday)
        .join(
            last_week.select("store_id", weekday, "units"),
            ["store_id", "weekday"],
            "left",
        )
        .agg(
            F.sum((F.col("predicted_units") - actual) ** 2).alias("squared_error"),
            F.sum((F.coalesce("units", F.lit(0)) - actual) ** 2).alias(
                "baseline_squared_error"
            ),
            safe_divide(F.sum("predicted_units"), F.sum(actual)).alias(
                "predicted_to_actual"
            ),
        )
    )
    return metrics.first().asDict()


def _decay_weight(age: Column) -> Column:
    return F.pow(0.5, age / HALF_LIFE_DAYS)


def _compute_weekday_baseline(chain_totals: DataFrame, start_date: date) -> DataFrame:
    """Compute ``usual``, the weighted median of chain-wide units for each ``weekday``.

    The median is robust to holiday spikes. Missing days are zero-filled only in weeks that have
    sales, so an outlier date far in the past adds one week rather than all the years in between.
    """
    age, week_min_age = F.col("age"), F.col("newest")
    weeks = chain_totals.select((age - (age - 1) % 7).alias("newest")).distinct()
    days = weeks.select(
        F.explode(F.sequence(week_min_age, week_min_age + 6)).alias("age")
    )
    weighted = days.join(chain_totals, "age", "left").select(
        F.pmod(start_date.weekday() - age, F.lit(7)).alias("weekday"),
        F.zeroifnull("chain_units").alias("units"),
        _decay_weight(age).alias("weight"),
    )
    weekday_window = Window.partitionBy("weekday")
    running_weight, total_weight = [
        F.sum("weight").over(w)
        for w in (weekday_window.orderBy("units"), weekday_window)
    ]
    upper_half = weighted.withColumn(
        "is_upper", 2 * running_weight >= total_weight
    ).filter("is_upper")
    return upper_half.groupBy("weekday").agg(F.min("units").alias("usual"))


def _compute_store_shares(history: DataFrame, chain_totals: DataFrame) -> DataFrame:
    """Compute each open store's recency-weighted share of chain-wide units while it was trading.

    Each sales day covers itself and the days without sales until the next one, unless that gap is
    a closure. Stores that are still closed are excluded.
    """
    age = F.col("age")
    gap = F.col("gap")
    store_window = Window.partitionBy("store_id")
    weighted_units = F.col("chain_units") * _decay_weight(age)
    running_total = F.sum(weighted_units).over(Window.orderBy(age))
    cumulative = chain_totals.select(
        age, weighted_units.alias("that_day"), running_total.alias("since")
    )
    interval_units = F.col("since") - F.lag("since", default=0.0).over(
        store_window.orderBy(age)
    )
    chain_units = F.when(F.col("is_closure"), F.col("that_day")).otherwise(
        F.col("covered")
    )
    return (
        history.join(cumulative, "age")
        .withColumn("covered", interval_units)
        .withColumn("gap", age - F.lag(age, default=0).over(store_window.orderBy(age)))
        .withColumn("is_closure", gap > CLOSURE_GAPS * F.median(gap).over(store_window))
        .groupBy("store_id")
        .agg(
            safe_divide(
                F.sum(F.col("units") * _decay_weight(age)), F.sum(chain_units)
            ).alias("share"),
            F.min_by("is_closure", age).alias("is_closed"),
        )
        .filter(~F.col("is_closed"))
    )
