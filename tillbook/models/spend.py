"""Forecast each customer's spend for the next quarter.

The forecast multiplies a customer's run rate (average quarterly spend over the past year) by a
factor regressed on purchase recency and frequency. Predicting a factor lets one model cover both
occasional shoppers and the walk-in account, which is thousands of times larger.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.frames import make_struct
from tillbook.functions.money import safe_divide
from tillbook.models import features
from tillbook.runtime import materialize

DAYS_PER_QUARTER = 91.25
REFUND_DAYS = 92
# Pseudo-counts that shrink the factor towards 1 and an account's visit size towards the chain mean.
PRIOR_EXAMPLE_COUNT = 5
PRIOR_VISIT_COUNT = 5


def spend_forecast(
    sales: DataFrame, cutoff: date, damped_from: float = 30.0
) -> DataFrame:
    """Predict customer spend for the quarter after ``cutoff``, alongside previous and actual spend.

    The model trains on features from one quarter earlier, whose labels are known at the cutoff.
    Later sales only populate the holdout label ``actual_spend``. No purchase is dropped, but spend
    above about ``damped_from`` times the customer's typical visit is dampened logarithmically.
    """
    visits = features.aggregate_daily_visits(sales, cutoff)
    net_visits = _net_refunds(visits.filter(F.col("sales_date") <= cutoff))
    history = materialize(_dampen_outliers(net_visits, damped_from), "known-visits")
    factor = _fit_factor(
        _build_examples(
            history, features.add_months(cutoff, -features.MONTHS_PER_QUARTER)
        )
    )
    predictions = _build_examples(history, cutoff).select(
        "customer_id", (F.col("run_rate") * factor).alias("predicted")
    )
    return (
        features.build_customer_features(visits, cutoff)
        .join(predictions, "customer_id", "left")
        .select(
            "customer_id",
            F.col("spend_3m").alias("previous_spend"),
            F.col("next_spend").alias("actual_spend"),
            F.greatest("predicted", F.lit(0.0)).alias("predicted_spend"),
        )
    )


def held_out_error(forecast: DataFrame) -> dict[str, float | None]:
    """Return the holdout MAE, the previous-quarter baseline MAE and the predicted/actual ratio."""
    actual = F.col("actual_spend").cast("double")
    summary = forecast.agg(
        F.avg(F.abs(F.col("predicted_spend") - actual)).alias("mean_absolute_error"),
        F.avg(F.abs(F.col("previous_spend") - actual)).alias(
            "baseline_mean_absolute_error"
        ),
        safe_divide(F.sum("predicted_spend"), F.sum(actual)).alias(
            "predicted_to_actual"
        ),
    )
    return summary.first().asDict()


def _net_refunds(visits: DataFrame) -> DataFrame:
    """Offset each day's net refund against the customer's largest visit in the trailing quarter.

    A data entry error and its reversal then cancel out, even across a quarter boundary. The window
    has one row per day, so its size is bounded by the date range.
    """
    day, spend = F.col("sales_date"), F.col("spend")
    customer_window = Window.partitionBy("customer_id").orderBy(F.unix_date(day))
    peak_day = F.max(F.struct(spend, day)).over(
        customer_window.rangeBetween(-REFUND_DAYS, 0)
    )["sales_date"]
    entries = F.array(
        make_struct(sales_date=day, spend=F.greatest(spend, F.lit(0))),
        make_struct(sales_date=F.col("refunded_day"), spend=F.least(spend, F.lit(0))),
    )
    exploded = visits.withColumn("refunded_day", peak_day).select(
        "customer_id", F.inline(entries)
    )
    return exploded.groupBy("customer_id", day).agg(F.sum(spend).alias("spend"))


def _dampen_outliers(visits: DataFrame, damped_from: float) -> DataFrame:
    """Compress spend monotonically with asinh so no single visit dominates the least-squares fit.

    An account's typical visit is the geometric mean of its visits, smoothed towards the chain-wide
    mean. This preserves the walk-in account's large but steady daily totals.
    """
    log_spend = F.log1p(F.abs("spend"))
    customer_window = Window.partitionBy("customer_id")
    with_prior = visits.withColumn("chain_size", visits.agg(F.avg(log_spend)).scalar())
    smoothed_sum = F.sum(log_spend).over(customer_window) + PRIOR_VISIT_COUNT * F.col(
        "chain_size"
    )
    scale = damped_from * F.exp(
        smoothed_sum / (F.count("*").over(customer_window) + PRIOR_VISIT_COUNT)
    )
    return with_prior.select(
        "customer_id",
        "sales_date",
        (scale * F.asinh(F.col("spend") / scale)).alias("spend"),
    )


def _fit_factor(examples: DataFrame) -> Column:
    """Fit the factor in one pass by ridge regression, weighted by run rate and shrunk towards 1."""
    terms = [F.lit(1.0), *_feature_columns()]
    weight = F.col("run_rate")
    target = F.col("next_spend") / weight - 1
    cross_products = [
        F.sum(weight * term * other) for term in terms for other in [*terms, target]
    ]
    mean_weight, sums = (
        examples.filter(weight > 0).agg(F.avg(weight), F.array(*cross_products)).first()
    )
    if mean_weight is None:
        return F.lit(1.0)
    moments = np.reshape(sums, (len(terms), -1))
    penalty = PRIOR_EXAMPLE_COUNT * mean_weight * np.eye(len(terms))
    coefs = np.linalg.solve(moments[:, :-1] + penalty, moments[:, -1]).tolist()
    return sum(
        (term * coef for term, coef in zip(terms, coefs, strict=True)), F.lit(1.0)
    )


def _build_examples(visits: DataFrame, cutoff: date) -> DataFrame:
    quarters = F.least(
        F.greatest(F.col("tenure_days") / DAYS_PER_QUARTER, F.lit(1.0)), F.lit(4.0)
    )
    run_rate = F.greatest(F.col("spend_12m").cast("double"), F.lit(0.0)) / quarters
    return features.build_customer_features(visits, cutoff).withColumns(
        {"quarters": quarters, "run_rate": run_rate}
    )


def _feature_columns() -> list[Column]:
    """Return the regression features, all bounded so that no account becomes an outlier."""
    annual_visits = F.col("visits_12m") + 1
    quarters = F.col("quarters")
    return [
        F.exp(-features.missed_visits() / 4),
        F.col("visits_3m") * quarters / annual_visits,
        F.col("visits_6m") / annual_visits,
        1 / annual_visits,
        1 / quarters,
    ]
