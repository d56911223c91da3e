"""Point-in-time customer features and Spark ML helpers shared by the models."""

import calendar
from collections.abc import Sequence
from datetime import date

from pyspark.ml import Model
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import sum_or_zero
from tillbook.operators.customers import filter_customer_sales_as_of
from tillbook.runtime import checkpoint, materialize, get_task_slots

MONTHS_PER_QUARTER = 3
LOOKBACK_MONTHS = (1, 3, 6, 12)


def add_months(day: date, months: int) -> date:
    """Shift a date by whole months, mapping month-end dates to the end of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    last_day = calendar.monthrange(year, month + 1)[1]
    is_month_end = day.day == calendar.monthrange(day.year, day.month)[1]
    return date(year, month + 1, last_day if is_month_end else min(day.day, last_day))


def aggregate_daily_visits(sales: DataFrame, cutoff: date) -> DataFrame:
    """Materialize daily ``spend`` per customer through the quarter after ``cutoff``."""
    grouped = filter_customer_sales_as_of(
        sales, add_months(cutoff, MONTHS_PER_QUARTER)
    ).groupBy("customer_id", "sales_date")
    return materialize(grouped.agg(sum_or_zero().alias("spend")), "visits")


def build_customer_features(visits: DataFrame, cutoff: date) -> DataFrame:
    """Build one row per customer seen by ``cutoff``. Only the ``next_*`` targets use later data."""
    sales_date = F.col("sales_date")
    observed_date = F.when(sales_date <= cutoff, sales_date)

    def aggregate_activity(
        name_template: str, after: date, through: date
    ) -> list[Column]:
        in_period = (sales_date > after) & (sales_date <= through)
        return [
            F.count_if(in_period).alias(name_template.format("visits")),
            sum_or_zero(F.when(in_period, F.col("spend"))).alias(
                name_template.format("spend")
            ),
        ]

    lookback_features = [
        feature
        for months in LOOKBACK_MONTHS
        for feature in aggregate_activity(
            f"{{}}_{months}m", add_months(cutoff, -months), cutoff
        )
    ]
    return (
        visits.groupBy("customer_id")
        .agg(
            F.datediff(F.lit(cutoff), F.max(observed_date)).alias("recency_days"),
            F.datediff(F.lit(cutoff), F.min(observed_date)).alias("tenure_days"),
            F.count(observed_date).alias("visits"),
            *lookback_features,
            *aggregate_activity(
                "next_{}", cutoff, add_months(cutoff, MONTHS_PER_QUARTER)
            ),
        )
        .filter(F.col("visits") > 0)
    )


def missed_visits() -> Column:
    """Estimate the visits missed since the last one, based on the customer's past visit rate."""
    recency = F.col("recency_days")
    return recency * F.col("visits") / (F.col("tenure_days") - recency + 30)


def assemble_features(df: DataFrame, features: Sequence[Column]) -> DataFrame:
    """Add the ``features`` vector column expected by Spark ML estimators."""
    columns = {
        f"_feature_{i}": feature.cast("double") for i, feature in enumerate(features)
    }
    assembler = VectorAssembler(inputCols=list(columns), outputCol="features")
    return assembler.transform(df.withColumns(columns)).drop(*columns)


def repartition_deterministically(customers: DataFrame) -> DataFrame:
    """Repartition by ``customer_id`` across all task slots, sort within partitions and checkpoint.

    Seeded estimators sample by row position, so this makes a fit independent of the input's
    partitioning and order.
    """
    repartitioned = customers.repartition(
        get_task_slots(customers.sparkSession), "customer_id"
    )
    return checkpoint(repartitioned.sortWithinPartitions("customer_id"))


def build_kmeans(num_clusters: int, prediction_col: str, seed: int) -> KMeans:
    """Build a KMeans with the row solver, as the block solver fails on too few distinct points."""
    return KMeans(
        k=num_clusters, predictionCol=prediction_col, seed=seed, tol=0.01, solver="row"
    )


def linear_score(model: Model, features: Sequence[Column]) -> Column:
    """Convert a fitted linear model to a column expression so that scoring stays in codegen."""
    terms = zip(features, model.coefficients, strict=True)
    return sum(
        (feature * float(weight) for feature, weight in terms), F.lit(model.intercept)
    )
