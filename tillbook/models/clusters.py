"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import total, sum_or_zero
from tillbook.models.features import build_kmeans, assemble_features
from tillbook.operators.customers import filter_customer_sales_as_of
from tillbook.runtime import checkpoint, materialize, run_concurrently

MEASURES = ("recency_days", "visit_days", "total_sales")


def cluster_customers(
    sales: DataFrame,
    as_of: date,
    num_clusters: int = 5,
    num_runs: int = 4,
    seed: int = 0,
    cells_per_stddev: int = 10,
) -> DataFrame:
    """Assign each customer a k-means cluster using log-transformed, standardised RFM features.

    Customers are pre-aggregated into a grid with ``cells_per_stddev`` cells per standard deviation
    on each axis, so the cost of the k-means iterations is independent of the customer count.
    K-means can converge to a poor local optimum, so the lowest-cost of ``num_runs`` fits is used.
    """
    customers = materialize(
        filter_customer_sales_as_of(sales, as_of)
        .groupBy("customer_id", "sales_date")
        .agg(total().alias("spend"))
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("sales_date")).alias("recency_days"),
            F.count("*").alias("visit_days"),
            sum_or_zero("spend").alias("total_sales"),
        ),
        "customer-measures",
    )
    if customers.isEmpty():
        return customers.withColumn("cluster", F.lit(0))

    features = _standardise(
        customers, [F.log1p(F.greatest(name, F.lit(0))) for name in MEASURES]
    )
    cell = F.struct(
        *[F.floor(feature * cells_per_stddev) for feature in features]
    ).alias("cell")
    cells = customers.groupBy(cell).agg(
        F.count("*").alias("customers"), F.array(*map(F.avg, features)).alias("centre")
    )
    centroid_columns = [F.col("centre")[i] for i in range(len(features))]
    training = checkpoint(assemble_features(cells.orderBy("cell"), centroid_columns))

    estimators = [
        build_kmeans(num_clusters, "cluster", seed + run) for run in range(num_runs)
    ]
    fits = [
        partial(estimator.setWeightCol("customers").fit, training)
        for estimator in estimators
    ]
    best_model = min(
        run_concurrently(sales.sparkSession, *fits),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(assemble_features(customers, features)).select(
        *customers.columns, "cluster"
    )


def _standardise(df: DataFrame, columns: list[Column]) -> list[Column]:
    """Scale the columns to zero mean and unit variance. Constant columns become 0."""
    stats = df.agg(
        *[F.struct(F.avg(column), F.stddev_pop(column)) for column in columns]
    ).first()
    return [
        (column - mean) / stddev if stddev else F.lit(0.0)
        for column, (mean, stddev) in zip(columns, stats, strict=True)
    ]
