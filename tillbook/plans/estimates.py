"""Approximate aggregations and machine learning models.

Each predictive model appends its holdout metrics to the table at ``report``, which defaults to a
new scratch table.
"""

import logging
from collections.abc import Mapping
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.models import churn, clusters, demand, recommend, spend
from tillbook.operators import sketches
from tillbook.plans.customers import AS_OF
from tillbook.runtime import materialize, new_scratch_path
from tillbook.sources.dataset import Dataset
from tillbook.sources.files import FolderTable

log = logging.getLogger(__name__)

TRAINING_CUTOFF = date(2024, 9, 30)
HELD_OUT_FIGURE = schemas.build_schema(
    model=schemas.STRING, figure=schemas.STRING, value=schemas.DOUBLE
)


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per store and month, then estimate distinct customers at each rollup level."""
    sketch_table = FolderTable(
        spark, new_scratch_path(spark, "sketches"), sketches.CUSTOMER_SKETCH_SCHEMA
    )
    sketch_table.write(
        sketches.build_customer_sketches(Dataset(spark, data_dir).sales())
    )
    return sketches.estimate_distinct_customers(sketch_table.read())


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate basket value quantiles per store and across all stores."""
    return sketches.estimate_basket_quantiles(Dataset(spark, data_dir).sales())


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent customers, products and sellers in sales, using bounded memory."""
    return sketches.find_heavy_hitters(Dataset(spark, data_dir).sales())


def approx_store_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many customers each pair of stores shares."""
    return sketches.estimate_store_overlap(Dataset(spark, data_dir).sales())


def customer_clusters(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return clusters.cluster_customers(Dataset(spark, data_dir).sales(), as_of)


def customer_churn_scores(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    report: str | None = None,
) -> DataFrame:
    """Score each customer's risk of churn, defined as no purchases in the next quarter."""
    scores = materialize(
        churn.churn_scores(Dataset(spark, data_dir).sales(), cutoff), "churn"
    )
    _write_holdout_metrics(
        spark, report, "churn", churn.compute_holdout_metrics(scores)
    )
    return scores


def customer_spend_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    report: str | None = None,
) -> DataFrame:
    """Predict each customer's spend in the next quarter."""
    forecast = materialize(
        spend.spend_forecast(Dataset(spark, data_dir).sales(), cutoff), "spend"
    )
    _write_holdout_metrics(spark, report, "spend", spend.held_out_error(forecast))
    return forecast


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    report: str | None = None,
) -> DataFrame:
    """Recommend ten products per customer, excluding those already purchased."""
    sales = Dataset(spark, data_dir).sales()
    histories = recommend.purchase_histories(sales, cutoff)
    recommendations = materialize(recommend.recommend_products(histories), "offers")
    baseline = recommend.recommend_most_popular(histories)
    hit_counts = recommend.count_holdout_hits(
        sales, cutoff, hits=recommendations, popularity_hits=baseline
    )
    _write_holdout_metrics(spark, report, "offers", hit_counts)
    return recommendations


def store_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 12, 4),
    days: int = 28,
    report: str | None = None,
) -> DataFrame:
    """Forecast each store's daily unit sales for ``days`` days, starting on ``first_day``."""
    data = Dataset(spark, data_dir)
    daily_units = demand.aggregate_daily_units(data.sales(), first_day, days)
    forecast = materialize(
        demand.forecast_demand(daily_units, data.stores(), first_day, days), "demand"
    )
    _write_holdout_metrics(
        spark,
        report,
        "demand",
        demand.compute_holdout_error(forecast, daily_units, first_day),
    )
    return forecast


def _write_holdout_metrics(
    spark: SparkSession,
    report: str | None,
    model: str,
    figures: Mapping[str, float | None],
) -> None:
    table = FolderTable(
        spark, report or new_scratch_path(spark, "held-out"), HELD_OUT_FIGURE
    )
    metric_values = pa.array(figures.values(), pa.float64())
    metric_rows = pa.table(
        [[model] * len(figures), list(figures), metric_values], HELD_OUT_FIGURE.names
    )
    table.append(spark.createDataFrame(metric_rows).coalesce(1))
    log.info(
        "Held-out figures for %s, stored in %s: %s", model, table.location, figures
    )
