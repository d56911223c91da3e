"""Churn prediction: identify customers likely to make no purchases in the next quarter."""

from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import safe_divide
from tillbook.models import features

SCORE_BINS = 10_000


def churn_scores(sales: DataFrame, cutoff: date) -> DataFrame:
    """Predict each customer's churn probability for the quarter after ``cutoff``.

    A logistic regression is trained on features from one quarter earlier, whose labels are known
    at the cutoff. Later sales are used only for ``churned``, the holdout label.
    """
    visits = features.aggregate_daily_visits(sales, cutoff)
    train_cutoff = features.add_months(cutoff, -features.MONTHS_PER_QUARTER)
    labelled = _build_examples(visits, train_cutoff).withColumn(
        "label", F.col("churned").cast("double")
    )
    training = features.repartition_deterministically(
        features.assemble_features(labelled, _feature_columns()).select(
            "customer_id", "features", "label"
        )
    )
    num_examples, num_churned = training.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()

    customers = _build_examples(visits, cutoff)
    if 0 < num_churned < num_examples:
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=1 / num_examples, tol=1e-3
        )
        probability = 1 / (
            1
            + F.exp(-features.linear_score(estimator.fit(training), _feature_columns()))
        )
    else:
        probability = F.lit((num_churned + 1) / (num_examples + 2))
    return customers.select(
        "customer_id", "recency_days", "churned", probability.alias("churn_probability")
    )


def compute_holdout_metrics(scores: DataFrame) -> dict[str, float | None]:
    """Compute ROC AUC and the mean squared errors of the model and the best constant baseline."""
    probability = F.col("churn_probability")
    churned = F.col("churned")
    bins = scores.groupBy(F.floor(probability * SCORE_BINS).alias("step")).agg(
        F.count_if(churned).alias("left"),
        F.count_if(~churned).alias("stayed"),
        F.sum((probability - churned.cast("int")) ** 2).alias("squared_error"),
    )
    # The unpartitioned window is small: one row per score bin.
    negatives_below = F.sum("stayed").over(Window.orderBy("step")) - F.col("stayed") / 2
    positives = F.sum("left").cast("double")
    negatives = F.sum("stayed")
    metrics = bins.withColumn("outranked", negatives_below).agg(
        safe_divide(
            F.sum(F.col("left") * F.col("outranked")), positives * negatives
        ).alias("area_under_roc"),
        safe_divide(F.sum("squared_error"), positives + negatives).alias(
            "mean_squared_error"
        ),
        safe_divide(positives * negatives, (positives + negatives) ** 2).alias(
            "baseline_mean_squared_error"
        ),
    )
    return metrics.first().asDict()


def _build_examples(visits: DataFrame, cutoff: date) -> DataFrame:
    return features.build_customer_features(visits, cutoff).withColumn(
        "churned", F.col("next_visits") == 0
    )


def _feature_columns() -> list[Column]:
    recency = F.col("recency_days")
    return [
        F.log1p(recency),
        F.least(recency, F.lit(365)),
        F.log1p(F.least("tenure_days", F.lit(365))),
        F.log1p(features.missed_visits()),
        *[F.log1p(f"visits_{months}m") for months in features.LOOKBACK_MONTHS],
    ]
