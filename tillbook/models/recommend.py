"""Recommend products to each customer based on what similar customers buy.

Customers are clustered by purchase history. Products are ranked once per cluster, and each
customer gets the top-ranked products they have not yet bought. The cost scales with the number of
purchases rather than with customers times products.
"""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.frames import filter_not_null
from tillbook.models.features import repartition_deterministically, build_kmeans
from tillbook.operators.joins import join_lookup
from tillbook.operators.ranking import number_rows_within_groups
from tillbook.runtime import materialize, run_concurrently

# Smoothing prior: pseudo-counts added to each cluster in proportion to chain-wide popularity.
PRIOR_PURCHASES = 500


def purchase_histories(sales: DataFrame, cutoff: date) -> DataFrame:
    """Materialize purchase counts (``times``) per customer and product through ``cutoff``."""
    purchases = _filter_valid_purchases(sales).filter(F.col("sales_date") <= cutoff)
    counts = purchases.groupBy("customer_id", "product_name").agg(
        F.count("*").alias("times")
    )
    return materialize(counts, "purchase-histories")


def recommend_products(
    histories: DataFrame,
    top_k: int = 10,
    num_clusters: int = 12,
    seed: int = 0,
    num_features: int = 2**14,
) -> DataFrame:
    """Recommend the ``top_k`` highest-scoring products that each customer has not yet bought.

    The score is the product's smoothed share of purchases in the customer's cluster. For
    clustering, product names are hashed into ``num_features`` dimensions.
    """
    assignments = _cluster_by_purchases(histories, num_clusters, seed, num_features)
    purchases = join_lookup(histories, assignments, ["customer_id"])
    counts = materialize(
        purchases.groupBy("taste", "product_name").count(), "group-purchases"
    )
    product_totals = counts.groupBy("product_name").agg(F.sum("count").alias("buyers"))
    cluster_totals = counts.groupBy("taste").agg(F.sum("count").alias("in_group"))
    prior = PRIOR_PURCHASES * F.col("buyers") / counts.agg(F.sum("count")).scalar()
    score = (F.zeroifnull("count") + prior) / (F.col("in_group") + PRIOR_PURCHASES)
    scores = (
        product_totals.withColumn("taste", F.explode(F.lit(list(range(num_clusters)))))
        .join(F.broadcast(cluster_totals), "taste")
        .join(counts, ["taste", "product_name"], "left")
        .select("taste", "product_name", score.alias("score"))
    )
    return _select_top_new_products(purchases, scores, top_k)


def recommend_most_popular(histories: DataFrame, top_k: int = 10) -> DataFrame:
    """Recommend each customer's unpurchased products by chain-wide buyer count, as a baseline."""
    purchases = histories.withColumn("taste", F.lit(0))
    scores = purchases.groupBy("taste", "product_name").agg(
        F.count("*").cast("double").alias("score")
    )
    return _select_top_new_products(purchases, scores, top_k)


def count_holdout_hits(
    sales: DataFrame, cutoff: date, **recommendations: DataFrame
) -> dict[str, int]:
    """Count the recommendations in each named set that were purchased after ``cutoff``."""
    join_keys = ["customer_id", "product_name"]
    holdout = (
        _filter_valid_purchases(sales)
        .filter(F.col("sales_date") > cutoff)
        .select(*join_keys)
        .distinct()
    )
    actions = [
        df.join(holdout, join_keys, "left_semi").count
        for df in recommendations.values()
    ]
    return dict(
        zip(
            recommendations, run_concurrently(sales.sparkSession, *actions), strict=True
        )
    )


def _filter_valid_purchases(sales: DataFrame) -> DataFrame:
    return filter_not_null(sales, "customer_id", "product_name", "sales_date")


def _cluster_by_purchases(
    histories: DataFrame, num_clusters: int, seed: int, num_features: int
) -> DataFrame:
    """Cluster customers by TF-IDF vectors of their products, with log-scaled purchase counts."""
    terms = F.array_repeat(
        F.hash("product_name"), F.floor(F.log2("times")).cast("int") + 1
    )
    documents = repartition_deterministically(
        histories.groupBy("customer_id").agg(
            F.flatten(F.collect_list(terms)).alias("terms")
        )
    )
    if documents.isEmpty():
        return documents.select("customer_id", F.lit(0).alias("taste"))
    stages = [
        HashingTF(inputCol="terms", outputCol="counts", numFeatures=num_features),
        IDF(inputCol="counts", outputCol="weights"),
        Normalizer(inputCol="weights", outputCol="features"),
        build_kmeans(num_clusters, "taste", seed),
    ]
    clustered = Pipeline(stages=stages).fit(documents).transform(documents)
    return materialize(clustered.select("customer_id", "taste"), "taste-groups")


def _select_top_new_products(
    purchases: DataFrame, scores: DataFrame, top_k: int
) -> DataFrame:
    """Select each customer's ``top_k`` unpurchased products from their cluster's ranking.

    The list of purchased ranks collected per customer is bounded by the catalogue size.
    """
    ranked = number_rows_within_groups(
        scores, ["taste"], [F.desc("score"), "product_name"], "rank"
    )
    ranking = materialize(
        ranked.withColumn("rank", F.col("rank").cast("int")), "product-ranking"
    )
    candidate_ranks = F.sequence(F.lit(1), F.size("taken") + top_k)
    unpurchased_ranks = F.slice(F.array_except(candidate_ranks, "taken"), 1, top_k)
    selected_ranks = (
        join_lookup(
            purchases, ranking, ["taste", "product_name"], salt_by=["customer_id"]
        )
        .groupBy("customer_id", "taste")
        .agg(F.collect_list("rank").alias("taken"))
        .select(
            "customer_id", "taste", F.posexplode(unpurchased_ranks).alias("at", "rank")
        )
    )
    return join_lookup(
        selected_ranks, ranking, ["taste", "rank"], salt_by=["customer_id"]
    ).select(
        "customer_id", (F.col("at") + 1).alias("position"), "product_name", "score"
    )
