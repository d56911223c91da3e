"""Tests that compare sketches with exact counts and evaluate models on holdout data."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, run_sql, collect_rows, make_sales_df
from tillbook.frames import union_all
from tillbook.models import churn, clusters, demand, features, recommend, spend
from tillbook.operators import sketches
from tillbook.plans import estimates
from tillbook.plans.shared_sql import SALES_CTE
from tillbook.sources.dataset import Dataset

CUTOFF = estimates.TRAINING_CUTOFF
FIRST_DAY = date(2024, 12, 4)
HAS_BASKET_KEY = (
    "customer_id IS NOT NULL AND store_id IS NOT NULL AND sales_date IS NOT NULL"
)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def collect_columns(df, *columns):
    return np.array(collect_rows(df, *columns), dtype=float).T


def read_report_metrics(spark, report_path):
    return {
        row.figure: row.value for row in spark.read.parquet(str(report_path)).collect()
    }


def test_distinct_customer_estimates_are_within_tolerance(spark, data_dir):
    comparison_sql = f"""
        WITH exact AS (
            SELECT store_id, strftime(sales_date, '%Y-%m') AS month, count(*) AS n,
                   count(DISTINCT customer_id) AS people
            FROM sales_history WHERE {HAS_BASKET_KEY} GROUP BY CUBE (1, 2))
        SELECT bool_and(n IS NOT DISTINCT FROM sale_rows), max(abs(customers - people) / people)
        FROM exact FULL JOIN found ON exact.store_id IS NOT DISTINCT FROM found.store_id
                                  AND month IS NOT DISTINCT FROM sales_month
    """
    estimates_df = estimates.approx_distinct_customers(spark, data_dir)
    [(groups_match, max_relative_error)] = run_sql(
        data_dir, comparison_sql, found=estimates_df
    )
    assert groups_match
    assert max_relative_error <= 0.05


def test_basket_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    ranks_sql = f"""
        WITH amounts AS (
            SELECT store_id AS store, sum(coalesce(total_cost, 0)) AS amount
            FROM sales_history WHERE {HAS_BASKET_KEY} GROUP BY customer_id, store_id, sales_date)
        SELECT percentile / 100, baskets, count(*), count(*) FILTER (amount < basket_value),
               count(*) FILTER (amount <= basket_value)
        FROM found JOIN amounts ON store_id IS NULL OR store_id = store
        GROUP BY store_id, percentile, baskets
    """
    rows = run_sql(
        data_dir, ranks_sql, found=estimates.approx_basket_quantiles(spark, data_dir)
    )
    stores = run_sql(
        data_dir, f"SELECT DISTINCT store_id FROM sales_history WHERE {HAS_BASKET_KEY}"
    )
    assert len(rows) == 5 * (len(stores) + 1)
    for quantile, reported_count, count, count_below, count_at_or_below in rows:
        assert reported_count == count
        assert count_below < count_at_or_below
        assert count_below <= (quantile + 0.005) * count + 1
        assert count_at_or_below >= (quantile - 0.005) * count - 1


def test_basket_quantiles_preserve_decimal_precision(spark):
    sales_df = make_sales_df(spark, {"total_cost": "9999999999999999.97"})
    assert set(
        collect_rows(sketches.estimate_basket_quantiles(sales_df), "basket_value")
    ) == set(collect_rows(sales_df, "total_cost"))


def test_heavy_hitter_estimates_are_within_tolerance(spark, data_dir):
    members_sql = """
        SELECT unnest(['customer', 'product', 'sales_person']) AS kind,
               unnest([customer_id::VARCHAR, product_name, sales_person_id::VARCHAR]) AS member
        FROM sales_history
    """
    counts = run_sql(
        data_dir,
        f"SELECT *, count(*) FROM ({members_sql}) WHERE member NOTNULL GROUP BY ALL",
    )
    [(total,)] = run_sql(data_dir, "SELECT count(*) FROM sales_history")
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_heavy_hitters(spark, data_dir))
    }
    for kind, member, count in counts:
        if (kind, member) in heavy_hitters:
            assert count >= 0.004 * total
            assert heavy_hitters.pop((kind, member)) == (
                pytest.approx(count, abs=0.001 * total),
                total,
            )
        else:
            assert count < 0.005 * total
    assert not heavy_hitters


def test_store_overlap_estimates_are_within_tolerance(spark, data_dir):
    customers_sql = """
        SELECT store_id, list(DISTINCT customer_id) FROM sales_history
        WHERE store_id NOTNULL AND customer_id NOTNULL GROUP BY 1
    """
    store_customers = {
        store: set(customers) for store, customers in run_sql(data_dir, customers_sql)
    }
    overlaps = collect_rows(estimates.approx_store_overlap(spark, data_dir))
    assert [row[:2] for row in overlaps] == sorted(
        (a, b) for a in store_customers for b in store_customers if a < b
    )
    for a, b, *estimated in overlaps:
        exact = [
            len(store_customers[a] | store_customers[b]),
            len(store_customers[a] & store_customers[b]),
        ]
        assert estimated == pytest.approx(exact, abs=0.02 * exact[0] + 2)


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    sales_df = spark.range(1_500_000).selectExpr(
        "if(id % 100 = 0, -1, id % 1000000) AS customer_id",
        "id DIV 500000 AS store_id",
        "'tea' AS product_name",
        "id AS sales_person_id",
        "DATE '2024-01-01' AS sales_date",
    )
    assert collect_rows(
        sketches.find_heavy_hitters(sales_df), "member", "estimated_rows"
    ) == [
        ("-1", pytest.approx(15_000, abs=1_500)),
        ("tea", 1_500_000),
    ]
    total_df = sketches.estimate_distinct_customers(
        sketches.build_customer_sketches(sales_df)
    ).filter("level = 'all'")
    assert total_df.first().customers == pytest.approx(990_001, rel=0.05)
    minimal_overlap, full_overlap, _ = collect_rows(
        sketches.estimate_store_overlap(sales_df)
    )
    assert minimal_overlap[2:] == pytest.approx((990_001, 1), abs=0.02 * 990_001)
    assert full_overlap[2:] == pytest.approx((495_001, 495_001), rel=0.02)


@pytest.mark.parametrize(
    ("plan", "as_of", "facts"),
    [
        (
            estimates.customer_clusters,
            "2024-12-31",
            """(as_of - max(sales_date))::INTEGER AS recency_days,
               count(DISTINCT sales_date) AS visit_days,
               sum(amount)::DECIMAL(28,2) AS total_sales""",
        ),
        (
            estimates.customer_churn_scores,
            CUTOFF,
            """(as_of - max(sales_date) FILTER (sales_date <= as_of))::INTEGER AS recency_days,
               max(sales_date) <= as_of AS churned""",
        ),
        (
            estimates.customer_spend_forecast,
            CUTOFF,
            """sum(if(sales_date BETWEEN '2024-07-01' AND as_of, amount, 0))::DECIMAL(28,2)
                   AS previous_spend,
               sum(if(sales_date > as_of, amount, 0))::DECIMAL(28,2) AS actual_spend""",
        ),
    ],
    ids=["clusters", "churn", "spend"],
)
def test_feature_and_label_columns_match_sql(spark, awkward_dir, plan, as_of, facts):
    sql = f"""
        WITH {SALES_CTE}
        SELECT customer_id, {facts} FROM (SELECT *, DATE '{as_of}' AS as_of FROM sales)
        WHERE customer_id IS NOT NULL AND sales_date <= '2024-12-31'
        GROUP BY customer_id, as_of HAVING min(sales_date) <= as_of
    """
    result_df = plan(spark, awkward_dir)
    assert_matches_sql(
        result_df.drop(result_df.columns[-1]).toArrow(), sql, awkward_dir
    )


def test_cluster_inertia_is_close_to_best_kmeans_restart(spark, medium_dir):
    *feature_values, labels = collect_columns(
        estimates.customer_clusters(spark, medium_dir), *clusters.MEASURES, "cluster"
    )
    log_features = np.log1p(np.maximum(np.array(feature_values).T, 0))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)

    def compute_centroids(labels):
        return np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )

    def compute_inertia(labels):
        return (
            (
                points
                - compute_centroids(labels)[np.unique(labels, return_inverse=True)[1]]
            )
            ** 2
        ).sum()

    def run_kmeans(seed):
        centroids = np.random.default_rng(seed).choice(points, 5)
        for _ in range(50):
            assignments = (
                ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            )
            centroids = compute_centroids(assignments)
        return assignments

    assert set(labels) == set(range(5))
    assert compute_inertia(labels) <= 1.1 * min(
        compute_inertia(run_kmeans(seed)) for seed in range(20)
    )


def test_identical_customers_share_cluster_in_small_dataset(spark):
    sales_df = make_sales_df(
        spark, {}, {"customer_id": 2}, {"customer_id": 3, "total_cost": 900}
    )
    labels = dict(
        collect_rows(
            clusters.cluster_customers(sales_df, CUTOFF), "customer_id", "cluster"
        )
    )
    assert labels[1] == labels[2] != labels[3]


def test_clustering_and_recommendations_handle_single_customer(spark):
    sales_df = make_sales_df(spark, {})
    assert collect_rows(clusters.cluster_customers(sales_df, CUTOFF), "cluster") == [
        (0,)
    ]
    assert (
        recommend.recommend_products(
            recommend.purchase_histories(sales_df, CUTOFF)
        ).count()
        == 0
    )


def test_churn_scores_beat_recency_and_constant_baselines(spark, medium_dir, tmp_path):
    scores_df = estimates.customer_churn_scores(spark, medium_dir, report=str(tmp_path))
    recency, churned, probability = collect_columns(scores_df, *scores_df.columns[1:])

    def compute_roc_auc(score):
        return np.sign(score[churned == 1, None] - score[churned == 0]).mean() / 2 + 0.5

    brier_score = ((probability - churned) ** 2).mean()
    assert compute_roc_auc(probability) >= compute_roc_auc(recency)
    assert brier_score < churned.var()
    reported_metrics = list(read_report_metrics(spark, tmp_path).values())
    assert reported_metrics == pytest.approx(
        [compute_roc_auc(probability), brier_score, churned.var()], abs=1e-3
    )


def test_spend_forecast_beats_previous_quarter_baseline(spark, medium_dir, tmp_path):
    forecast_df = estimates.customer_spend_forecast(
        spark, medium_dir, report=str(tmp_path)
    )
    previous, actual, predicted = collect_columns(forecast_df, *forecast_df.columns[1:])
    mean_absolute_errors = [
        np.abs(prediction - actual).mean() for prediction in (predicted, previous)
    ]
    assert mean_absolute_errors[0] < mean_absolute_errors[1]
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.2)
    assert list(read_report_metrics(spark, tmp_path).values())[:2] == pytest.approx(
        mean_absolute_errors
    )


def test_spend_forecast_is_robust_to_data_entry_error_reversed_next_quarter(
    spark, medium_dir
):
    erroneous_sale = {
        "customer_id": 7,
        "sales_date": "2024-06-30",
        "total_cost": 123_456_789,
    }
    reversal = {
        **erroneous_sale,
        "sales_date": "2024-07-01",
        "total_cost": -123_456_789,
    }
    sales_df = (
        Dataset(spark, medium_dir)
        .sales()
        .union(make_sales_df(spark, erroneous_sale, reversal))
    )
    metrics = spend.held_out_error(spend.spend_forecast(sales_df, CUTOFF))
    assert metrics["mean_absolute_error"] < metrics["baseline_mean_absolute_error"]


def test_spend_model_fits_small_dataset_and_reflects_large_purchases(spark):
    # No customer buys after June. A fitted model learns this drop, but a plain run rate does not.
    regular_sales = [
        {
            "customer_id": customer_id,
            "sales_date": f"2024-{month:02}-15",
            "total_cost": 100,
        }
        for customer_id in range(40)
        for month in range(1, 7)
    ]
    large_sales = [
        {"customer_id": customer_id, "sales_date": "2024-01-15", "total_cost": cost}
        for customer_id, cost in ((1, 10**6), (2, 10**7))
    ]
    forecast_df = spend.spend_forecast(
        make_sales_df(spark, *regular_sales, *large_sales), CUTOFF
    )
    _, predicted = collect_columns(forecast_df, "customer_id", "predicted_spend")
    run_rate = 600 / ((CUTOFF - date(2024, 1, 15)).days / spend.DAYS_PER_QUARTER)
    assert predicted[0] < 0.6 * run_rate
    assert predicted[2] > predicted[1] > 20 * predicted[0] > 0


@pytest.mark.parametrize("model", [churn.churn_scores, spend.spend_forecast])
def test_customer_forecasts_have_no_future_data_leakage(spark, data_dir, model):
    sales_df = Dataset(spark, data_dir).sales()
    results = [
        model(df, CUTOFF)
        for df in (sales_df, sales_df.filter(F.col("sales_date") <= CUTOFF))
    ]
    predictions, train_only_predictions = [
        collect_columns(df, "customer_id", df.columns[-1])[1] for df in results
    ]
    assert np.isfinite(predictions).all()
    assert (predictions >= 0).all()
    assert predictions == pytest.approx(train_only_predictions, rel=1e-6)


def test_recommendations_are_ranked_complete_and_exclude_past_purchases(
    spark, data_dir
):
    per_customer_sql = f"""
        WITH owned AS (
            SELECT DISTINCT customer_id, product_name FROM sales_history
            WHERE customer_id NOTNULL AND product_name NOTNULL AND sales_date <= '{CUTOFF}'),
        fresh AS (
            SELECT customer_id, list(position ORDER BY position) AS positions,
                   list(score ORDER BY position) AS scores, count(DISTINCT product_name) AS names
            FROM found SEMI JOIN owned USING (product_name)
            ANTI JOIN owned o USING (customer_id, product_name) GROUP BY 1)
        SELECT least(10, (SELECT count(DISTINCT product_name) FROM owned) - count(*)),
               coalesce(positions, []), coalesce(scores, []), coalesce(names, 0)
        FROM owned LEFT JOIN fresh USING (customer_id)
        GROUP BY customer_id, positions, scores, names
    """
    recommendations_df = estimates.product_recommendations(spark, data_dir)
    customers = run_sql(data_dir, per_customer_sql, found=recommendations_df)
    assert recommendations_df.count() == sum(
        expected_count for expected_count, *_ in customers
    )
    for expected_count, positions, scores, product_count in customers:
        assert (positions, product_count) == (
            list(range(1, expected_count + 1)),
            expected_count,
        )
        assert scores == sorted(scores, reverse=True)


def test_recommendations_beat_popularity_baseline_on_holdout_without_leakage(
    spark, medium_dir, tmp_path
):
    sales_df = Dataset(spark, medium_dir).sales()
    histories = recommend.purchase_histories(sales_df, CUTOFF)
    personalised_df = estimates.product_recommendations(
        spark, medium_dir, report=str(tmp_path)
    )
    recommendations = {
        "model": personalised_df,
        "popular": recommend.recommend_most_popular(histories),
    }
    hit_count_sql = f"""
        SELECT count(*) FROM found SEMI JOIN (FROM sales_history WHERE sales_date > '{CUTOFF}')
        USING (customer_id, product_name)
    """
    hits = {
        name: run_sql(medium_dir, hit_count_sql, found=df)[0][0]
        for name, df in recommendations.items()
    }
    assert hits["model"] > 1.1 * hits["popular"]
    assert list(read_report_metrics(spark, tmp_path).values()) == list(hits.values())

    train_df = sales_df.filter(F.col("sales_date") <= CUTOFF).repartition(3)
    train_only_result_df = recommend.recommend_products(
        recommend.purchase_histories(train_df, CUTOFF)
    )
    assert collect_rows(train_only_result_df) == collect_rows(recommendations["model"])


def test_demand_forecast_beats_seasonal_naive_baseline(spark, medium_dir, tmp_path):
    dataset = Dataset(spark, medium_dir)
    forecast_df = estimates.store_demand_forecast(
        spark, medium_dir, report=str(tmp_path)
    )
    metrics_sql = f"""
        WITH days AS (
            SELECT store_id, sales_date, sum(quantity) AS units FROM sales_history GROUP BY ALL)
        SELECT count(*), bool_and(actual_units = coalesce(own.units, 0)),
               sum((predicted_units - actual_units) ** 2),
               sum((coalesce(base.units, 0) - actual_units) ** 2),
               sum(predicted_units) / sum(actual_units)
        FROM found LEFT JOIN days own USING (store_id, sales_date)
        LEFT JOIN days base ON base.store_id = found.store_id
            AND DATE '{FIRST_DAY}' - base.sales_date BETWEEN 1 AND 7
            AND dayofweek(base.sales_date) = dayofweek(found.sales_date)
    """
    [(row_count, actuals_match, *metrics)] = run_sql(
        medium_dir, metrics_sql, found=forecast_df
    )
    assert row_count == 28 * dataset.stores().count()
    assert actuals_match
    assert metrics[0] < metrics[1]
    assert metrics[2] == pytest.approx(1, abs=0.2)
    assert list(read_report_metrics(spark, tmp_path).values()) == pytest.approx(metrics)

    units_df = demand.aggregate_daily_units(dataset.sales(), FIRST_DAY, 28)
    train_df = units_df.filter(F.col("sales_date") < FIRST_DAY)
    train_only_forecast_df = demand.forecast_demand(
        train_df, dataset.stores(), FIRST_DAY, 28
    )
    assert collect_columns(train_only_forecast_df, "predicted_units") == pytest.approx(
        collect_columns(forecast_df, "predicted_units")
    )


def test_demand_forecast_uses_full_history_and_tolerates_outlier_date(spark):
    def predict_units(*old_sales):
        recent_sales = [
            {
                "store_id": store,
                "sales_date": FIRST_DAY - timedelta(days_ago),
                "quantity": 10,
            }
            for store in (1, 2)
            for days_ago in range(1, 29)
        ]
        units_df = demand.aggregate_daily_units(
            make_sales_df(spark, *recent_sales, *old_sales), FIRST_DAY, 1
        )
        forecast_df = demand.forecast_demand(units_df, spark.range(1, 3), FIRST_DAY, 1)
        return collect_columns(forecast_df, "store_id", "predicted_units")[1]

    assert predict_units({"store_id": 1, "sales_date": "2000-01-01"}) == pytest.approx(
        [10, 10]
    )
    store_1_units, store_2_units = predict_units(
        {"store_id": 1, "sales_date": "2023-12-01", "quantity": 5_000}
    )
    assert store_1_units > 1.1 * store_2_units


def test_demand_forecast_handles_store_closures_and_late_openings(spark):
    open_conditions = {
        1: "true",
        2: "age NOT BETWEEN 20 AND 60",
        3: "age > 14",
        4: "age < 30",
        5: "false",
    }
    days_df = spark.range(1, 183).selectExpr("int(id) AS age")
    units_df = union_all(
        days_df.filter(condition).selectExpr(
            f"{store}L AS store_id",
            f"date_sub(DATE '{FIRST_DAY}', age) AS sales_date",
            f"{10_000 if store == 1 else 100}L AS units",
        )
        for store, condition in open_conditions.items()
    )
    forecast_df = demand.forecast_demand(units_df, spark.range(1, 6), FIRST_DAY, 1)
    _, predicted = collect_columns(forecast_df, "store_id", "predicted_units")
    assert predicted == pytest.approx([10_000, 100, 0, 100, 0], rel=0.02)


@pytest.mark.parametrize(
    ("day", "months", "expected"),
    [
        (date(2024, 9, 30), 3, date(2024, 12, 31)),
        (date(2024, 5, 30), -3, date(2024, 2, 29)),
        (date(2024, 1, 15), -1, date(2023, 12, 15)),
    ],
)
def test_add_months(day, months, expected):
    assert features.add_months(day, months) == expected
