"""Reports on stores, products and sellers."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import baskets, products, sellers, trends
from tillbook.sources.dataset import Dataset


def period_over_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales month over month by product, store and seller."""
    return trends.compare_month_over_month(Dataset(spark, data_dir).sales())


def same_store_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's monthly and year-to-date sales with the prior year."""
    data = Dataset(spark, data_dir)
    return trends.compare_year_over_year(data.sales(), data.stores())


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by store, product and month, with all subtotals."""
    return trends.cube(Dataset(spark, data_dir).sales())


def store_rolling_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's daily sales with rolling totals and active customer counts."""
    return trends.compute_rolling_store_sales(Dataset(spark, data_dir).sales())


def payment_mode_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mix of payment modes per store and month."""
    return trends.compute_payment_mix(Dataset(spark, data_dir).sales())


def top_products_by_store(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """Return the top ``places`` products by sales for each store and month."""
    return products.rank_top_products(Dataset(spark, data_dir).sales(), places)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes to each store's products by cumulative sales share (80/15/5 split)."""
    return products.classify_abc(Dataset(spark, data_dir).sales())


def product_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each product's price history from its sales."""
    return products.build_price_history(Dataset(spark, data_dir).sales())


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each product."""
    return products.estimate_price_elasticities(Dataset(spark, data_dir).sales())


def product_pair_affinity(
    spark: SparkSession, data_dir: str, min_baskets: int = 5
) -> DataFrame:
    """Find product pairs that are bought together, with confidence and lift."""
    return baskets.compute_pair_affinity(Dataset(spark, data_dir).sales(), min_baskets)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine baskets for frequent itemsets of two to four products."""
    return baskets.find_frequent_itemsets(Dataset(spark, data_dir).sales())


def seller_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's discounts against the list price in effect on the sale date."""
    data = Dataset(spark, data_dir)
    return sellers.compute_discounts(data.sales(), data.products())


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's monthly performance metrics and chain-wide rank."""
    data = Dataset(spark, data_dir)
    return sellers.build_scorecard(data.sales(), data.sales_team())


def seller_store_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each seller's store assignment history from their sales."""
    return sellers.build_store_history(Dataset(spark, data_dir).sales())


def manager_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly sales through the reporting hierarchy, to any depth."""
    data = Dataset(spark, data_dir)
    return sellers.roll_up_team_sales(data.sales(), data.sales_team())
