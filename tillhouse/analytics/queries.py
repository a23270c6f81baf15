"""Named analytics queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import baskets, customers, estimates, products, stores
from tillhouse.dataset import Dataset
from tillhouse.storage.folders import new_work_path


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each category and month."""
    dataset = Dataset(spark, data_dir)
    return products.rank_top_products(dataset.sales(), dataset.table("dim_products"))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each store's products as A, B or C by cumulative revenue share."""
    return products.assign_abc_classes(Dataset(spark, data_dir).sales())


def discount_margin_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each supplier's margin bridge from list value to profit."""
    dataset = Dataset(spark, data_dir)
    return products.compute_margin_bridge(
        dataset.sales(), dataset.table("dim_products")
    )


def store_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stores by annual revenue per square foot and median order value."""
    dataset = Dataset(spark, data_dir)
    return stores.compute_productivity(dataset.sales(), dataset.table("dim_stores"))


def same_store_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year same-store growth per region and month."""
    dataset = Dataset(spark, data_dir)
    return stores.compute_same_store_growth(
        dataset.sales(), dataset.table("dim_stores")
    )


def rolling_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's rolling revenue and daily z-score."""
    return stores.compute_rolling_revenue(Dataset(spark, data_dir).sales())


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.compute_rfm_scores(Dataset(spark, data_dir).sales())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new customers."""
    return customers.compute_cohort_retention(Dataset(spark, data_dir).sales())


def channel_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales channel transitions between customers' consecutive purchases."""
    return customers.compute_channel_transitions(Dataset(spark, data_dir).sales())


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that are frequently bought together, with confidence and lift."""
    return baskets.find_frequent_pairs(Dataset(spark, data_dir).sales())


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of products connected by co-purchases."""
    return baskets.find_affinity_groups(Dataset(spark, data_dir).sales())


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily customer sketches and use them to estimate distinct customers at three grains."""
    sales = Dataset(spark, data_dir).labelled()
    sketch_dir = new_work_path(spark, "sketches")
    return estimates.estimate_distinct_customers(
        estimates.write_customer_sketches(sales, sketch_dir)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per category and channel."""
    return estimates.estimate_order_value_quantiles(Dataset(spark, data_dir).labelled())


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter customer, store and product keys in raw sales, such as shared accounts."""
    raw_sales = Dataset(spark, data_dir).table("sales_batches")
    return estimates.estimate_frequent_values(
        raw_sales, ["customer_id", "store_id", "product_id"]
    )


def sampled_dashboard_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a weighted sample for quick previews and use it to estimate revenue per category."""
    sales = Dataset(spark, data_dir).labelled()
    return estimates.preview_sample(sales, new_work_path(spark, "preview"))
