"""Model queries over a directory of raw tables. Default dates hold out the most recent sales."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.dataset import Dataset
from tillhouse.models import baseline, demand, recommendations, returning, segments


def store_month_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's monthly orders with a baseline from store size and seasonality."""
    dataset = Dataset(spark, data_dir)
    return baseline.store_month_baseline(dataset.sales(), dataset.table("dim_stores"))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value."""
    return segments.customer_segments(Dataset(spark, data_dir).sales())


def revenue_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2025, 9, 3)
) -> DataFrame:
    """Return a four-week daily revenue forecast per category, with actuals."""
    return demand.forecast_revenue(Dataset(spark, data_dir).labelled(), start)


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how units per sale change with the discount in each category."""
    return demand.fit_discount_response(Dataset(spark, data_dir).labelled())


def customer_return_model(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2025, 7, 1),
    end: date = date(2025, 9, 30),
) -> DataFrame:
    """Return each customer's next-quarter repeat purchase probability and actual outcome."""
    dataset = Dataset(spark, data_dir)
    return returning.predict_repeat_purchases(
        dataset.sales(), dataset.table("dim_customers"), start, end
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, before: date = date(2025, 7, 1)
) -> DataFrame:
    """Recommend ten products per customer, excluding those already purchased."""
    dataset = Dataset(spark, data_dir)
    return recommendations.recommend(
        dataset.sales(), dataset.table("dim_products"), before
    )
