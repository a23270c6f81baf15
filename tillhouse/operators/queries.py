"""Queries that build the fact table and its summaries from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.dataset import Dataset
from tillhouse.operators.dedup import deduplicate_with_counts


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated sales behind all reports, with dates, revenue, cost and profit."""
    return Dataset(spark, data_dir).fact()


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's first row, with counts of its copies and distinct versions."""
    return deduplicate_with_counts(Dataset(spark, data_dir).table("sales_batches"))


def agg_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by day, store and channel, export as CSV in that order and read it back."""
    return _export_summary(Dataset(spark, data_dir), "agg_daily_sales")


def agg_category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by category and month, export as CSV by descending revenue and read it back."""
    return _export_summary(Dataset(spark, data_dir), "agg_category_performance")


def _export_summary(dataset: Dataset, name: str) -> DataFrame:
    return dataset.empty_processed_folder(as_csv=[name]).write_summary(
        name, dataset.fact()
    )
