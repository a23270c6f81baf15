"""Merge queries over a folder of raw tables. Each writes its target tables, then updates them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.dataset import Dataset
from tillhouse.incremental.dimensions import merge_dimension, restate_costs
from tillhouse.incremental.placeholders import add_inferred_members
from tillhouse.sources.batches import parse_batches
from tillhouse.sources.feed import ingest_feed_responses
from tillhouse.sources.intake import ingest_entries
from tillhouse.storage.folders import new_work_path
from tillhouse.storage.tables import checkpoint, run_concurrently


def infer_missing_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing members before and after the next dimension loads, and return all members."""
    dataset = Dataset(spark, data_dir)
    processed = dataset.processed()
    add_inferred_members(processed, new_work_path(spark, "placeholders"))
    return add_inferred_members(
        processed, new_work_path(spark, "placeholders"), dataset.deliveries()
    )


def restate_product_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the next product snapshot and return the category and profit changes per product."""
    dataset = Dataset(spark, data_dir)
    run_folder = new_work_path(spark, "restatement")
    return restate_costs(
        dataset.processed(), dataset.table("product_reload"), run_folder
    )


def merge_customer_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the next customer snapshot and return the action taken for each customer."""
    dataset = Dataset(spark, data_dir)
    processed = dataset.empty_processed_folder()
    processed.write("dim_customers", dataset.table("dim_customers"))
    changes_df = merge_dimension(
        processed,
        "dim_customers",
        dataset.table("customer_reload"),
        new_work_path(spark, "reload"),
    )
    return changes_df.withColumn("member", F.coalesce("new", "old")).select(
        "customer_id",
        "action",
        "member.*",
        F.col("old.loyalty_tier").alias("old_loyalty_tier"),
    )
