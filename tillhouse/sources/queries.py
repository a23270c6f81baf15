"""Ingestion jobs over a folder of raw tables that store received files as rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.dataset import Dataset
from tillhouse.operators.joins import union_by_name
from tillhouse.schemas import SALE_SCHEMA
from tillhouse.sources import audit, feed
from tillhouse.sources.batches import parse_batches
from tillhouse.sources.intake import ParsedEntries, ingest_entries
from tillhouse.storage.folders import new_work_path
from tillhouse.storage.tables import materialize, repartition_if_small


def ingest_api_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data source used and the sales totals for each recorded feed request."""
    dataset = Dataset(spark, data_dir)
    folder = new_work_path(spark, "feed")
    return feed.ingest_feed_responses(
        dataset.table("api_calls"), dataset.table("api_documents"), folder
    )


def load_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch's raw line count with the rows loaded into the fact table."""
    return audit.compute_stage_counts(Dataset(spark, data_dir).table("sales_batches"))


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery delay, in weeks, of each store's sales data."""
    return audit.compute_delivery_delays(Dataset(spark, data_dir).delivered_sales())
