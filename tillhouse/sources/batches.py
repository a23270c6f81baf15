"""Ingestion of CSV sales batches from stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.schemas import SALE_SCHEMA
from tillhouse.sources.delimited import read_records, received_records
from tillhouse.sources.files import InputFolder
from tillhouse.sources.headers import BATCH_HEADERS
from tillhouse.sources.intake import ingest_entries
from tillhouse.sources.tabular import batch_entries

BATCH_PATTERN = "sales_batch_*.csv"


def read_batches(
    spark: SparkSession,
    folder: str,
    pattern: str = BATCH_PATTERN,
    microseconds: bool = False,
) -> DataFrame:
    """Read a folder's batch files as entries. ``microseconds`` allows fractional seconds."""
    records = read_records(InputFolder(spark, folder, pattern), BATCH_HEADERS)
    return batch_entries(records, microseconds)


def parse_batches(files: DataFrame) -> DataFrame:
    """Parse the batch files in a ``(file_name, body)`` DataFrame into entries."""
    prefix, suffix = BATCH_PATTERN.split("*")
    file_name = F.col("file_name")
    batches = files.where(file_name.startswith(prefix) & file_name.endswith(suffix))
    return batch_entries(received_records(batches, BATCH_HEADERS))


def ingest_batches(spark: SparkSession, folder: str, report_folder: str) -> DataFrame:
    """Ingest a folder's batches as typed, deduplicated transactions with their ``file_name``."""
    ingestion = ingest_entries(read_batches(spark, folder), report_folder)
    return ingestion.transactions().select(*SALE_SCHEMA.names, "file_name")
