"""Materialize intermediate tables in shared storage to truncate lineage and survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import setting
from tillhouse.storage.folders import create_temp_folder, temporary_folder
from tillhouse.storage.tables import read_parquet

Materializer = Callable[[DataFrame], DataFrame]

# Once a table is written, its upstream shuffle files are no longer needed.
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A row can be several megabytes, and by default Parquet only checks its buffer size after 100 rows.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 2**24,
    "parquet.page.size.row.check.min": 1,
}


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Eagerly materialize a DataFrame and keep its files until the application ends."""
    return _materialize(df, create_temp_folder(df.sparkSession, purpose))


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a materializer like :func:`stored` whose files are deleted when the context exits."""
    with temporary_folder(spark, purpose) as folder:
        yield lambda df: _materialize(df, folder)


def _materialize(df: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_KEY, True):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return read_parquet(df.sparkSession, path, df.schema)
