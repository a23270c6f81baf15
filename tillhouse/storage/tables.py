"""Parquet and CSV table I/O, and intermediate results that survive executor loss."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillhouse.storage.folders import exists, create_temp_folder, get_shared_folder

Result = TypeVar("Result")

MONTH_PARTITIONS = ("year", "month")
BYTES_PER_TASK = 64 * 2**20
FILE_NAMES_PER_TASK = 5000
# Above this size, rescanning a table is cheaper than shuffling its full rows.
LARGE_TABLE_BYTES = 16 * 2**20
MIN_ROWS_PER_FILE = 5000

# A scan cannot split a row group, so large row groups would force large tasks on every reader.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": 8 * 2**20}

# RFC 4180, preserving whitespace. Null is an empty field and an empty string is "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads "" as null unless nullValue is set to some other string.
_UNUSED_NULL_MARKER = "\ufdd0null\ufdd0"
_UNKNOWN_BYTES = 2**56


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Build a small DataFrame from literals, so the optimizer knows its size or that it's empty."""
    literals = F.array(*(F.struct(*map(F.lit, row)) for row in rows)).cast(
        ArrayType(schema)
    )
    return spark.range(1, numPartitions=1).select(F.inline(literals)).limit(len(rows))


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, with all columns, including partition columns, in ``schema`` order."""
    df = spark.read.schema(schema).parquet(path)
    return df if df.columns == schema.names else df.select(schema.names)


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    if exists(spark, path):
        return read_parquet(spark, path, schema)
    return literal_table(spark, [], schema)


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> None:
    """Overwrite an entire Parquet table, or append to it with ``mode="append"``."""
    writer = rows.write.mode(mode).option("partitionOverwriteMode", "static")
    writer.options(**PARQUET_OPTIONS).partitionBy(*partition_by).parquet(path)


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    writer = (
        rows.write.mode("overwrite")
        .options(**PARQUET_OPTIONS)
        .partitionBy(*partition_by)
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)


def cluster_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows so that a write produces few files per partition and splits skewed ones."""
    return rows.hint("rebalance", *partition_by)


def can_skip_write_shuffle(rows: DataFrame, partition_by: Sequence[str]) -> bool:
    """Return whether a partitioned write without a shuffle keeps most rows out of tiny files."""
    rows_per_file = rows.groupBy(F.spark_partition_id(), *partition_by).count()
    row_count = F.col("count")
    net_rows = F.sum(
        F.when(row_count >= MIN_ROWS_PER_FILE, row_count).otherwise(-row_count)
    )
    return bool(rows_per_file.agg(net_rows > 0).first()[0])


def write_csv(rows: DataFrame, path: str, compression: str | None = None) -> None:
    """Overwrite a table as CSV part files with headers, preserving sort order across files."""
    timestamp_columns = [
        name for name, dtype in rows.dtypes if dtype == "timestamp_ntz"
    ]
    formatted = rows.withColumns(
        {name: F.col(name).cast("string") for name in timestamp_columns}
    )
    formatted.write.mode("overwrite").options(**_CSV_OPTIONS).csv(
        path, compression=compression
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv` losslessly, failing fast on malformed input."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema,
        multiLine=True,
        nullValue=_UNUSED_NULL_MARKER,
        enforceSchema=False,
        mode="FAILFAST",
    )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize rows as Parquet in the shared folder, for reuse with column pruning."""
    path = f"{create_temp_folder(rows.sparkSession, purpose)}/rows"
    rows.write.options(**PARQUET_OPTIONS).parquet(path)
    return read_parquet(rows.sparkSession, path, rows.schema)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute a small aggregate once and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan is the total size of its files."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def known_bytes(rows: DataFrame) -> int:
    """Return :func:`estimated_bytes`, or 0 if Spark has no statistics and defaults to exabytes."""
    size = estimated_bytes(rows)
    return size if size < _UNKNOWN_BYTES else 0


def is_large(rows: DataFrame) -> bool:
    """Return whether any source table has a known size above :data:`LARGE_TABLE_BYTES`."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return any(LARGE_TABLE_BYTES < size < _UNKNOWN_BYTES for size in sizes)


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a DataFrame that is too small to use all cores, before expensive per-row work."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    is_small = estimated_bytes(rows) < parallelism * BYTES_PER_TASK
    return rows.repartition(parallelism, *keys) if is_small else rows


def estimate_scan_tasks(files: DataFrame) -> int:
    """Estimate a scan's task count by size. Spark would start one task per few dozen tiny files."""
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return min(max(estimated_bytes(files) // BYTES_PER_TASK, parallelism), 2**31 - 1)


def list_input_files(scan: DataFrame) -> DataFrame:
    """Return a scan's input files as a DataFrame with a ``uri`` column.

    The URIs are parallelized in the JVM, so they are never copied to Python or into the query plan.
    """
    spark = scan.sparkSession
    jvm = scan.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    uri_list = jvm.scala.jdk.javaapi.CollectionConverters.asJava(uris)
    uri_rdd = spark._jsc.parallelize(
        uri_list, uri_list.size() // FILE_NAMES_PER_TASK + 1
    ).rdd()
    encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uri_rdd, encoder).toDF(), spark
    ).toDF("uri")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small ones don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
