"""Spark session configuration tuned for these jobs. The jobs also run on any other session."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A build or micro-batch reuses more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Tasks sort and aggregate decompressed rows, which can be up to 20x their size on disk.
SMALL_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
    "spark.sql.files.openCostInBytes": 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 32 * 2**20,
}

_small_task_lock = Lock()
_small_task_ref_counts: Counter[SparkSession] = Counter()
_small_task_settings: dict[SparkSession, ExitStack] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to one task per core instead of one per path."""
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return setting(spark, config_key, spark.sparkContext.defaultParallelism)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap partition sizes so tasks can sort and aggregate without spilling.

    Session config is shared across threads, so it is restored only when the last thread exits.
    """
    with _small_task_lock:
        if not _small_task_ref_counts[spark]:
            _small_task_settings[spark] = _cap_size_settings(spark, SMALL_TASK_BYTES)
        _small_task_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _small_task_lock:
            _small_task_ref_counts[spark] -= 1
            if not _small_task_ref_counts[spark]:
                del _small_task_ref_counts[spark]
                _small_task_settings.pop(spark).close()


def _cap_size_settings(
    spark: SparkSession, size_limits: Mapping[str, int]
) -> ExitStack:
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with ExitStack() as stack:
        for config_key, max_bytes in size_limits.items():
            if parse_bytes(spark.conf.get(config_key)) > max_bytes:
                stack.enter_context(setting(spark, config_key, max_bytes))
        return stack.pop_all()
