"""Read and write folders of raw files as ``(file_name, body)`` DataFrames."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

from pyarrow import RecordBatch
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, TimestampType

from tillhouse.schemas import LONG, TEXT, table
from tillhouse.storage.folders import exists, make_folder, qualify_path
from tillhouse.storage.tables import (
    estimated_bytes,
    list_input_files,
    literal_table,
    estimate_scan_tasks,
)
from tillhouse.tasks import file_writer

BINARY_FILE_SCHEMA = table(
    path=TEXT, modificationTime=TimestampType(), length=LONG, content=BinaryType()
)

Decoder = Callable[[Iterator[RecordBatch]], Iterator[RecordBatch]]


def save_files(files: DataFrame, folder: str, decode: Decoder = iter) -> int:
    """Write each ``body`` to its ``file_name``, overwriting any existing file.

    Consecutive rows in a partition with the same name are concatenated into one file. Writes run
    on the executors. Bodies may be sent encoded, provided ``decode`` converts each task's batches
    back to raw content. Returns the number of files written.
    """
    spark = files.sparkSession
    make_folder(spark, folder)
    write = partial(file_writer.write_files, qualify_path(spark, folder))
    chunks = files.select("file_name", F.col("body").cast("binary"))
    counts = chunks.mapInArrow(lambda batches: write(decode(batches)), "files long")
    return counts.agg(F.sum("files")).first()[0] or 0


def extract_file_bodies(files: DataFrame) -> DataFrame:
    """Convert rows from Spark's ``binaryFile`` source to ``(file_name, body)``."""
    return files.select(
        _extract_file_name(F.col("path")), F.col("content").alias("body")
    )


def read_lines(
    spark: SparkSession, paths: list[str], pattern: str = "*", threshold_bytes: int = 0
) -> DataFrame:
    """Read lines from text files larger than ``threshold_bytes``, in blocks split across tasks.

    Sorting by ``block`` and then ``serial`` gives the line order within a file, and ``serial`` is
    consecutive within a block. Both are non-deterministic across evaluations.
    """
    lines = spark.read.text(
        [*map(_escape_glob, paths)], lineSep="\n", pathGlobFilter=pattern
    )
    return lines.where(F.col("_metadata.file_size") > threshold_bytes).select(
        _extract_file_name(_percent_decode(F.col("_metadata.file_name"))),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("text"),
    )


@dataclass(frozen=True)
class InputFolder:
    """A folder's top-level files that match a glob. A missing folder is treated as empty."""

    spark: SparkSession
    path: str
    pattern: str = "*"

    def bodies(self, max_bytes: int | None = None) -> DataFrame:
        """Return one ``(file_name, body)`` row per file, skipping any over ``max_bytes`` if set."""
        files = self._files
        if max_bytes is not None:
            files = files.where(F.col("length") <= max_bytes)
        return (
            extract_file_bodies(files)
            .coalesce(self._tasks)
            .unionByName(self._empty_files())
        )

    def names(self) -> DataFrame:
        """List every ``file_name`` without opening any files."""
        return list_input_files(self._files).select(
            _extract_file_name(_percent_decode(F.col("uri")))
        )

    def has_file_over(self, size_bytes: int) -> bool:
        """Check whether any file is larger than ``size_bytes``, without opening any files."""
        if estimated_bytes(self._files) <= size_bytes:
            return False
        return not self._files.where(
            F.col("_metadata.file_size") > size_bytes
        ).isEmpty()

    @cached_property
    def _files(self) -> DataFrame:
        if not exists(self.spark, self.path):
            return literal_table(self.spark, [], BINARY_FILE_SCHEMA)
        reader = self.spark.read.format("binaryFile").option(
            "pathGlobFilter", self.pattern
        )
        return reader.load(_escape_glob(self.path))

    @cached_property
    def _tasks(self) -> int:
        return estimate_scan_tasks(self._files)

    def _empty_files(self) -> DataFrame:
        """Return the zero-byte files, which Spark scans skip but ingestion must report."""
        scanned = self._files.select(_extract_file_name(F.col("path"))).coalesce(
            self._tasks
        )
        skipped = self.names().join(scanned, "file_name", "left_anti").hint("rebalance")
        return skipped.withColumn("body", F.lit(b""))


def _extract_file_name(path: Column) -> Column:
    """Return the path's base name, decoding the percent-encoding added by :func:`save_files`."""
    return _percent_decode(F.substring_index(path, "/", -1)).alias("file_name")


def _percent_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
