"""Streaming jobs that ingest sales files and feed documents, or deduplicate or validate batches."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tillhouse.functions.money import line_revenue
from tillhouse.operators.fact import is_valid_sale, price_valid_sales, with_costs
from tillhouse.operators.joins import union_by_name
from tillhouse.quality.columns import MIN_ROWS
from tillhouse.quality.gate import CRITICAL_COLUMNS
from tillhouse.quality.keys import repeated_keys
from tillhouse.schemas import (
    BATCH_LINE_SCHEMA,
    FACT_SCHEMA,
    LONG,
    SALE_SCHEMA,
    TEXT,
    table,
)
from tillhouse.sources.batches import BATCH_PATTERN
from tillhouse.sources.delimited import (
    WHOLE_FILE_BYTES,
    records_of_bodies,
    records_of_lines,
)
from tillhouse.sources.feed import parse_documents
from tillhouse.sources.files import extract_file_bodies, read_lines
from tillhouse.sources.headers import BATCH_HEADERS
from tillhouse.sources.intake import ENTRY_SCHEMA, REJECT_SCHEMA, ParsedEntries
from tillhouse.sources.tabular import batch_entries
from tillhouse.storage.increments import BatchLog
from tillhouse.storage.processed import cluster_by_month
from tillhouse.storage.tables import (
    MONTH_PARTITIONS,
    run_concurrently,
    estimate_scan_tasks,
)
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.ledger import Ledger

BATCH_CHECK_SCHEMA = table(
    file_name=TEXT,
    total_rows=LONG,
    checked_rows=LONG,
    null_rows=LONG,
    nonpositive_rows=LONG,
    passed=BooleanType(),
)


class LandingFolder(StreamJob):
    """Appends the parsed records of each new CSV batch file, storing rejected ones separately."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        folder: str,
        whole_file_bytes: int = WHOLE_FILE_BYTES,
    ):
        super().__init__(spark, input_dir, folder)
        self.whole_file_bytes = whole_file_bytes
        self.records = BatchLog(
            spark, f"{folder}/records", table(ENTRY_SCHEMA, outcome=TEXT), ["outcome"]
        )

    def source(self) -> DataFrame:
        """Stream small files with their content, and large files as paths only.

        File order doesn't matter, so Spark may split a backlog across micro-batches. That also
        bounds the list of paths collected to the driver.
        """
        files = self.arriving_files(BATCH_PATTERN, maxBytesPerTrigger=self.step_bytes)
        is_small = F.col("length") <= self.whole_file_bytes
        return union_by_name(
            [
                files.where(is_small).select("path", "content"),
                files.where(~is_small).select("path"),
            ]
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Parse the new files and write their records. Large files are split across tasks."""
        is_large = F.col("content").isNull()
        large_file_records = []
        if large_paths := {
            path for (path,) in batch.where(is_large).select("path").collect()
        }:
            large_file_records.append(
                records_of_lines(
                    read_lines(self.spark, sorted(large_paths)), BATCH_HEADERS
                )
            )
        outcome = (
            F.when(F.col("position") == 0, "file")
            .when(F.col("reason").isNull(), "accepted")
            .otherwise("rejected")
        )

        def write_entries(small_files: DataFrame) -> DataFrame:
            entries = batch_entries(
                union_by_name(
                    [records_of_bodies(small_files, BATCH_HEADERS), *large_file_records]
                )
            )
            return self.records.write(entries.withColumn("outcome", outcome), batch_id)

        _log_each_file_once(extract_file_bodies(batch.where(~is_large)), write_entries)

    def read(self) -> DataFrame:
        """Return the accepted records, including duplicates, with their ``file_name``."""
        return self._with_outcome("accepted").select(*SALE_SCHEMA.names, "file_name")

    def rejected(self) -> DataFrame:
        """Return the rejected records with their file name and reject reason."""
        return self._with_outcome("rejected").select(REJECT_SCHEMA.names)

    def _with_outcome(self, outcome: str) -> DataFrame:
        return self.records.read().where(F.col("outcome") == outcome)


class FeedToFact(StreamJob):
    """Transforms incoming feed documents into fact rows, skipping previously seen sales."""

    def __init__(
        self, spark: SparkSession, input_dir: str, folder: str, products: DataFrame
    ):
        super().__init__(spark, input_dir, folder)
        self.products = products
        self.entries = BatchLog(spark, f"{folder}/entries", ENTRY_SCHEMA)
        self.ledger = Ledger(spark, f"{folder}/ledger", SALE_SCHEMA)
        self.fact = BatchLog(
            spark, f"{folder}/fact_sales", FACT_SCHEMA, MONTH_PARTITIONS
        )

    def source(self) -> DataFrame:
        """Stream the incoming documents as ``(file_name, body)``."""
        return extract_file_bodies(self.arriving_files())

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Parse the documents, then price the new sales and append them to the fact table."""

        def write_entries(documents: DataFrame) -> DataFrame:
            return self.entries.write(parse_documents(documents), batch_id)

        parsed = ParsedEntries(_log_each_file_once(batch, write_entries))
        new_sales = self.ledger.admit(
            parsed.accepted(), batch_id, order=["file_name", "position"]
        )
        self.fact.write(
            cluster_by_month(with_costs(price_valid_sales(new_sales), self.products)),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the fact rows from all documents processed so far."""
        return self.fact.read()

    def rejected(self) -> DataFrame:
        """Return the unparseable documents and rejected records."""
        return ParsedEntries(self.entries.read()).rejected()


class FirstCopies(StreamJob):
    """Deduplicates transactions across the full history of a stream of batches."""

    def __init__(self, spark: SparkSession, input_dir: str, folder: str):
        super().__init__(spark, input_dir, folder)
        self.ledger = Ledger(spark, f"{folder}/transactions", BATCH_LINE_SCHEMA)

    def source(self) -> DataFrame:
        """Stream the incoming batch lines."""
        return self.arriving_lines()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Append the lines whose transaction ID has not been seen before."""
        self.ledger.admit(batch, batch_id)

    def read(self) -> DataFrame:
        """Return the first line of each transaction seen so far."""
        return self.ledger.read()


class BatchGate(StreamJob):
    """Validates each batch file and routes all of its lines to ``accepted`` or ``quarantine``.

    A batch whose file name has already been validated is skipped.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, folder: str, min_rows: int = MIN_ROWS
    ):
        super().__init__(spark, input_dir, folder)
        self.min_rows = min_rows
        self.verdicts = BatchLog(spark, f"{folder}/verdicts", BATCH_CHECK_SCHEMA)
        self.accepted = BatchLog(spark, f"{folder}/accepted", BATCH_LINE_SCHEMA)
        self.quarantine = BatchLog(spark, f"{folder}/quarantine", BATCH_LINE_SCHEMA)

    def source(self) -> DataFrame:
        """Stream the incoming batch lines."""
        return self.arriving_lines()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write the validation results and route the lines accordingly."""
        prior_results = self.verdicts.read(before=batch_id)
        new_results = validate_batches(batch, self.min_rows).join(
            prior_results, "file_name", "left_anti"
        )
        results = self.verdicts.write(new_results, batch_id)

        def route_lines(target: BatchLog, passed: bool) -> None:
            matching_files = results.where(F.col("passed") == passed)
            target.write(batch.join(matching_files, "file_name", "left_semi"), batch_id)

        writes = [
            partial(route_lines, self.accepted, True),
            partial(route_lines, self.quarantine, False),
        ]
        run_concurrently(self.spark, writes)

    def read(self) -> DataFrame:
        """Return one validation result per batch file."""
        return self.verdicts.read()


def validate_batches(lines: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Count each batch's valid sales that fail the quality gate, and flag whether it ``passed``."""
    has_null = F.array_contains(F.array(*map(F.isnull, CRITICAL_COLUMNS)), True)
    has_no_violations = (F.col("null_rows") == 0) & (F.col("nonpositive_rows") == 0)
    return (
        lines.withColumn("calculated_total", line_revenue())
        .groupBy("file_name")
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if(is_valid_sale()).alias("checked_rows"),
            F.count_if(is_valid_sale() & has_null).alias("null_rows"),
            F.count_if(is_valid_sale() & (F.col("calculated_total") <= 0)).alias(
                "nonpositive_rows"
            ),
        )
        .withColumn("passed", has_no_violations & (F.col("total_rows") >= min_rows))
    )


def _log_each_file_once(
    files: DataFrame, write_entries: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Write the entries of each file once, even if Spark delivers the file twice.

    If one file in a micro-batch has brackets in its name, Spark duplicates the others. This is
    rare, so file bodies are only shuffled for deduplication if the written entries show duplicates.
    """
    entries = write_entries(files.coalesce(estimate_scan_tasks(files)))
    if repeated_keys(entries.where(F.col("position") == 0), ["file_name"]).isEmpty():
        return entries
    return write_entries(files.dropDuplicates(["file_name"]))
