"""The common schema for all sales sources: one entry for every file and every record.

An entry has a ``source``, a ``file_name`` and a ``position``. Position 0 represents the file
itself, and later positions are its records in order. ``reason`` says why the file or record was
rejected, and is null otherwise; ``detail`` holds the rejected content. The sale columns hold
the typed values of an accepted record.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillhouse.functions.parsing import parse_text
from tillhouse.operators.dedup import first_copies
from tillhouse.schemas import LONG, SALE_SCHEMA, LOCAL_TIMESTAMP, TEXT, table
from tillhouse.storage.tables import materialize, run_concurrently, write_parquet

log = logging.getLogger(__name__)

# In priority order: if a transaction appears in several sources, the first one listed is kept.
SOURCES = ("batch", "api", "upload", "workbook")
RECORD_REJECT_REASONS = ("bad_shape", "bad_timestamp", "bad_number")

REJECT_SCHEMA = table(
    source=TEXT, file_name=TEXT, position=LONG, reason=TEXT, detail=TEXT
)
ENTRY_SCHEMA = table(REJECT_SCHEMA, SALE_SCHEMA, declared_count=LONG)

Parser = Callable[[Column, StructField], Column]


def parse_cell(text: Column, column: StructField, microseconds: bool = False) -> Column:
    """Parse a text cell into the column's data type. This is the default :data:`Parser`."""
    return parse_text(text, column.dataType, microseconds)


def to_entries(
    records: DataFrame,
    source: str,
    cells: Mapping[str, Column],
    parser: Parser = parse_cell,
) -> DataFrame:
    """Parse ``cells`` into typed sale columns, and reject records with unparseable values.

    ``records`` must have ``position``, ``detail`` and ``reason`` columns. An existing ``reason``
    takes precedence. Other columns are preserved.
    """
    raw_names = {name: f"raw_{name}" for name in SALE_SCHEMA.names}

    def has_parse_error(columns: list[StructField]) -> Column:
        parse_errors = (
            F.col(raw_names[c.name]).isNotNull() & F.col(c.name).isNull()
            for c in columns
        )
        return reduce(or_, parse_errors)

    reason = (
        F.when(F.col("reason").isNotNull() | (F.col("position") == 0), F.col("reason"))
        .when(
            has_parse_error([c for c in SALE_SCHEMA if c.dataType == LOCAL_TIMESTAMP]),
            "bad_timestamp",
        )
        .when(
            has_parse_error(
                [c for c in SALE_SCHEMA if c.dataType not in (TEXT, LOCAL_TIMESTAMP)]
            ),
            "bad_number",
        )
    )
    if "declared_count" not in records.columns:
        records = records.withColumn("declared_count", F.lit(None).cast(LONG))
    return (
        records.withColumns({raw_names[name]: text for name, text in cells.items()})
        .withColumns(
            {
                column.name: parser(F.col(raw_names[column.name]), column)
                for column in SALE_SCHEMA
            }
        )
        .withColumns({"source": F.lit(source), "reason": reason})
        .withColumn("detail", F.when(F.col("reason").isNotNull(), F.col("detail")))
        .drop(*raw_names.values())
    )


def dedup_order() -> list[Column]:
    """Return the sort keys for deduplication: source priority, file name and position."""
    source_rank = F.array_position(F.lit(list(SOURCES)), F.col("source"))
    return [source_rank, F.col("file_name"), F.col("position")]


@dataclass(frozen=True)
class ParsedEntries:
    """Parsed entries from one or more sources, with derived views for downstream jobs."""

    entries: DataFrame

    def accepted(self) -> DataFrame:
        """Return the successfully parsed records, including duplicates."""
        is_accepted = (F.col("position") > 0) & F.col("reason").isNull()
        return self.entries.where(is_accepted).drop(
            "reason", "detail", "declared_count"
        )

    def transactions(self) -> DataFrame:
        """Return the first accepted record for each transaction."""
        return first_copies(self.accepted(), dedup_order())

    def rejected(self) -> DataFrame:
        """Return the rejected files and records."""
        return self.entries.where(F.col("reason").isNotNull()).select(
            REJECT_SCHEMA.names
        )

    def files(self) -> DataFrame:
        """Return record counts by outcome for each file, with any skip reason in ``problem``."""
        is_record = F.col("position") > 0
        reason = F.col("reason")
        file_keys = ["source", "file_name"]
        counts = self.entries.groupBy(file_keys).agg(
            F.count_if(is_record).alias("records"),
            *(F.count_if(reason == code).alias(code) for code in RECORD_REJECT_REASONS),
            F.count_if(is_record & reason.isNull()).alias("accepted"),
            F.max("declared_count").alias("declared_count"),
        )
        skipped = (
            self.rejected()
            .where(~is_record)
            .select(*file_keys, reason.alias("problem"))
        )
        return counts.join(skipped, file_keys, "left")

    def totals(self) -> dict[str, dict[str, int]]:
        """Count the files, skipped files, and accepted and rejected records for each source."""
        is_record = F.col("position") > 0
        is_rejected = F.col("reason").isNotNull()
        counts = F.struct(
            F.count_if(~is_record).alias("files"),
            F.count_if(~is_record & is_rejected).alias("skipped_files"),
            F.count_if(is_record & ~is_rejected).alias("accepted"),
            F.count_if(is_record & is_rejected).alias("rejected"),
        )
        per_source = self.entries.groupBy("source").agg(counts).collect()
        return {source: source_counts.asDict() for source, source_counts in per_source}


@dataclass(frozen=True)
class IngestionResult(ParsedEntries):
    """The entries of a completed ingestion, with the per-source counts that were logged."""

    counts: Mapping[str, Mapping[str, int]]


def ingest_entries(entries: DataFrame, report_folder: str) -> IngestionResult:
    """Parse the sources once, and write the ``rejects`` and ``files`` reports to a folder."""
    parsed = ParsedEntries(materialize(entries, "entries"))
    counts, *_ = run_concurrently(
        entries.sparkSession,
        [
            parsed.totals,
            partial(write_parquet, parsed.rejected(), f"{report_folder}/rejects"),
            partial(write_parquet, parsed.files(), f"{report_folder}/files"),
        ],
    )
    for source, source_counts in counts.items():
        log.info(
            "Took in source %s: %s; details are in %s",
            source,
            source_counts,
            report_folder,
        )
    return IngestionResult(parsed.entries, counts)
