"""A sales table maintained incrementally from the latest version of each uploaded file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.dedup import first_per_key
from tillhouse.operators.fact import is_valid_sale
from tillhouse.operators.joins import join_null_safe
from tillhouse.schemas import LONG, SALE_SCHEMA, TEXT, table
from tillhouse.sources.delimited import received_records
from tillhouse.sources.headers import UPLOAD_HEADERS
from tillhouse.sources.intake import ENTRY_SCHEMA, ParsedEntries
from tillhouse.sources.tabular import upload_entries
from tillhouse.sources.uploads import CSV_SUFFIX, latest_versions
from tillhouse.storage.increments import BatchLog, ChangeLog
from tillhouse.storage.tables import materialize

VERSION_SCHEMA = table(file_name=TEXT, upload_id=LONG)
UPLOADED_SALE_SCHEMA = table(SALE_SCHEMA, VERSION_SCHEMA)


class UploadedSales:
    """Deduplicated sales from the current CSV uploads: the first record per transaction, if valid.

    Duplicates are stored too, since one is promoted when a new file version removes the selected
    record. No file is parsed twice.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.sales = ChangeLog(
            spark, f"{folder}/sales", UPLOADED_SALE_SCHEMA, ["transaction_id"]
        )
        self.entries = BatchLog(
            spark, f"{folder}/entries", table(ENTRY_SCHEMA, upload_id=LONG)
        )
        self.versions = BatchLog(spark, f"{folder}/versions", VERSION_SCHEMA)

    def read(self) -> DataFrame:
        """Return the current sales with their source ``file_name`` and ``upload_id``."""
        return self.sales.read()

    def rejected(self) -> DataFrame:
        """Return the rejected files and records across all versions."""
        return ParsedEntries(self.entries.read()).rejected()

    def apply(self, uploads_df: DataFrame) -> None:
        """Ingest a batch of uploads, skipping any that are not newer than the stored version.

        File versions are committed last, so an interrupted batch can safely be retried.
        """
        batch_id = self.versions.finished_batches()
        records = received_records(self._newer(uploads_df, batch_id), UPLOAD_HEADERS)
        entries_df = self.entries.write(
            upload_entries(records, keep=["upload_id"]), batch_id
        )
        new_versions_df = entries_df.where(F.col("position") == 0).select(
            VERSION_SCHEMA.names
        )
        if not new_versions_df.isEmpty():
            self._choose_again(new_versions_df, batch_id)
            self.versions.write(new_versions_df, batch_id)

    def _newer(self, uploads_df: DataFrame, batch_id: int) -> DataFrame:
        known_df = self.versions.read(before=batch_id).toDF("known_name", "known_id")
        same_file = F.col("file_name") == F.col("known_name")
        is_stale = F.col("upload_id") <= F.col("known_id")
        return latest_versions(uploads_df, CSV_SUFFIX).join(
            known_df, same_file & is_stale, "left_anti"
        )

    def _choose_again(self, new_versions_df: DataFrame, batch_id: int) -> None:
        """Rerun deduplication for every transaction in any version of a new or updated file."""
        records_df = ParsedEntries(self.entries.read(before=batch_id + 1)).accepted()
        affected_df = records_df.join(new_versions_df, "file_name", "left_semi")
        affected_ids_df = materialize(
            affected_df.select("transaction_id").distinct(), "contested-ids"
        )

        def filter_affected(df: DataFrame) -> DataFrame:
            return join_null_safe(df, affected_ids_df, ["transaction_id"], "left_semi")

        versions_df = self.versions.read(before=batch_id).unionByName(new_versions_df)
        latest_df = versions_df.groupBy("file_name").agg(
            F.max("upload_id").alias("upload_id")
        )
        candidates_df = filter_affected(records_df).join(
            latest_df, "upload_id", "left_semi"
        )
        deduped_df = first_per_key(
            candidates_df, "transaction_id", ["file_name", "position"]
        )
        valid_df = deduped_df.where(is_valid_sale())
        self.sales.replace(
            self.sales.read_part(filter_affected, before=batch_id), valid_df, batch_id
        )
