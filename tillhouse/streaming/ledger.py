"""Deduplication state for a stream: the first record seen for each transaction."""

import hashlib
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.dedup import (
    DELIVERY_ORDER,
    first_per_key,
    filter_new_transactions,
)
from tillhouse.session import setting
from tillhouse.storage.folders import (
    count_glob_matches,
    make_folder,
    qualify_path,
    read_text_file,
    write_text_atomic,
)
from tillhouse.storage.tables import known_bytes, read_parquet_or_empty

# The minimum bucket count (config key and default) and the maximum size of a bucket.
BUCKETS_SETTING = "spark.tillhouse.ledger.buckets"
MIN_BUCKETS = 8
MAX_BUCKET_BYTES = 2**28
# Size new buckets for this multiple of the current data, so rebucketing is rare.
HEADROOM_FACTOR = 4


class Ledger:
    """A Parquet table with the given ``schema``, partitioned by batch and bucketed by transaction ID.

    A small batch is broadcast-joined to the stored IDs, and a large one is shuffled to match their
    buckets. In both cases the history itself is not shuffled.

    The bucket count grows with the data. When the buckets would exceed their size limit, the
    history is rewritten into more buckets, one file each, and a marker file then commits that
    generation as the current one.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = qualify_path(spark, path)
        self.schema = schema

    @property
    def buckets(self) -> int:
        """The current number of buckets, which is 0 before the first batch."""
        generation = self._generations()
        return generation and int(
            read_text_file(self.spark, f"{self.path}/_generation-{generation}")
        )

    @property
    def name(self) -> str:
        """The current table's name in Spark's catalog."""
        return self._name(self.buckets)

    def read(self) -> DataFrame:
        """Return all stored transactions."""
        return read_parquet_or_empty(
            self.spark, self._folder(self.buckets), self.schema
        )

    def admit(
        self, batch_df: DataFrame, batch_id: int, order: Sequence[str] = DELIVERY_ORDER
    ) -> DataFrame:
        """Store and return the first record of each transaction not seen in an earlier batch."""
        session = batch_df.sparkSession
        num_buckets = self._make_room(known_bytes(batch_df), batch_id)
        history_df = self._table(session, num_buckets).where(
            F.col("batch_id") < batch_id
        )
        deduplicated_df = first_per_key(batch_df, "transaction_id", order)
        self._insert(
            filter_new_transactions(deduplicated_df, history_df), num_buckets, batch_id
        )
        partition_path = f"{self._folder(num_buckets)}/batch_id={batch_id}"
        return read_parquet_or_empty(self.spark, partition_path, self.schema)

    def _make_room(self, incoming_bytes: int, batch_id: int) -> int:
        num_buckets = self.buckets
        total_bytes = known_bytes(self.read()) + incoming_bytes
        if num_buckets and total_bytes <= num_buckets * MAX_BUCKET_BYTES:
            return num_buckets
        min_buckets = int(self.spark.conf.get(BUCKETS_SETTING, str(MIN_BUCKETS)))
        target_buckets = max(
            math.ceil(HEADROOM_FACTOR * total_bytes / MAX_BUCKET_BYTES), min_buckets
        )
        if num_buckets:
            # Only this batch can be replayed, so earlier ones can be compacted into one partition.
            history_df = self._table(self.spark, num_buckets).where(
                F.col("batch_id") < batch_id
            )
            self._insert(
                history_df.repartition(target_buckets, "transaction_id"),
                target_buckets,
                -1,
            )
        write_text_atomic(
            self.spark,
            f"{self.path}/_generation-{self._generations() + 1}",
            str(target_buckets),
        )
        return target_buckets

    def _insert(self, df: DataFrame, num_buckets: int, batch_id: int) -> None:
        self._declare(num_buckets)
        insert_sql = f"INSERT OVERWRITE {self._name(num_buckets)} SELECT *, {batch_id} FROM {{rows}}"
        # With one shuffle partition per bucket, deduplicating, joining and writing share a shuffle.
        with setting(df.sparkSession, "spark.sql.shuffle.partitions", num_buckets):
            df.sparkSession.sql(insert_sql, rows=df.select(self.schema.names))

    def _table(self, session: SparkSession, num_buckets: int) -> DataFrame:
        self._declare(num_buckets)
        session.catalog.refreshTable(self._name(num_buckets))
        return session.table(self._name(num_buckets))

    def _declare(self, num_buckets: int) -> None:
        """Register the table if it is missing from the catalog.

        Spark keeps bucketing metadata only in its catalog, which may not survive a restart.
        """
        table_name = self._name(num_buckets)
        if not self.spark.catalog.tableExists(table_name):
            make_folder(self.spark, self._folder(num_buckets))
            self.spark.sql(
                f"""
                CREATE TABLE {table_name} ({self.schema.toDDL()}, batch_id BIGINT)
                USING parquet OPTIONS (partitionOverwriteMode 'dynamic')
                PARTITIONED BY (batch_id) CLUSTERED BY (transaction_id) INTO {num_buckets} BUCKETS
                LOCATION {{path}}
                """,
                path=self._folder(num_buckets),
            )
            self.spark.catalog.recoverPartitions(table_name)

    def _generations(self) -> int:
        return count_glob_matches(self.spark, self.path, "_generation-*")

    def _folder(self, num_buckets: int) -> str:
        return f"{self.path}/in-{num_buckets}-buckets"

    def _name(self, num_buckets: int) -> str:
        return f"ledger_{hashlib.sha256(self._folder(num_buckets).encode()).hexdigest()[:16]}"
