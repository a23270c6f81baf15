"""Incremental Parquet tables, partitioned by batch ID so that replaying a batch is idempotent."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.schemas import LONG, table
from tillhouse.storage.folders import count_glob_matches
from tillhouse.storage.tables import read_parquet, read_parquet_or_empty, write_parquet


@dataclass(frozen=True)
class BatchLog:
    """An append-only table with one partition per batch. A replay overwrites that partition."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch to its partition and return the stored copy."""
        partition_path = f"{self.path}/batch_id={batch_id}"
        write_parquet(df.select(self.schema.names), partition_path, self.partition_by)
        return read_parquet(df.sparkSession, partition_path, self.schema)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those with a batch ID less than ``before``."""
        return self.read_numbered(before).drop("batch_id")

    def read_numbered(self, before: int | None = None) -> DataFrame:
        """Like :meth:`read`, but include the ``batch_id`` column."""
        df = read_parquet_or_empty(
            self.spark, self.path, table(self.schema, batch_id=LONG)
        )
        return df if before is None else df.where(F.col("batch_id") < before)

    def finished_batches(self) -> int:
        """Count the batches that have a ``_SUCCESS`` marker."""
        return count_glob_matches(self.spark, self.path, "batch_id=*/_SUCCESS")


class ChangeLog:
    """A keyed table stored as a log of inserts and deletes, so an update rewrites no other rows.

    In ``changes``, an insert has a ``change`` of 1 and a delete has -1. An update is a delete
    plus an insert.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ):
        self.schema = schema
        self.key = key
        self.changes = BatchLog(spark, path, table(schema, change=LONG))

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        changes = self.changes.read_numbered()
        inserts = changes.where(F.col("change") > 0).alias("added")
        deletes = changes.where(F.col("change") < 0).alias("withdrawn")
        keys_match = [
            F.col(f"added.{k}").eqNullSafe(F.col(f"withdrawn.{k}")) for k in self.key
        ]
        deleted_later = F.col("withdrawn.batch_id") > F.col("added.batch_id")
        return inserts.join(deletes, [*keys_match, deleted_later], "left_anti").select(
            self.schema.names
        )

    def read_part(
        self, filter_fn: Callable[[DataFrame], DataFrame], before: int
    ) -> DataFrame:
        """Return the snapshot prior to batch ``before``, filtered by ``filter_fn``."""
        net_changes = self._net(filter_fn(self.changes.read(before)))
        return net_changes.where(F.col("change") > 0).drop("change")

    def replace(self, old_df: DataFrame, new_df: DataFrame, batch_id: int) -> None:
        """Delete ``old_df`` and insert ``new_df``. Rows present in both are left unchanged."""
        deletes = old_df.select(*self.schema.names, F.lit(-1).alias("change"))
        inserts = new_df.select(*self.schema.names, F.lit(1).alias("change"))
        net_changes = self._net(deletes.unionByName(inserts))
        self.changes.write(net_changes.where(F.col("change") != 0), batch_id)

    def _net(self, changes: DataFrame) -> DataFrame:
        return changes.groupBy(self.schema.names).agg(F.sum("change").alias("change"))
