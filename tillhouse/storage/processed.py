"""The processed folder: the six tables that a build produces for checks, loads and reports."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import period
from tillhouse.operators.star import StarSchema
from tillhouse.operators.summaries import SUMMARIES
from tillhouse.schemas import DIMENSION_SCHEMAS, FACT_SCHEMA, WAREHOUSE_TABLES
from tillhouse.session import small_tasks
from tillhouse.storage.folders import count_glob_matches, exists
from tillhouse.storage.tables import (
    MONTH_PARTITIONS,
    cluster_for_write,
    can_skip_write_shuffle,
    is_large,
    materialize,
    read_csv,
    read_parquet,
    run_concurrently,
    write_csv,
    write_parquet,
)


def cluster_by_month(fact: DataFrame, *extra_columns: str) -> DataFrame:
    """Cluster fact rows by month for writing, sorted by day within each file."""
    return sort_partitions_by_day(
        cluster_for_write(
            fact.select(*FACT_SCHEMA.names, *extra_columns), MONTH_PARTITIONS
        )
    )


def sort_partitions_by_day(fact: DataFrame) -> DataFrame:
    """Sort fact rows by day within each partition, without a shuffle."""
    return fact.sortWithinPartitions(*MONTH_PARTITIONS, "sale_date")


def sort_partitions_by_product(fact: DataFrame) -> DataFrame:
    """Sort each partition by month and product, so that similar amounts compress well.

    Date filters can still prune months and whole files but, unlike with
    :func:`sort_partitions_by_day`, cannot skip row groups within a file.
    """
    sort_columns = ["product_id", "unit_price", "discount_pct", "quantity"]
    return fact.sortWithinPartitions(*MONTH_PARTITIONS, *sort_columns)


@dataclass(frozen=True)
class ProcessedFolder:
    """Reads and writes the warehouse tables, with one subfolder per table.

    Tables listed in ``as_csv`` are written as CSV with a header, and all others as Parquet. The
    format is detected automatically on read.
    """

    spark: SparkSession
    folder: str
    as_csv: Collection[str] = ()

    def path(self, name: str) -> str:
        """Return the table's storage path."""
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the table has a ``_SUCCESS`` marker."""
        return exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def missing(self) -> list[str]:
        """Return the names of the warehouse tables missing from the folder."""
        return [name for name in WAREHOUSE_TABLES if not self.has(name)]

    def read(self, name: str) -> DataFrame:
        """Read a table using its declared schema."""
        if not self.has(name):
            raise FileNotFoundError(f"{name} has not been built in {self.folder}")
        reader = read_csv if self._holds_csv(name) else read_parquet
        return reader(self.spark, self.path(name), WAREHOUSE_TABLES[name])

    def star(self) -> StarSchema:
        """Read the fact and dimension tables as a star schema."""
        return StarSchema(
            self.read("fact_sales"),
            {name: self.read(name) for name in DIMENSION_SCHEMAS},
        )

    def for_updating(self) -> "ProcessedFolder":
        """Return an instance for the same folder that writes each table in its existing format."""
        if self._holds_csv("fact_sales"):
            raise ValueError(
                f"The fact in {self.folder} is CSV; only Parquet can be updated."
            )
        return replace(
            self, as_csv=[name for name in WAREHOUSE_TABLES if self._holds_csv(name)]
        )

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return the stored copy.

        A Parquet fact table is partitioned by year and month. A CSV summary is sorted for
        readability.
        """
        df = df.select(WAREHOUSE_TABLES[name].names)
        if name in self.as_csv:
            output_df = SUMMARIES[name].in_order(df) if name in SUMMARIES else df
            write_csv(output_df, self.path(name))
        elif name == "fact_sales":
            self._write_fact(df)
        else:
            write_parquet(df, self.path(name))
        return self.read(name)

    def append_sales(self, sales: DataFrame, *extra_columns: str) -> None:
        """Append rows to the Parquet fact table as new files in their month partitions."""
        self._write_fact(
            sales.select(*FACT_SCHEMA.names, *extra_columns),
            *extra_columns,
            mode="append",
        )

    def write_summary(self, name: str, fact: DataFrame) -> DataFrame:
        """Rebuild a summary from ``fact`` and return the stored copy."""
        return self.write(name, SUMMARIES[name].of(fact))

    def write_all(self, star: StarSchema) -> None:
        """Overwrite all six tables.

        Summaries are computed from the stored Parquet fact table, so sales are cleaned only once.
        If the fact table is CSV, they use ``star.fact``, which the caller should materialize.
        """

        def write_fact_and_summaries() -> None:
            stored_fact = self.write("fact_sales", star.fact)
            fact = star.fact if "fact_sales" in self.as_csv else stored_fact
            run_concurrently(
                self.spark, [partial(self.write_summary, s, fact) for s in SUMMARIES]
            )

        dimension_writes = [
            partial(self.write, *item) for item in star.dimensions.items()
        ]
        run_concurrently(self.spark, [write_fact_and_summaries, *dimension_writes])

    def refresh_summaries(self, periods: Collection[int]) -> None:
        """Refresh both summaries incrementally, reading only the given months of the fact table.

        A missing summary is built from the full fact table.
        """
        fact = self.read("fact_sales")

        def refresh_summary(name: str) -> DataFrame:
            if not self.has(name):
                return self.write_summary(name, fact)
            summary = SUMMARIES[name]
            unchanged = self.read(name).where(~summary.period().isin(list(periods)))
            recomputed = summary.of(fact.where(period().isin(list(periods))))
            return self.write(
                name, materialize(unchanged.unionByName(recomputed), name)
            )

        run_concurrently(
            self.spark, [partial(refresh_summary, name) for name in SUMMARIES]
        )

    def _write_fact(
        self, fact: DataFrame, *extra_columns: str, mode: str = "overwrite"
    ) -> None:
        """Write the fact table. A large one skips the shuffle unless that would create tiny files.

        Without a shuffle, each task writes one file per month. Clustering by month first produces
        fewer files, but shuffles four times as much data as it writes.
        """
        with small_tasks(self.spark):
            skip_shuffle = is_large(fact) and can_skip_write_shuffle(
                fact, MONTH_PARTITIONS
            )
            sorted_fact = (
                sort_partitions_by_product(fact)
                if skip_shuffle
                else cluster_by_month(fact, *extra_columns)
            )
            write_parquet(sorted_fact, self.path("fact_sales"), MONTH_PARTITIONS, mode)

    def _holds_csv(self, name: str) -> bool:
        return count_glob_matches(self.spark, self.path(name), "*.csv") > 0
