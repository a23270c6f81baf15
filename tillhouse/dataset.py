"""Access to the input tables of named queries and the sales data derived from them."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.dedup import first_copies
from tillhouse.operators.fact import COST_COLUMNS, price_valid_sales, with_costs
from tillhouse.operators.star import StarSchema, labelled
from tillhouse.schemas import DIMENSION_SCHEMAS, FACT_SCHEMA, RAW_TABLES
from tillhouse.storage.folders import exists, new_work_path
from tillhouse.storage.processed import ProcessedFolder


@dataclass(frozen=True)
class Dataset:
    """Reader for :data:`tillhouse.schemas.RAW_TABLES`, each stored at ``<folder>/<name>.parquet``.

    Queries that need only sales and dimensions can also use a processed folder. Reading its
    materialized fact table avoids deduplicating the raw records again.
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema."""
        if self._stored and name in DIMENSION_SCHEMAS:
            return self._stored.read(name)
        path = f"{self.folder}/{name}.parquet"
        if self._stored and not exists(self.spark, path):
            raise FileNotFoundError(
                f"This query needs the raw table {name}, but {self.folder} is a processed folder."
            )
        return self.spark.read.schema(RAW_TABLES[name]).parquet(path)

    def dimensions(self) -> dict[str, DataFrame]:
        """Return the current dimension tables, which have unique keys."""
        return {name: self.table(name) for name in DIMENSION_SCHEMAS}

    def deliveries(self) -> dict[str, DataFrame]:
        """Return the incoming, unvalidated full snapshot of each dimension that has one."""
        reload_tables = {
            "dim_products": "product_reload",
            "dim_customers": "customer_reload",
        }
        return {
            dimension: self.table(name) for dimension, name in reload_tables.items()
        }

    def sales(self) -> DataFrame:
        """Return valid, deduplicated transactions with date and price columns but no costs."""
        if self._stored:
            return self._stored.read("fact_sales").drop(*COST_COLUMNS)
        return self.delivered_sales()

    def delivered_sales(self) -> DataFrame:
        """Return :meth:`sales` with source file, line and delivery date.

        These lineage columns are not stored in the fact table.
        """
        return price_valid_sales(first_copies(self.table("sales_batches")))

    def fact(self) -> DataFrame:
        """Return the sales fact table."""
        if self._stored:
            return self._stored.read("fact_sales")
        return with_costs(self.sales(), self.table("dim_products")).select(
            FACT_SCHEMA.names
        )

    def labelled(self) -> DataFrame:
        """Return the fact table enriched with dashboard labels."""
        return labelled(self.fact(), self.table("dim_stores"))

    def star(self) -> StarSchema:
        """Return the fact and dimension tables as a star schema."""
        return StarSchema(self.fact(), self.dimensions())

    def empty_processed_folder(self, as_csv: Collection[str] = ()) -> ProcessedFolder:
        """Return a new, empty processed folder under the session's shared directory."""
        return ProcessedFolder(
            self.spark, new_work_path(self.spark, "processed"), as_csv
        )

    def processed(self) -> ProcessedFolder:
        """Build all six tables in a new processed folder and return it."""
        processed = self.empty_processed_folder()
        processed.write_all(self.star())
        return processed

    @cached_property
    def _stored(self) -> ProcessedFolder | None:
        processed = ProcessedFolder(self.spark, self.folder)
        return processed if processed.has("fact_sales") else None
