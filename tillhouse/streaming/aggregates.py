"""Incremental streaming aggregations that apply late-arriving sales to their original date."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.dates import has_timestamp, period
from tillhouse.functions.labels import label
from tillhouse.functions.money import money_sum
from tillhouse.operators.fact import with_costs
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.summaries import SUBTOTALS_SCHEMA, SUMMARIES, compute_subtotals
from tillhouse.schemas import (
    DATE,
    INT,
    LONG,
    MONEY,
    TEXT,
    WAREHOUSE_TABLES,
    select_fields,
    table,
)
from tillhouse.session import limit_listing_parallelism
from tillhouse.storage.increments import BatchLog
from tillhouse.storage.tables import (
    cluster_for_write,
    read_parquet_or_empty,
    replace_partitions,
    run_concurrently,
)
from tillhouse.streaming.job import SalesJob

WINDOW_SCHEMA = table(
    window_start=DATE,
    region=TEXT,
    window_end=DATE,
    orders=LONG,
    units=LONG,
    revenue=MONEY,
    largest_sale=MONEY,
)


class IncrementalAggregate:
    """An aggregate partitioned by ``month`` or ``day``, backed by a log of partial aggregates.

    Partitions affected by a batch are recomputed from the log rather than updated in place.
    Replaying or retrying a batch is therefore idempotent, and no sale is read twice. The log is
    partitioned by month, so only the affected months are scanned.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        part_schema: StructType,
        combine: Callable[[DataFrame], DataFrame],
        month: Column,
        day: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.combine = combine
        self.month = month.alias("logged_month")
        period_key = (
            month
            if day is None
            else month * 100 + F.coalesce(F.dayofmonth(day), F.lit(0))
        )
        self.period = period_key.alias("period")
        log_schema = table(part_schema, period=INT, logged_month=INT)
        self.parts = BatchLog(spark, f"{path}_parts", log_schema, ["logged_month"])

    def read(self) -> DataFrame:
        """Read the current aggregate."""
        with limit_listing_parallelism(self.spark):
            return read_parquet_or_empty(self.spark, self.path, self.schema)

    def add(self, parts: DataFrame, batch_id: int) -> None:
        """Log a batch's partial aggregates and overwrite the affected day or month partitions."""
        clustered = cluster_for_write(
            parts.select("*", self.period, self.month), ["logged_month"]
        )
        batch_parts = self.parts.write(clustered, batch_id)
        if month_by_period := dict(
            batch_parts.select("period", "logged_month").distinct().collect()
        ):
            month_parts = self.parts.read().where(
                F.col("logged_month").isin({*month_by_period.values()})
            )
            recomputed = self.combine(
                month_parts.where(F.col("period").isin([*month_by_period]))
            )
            output_df = recomputed.select("*", self.period).repartition("period")
            replace_partitions(output_df, self.path, ["period"])


class SummaryRefresh(SalesJob):
    """Incrementally updates the daily and category summaries to match a full rebuild."""

    columns = ("store_id", "product_id", "sales_channel")

    def __init__(
        self, spark: SparkSession, input_dir: str, folder: str, products: DataFrame
    ):
        super().__init__(spark, input_dir, folder)
        self.products = products
        self.summaries = {name: self._stored(name) for name in SUMMARIES}

    def add_sales(self, sales: DataFrame, batch_id: int) -> None:
        """Upsert the affected days of the daily summary and months of the category summary."""
        fact = with_costs(sales, self.products)
        upserts = [
            partial(
                aggregate.add, compute_subtotals(fact, *SUMMARIES[name].keys), batch_id
            )
            for name, aggregate in self.summaries.items()
        ]
        run_concurrently(self.spark, upserts)

    def read(self) -> DataFrame:
        """Read the daily summary. Both summaries are in ``summaries``, keyed by table name."""
        return self.summaries["agg_daily_sales"].read()

    def _stored(self, name: str) -> IncrementalAggregate:
        summary = SUMMARIES[name]
        schema = WAREHOUSE_TABLES[name]
        return IncrementalAggregate(
            self.spark,
            f"{self.folder}/{name}",
            schema,
            part_schema=table(select_fields(schema, summary.keys), SUBTOTALS_SCHEMA),
            combine=summary.of_subtotals,
            month=summary.period(),
            day="sale_date" if "sale_date" in summary.keys else None,
        )


class SlidingRevenue(SalesJob):
    """Maintains orders and revenue per region in ``window_days``-day windows that slide daily."""

    columns = ("store_id",)

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        folder: str,
        stores: DataFrame,
        window_days: int = 7,
    ):
        super().__init__(spark, input_dir, folder)
        self.stores = stores
        self.days = window_days
        self.windows = IncrementalAggregate(
            spark,
            f"{folder}/windows",
            WINDOW_SCHEMA,
            WINDOW_SCHEMA,
            _combine_windows,
            period("window_start"),
        )

    def add_sales(self, sales: DataFrame, batch_id: int) -> None:
        """Pre-aggregate sales by day, so that only daily totals are exploded into windows."""
        sale_date = F.col("sale_date")
        window_start = F.col("window_start")
        parts = (
            join_dimension(sales.where(has_timestamp()), self.stores, "region")
            .groupBy(sale_date, label("region"))
            .agg(
                F.count("*").alias("orders"),
                F.sum("quantity").alias("units"),
                money_sum("calculated_total").alias("revenue"),
                F.max("calculated_total").alias("largest_sale"),
            )
            .withColumn(
                "window_start",
                F.explode(F.sequence(F.date_sub(sale_date, self.days - 1), sale_date)),
            )
            .withColumn("window_end", F.date_add(window_start, self.days))
        )
        self.windows.add(parts, batch_id)

    def read(self) -> DataFrame:
        """Return one row for each window and region with sales."""
        return self.windows.read()


def _combine_windows(parts: DataFrame) -> DataFrame:
    return parts.groupBy("window_start", "region", "window_end").agg(
        F.sum("orders").alias("orders"),
        F.sum("units").alias("units"),
        money_sum("revenue").alias("revenue"),
        F.max("largest_sale").alias("largest_sale"),
    )
