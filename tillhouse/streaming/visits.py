"""Sessionize sales into shopping visits, which substitute for the order header the sources lack."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum
from tillhouse.schemas import LONG, MONEY, LOCAL_TIMESTAMP, TEXT, table
from tillhouse.storage.increments import ChangeLog
from tillhouse.streaming.job import SalesJob

SESSION_GAP = timedelta(minutes=30)

VISIT_SCHEMA = table(
    customer_id=TEXT,
    visit_start=LOCAL_TIMESTAMP,
    visit_end=LOCAL_TIMESTAMP,
    orders=LONG,
    revenue=MONEY,
)


class CustomerVisits(SalesJob):
    """Groups a customer's consecutive sales into one visit if they are at most ``max_pause`` apart.

    A late-arriving sale may extend a stored visit or merge two; the affected visits are replaced.
    """

    columns = ("customer_id",)

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        max_pause: timedelta = SESSION_GAP,
    ):
        super().__init__(spark, inbox, folder)
        self.max_pause = max_pause
        self.visits = ChangeLog(
            spark, f"{folder}/visits", VISIT_SCHEMA, ["customer_id", "visit_start"]
        )

    def add_sales(self, sales_df: DataFrame, batch_id: int) -> None:
        """Merge each customer's new sales with their stored visits within the session gap."""
        event_time = F.col("transaction_timestamp")
        sales_df = sales_df.where(
            event_time.isNotNull() & F.col("customer_id").isNotNull()
        )
        lower_bound = F.min(event_time) - self.max_pause
        upper_bound = F.max(event_time) + self.max_pause
        bounds_df = sales_df.groupBy(F.col("customer_id").alias("visitor")).agg(
            lower_bound.alias("earliest"), upper_bound.alias("latest")
        )
        overlap_condition = (
            (F.col("customer_id") == F.col("visitor"))
            & (F.col("visit_end") >= F.col("earliest"))
            & (F.col("visit_start") <= F.col("latest"))
        )

        def filter_overlapping_visits(visits_df: DataFrame) -> DataFrame:
            # The global lower bound is pushed down to the scan, which skips files of older visits.
            recent_df = visits_df.where(
                F.col("visit_end") >= sales_df.select(lower_bound).scalar()
            )
            return recent_df.join(bounds_df, overlap_condition, "left_semi")

        old_df = self.visits.read_part(filter_overlapping_visits, before=batch_id)
        new_df = merge_visits(
            old_df.unionByName(preaggregate_visits(sales_df, self.max_pause)),
            self.max_pause,
        )
        self.visits.replace(old_df, new_df, batch_id)

    def read(self) -> DataFrame:
        """Return all stored visits."""
        return self.visits.read()


def preaggregate_visits(sales_df: DataFrame, max_pause: timedelta) -> DataFrame:
    """Aggregate each customer's sales into tumbling windows of length ``max_pause``.

    Sales in the same window always belong to the same visit. This limits skew: even a high-volume
    shared account produces at most one partial visit per window.
    """
    time_window = F.window(
        "transaction_timestamp", f"{max_pause.total_seconds()} seconds"
    )
    partial_visits_df = sales_df.groupBy("customer_id", time_window).agg(
        F.min("transaction_timestamp").alias("visit_start"),
        F.max("transaction_timestamp").alias("visit_end"),
        F.count("*").alias("orders"),
        money_sum("calculated_total").alias("revenue"),
    )
    return partial_visits_df.select(VISIT_SCHEMA.names)


def merge_visits(visits_df: DataFrame, max_pause: timedelta) -> DataFrame:
    """Merge a customer's partial or full visits that overlap or are at most ``max_pause`` apart."""
    window = Window.partitionBy("customer_id").orderBy("visit_start")
    previous_end = F.max("visit_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        visits_df.withColumn(
            "after_pause", F.col("visit_start") > previous_end + max_pause
        )
        .withColumn("visit", F.count_if("after_pause").over(window))
        .groupBy("customer_id", "visit")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("orders").alias("orders"),
            money_sum("revenue").alias("revenue"),
        )
        .drop("visit")
    )
