"""Reconciliation checks and feed gap detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import has_timestamp, month_start
from tillhouse.functions.money import money_sum, coalesce_zero
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.summaries import DAILY_SUMMARY
from tillhouse.schemas import MONEY
from tillhouse.storage.tables import checkpoint


def check_profit_integrity(fact: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Count sales whose profit is not revenue minus cost, and reconcile the totals, per month.

    The ``gap`` (total revenue minus cost minus profit) comes from sales with null revenue or cost.
    ``extra_aggs`` are additional monthly aggregates to compute in the same pass.
    """
    revenue, cost, profit = map(
        F.col, ("calculated_total", "total_cost", "gross_profit")
    )
    monthly_totals = fact.groupBy(month_start()).agg(
        F.count("*").alias("orders"),
        F.count_if(~profit.eqNullSafe(revenue - cost)).alias("violations"),
        F.count_if(profit.isNull()).alias("unknown_profit"),
        F.count_if(profit < 0).alias("losses"),
        coalesce_zero(F.sum(revenue)).alias("revenue"),
        coalesce_zero(F.sum(cost)).alias("cost"),
        coalesce_zero(F.sum(profit)).alias("profit"),
        *(expr.alias(name) for name, expr in extra_aggs.items()),
    )
    gap = F.col("revenue") - F.col("cost") - F.col("profit")
    return monthly_totals.withColumn("gap", gap.cast(MONEY))


def find_amount_mismatches(sales: DataFrame) -> DataFrame:
    """Find mismatches between point-of-sale and recomputed totals, with the likely ``cause``."""
    revenue = F.col("calculated_total")
    reported_total = F.col("total_amount")
    difference = (reported_total - revenue).cast(MONEY)
    cause = (
        F.when(revenue.isNull(), "not_computable")
        .when(F.abs(difference) * 100 == 1, "rounding")
        .when(
            reported_total == F.col("quantity") * F.col("unit_price"),
            "discount_ignored",
        )
        .otherwise("other")
    )
    return sales.where(revenue.isNull() | (revenue != reported_total)).select(
        "transaction_id",
        "store_id",
        "file_name",
        reported_total,
        revenue.alias("revenue"),
        difference.alias("difference"),
        cause.alias("cause"),
    )


def compute_control_totals(sales: DataFrame) -> DataFrame:
    """Aggregate ``orders`` and ``revenue`` by day, store and channel to compare fact snapshots."""
    return sales.groupBy(*DAILY_SUMMARY.keys).agg(
        F.count("*").alias("orders"), money_sum("calculated_total").alias("revenue")
    )


def find_stale_groups(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Find ``missing``, ``surplus`` or ``changed`` groups in the stored control totals."""

    def prefix_metrics(totals: DataFrame, prefix: str) -> DataFrame:
        return totals.withColumnsRenamed(
            {name: f"{prefix}_{name}" for name in ("orders", "revenue")}
        )

    combined = prefix_metrics(stored, "stored").unionByName(
        prefix_metrics(current, "current"), allowMissingColumns=True
    )
    metric_columns = [
        name for name in combined.columns if name not in DAILY_SUMMARY.keys
    ]
    stored_metrics = F.struct("stored_orders", "stored_revenue")
    is_unchanged = stored_metrics == F.struct("current_orders", "current_revenue")
    status = (
        F.when(F.col("stored_orders").isNull(), "missing")
        .when(F.col("current_orders").isNull(), "surplus")
        .otherwise("changed")
    )
    return (
        combined.groupBy(*DAILY_SUMMARY.keys)
        .agg(*(F.max(name).alias(name) for name in metric_columns))
        .where(~is_unchanged)
        .select(*DAILY_SUMMARY.keys, status.alias("status"), *metric_columns)
    )


def find_feed_gaps(sales: DataFrame, stores: DataFrame, min_days: int = 3) -> DataFrame:
    """Find sales gaps of at least ``min_days`` trading days after a known store's first sale.

    A trading day is one on which any store had sales. Other days neither extend nor end a gap.
    """
    store_days = checkpoint(
        sales.where(has_timestamp()).select("store_id", "sale_date").distinct()
    )
    # A single array is safe here: its size is bounded by the number of calendar days.
    trading_days = store_days.select(
        F.sort_array(F.collect_set("sale_date")).alias("days")
    )
    day_number = F.col("day_number")
    exploded_days = F.posexplode("days").alias("day_number", "sale_date")
    trading_calendar = trading_days.select("days", exploded_days).select(
        "sale_date",
        day_number,
        F.get("days", day_number - 1).alias("day_before"),
        F.get("days", day_number + 1).alias("day_after"),
        F.size("days").alias("day_count"),
        F.element_at("days", -1).alias("last_day"),
    )
    store_window = Window.partitionBy("store_id").orderBy(day_number)
    next_sale_day_number = F.lead(day_number).over(store_window)
    return (
        join_dimension(store_days, stores, how="left_semi")
        .join(trading_calendar, "sale_date")
        .select(
            "store_id",
            F.col("day_after").alias("gap_start"),
            F.coalesce(F.lead("day_before").over(store_window), "last_day").alias(
                "gap_end"
            ),
            (F.coalesce(next_sale_day_number, "day_count") - day_number - 1)
            .cast("long")
            .alias("missed_days"),
            next_sale_day_number.isNull().alias("still_open"),
        )
        .where(F.col("missed_days") >= min_days)
    )
