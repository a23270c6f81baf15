"""Extracts of the stored tables for BI tools."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start, sold_between
from tillhouse.functions.money import money_sum, safe_divide


def extract_fact(
    fact: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Select the BI columns, optionally for an inclusive date range with month partition pruning."""
    if start or end:
        fact = fact.where(sold_between(start, end))
    return fact.select(
        "transaction_id",
        "transaction_timestamp",
        "sale_date",
        "store_id",
        "customer_id",
        "product_id",
        "quantity",
        "unit_price",
        "discount_pct",
        F.col("calculated_total").alias("revenue"),
        "total_cost",
        "gross_profit",
        "payment_method",
        "sales_channel",
    )


def rollup_monthly_by_store(daily_sales: DataFrame) -> DataFrame:
    """Roll up the daily summary by month and store, using sums to avoid averaging averages."""
    return (
        daily_sales.groupBy(month_start(), "store_id")
        .agg(
            F.sum("total_transactions").alias("transactions"),
            F.sum("total_units_sold").alias("units"),
            money_sum("total_revenue").alias("revenue"),
            money_sum("total_gross_profit").alias("profit"),
            F.count_distinct("sale_date").alias("trading_days"),
        )
        .withColumn("revenue_per_transaction", safe_divide("revenue", "transactions"))
    )
