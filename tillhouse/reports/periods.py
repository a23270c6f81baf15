"""Window measures: year-to-date revenue, prior-year revenue and share of total.

They operate on revenue pre-aggregated by period, so window size is bounded by the number of
calendar periods. Apply filters on the period or the share's breakdown column after these
functions, because the measures need the rows that those filters remove.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    date_literal,
    has_timestamp,
    month_start,
    weekday_name,
)
from tillhouse.functions.money import growth, money_sum, divide_or_zero
from tillhouse.schemas import MONEY
from tillhouse.storage.tables import checkpoint


def with_year_to_date(totals: DataFrame, by: Sequence[str], period: str) -> DataFrame:
    """Add ``ytd_revenue``: the group's revenue from 1 January through the current period."""
    ytd_window = Window.partitionBy(*by, F.year(period)).orderBy(period)
    return totals.withColumn(
        "ytd_revenue", F.sum("revenue").over(ytd_window).cast(MONEY)
    )


def with_prior_year(totals: DataFrame, by: Sequence[str], period: str) -> DataFrame:
    """Add ``prior_year_revenue`` for the same date a year earlier (29 February uses the 28th)."""
    date_key = F.year(period) * 10_000 + F.month(period) * 100 + F.dayofmonth(period)
    date_window = Window.partitionBy(*by).orderBy(date_key)

    def lag_revenue(offset: int) -> Column:
        return F.max("revenue").over(date_window.rangeBetween(-offset, -offset))

    prior_revenue = F.when(date_key % 10_000 == 229, lag_revenue(10_001)).otherwise(
        lag_revenue(10_000)
    )
    return totals.withColumn("prior_year_revenue", prior_revenue)


def with_share(totals: DataFrame, within: Sequence[str]) -> DataFrame:
    """Add ``all_revenue``, the total per ``within`` partition, and each row's ``share`` of it."""
    all_revenue = F.sum("revenue").over(Window.partitionBy(*within)).cast(MONEY)
    return totals.withColumn("all_revenue", all_revenue).withColumn(
        "share", divide_or_zero("revenue", "all_revenue")
    )


def build_calendar(sales: DataFrame) -> DataFrame:
    """Build a date dimension for the full years spanned by the sales, flagging days with sales."""
    day = F.col("calendar_date")
    sale_days = checkpoint(
        sales.select(F.col("sale_date").alias("calendar_date")).distinct()
    )
    year_bounds = sale_days.select(full_year_bounds(day).alias("years"))
    date_spine = year_bounds.select(
        F.explode(F.sequence("years.first", "years.last")).alias("calendar_date")
    )
    return date_spine.join(
        sale_days.withColumn("sold", F.lit(True)), "calendar_date", "left"
    ).select(
        day,
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        weekday_name(day).alias("day_of_week"),
        F.add_months(day, -12).alias("prior_year_date"),
        F.col("sold").isNotNull().alias("has_sales"),
    )


def daily_year_to_date(
    sales: DataFrame, by: Sequence[str], start: date, end: date
) -> DataFrame:
    """Return daily and year-to-date revenue over a range, for every group that ever had sales."""
    year_start = date_literal(date(start.year, 1, 1))
    last_date = date_literal(max(start, end))
    filled_daily = _fill_missing_days(
        _daily_revenue(sales, by), by, year_start, last_date
    )
    daily_ytd = with_year_to_date(filled_daily, by, "calendar_date")
    return daily_ytd.where(
        F.col("calendar_date").between(date_literal(start), date_literal(end))
    )


def daily_prior_year(sales: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's revenue and prior-year revenue for every calendar day."""
    daily = _daily_revenue(sales, by)
    year_bounds = daily.select(full_year_bounds(F.col("calendar_date"))).scalar()
    filled_daily = _fill_missing_days(
        daily, by, year_bounds["first"], year_bounds["last"]
    )
    return with_prior_year(filled_daily, by, "calendar_date")


def monthly_growth(sales: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute year-over-year growth, including months where a group has only prior-year sales.

    The output ends at the latest month with any sales.
    """
    monthly = checkpoint(
        sales.where(has_timestamp())
        .groupBy(*by, month_start())
        .agg(money_sum("calculated_total").alias("revenue"))
    )
    prior_year = monthly.select(
        *by,
        F.add_months("month_start", 12).alias("month_start"),
        F.col("revenue").alias("prior_year_revenue"),
    ).where(F.col("month_start") <= monthly.select(F.max("month_start")).scalar())
    return (
        monthly.unionByName(prior_year, allowMissingColumns=True)
        .groupBy(*by, "month_start")
        .agg(*(F.max(name).alias(name) for name in ("revenue", "prior_year_revenue")))
        .withColumn("yoy_growth", growth("revenue", "prior_year_revenue"))
    )


def full_year_bounds(day: Column) -> Column:
    """Aggregate dates to the ``first`` day of the earliest year and the ``last`` of the latest."""
    first_date = F.trunc(F.min(day), "year")
    last_date = F.last_day(F.add_months(F.trunc(F.max(day), "year"), 11))
    return F.struct(first_date.alias("first"), last_date.alias("last"))


def _daily_revenue(sales: DataFrame, by: Sequence[str]) -> DataFrame:
    dated_sales = sales.where(has_timestamp())
    grouped = dated_sales.groupBy(*by, F.col("sale_date").alias("calendar_date"))
    return checkpoint(grouped.agg(money_sum("calculated_total").alias("revenue")))


def _fill_missing_days(
    daily: DataFrame, by: Sequence[str], first_date: Column, last_date: Column
) -> DataFrame:
    """Add a row with null revenue for each day in the range on which a group had no sales."""
    groups = (
        daily.select(*by)
        .distinct()
        .withColumn("days", F.sequence(first_date, last_date))
    )
    date_spine = groups.select(*by, F.explode("days").alias("calendar_date"))
    return (
        daily.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(*by, "calendar_date")
        .agg(F.max("revenue").alias("revenue"))
    )
