"""Demand models: revenue forecasting and the effect of discounts on quantity sold."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_literal, sold_between
from tillhouse.functions.money import money_sum, coalesce_zero, divide_or_zero
from tillhouse.storage.tables import checkpoint

LEVEL_DAYS = 8 * 7
SEASONALITY_DAYS = 52 * 7


def forecast_revenue(sales: DataFrame, start: date, days: int = 28) -> DataFrame:
    """Return daily ``forecast`` and ``actual`` revenue per category, beginning at ``start``.

    The forecast is the category's level over the last eight weeks times the chain-wide weekday
    baseline over the last year. Days with no sales at all are excluded from both. Sales on or
    after ``start`` are used only for ``actual``.
    """
    end = start + timedelta(days - 1)
    day = F.col("calendar_date")
    daily_revenue = checkpoint(
        sales.where(sold_between(None, end))
        .groupBy("category", F.col("sale_date").alias("calendar_date"))
        .agg(money_sum("calculated_total").alias("revenue"))
    )
    history = daily_revenue.withColumn(
        "age", F.datediff(date_literal(start), day)
    ).where(F.col("age") > 0)
    weekday_baseline = _compute_weekday_baseline(history)
    return (
        _compute_category_levels(history, weekday_baseline)
        .withColumn(
            "calendar_date",
            F.explode(F.sequence(date_literal(start), date_literal(end))),
        )
        .join(weekday_baseline, F.weekday(day) == F.col("weekday"), "left")
        .join(daily_revenue, ["category", "calendar_date"], "left")
        .select(
            "category",
            day,
            coalesce_zero("revenue").alias("actual"),
            F.greatest(F.col("level") * F.col("usual"), F.lit(0.0)).alias("forecast"),
        )
    )


def _compute_weekday_baseline(history: DataFrame) -> DataFrame:
    """Return each weekday's mean chain revenue (``usual``) and recent trading day ``ages``."""
    age = F.col("age")
    return checkpoint(
        history.where(age <= SEASONALITY_DAYS)
        .groupBy(age, F.weekday("calendar_date").alias("weekday"))
        .agg(coalesce_zero(F.sum("revenue")).cast("double").alias("takings"))
        .groupBy("weekday")
        .agg(
            F.avg("takings").alias("usual"),
            F.collect_list(F.when(age <= LEVEL_DAYS, age)).alias("ages"),
        )
    )


def _compute_category_levels(
    history: DataFrame, weekday_baseline: DataFrame
) -> DataFrame:
    """Divide each category's recent revenue by the chain baseline for the days it was on sale."""
    recent_revenue = F.sum(F.when(F.col("age") <= LEVEL_DAYS, F.col("revenue")))

    def add_weekday_baseline(acc: Column, weekday: Column) -> Column:
        active_days = F.filter(weekday["ages"], lambda age: age <= F.col("first_age"))
        return acc + weekday["usual"] * F.size(active_days)

    baseline_revenue = F.aggregate("week", F.lit(0.0), add_weekday_baseline)
    return (
        history.groupBy("category")
        .agg(F.max("age").alias("first_age"), recent_revenue.alias("recent"))
        .withColumn(
            "week",
            weekday_baseline.select(F.collect_list(F.struct("usual", "ages"))).scalar(),
        )
        .select("category", divide_or_zero("recent", baseline_revenue).alias("level"))
    )


def fit_discount_response(sales: DataFrame) -> DataFrame:
    """Fit a least-squares regression of quantity on discount per category, for discounts below 100%.

    The fit is null if a category has only one distinct discount, and ``r_squared`` is null if it
    has only one distinct quantity.
    """
    discount = F.col("discount_pct")
    quantity = F.col("quantity")
    r_squared = F.regr_r2(quantity, discount)
    return (
        sales.where((discount >= 0) & (discount < 1))
        .groupBy("category")
        .agg(
            F.count("*").alias("orders"),
            F.regr_intercept(quantity, discount).alias("intercept"),
            F.regr_slope(quantity, discount).alias("slope"),
            F.when(F.min(quantity) < F.max(quantity), r_squared).alias("r_squared"),
            (F.min(discount) < F.max(discount)).alias("has_line"),
        )
        .select(
            "category",
            "orders",
            *(
                F.when(F.col("has_line"), F.col(name)).alias(name)
                for name in ("intercept", "slope", "r_squared")
            ),
        )
    )
