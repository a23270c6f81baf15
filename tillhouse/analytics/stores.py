"""Store performance metrics: peer comparisons and trends over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import has_timestamp, month_start
from tillhouse.functions.money import (
    growth,
    has_revenue,
    money_sum,
    coalesce_zero,
    safe_divide,
)
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ranks import rank_distinct_values
from tillhouse.reports.periods import with_prior_year
from tillhouse.schemas import MONEY
from tillhouse.storage.tables import checkpoint

SMOOTHING_DAYS = 7
BASELINE_DAYS = 28


def compute_productivity(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute exact median order value, revenue per square foot and regional rank.

    Returns one row per year for each store in the dimension.
    """
    amount = F.col("calculated_total")

    def value_at_rank(rank: Column) -> Column:
        return F.max(F.when(F.col("below") <= F.floor(rank), amount))

    middle_sum = value_at_rank((F.col("total") - 1) / 2) + value_at_rank(
        F.col("total") / 2
    )
    annual_metrics = checkpoint(
        rank_distinct_values(
            sales.where(has_timestamp()), ["store_id", "year"], "calculated_total"
        )
        .groupBy("store_id", "year")
        .agg(
            F.sum("at").alias("orders"),
            money_sum((amount * F.col("at")).cast(MONEY)).alias("revenue"),
            (middle_sum.cast("double") / 2).alias("median_order_value"),
        )
    )
    years = annual_metrics.select(F.collect_set("year")).scalar()
    store_years = stores.withColumn("years", years).withColumn(
        "year", F.explode("years")
    )

    # Whole cents are exact as doubles, so equal fractions give equal quotients and share a rank.
    cents_per_sqft = F.when(
        F.col("square_feet") > 0, safe_divide(F.col("revenue") * 100, "square_feet")
    )
    region_rank = F.rank().over(
        Window.partitionBy("region", "year").orderBy(cents_per_sqft.desc())
    )
    return (
        store_years.join(annual_metrics, ["store_id", "year"], "left")
        .withColumn("revenue", coalesce_zero("revenue"))
        .select(
            "store_id",
            "year",
            "region",
            F.coalesce("orders", F.lit(0)).alias("orders"),
            "revenue",
            "median_order_value",
            (cents_per_sqft / 100).alias("revenue_per_sqft"),
            F.when(cents_per_sqft.isNotNull(), region_rank).alias("region_rank"),
        )
    )


def compute_same_store_growth(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute year-over-year growth per region and month, for stores with sales in both months.

    Stores that opened partway through the prior-year month are excluded as not yet comparable.
    """
    monthly_revenue = (
        sales.where(has_timestamp() & has_revenue())
        .groupBy("store_id", month_start())
        .agg(money_sum("calculated_total").alias("revenue"))
        .transform(with_prior_year, ["store_id"], "month_start")
    )
    opened_date = F.col("opened_date")
    was_open = opened_date.isNull() | (opened_date <= F.add_months("month_start", -12))
    return (
        join_dimension(monthly_revenue, stores, "region", "opened_date", how="inner")
        .where(F.col("prior_year_revenue").isNotNull() & was_open)
        .groupBy("region", "month_start")
        .agg(
            F.count("*").alias("stores"),
            money_sum("revenue").alias("revenue"),
            money_sum("prior_year_revenue").alias("prior_year_revenue"),
        )
        .withColumn("growth", growth("revenue", "prior_year_revenue"))
    )


def compute_rolling_revenue(sales: DataFrame) -> DataFrame:
    """Compute gap-filled daily revenue per store, with a 7-day rolling sum and a z-score.

    The z-score uses the preceding 28 days as its baseline.
    """
    sale_date = F.col("sale_date")
    next_sale_date = F.lead(sale_date).over(
        Window.partitionBy("store_id").orderBy(sale_date)
    )
    daily_revenue = (
        sales.where(has_timestamp() & F.col("store_id").isNotNull())
        .groupBy("store_id", sale_date)
        .agg(F.sum("calculated_total").alias("takings"))
        .withColumn("until", F.coalesce(F.date_sub(next_sale_date, 1), sale_date))
        .withColumn("calendar_date", F.explode(F.sequence(sale_date, "until")))
        .withColumn(
            "revenue",
            coalesce_zero(
                F.when(F.col("calendar_date") == sale_date, F.col("takings"))
            ),
        )
        .withColumn("amount", F.col("revenue").cast("double"))
    )
    store_window = Window.partitionBy("store_id").orderBy("calendar_date")
    rolling_window = store_window.rowsBetween(1 - SMOOTHING_DAYS, 0)
    baseline_window = store_window.rowsBetween(-BASELINE_DAYS, -1)
    has_baseline = F.row_number().over(store_window) > BASELINE_DAYS
    return (
        daily_revenue.select(
            "store_id",
            "calendar_date",
            "revenue",
            F.sum("revenue").over(rolling_window).cast(MONEY).alias("revenue_7d"),
            F.when(has_baseline, F.avg("amount").over(baseline_window)).alias(
                "mean_28d"
            ),
            F.stddev_samp("amount").over(baseline_window).alias("deviation"),
        )
        .withColumn(
            "z_score", safe_divide(F.col("revenue") - F.col("mean_28d"), "deviation")
        )
        .drop("deviation")
    )
