"""Standard reports over a directory of raw tables. Defaults give each report's usual parameters."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.dataset import Dataset
from tillhouse.functions.dates import has_timestamp
from tillhouse.operators.joins import join_dimension
from tillhouse.reports import extracts, periods
from tillhouse.reports.measures import (
    BASIC_MEASURES,
    TIME_MEASURES,
    Attribute,
    Grouping,
    Measure,
    evaluate_measures,
    evaluate_hierarchy,
)
from tillhouse.reports.selections import Selection
from tillhouse.reports.timeline import GRAINS, Timeline
from tillhouse.storage.tables import run_concurrently

HOME_PAGE_SELECTION = Selection(
    start_date=date(2024, 2, 1),
    end_date=date(2025, 3, 31),
    channels=("Shop", "Web", "Direct"),
    regions=("Coast", "Lakes", "Plains", "Other / Custom"),
)
STORE_HIERARCHY = {
    "region": Attribute("dim_stores", "region"),
    "city": Attribute("dim_stores", "city"),
    "store": Attribute("dim_stores", "store_id"),
}


def extract_fact_date_range(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2023, 11, 15),
    end: date = date(2024, 2, 29),
) -> DataFrame:
    """Write the fact table partitioned by month and read back a BI extract for a date range."""
    dataset = Dataset(spark, data_dir)
    stored_fact = dataset.empty_processed_folder().write("fact_sales", dataset.fact())
    return extracts.extract_fact(stored_fact, start, end)


def monthly_from_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily summary and roll up monthly store metrics from that table alone."""
    dataset = Dataset(spark, data_dir)
    daily_summary = dataset.empty_processed_folder().write_summary(
        "agg_daily_sales", dataset.fact()
    )
    return extracts.rollup_monthly_by_store(daily_summary)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the contiguous date dimension required by time-based measures."""
    return periods.build_calendar(Dataset(spark, data_dir).sales())


def measures_by_store_hierarchy(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[Measure] = BASIC_MEASURES,
    levels: Mapping[str, Grouping] = STORE_HIERARCHY,
) -> DataFrame:
    """Compute the basic measures at the chain, region, city and store levels."""
    return evaluate_hierarchy(Dataset(spark, data_dir).star(), measures, levels)


def measures_by_dimension_filter(
    spark: SparkSession, data_dir: str, where: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute measures by loyalty tier, gender and payment method, filtered on any dimension.

    The default filters select top-tier customers, three core categories and large stores.
    """
    if where is None:
        where = {
            "dim_stores": F.col("region").isin("Coast", "Lakes", "Delta")
            & (F.col("square_feet") >= 10_000),
            "dim_products": F.col("category").isin("Gadgets", "Cookware", "Pantry"),
            "dim_customers": F.col("loyalty_tier").isin("Select", "Elite"),
        }
    customer_attrs = [
        Attribute("dim_customers", name) for name in ("loyalty_tier", "gender")
    ]
    measures = ["orders", "revenue", "profit", "margin_ratio"]
    return evaluate_measures(
        Dataset(spark, data_dir).star(),
        measures,
        [*customer_attrs, "payment_method"],
        where,
    )


def ytd_revenue(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 3, 1),
    end: date = date(2025, 2, 28),
    channels: Sequence[str] = ("Web", "App"),
) -> DataFrame:
    """Compute year-to-date revenue by region and day for the given channels."""
    dataset = Dataset(spark, data_dir)
    sales = dataset.sales().where(F.col("sales_channel").isin(*channels))
    sales_with_region = join_dimension(sales, dataset.table("dim_stores"), "region")
    return periods.daily_year_to_date(sales_with_region, ["region"], start, end)


def prior_year_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily revenue per channel with the same day of the prior year."""
    return periods.daily_prior_year(Dataset(spark, data_dir).sales(), ["sales_channel"])


def yoy_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly year-over-year growth per store, including stores that opened or closed."""
    return periods.monthly_growth(Dataset(spark, data_dir).sales(), ["store_id"])


def category_revenue_share(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = ("Gadgets", "Footwear", "Stationery"),
    channel: str = "Shop",
) -> DataFrame:
    """Compute each given category's share of a channel's total revenue, by year and region."""
    group_by = ["year", Attribute("dim_stores", "region"), "category"]
    filters = {"fact_sales": has_timestamp() & (F.col("sales_channel") == channel)}
    totals = evaluate_measures(
        Dataset(spark, data_dir).star(), ["revenue"], group_by, filters
    )
    return periods.with_share(totals, ["year", "region"]).where(
        F.col("category").isin(*categories)
    )


def time_measures_any_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute YTD, prior-year, growth and category share measures per grain and saved selection."""
    dataset = Dataset(spark, data_dir)
    timeline = Timeline(GRAINS, dataset.table("dashboard_filters"), with_total=True)
    return evaluate_measures(
        dataset.star(), ["revenue", *TIME_MEASURES], ["category"], over=timeline
    )
