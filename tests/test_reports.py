"""Tests for dashboard metrics and measures, using inputs that are easy to verify by hand."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import made_up
from tests.support.compare import assert_same_rows
from tillhouse.definitions import load_sql_definition
from tillhouse.reports import periods, selections
from tillhouse.reports.measures import TIME_MEASURES, Attribute, evaluate_measures
from tillhouse.reports.selections import Selection
from tillhouse.reports.timeline import Timeline


def end_of_day_fields(*date_parts: int) -> dict:
    return {"transaction_timestamp": datetime(*date_parts, 23, 59, 59)}


def test_ytd_includes_sales_before_range_and_resets_each_year(spark):
    sales = made_up.sales(
        spark,
        end_of_day_fields(2023, 12, 31),
        end_of_day_fields(2024, 1, 10),
        end_of_day_fields(2024, 12, 31),
    )
    days = periods.daily_year_to_date(
        sales, ["store_id"], date(2024, 12, 30), date(2025, 1, 1)
    )
    assert [day.ytd_revenue for day in days.orderBy("calendar_date").collect()] == [
        10,
        20,
        None,
    ]


def test_prior_year_maps_leap_day_to_feb_28_and_no_day_to_leap_day(spark):
    sales = made_up.sales(
        spark,
        end_of_day_fields(2023, 2, 28),
        end_of_day_fields(2024, 2, 29),
        end_of_day_fields(2025, 6, 1),
    )
    days = periods.daily_prior_year(sales, ["store_id"]).dropna(
        subset="prior_year_revenue"
    )
    assert_same_rows(
        days.select("calendar_date"), [(date(2024, 2, 28),), (date(2024, 2, 29),)]
    )
    months = periods.monthly_growth(sales, ["store_id"]).where(
        "month_start = '2025-02-01'"
    )
    assert_same_rows(months.select("prior_year_revenue", "yoy_growth"), [(10, -1.0)])


def test_custom_measures_and_filters_on_any_table(spark):
    star = made_up.star(spark, {"quantity": 3}, {}, {"store_id": "unlisted"})
    profit_per_unit = (F.col("profit") / F.col("units")).alias("profit_per_unit")
    measures = ["orders", profit_per_unit]
    group_by = [Attribute("dim_stores", "region")]
    assert_same_rows(
        evaluate_measures(star, measures, group_by), [("Coast", 2, 4), (None, 1, 4)]
    )
    filters = {
        "dim_stores": F.col("region") == "Coast",
        "fact_sales": F.col("quantity") == 1,
    }
    assert_same_rows(evaluate_measures(star, ["orders"], where=filters), [(1,)])
    with pytest.raises(ValueError, match="dim_weather"):
        evaluate_measures(star, ["orders"], where={"dim_weather": F.lit(True)})


def test_time_measures_at_each_grain_with_filters(spark):
    sales = [
        end_of_day_fields(2023, 2, 28),
        end_of_day_fields(2024, 1, 5),
        end_of_day_fields(2024, 2, 29),
        end_of_day_fields(2024, 2, 29),
        end_of_day_fields(2025, 1, 1),
    ]
    excluded = [{"product_id": "other"}, {"sales_channel": "Web"}, {"quantity": 5}]
    star = made_up.star(
        spark,
        *sales,
        *(end_of_day_fields(2024, 2, 29) | overrides for overrides in excluded)
    )
    category = made_up.DEFAULT_DIMENSION_ROWS["dim_products"]["category"]
    selection = Selection(
        date(2024, 2, 29), date(2025, 2, 28), ["Shop"], categories=[category]
    )
    actual = evaluate_measures(
        star,
        ["orders", *TIME_MEASURES],
        [Attribute("dim_stores", "region")],
        where={"fact_sales": F.col("quantity") == 1},
        over=Timeline(["day", "month", "year"], selection),
    )
    rows = {
        (row.grain, str(row.period_start), row.region): row[3:]
        for row in actual.collect()
    }
    leap_day = (2, 30, 10, 1, pytest.approx(2 / 3))
    assert rows["day", "2024-02-29", "Coast"] == leap_day
    assert (
        rows["month", "2024-02-01", "Coast"]
        == rows["year", "2024-01-01", "Coast"]
        == leap_day
    )
    assert rows["month", "2024-07-01", "Coast"] == (None, 30, None, 0, 0)
    assert rows["day", "2025-02-28", "Coast"] == (None, 10, None, 0, 0)
    assert rows["month", "2025-02-01", "Coast"] == (None, 10, 20, -1, 0)
    assert rows["year", "2025-01-01", "Coast"] == (1, 10, 30, pytest.approx(-2 / 3), 1)
    assert len(rows) == 366 + 13 + 2
    with pytest.raises(ValueError, match="timeline"):
        evaluate_measures(star, ["ytd_revenue"])
