"""Tests for deduplication, pricing and fact table construction."""

import csv
from datetime import datetime
from decimal import Decimal

from tests.support import made_up
from tests.support.compare import assert_same_rows
from tillhouse.operators.dedup import (
    first_copies,
    split_dimension_rejects,
    filter_new_transactions,
)
from tillhouse.operators.fact import price_valid_sales, with_costs
from tillhouse.operators.star import build_star_schema


def test_revenue_is_rounded_once_and_away_from_zero(spark):
    discount = Decimal("0.5")
    sales_df = made_up.sales(
        spark,
        {"unit_price": Decimal("0.25"), "discount_pct": discount},
        {"unit_price": Decimal("-0.25"), "discount_pct": discount},
        {"unit_price": Decimal("0.99"), "discount_pct": discount, "quantity": 5},
        {
            "unit_price": Decimal("99999999.99"),
            "discount_pct": -999,
            "quantity": 2 * 10**9,
        },
        {"discount_pct": None},
    )
    revenues = [str(sale.calculated_total) for sale in sales_df.collect()]
    assert revenues == ["0.13", "-0.13", "2.48", "199999999980000000000.00", "None"]


def test_drops_transaction_when_first_occurrence_is_invalid(spark):
    id_overrides = [{"transaction_id": "T0"}, {"transaction_id": "t0"}]
    lines_df = made_up.lines(spark, {"quantity": 0}, *id_overrides)
    assert_same_rows(
        price_valid_sales(first_copies(lines_df)).select("transaction_id"), [("t0",)]
    )


def test_day_of_week_is_unaffected_by_dst_gap(spark):
    lines_df = made_up.lines(
        spark, {"transaction_timestamp": datetime(2024, 3, 10, 2, 30)}
    )
    assert price_valid_sales(lines_df).first().day_of_week == "Sunday"
    assert price_valid_sales(lines_df, short_weekdays=True).first().day_of_week == "Sun"


def test_preserves_revenue_for_unmatched_product(spark):
    products_df = made_up.make_raw_df(
        spark, "dim_products", [{"product_id": "P1", "cost_price": 12}]
    )
    fact_df = with_costs(made_up.sales(spark, {}, {"product_id": "p1"}), products_df)
    assert_same_rows(
        fact_df.select("calculated_total", "gross_profit"), [(10, -2), (10, None)]
    )


def test_duplicate_product_key_does_not_fan_out_sales(spark):
    products_df = made_up.make_raw_df(spark, "dim_products", [{"product_id": "P1"}] * 2)
    assert (
        build_star_schema(
            made_up.lines(spark, {}), {"dim_products": products_df}
        ).fact.count()
        == 1
    )


def test_new_transaction_filter_is_null_safe(spark):
    df = made_up.lines(spark, {}, {}, {"transaction_id": None})
    assert_same_rows(
        filter_new_transactions(df, df.where("line_no = 0")).select("line_no"),
        [(1,), (2,)],
    )
    assert_same_rows(
        filter_new_transactions(df, df.where("line_no = 2")).select("line_no"),
        [(0,), (1,)],
    )


def test_splits_dimension_rows_into_valid_and_rejected(spark):
    keys = {9: "P1", 2: "P1", 5: None, 7: "P2"}
    rows = [
        {"row_seq": n, "product_id": key, "supplier": f"row {n}"}
        for n, key in keys.items()
    ]
    valid_df, rejected_df = split_dimension_rejects(
        made_up.make_raw_df(spark, "product_reload", rows), "product_id"
    )
    assert_same_rows(valid_df.select("supplier"), [("row 2",), ("row 7",)])
    assert_same_rows(
        rejected_df.select("row_seq", "reason"), [(5, "null_key"), (9, "repeated_key")]
    )
