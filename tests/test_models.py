"""Tests for model invariants and accuracy on held-out sales."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.support import made_up
from tests.support.compare import assert_same_rows, run_reference_query
from tillhouse.definitions import load_sql_definition
from tillhouse.models import queries
from tillhouse.models.baseline import store_month_baseline
from tillhouse.models.demand import fit_discount_response, forecast_revenue
from tillhouse.models.recommendations import recommend
from tillhouse.models.returning import predict_repeat_purchases
from tillhouse.models.segments import customer_segments
from tillhouse.tasks import tastes

JULY = date(2025, 7, 1)


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def assert_margins_match(baseline: pd.DataFrame) -> None:
    for margin in ("store_id", "month_start"):
        sums = baseline.groupby(margin)[["orders", "expected_orders"]].sum()
        np.testing.assert_allclose(sums.expected_orders, sums.orders, rtol=1e-9)
    design = pd.get_dummies(baseline[["store_id", "month_start"]]).to_numpy(float)
    log_orders = np.log(baseline.expected_orders)
    np.testing.assert_allclose(
        design @ np.linalg.lstsq(design, log_orders)[0], log_orders, atol=1e-9
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.store_month_baseline,
        queries.customer_segments,
        queries.revenue_forecast,
        queries.customer_return_model,
        queries.product_recommendations,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_baseline_converges_with_sparse_store_overlap(spark):
    lines = [
        {
            "store_id": f"S{first_month}",
            "transaction_timestamp": datetime(2024, month, 1),
        }
        for first_month in (*range(1, 9), 11)
        for month in [first_month] + [first_month + 1] * 30
    ]
    stores = made_up.make_raw_df(
        spark, "dim_stores", ({"store_id": f"S{n}"} for n in range(12))
    )
    assert_margins_match(
        to_pandas(store_month_baseline(made_up.sales(spark, *lines), stores))
    )


@pytest.mark.parametrize("quantities", [[1], [1, 1, 1000, 1001, 1002, 50_000]])
def test_small_input_gets_one_segment_per_distinct_profile(spark, quantities):
    lines = [
        {"customer_id": f"C{n}", "quantity": units}
        for n, units in enumerate(quantities)
    ]
    distinct_quantities = sorted(set(quantities))
    assert_same_rows(
        customer_segments(made_up.sales(spark, *lines)).select("monetary", "segment"),
        [(10 * units, distinct_quantities.index(units) + 1) for units in quantities],
    )


def test_forecast_repeats_weekly_pattern_without_data_leakage(spark):
    start = datetime(2024, 7, 1)

    def make_sale(day: int, category: str, scale: int) -> dict:
        timestamp = start + timedelta(day)
        units = scale * (1 + day % 7)
        return {
            "transaction_timestamp": timestamp,
            "product_id": category,
            "quantity": units,
        }

    lines = [make_sale(day, "old", 1) for day in range(-70, 0)]
    lines += [make_sale(day, "new", 2) for day in range(-14, 0)]
    lines += [make_sale(3, "old", 99), make_sale(3, "late", 1)]
    sales = made_up.sales(spark, *lines).withColumnRenamed("product_id", "category")
    assert_same_rows(
        forecast_revenue(sales, start.date(), 7).drop("actual"),
        [
            (category, (start + timedelta(day)).date(), 10.0 * scale * (1 + day))
            for category, scale in [("old", 1), ("new", 2)]
            for day in range(7)
        ],
    )


def test_discount_response_handles_zero_variance(spark):
    rows = [
        ("flat", 0.0, 2),
        ("flat", 0.5, 2),
        ("one", 0.1, 1),
        ("one", 0.1, 5),
        ("one", 1.0, 9),
    ]
    sales = spark.createDataFrame(
        rows, "category string, discount_pct double, quantity int"
    )
    expected = [("flat", 2, 2.0, 0.0, None), ("one", 2, None, None, None)]
    assert_same_rows(fit_discount_response(sales), expected)


def test_repeat_purchase_scores_meet_auc_and_calibration_thresholds(spark, sample_dir):
    scores = to_pandas(queries.customer_return_model(spark, sample_dir))
    returned, churned = (
        scores.score[scores.returned == flag].to_numpy() for flag in (True, False)
    )
    assert (np.sign(returned[:, None] - churned).mean() + 1) / 2 >= 0.83
    assert abs(scores.score.mean() - scores.returned.mean()) <= 0.06


def test_repeat_purchase_score_defaults_to_half_without_training_data(spark):
    sales = made_up.sales(spark, {"transaction_timestamp": datetime(2025, 6, 30)})
    scores = predict_repeat_purchases(
        sales, made_up.make_raw_df(spark, "dim_customers", []), JULY, JULY
    )
    assert_same_rows(scores, [("C1", False, 0.5)])


def purchases(data_dir: str) -> tuple[dict[str, set], dict[str, set]]:
    """Return each customer's purchased products, split into before July and July onward."""
    sql = """
        SELECT customer_id, product_id, sale_date
        FROM sales SEMI JOIN dim_products USING (product_id)
        WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
    """
    train = defaultdict(set)
    holdout = defaultdict(set)
    for customer, product, day in run_reference_query(data_dir, sql):
        (train if day < JULY else holdout)[customer].add(product)
    return train, holdout


def validate_recommendations(
    recommendations, history: dict[str, set]
) -> dict[str, set]:
    """Assert recommendations are unpurchased, complete and ranked, and return them by customer."""
    by_customer = {customer: [] for customer in history}
    sold_products = set().union(*history.values())
    for row in sorted(
        recommendations.collect(), key=lambda row: (-row.score, row.product_id)
    ):
        by_customer[row.customer_id].append(row.product_id)
        assert row.position == len(by_customer[row.customer_id]) and np.isfinite(
            row.score
        )
    for customer, products in by_customer.items():
        candidates = sold_products - history[customer]
        assert (
            len(products)
            == len(candidates.intersection(products))
            == min(10, len(candidates))
        )
    return {customer: set(products) for customer, products in by_customer.items()}


@pytest.mark.parametrize("at_once", [3, 1000])
def test_top_products_match_brute_force_and_break_ties_by_index(monkeypatch, at_once):
    monkeypatch.setattr(tastes, "PRODUCTS_AT_ONCE", at_once)
    rng = np.random.default_rng(1)
    item_factors = rng.integers(-1, 2, (60, 2)) * rng.choice([0.0, 1.0, 9.0], (60, 1))
    prior = rng.integers(0, 2, 60) * 1.0
    user_factors = rng.integers(-2, 3, (50, 2)) * 1.0
    purchased = [rng.choice(60, rng.integers(61), replace=False) for _ in user_factors]
    customers = pa.record_batch(
        {"customer_id": range(50), "tastes": [*user_factors], "bought": purchased}
    )

    actual = tastes.best_products(
        SimpleNamespace(value=(item_factors, prior)), 10, [customers]
    )
    expected = []
    for customer, scores in enumerate(user_factors @ item_factors.T + prior):
        candidates = sorted(
            set(range(60)) - set(purchased[customer]),
            key=lambda idx: (-scores[idx], idx),
        )
        expected += [
            (customer, product, scores[product]) for product in candidates[:10]
        ]
    assert_same_rows(
        [row.values() for batch in actual for row in batch.to_pylist()], expected
    )
