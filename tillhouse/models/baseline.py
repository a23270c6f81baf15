"""Log-linear model of order counts with store and month effects, allowing missing store-months."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import has_timestamp, month_index, month_start
from tillhouse.operators.joins import join_dimension
from tillhouse.storage.tables import checkpoint

TOLERANCE = 1e-11
MAX_ITERATIONS = 200


def store_month_baseline(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Compare actual and expected monthly ``orders`` for each store in ``stores``.

    ``expected_orders`` is a store factor times a month factor, fitted to match the observed totals
    of every store and every month. Store-months with no sales are excluded.
    """
    grouped_sales = sales.where(has_timestamp()).groupBy("store_id", month_start())
    store_months = checkpoint(
        join_dimension(
            grouped_sales.agg(F.count("*").alias("orders")), stores, how="left_semi"
        )
    )
    store_months = store_months.withColumn("month", month_index("month_start"))
    month_totals = dict(store_months.groupBy("month").agg(F.sum("orders")).collect())

    factors = F.map_from_arrays(
        F.lit(list(month_totals)).cast("array<int>"),
        F.lit(_fit_month_factors(store_months, month_totals)).cast("array<double>"),
    )
    store_window = Window.partitionBy("store_id")
    expected = (
        F.col("factor")
        * F.sum("orders").over(store_window)
        / F.sum("factor").over(store_window)
    )
    return (
        store_months.withColumn("factor", factors[F.col("month")])
        .select("store_id", "month_start", "orders", expected.alias("expected_orders"))
        .withColumn("performance", F.col("orders") / F.col("expected_orders"))
    )


def _fit_month_factors(
    store_months: DataFrame, month_totals: dict[int, int]
) -> list[float]:
    """Fit a factor per month in ``month_totals`` with Newton's method; these determine store factors.

    Iterative proportional fitting would need thousands of passes when few stores overlap in time.
    Each Newton iteration aggregates a single month-by-month matrix across stores.
    """
    if not month_totals:
        return []
    is_open = F.transform(
        F.lit(list(month_totals)), lambda month: F.array_contains("months", month)
    )
    activity_patterns = checkpoint(
        store_months.groupBy("store_id")
        .agg(F.collect_list("month").alias("months"), F.sum("orders").alias("orders"))
        .groupBy(is_open.cast("array<int>").alias("open"))
        .agg(F.sum("orders").alias("orders"))
    )
    observed = np.array(list(month_totals.values()), dtype=float)
    factors = observed.copy()
    for _ in range(MAX_ITERATIONS):
        moments = _compute_share_moments(activity_patterns, factors)
        expected = moments.sum(axis=1)
        if np.allclose(expected, observed, rtol=TOLERANCE, atol=0):
            return factors.tolist()
        jacobian = np.eye(len(factors)) - moments / expected[:, None]
        step, *_ = np.linalg.lstsq(jacobian, observed / expected - 1, rcond=TOLERANCE)
        # Damp the step by its range so every iteration improves the fit, even from a poor start.
        step_range = np.ptp(step)
        factors *= np.exp(step * np.log1p(step_range) / step_range)
    raise ArithmeticError(
        f"The month factors did not settle in {MAX_ITERATIONS} steps."
    )


def _compute_share_moments(
    activity_patterns: DataFrame, factors: np.ndarray
) -> np.ndarray:
    """For each pair of months, sum orders times both months' expected shares across stores."""
    weights = F.zip_with(
        "open", F.lit(factors.tolist()), lambda is_open, factor: is_open * factor
    )
    total_weight = F.aggregate("weights", F.lit(0.0), lambda acc, weight: acc + weight)
    rows = (
        activity_patterns.withColumn("weights", weights)
        .withColumn("scale", F.col("orders") / total_weight**2)
        .select("*", F.posexplode("weights").alias("place", "weight"))
        .where(F.col("weight") > 0)
        .groupBy("place")
        .agg(
            Summarizer.sum(array_to_vector("weights"), F.col("scale") * F.col("weight"))
        )
        .collect()
    )
    return np.array([moments.toArray() for _, moments in sorted(rows)])
