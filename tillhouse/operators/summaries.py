"""The two stored summary tables. Null keys form groups, so both reconcile with the fact table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import period
from tillhouse.functions.money import money_sum, rounded_mean
from tillhouse.schemas import LONG, MONEY, table

# Additive measures, which can be summed across groups of sales.
SUBTOTALS_SCHEMA = table(
    transactions=LONG, priced=LONG, units=LONG, revenue=MONEY, profit=MONEY
)


def compute_subtotals(fact: DataFrame, *keys: str) -> DataFrame:
    """Aggregate additive measures by ``keys``. ``priced`` counts sales with non-null revenue."""
    return fact.groupBy(*keys).agg(
        F.count("transaction_id").alias("transactions"),
        F.count("calculated_total").alias("priced"),
        F.sum("quantity").alias("units"),
        money_sum("calculated_total").alias("revenue"),
        money_sum("gross_profit").alias("profit"),
    )


def collect_distinct_periods(df: DataFrame, period_col: Column | str) -> list[int]:
    """Collect the sorted distinct values of a :func:`period` column (at most one per month)."""
    return sorted(value for (value,) in df.select(period_col).distinct().collect())


@dataclass(frozen=True)
class SummarySpec:
    """A summary table's grain, measures derived from subtotals, period column and sort order."""

    keys: tuple[str, ...]
    figures: Callable[[], list[Column]]
    period: Callable[[], Column]
    leading_order: Callable[[], list[Column]] = list

    def of(self, fact: DataFrame) -> DataFrame:
        """Compute the summary from a fact table."""
        return compute_subtotals(fact, *self.keys).select(*self.keys, *self.figures())

    def of_subtotals(self, subtotals: DataFrame) -> DataFrame:
        """Compute the summary by rolling up finer-grained or per-batch subtotals."""
        sums = (
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in SUBTOTALS_SCHEMA
        )
        return (
            subtotals.groupBy(*self.keys).agg(*sums).select(*self.keys, *self.figures())
        )

    def in_order(self, df: DataFrame) -> DataFrame:
        """Sort summary rows for export, using the keys as tie-breakers."""
        return df.orderBy(*self.leading_order(), *self.keys)


def _daily_measures() -> list[Column]:
    return [
        F.col("transactions").alias("total_transactions"),
        F.col("units").alias("total_units_sold"),
        F.col("revenue").alias("total_revenue"),
        F.col("profit").alias("total_gross_profit"),
        rounded_mean("revenue", "priced").alias("avg_order_value"),
    ]


def _category_measures() -> list[Column]:
    return [
        F.col("transactions").alias("transactions_count"),
        F.col("revenue").alias("category_revenue"),
        F.col("profit").alias("category_profit"),
    ]


DAILY_SUMMARY = SummarySpec(
    keys=("sale_date", "store_id", "sales_channel"),
    figures=_daily_measures,
    period=lambda: period("sale_date"),
)
CATEGORY_SUMMARY = SummarySpec(
    keys=("category", "year", "month"),
    figures=_category_measures,
    period=period,
    leading_order=lambda: [F.desc("category_revenue")],
)
SUMMARIES = {
    "agg_daily_sales": DAILY_SUMMARY,
    "agg_category_performance": CATEGORY_SUMMARY,
}
