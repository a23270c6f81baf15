"""Build the fact table from deduplicated sales: validation, dates, revenue, cost and profit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import weekday_name
from tillhouse.functions.money import line_revenue, net_unit_price
from tillhouse.schemas import FACT_SCHEMA, MONEY

# Fact table columns derived from the product dimension.
COST_COLUMNS = ("category", "cost_price", "total_cost", "gross_profit")


def is_valid_sale() -> Column:
    """Return a predicate that excludes returns, voids and rows with a null quantity or amount."""
    return F.coalesce(
        (F.col("quantity") > 0) & (F.col("total_amount") > 0), F.lit(False)
    )


def price_valid_sales(
    transactions: DataFrame, short_weekdays: bool = False
) -> DataFrame:
    """Filter to valid sales and add calendar columns and revenue (``calculated_total``).

    Deduplicate first: a transaction whose first record is void must stay excluded, even if a
    later duplicate is valid.
    """
    sale_date = F.col("transaction_timestamp").cast("date")
    return transactions.where(is_valid_sale()).withColumns(
        {
            "sale_date": sale_date,
            "year": F.year(sale_date),
            "month": F.month(sale_date),
            "day_of_week": weekday_name(sale_date, short_weekdays),
            "net_unit_price": net_unit_price(),
            "calculated_total": line_revenue(),
        }
    )


def with_costs(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Set category, cost and profit from ``products``; they are null for unmatched products.

    Fact table columns come first, in schema order, followed by any other columns of ``sales``.
    """
    costs = products.select("product_id", "category", "cost_price")
    total_cost = (F.col("quantity") * F.col("cost_price")).cast(MONEY)
    profit = (F.col("calculated_total") - total_cost).cast(MONEY)
    enriched = (
        sales.drop(*COST_COLUMNS)
        .join(costs, "product_id", "left")
        .withColumns({"total_cost": total_cost, "gross_profit": profit})
    )
    positions = {name: i for i, name in enumerate(FACT_SCHEMA.names)}
    return enriched.select(
        sorted(enriched.columns, key=lambda name: positions.get(name, len(positions)))
    )
