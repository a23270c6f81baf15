"""Monetary arithmetic. Amounts are exact decimals, rounded to cents with ties away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schemas import MONEY, NET_PRICE


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def net_unit_price() -> Column:
    """Return the unrounded unit price after discount. ``discount_pct`` is a fraction."""
    return (F.col("unit_price") * (1 - F.col("discount_pct"))).cast(NET_PRICE)


def line_revenue() -> Column:
    """Recompute a sale's revenue from quantity and net unit price, rounding only once."""
    return F.round(F.col("quantity") * net_unit_price(), 2).cast(MONEY)


def has_revenue() -> Column:
    """Return whether a sale's revenue is non-null."""
    return F.col("calculated_total").isNotNull()


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(MONEY)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0.00."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY)


def rounded_mean(total: Column | str, count: Column | str) -> Column:
    """Return ``total / count`` rounded to cents, or null if ``count`` is zero."""
    return F.round(F.try_divide(total, count), 2).cast(MONEY)


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide without rounding, returning null if either operand is null or the divisor is zero."""
    return F.try_divide(
        _to_column(dividend).cast("double"), _to_column(divisor).cast("double")
    )


def divide_or_zero(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the quotient for reporting, defaulting to 0 when it is undefined."""
    return F.coalesce(safe_divide(dividend, divisor), F.lit(0.0))


def growth(current: Column | str, prior: Column | str) -> Column:
    """Return fractional growth: 0 if ``prior`` is null or zero, else -1 if ``current`` is null."""
    return divide_or_zero(coalesce_zero(current) - _to_column(prior), prior)
