"""Date arithmetic in store-local time, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def weekday_name(day: Column | str, short: bool = False) -> Column:
    """Return the weekday name, such as ``Monday``, or ``Mon`` if ``short`` is set."""
    names = [name[:3] if short else name for name in WEEKDAYS]
    return F.get(F.lit(names), F.weekday(day))


def month_start(day: Column | str = "sale_date") -> Column:
    """Truncate a date to the first day of its month, aliased as ``month_start``."""
    return F.trunc(day, "month").alias("month_start")


def month_index(day: Column | str) -> Column:
    """Return a month index that is continuous across years, for calendar month differences."""
    return F.year(day) * 12 + F.month(day)


def period(day: Column | str | None = None) -> Column:
    """Return the month as a YYYYMM integer, or 0 for undated rows, aliased as ``period``.

    If ``day`` is omitted, use the fact table's ``year`` and ``month`` partition columns.
    """
    year, month = (
        (F.col("year"), F.col("month")) if day is None else (F.year(day), F.month(day))
    )
    return F.coalesce(year * 100 + month, F.lit(0)).alias("period")


def local_epoch_micros(timestamp: Column) -> Column:
    """Return epoch microseconds in store-local time, for ``timestamp_ntz`` differences."""
    elapsed = timestamp - F.lit("1970-01-01").cast("timestamp_ntz")
    return (elapsed.cast("decimal(19,6)") * MICROS_PER_SECOND).cast("long")


def has_timestamp() -> Column:
    """Return whether a sale has a timestamp."""
    return F.col("sale_date").isNotNull()


def sold_between(start: date | None, end: date | None) -> Column:
    """Build a predicate for dated sales in an inclusive range. ``None`` means unbounded.

    The bounds are also applied to ``year`` and ``month``, because partition pruning on the fact
    table requires a predicate on those columns.
    """
    sale_month_index = F.col("year") * 12 + F.col("month")
    predicate = has_timestamp()
    if start is not None:
        predicate &= (F.col("sale_date") >= date_literal(start)) & (
            sale_month_index >= _to_month_index(start)
        )
    if end is not None:
        predicate &= (F.col("sale_date") <= date_literal(end)) & (
            sale_month_index <= _to_month_index(end)
        )
    return predicate


def date_literal(day: date) -> Column:
    """Build a date literal via an ISO string so that time zone settings cannot shift it."""
    return F.lit(day.isoformat()).cast("date")


def _to_month_index(day: date) -> int:
    return day.year * 12 + day.month
