"""Totals and comparison measures per calendar period, filtered by dashboard selections.

A *span* is the part of a period within the selection's date range. Each group is first gap-filled
to one row per calendar day. Lookback measures are computed daily, then rolled up to any grain.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum
from tillhouse.reports.periods import with_prior_year, with_year_to_date
from tillhouse.reports.selections import Selection, match_saved_selections
from tillhouse.schemas import MONEY
from tillhouse.storage.tables import materialize

GRAINS = ("day", "month", "quarter", "year")


@dataclass(frozen=True)
class Timeline:
    """The reporting ``grains`` and the selection, or DataFrame of saved selections, to apply.

    ``with_total`` adds grand total rows, whose grouping columns are null.
    """

    grains: Sequence[str] = ("month",)
    selections: Selection | DataFrame = Selection()
    with_total: bool = False

    def __post_init__(self):
        if not self.grains or not set(self.grains) <= set(GRAINS):
            raise ValueError(f"Choose a list of grains among {GRAINS}.")


def aggregate_spans(
    daily_totals: DataFrame,
    measure_cols: Sequence[str],
    keys: Sequence[str],
    date_bounds: Column,
    timeline: Timeline,
) -> DataFrame:
    """Roll up ``daily_totals`` (``measure_cols`` by day, dashboard labels and ``keys``) to spans.

    ``date_bounds`` sets the calendar range. Adds three revenue measures that each override one
    filter: ``ytd_revenue`` (from 1 January), ``prior_year_revenue`` (the same span a year earlier)
    and ``all_categories_revenue``.
    """
    is_saved = isinstance(timeline.selections, DataFrame)
    selections = (
        timeline.selections
        if is_saved
        else timeline.selections.saved(daily_totals.sparkSession)
    )
    group_cols = ["filter_id", "is_total", *keys]
    sale_date = F.col("sale_date")
    agg_exprs = [
        F.sum(name).cast(daily_totals.schema[name].dataType).alias(name)
        for name in measure_cols
    ]
    agg_exprs.append(
        money_sum("all_categories_revenue").alias("all_categories_revenue")
    )

    sales = _match_ignoring_dates(daily_totals, measure_cols, selections)
    grouping_sets = [["filter_id", sale_date, *keys]] + [
        ["filter_id", sale_date]
    ] * bool(keys and timeline.with_total)
    sales = sales.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        (F.grouping_id() > 0).alias("is_total"), *agg_exprs
    )
    sales = materialize(sales, "selected-days")
    date_spine = sales.select(*group_cols).distinct().withColumn("years", date_bounds)
    date_spine = date_spine.select(
        *group_cols,
        F.explode(F.sequence("years.first", "years.last")).alias("sale_date"),
    )
    daily_measures = (
        sales.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(*group_cols, sale_date)
        .agg(*agg_exprs)
        .transform(with_prior_year, group_cols, "sale_date")
        .transform(_with_prior_leap_day, group_cols)
        .transform(with_year_to_date, group_cols, "sale_date")
        .join(selections.select("filter_id", "start_date", "end_date"), "filter_id")
        .where(
            sale_date.between(
                F.coalesce("start_date", sale_date), F.coalesce("end_date", sale_date)
            )
        )
    )

    spans = (
        daily_measures.select(
            "*", F.inline(F.array(*map(_period, dict.fromkeys(timeline.grains))))
        )
        .groupBy("grain", "period_start", *group_cols)
        .agg(
            *agg_exprs,
            F.max_by("ytd_revenue", sale_date).alias("ytd_revenue"),
            _prior_year_of_span(),
        )
    )
    all_categories_window = Window.partitionBy(
        "grain", "period_start", *(name for name in group_cols if name != "category")
    )
    all_categories_revenue = (
        F.sum("all_categories_revenue").over(all_categories_window).cast(MONEY)
    )
    return spans.select(
        *["filter_id"] * is_saved,
        *[
            "grain",
            "period_start",
            *keys,
            *measure_cols,
            "ytd_revenue",
            "prior_year_revenue",
        ],
        all_categories_revenue.alias("all_categories_revenue"),
    )


def _match_ignoring_dates(
    daily_totals: DataFrame, measure_cols: Sequence[str], selections: DataFrame
) -> DataFrame:
    """Match rows to selections, ignoring date filters.

    Rows in unselected categories are kept, but contribute only to ``all_categories_revenue``.
    """
    cleared_filters = {
        name: F.lit(None).cast(selections.schema[name].dataType)
        for name in ("start_date", "end_date", "categories")
    }
    is_selected = F.col("categories").isNull() | F.array_contains(
        "categories", F.col("category")
    )
    return (
        match_saved_selections(daily_totals, selections.withColumns(cleared_filters))
        .join(selections.select("filter_id", "categories"), "filter_id")
        .withColumn("all_categories_revenue", F.col("revenue"))
        .withColumns({name: F.when(is_selected, F.col(name)) for name in measure_cols})
    )


def _period(grain: str) -> Column:
    start = F.col("sale_date") if grain == "day" else F.trunc("sale_date", grain)
    return F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))


def _is_february_day(day_of_month: int, date_col: Column | str = "sale_date") -> Column:
    return (F.month(date_col) == 2) & (F.dayofmonth(date_col) == day_of_month)


def _with_prior_leap_day(days: DataFrame, group: Sequence[str]) -> DataFrame:
    """Attach leap-day revenue to the next 28 February, since prior-year lookups never reach it."""
    lagged_revenue = F.lag("revenue", 365).over(
        Window.partitionBy(*group).orderBy("sale_date")
    )
    was_leap_day = _is_february_day(29, F.date_sub("sale_date", 365))
    return days.withColumn("prior_leap_day", F.when(was_leap_day, lagged_revenue))


def _prior_year_of_span() -> Column:
    """Sum prior-year revenue. Above day grain, each day of the prior February counts exactly once."""
    above_day_grain = F.col("grain") != "day"
    is_duplicate = (
        above_day_grain
        & _is_february_day(29)
        & ~F.col("sale_date").eqNullSafe(F.col("start_date"))
    )
    same_date_sum = F.sum(F.when(~is_duplicate, F.col("prior_year_revenue")))
    leap_day_sum = F.sum(F.when(above_day_grain, F.col("prior_leap_day")))
    total = F.coalesce(same_date_sum + leap_day_sum, same_date_sum, leap_day_sum)
    return total.cast(MONEY).alias("prior_year_revenue")
