"""BI measures at any grain of the star schema, with filters on any of its tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import has_timestamp, month_start
from tillhouse.functions.money import growth, money_sum, divide_or_zero
from tillhouse.operators.star import StarSchema, labelled
from tillhouse.reports.periods import (
    full_year_bounds,
    with_prior_year,
    with_share,
    with_year_to_date,
)
from tillhouse.reports.selections import SELECTION_LISTS
from tillhouse.reports.timeline import Timeline, aggregate_spans
from tillhouse.schemas import DIMENSION_KEYS
from tillhouse.storage.tables import materialize

TOTALS = ("revenue", "cost", "profit", "units", "orders")
RATIOS = {
    "margin_ratio": ("profit", "revenue"),
    "avg_order_value": ("revenue", "orders"),
    "units_per_order": ("units", "orders"),
}
BASIC_MEASURES = (*TOTALS, *RATIOS)
# Measures that require a timeline. Each yields a row only if one of its listed totals is non-null.
TIME_MEASURES = {
    "ytd_revenue": ("ytd_revenue",),
    "prior_year_revenue": ("prior_year_revenue",),
    "yoy_growth": ("revenue", "prior_year_revenue"),
    "category_share": ("revenue",),
}


@dataclass(frozen=True)
class Attribute:
    """A dimension column to group by. It is null for sales with no matching dimension row."""

    dimension: str
    name: str


Grouping = Attribute | Column | str
Measure = Column | str


def evaluate_measures(
    star: StarSchema,
    measures: Sequence[Measure],
    by: Sequence[Grouping] = (),
    where: Mapping[str, Column] | None = None,
    over: Timeline | None = None,
) -> DataFrame:
    """Return one row of measures per group that has sales.

    A measure is a name from :data:`BASIC_MEASURES` or :data:`TIME_MEASURES`, or a custom
    expression over the columns in :data:`TOTALS`. ``by`` accepts dimension attributes and fact
    columns. ``where`` maps table names to filters; a dimension filter keeps only the sales that
    join to its matching rows.

    If ``over`` is set, rows are also grouped by ``grain``, ``period_start`` and any ``filter_id``,
    and are returned wherever a measure has data. The fact table then uses the dashboard's labels.
    Time measures can read outside a selection's dates or categories, but always respect ``where``.
    """
    if over is not None:
        return _evaluate_over_timeline(over, star, measures, by, where or {})
    if time_measures := [
        m for m in measures if isinstance(m, str) and m in TIME_MEASURES
    ]:
        raise ValueError(f"These measures need a timeline: {time_measures}")
    totals = _aggregate_totals(star, by, where or {})
    return totals.select(*totals.columns[: len(by)], *map(_resolve_measure, measures))


def evaluate_hierarchy(
    star: StarSchema,
    measures: Sequence[Measure],
    levels: Mapping[str, Grouping],
    where: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Like :func:`evaluate_measures`, for each of ``levels`` (coarsest first) and the ``total``.

    Sales are aggregated once at the finest grain, and only those totals are rolled up.
    """
    totals = _aggregate_totals(star, list(levels.values()), where or {})
    keys = totals.columns[: len(levels)]
    grain = F.get(F.lit([*reversed(levels), "total"]), F.bit_count(F.grouping_id()))
    sum_exprs = (
        F.sum(name).cast(totals.schema[name].dataType).alias(name) for name in TOTALS
    )
    rolled_up = totals.rollup(*keys).agg(grain.alias("grain"), *sum_exprs)
    return rolled_up.select("grain", *keys, *map(_resolve_measure, measures))


def monthly_category_measures(star: StarSchema) -> DataFrame:
    """Compute all twelve BI measures by month and category, excluding undated sales."""
    filters = {"fact_sales": has_timestamp()}
    return (
        evaluate_measures(star, BASIC_MEASURES, [month_start(), "category"], filters)
        .transform(with_prior_year, ["category"], "month_start")
        .transform(with_year_to_date, ["category"], "month_start")
        .transform(with_share, ["month_start"])
        .select(
            "month_start",
            "category",
            *BASIC_MEASURES,
            "ytd_revenue",
            "prior_year_revenue",
            growth("revenue", "prior_year_revenue").alias("yoy_growth"),
            F.col("share").alias("category_share"),
        )
    )


def _evaluate_over_timeline(
    timeline: Timeline,
    star: StarSchema,
    measures: Sequence[Measure],
    by: Sequence[Grouping],
    where: Mapping[str, Column],
) -> DataFrame:
    label_columns = ["sale_date", *SELECTION_LISTS.values()]
    labelled_star = replace(
        star, fact=labelled(star.fact, star.dimensions["dim_stores"])
    )
    daily_totals = _aggregate_totals(labelled_star, [*by, *label_columns], where)
    # Grouping and label column names can collide, so use positional aliases until the final select.
    names = daily_totals.columns[: len(by)]
    aliases = [f"key_{i}" for i in range(len(by))]
    daily_totals = materialize(
        daily_totals.toDF(*aliases, *label_columns, *TOTALS), "measure-cells"
    )
    keys = [
        name if name == "category" else alias for name, alias in zip(names, aliases)
    ]

    year_bounds = (
        (star.fact if where else daily_totals)
        .select(full_year_bounds(F.col("sale_date")))
        .scalar()
    )
    period_totals = aggregate_spans(daily_totals, TOTALS, keys, year_bounds, timeline)
    non_empty_totals = period_totals.dropna(
        "all", subset=[name for m in measures for name in _required_totals(m)]
    )
    period_columns = period_totals.columns[
        : period_totals.columns.index("period_start") + 1
    ]
    group_columns = (F.col(key).alias(name) for key, name in zip(keys, names))
    return non_empty_totals.select(
        *period_columns, *group_columns, *map(_resolve_measure, measures)
    )


def _required_totals(measure: Measure) -> Sequence[str]:
    if isinstance(measure, str):
        return (RATIOS | TIME_MEASURES).get(measure, [measure])
    return TOTALS


def _resolve_measure(measure: Measure) -> Column | str:
    ratios = RATIOS | {"category_share": ("revenue", "all_categories_revenue")}
    if not isinstance(measure, str):
        return measure
    if measure == "yoy_growth":
        return growth("revenue", "prior_year_revenue").alias(measure)
    return (
        divide_or_zero(*ratios[measure]).alias(measure)
        if measure in ratios
        else measure
    )


def _aggregate_totals(
    star: StarSchema, by: Sequence[Grouping], where: Mapping[str, Column]
) -> DataFrame:
    """Aggregate sales, joining only the dimensions used for grouping or filtering."""
    if unknown := set(where) - set(star.tables()):
        raise ValueError(f"Filters on unknown tables: {sorted(unknown)}")
    sales = star.fact.where(where.get("fact_sales", F.lit(True)))
    for name, join_key in DIMENSION_KEYS.items():
        attributes = [
            a.name for a in by if isinstance(a, Attribute) and a.dimension == name
        ]
        if attributes or name in where:
            dimension = star.dimensions[name].where(where.get(name, F.lit(True)))
            join_type = (
                "left" if name not in where else "inner" if attributes else "left_semi"
            )
            sales = sales.join(
                dimension.select(join_key, F.struct(*attributes).alias(name)),
                join_key,
                join_type,
            )
    keys = [
        F.col(f"{g.dimension}.{g.name}") if isinstance(g, Attribute) else g for g in by
    ]
    return sales.groupBy(*keys).agg(
        money_sum("calculated_total").alias("revenue"),
        money_sum("total_cost").alias("cost"),
        money_sum("gross_profit").alias("profit"),
        F.sum("quantity").alias("units"),
        F.count("*").alias("orders"),
    )
