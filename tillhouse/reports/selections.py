"""Dashboard filter selections and the logic for matching sales against them."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import sold_between
from tillhouse.schemas import RAW_TABLES
from tillhouse.storage.tables import materialize

# Maps each list field of a selection to the column it filters.
SELECTION_LISTS = {
    "channels": "sales_channel",
    "regions": "region",
    "store_names": "store_name",
    "categories": "category",
    "payment_methods": "payment_method",
}

# Maximum count and total size of saved selections to inline into a query as literals.
MAX_INLINE_SELECTIONS = 64
MAX_INLINE_BYTES = 2**16


@dataclass(frozen=True)
class Selection:
    """An inclusive date range and value filters. ``None`` matches all rows, an empty list none."""

    start_date: date | None = None
    end_date: date | None = None
    channels: Sequence[str] | None = None
    regions: Sequence[str] | None = None
    store_names: Sequence[str] | None = None
    categories: Sequence[str] | None = None
    payment_methods: Sequence[str] | None = None

    def predicate(self) -> Column:
        """Build the filter condition for sales with dashboard labels. Undated sales never match."""
        condition = sold_between(self.start_date, self.end_date)
        for name, column in SELECTION_LISTS.items():
            if (values := getattr(self, name)) is not None:
                condition &= F.col(column).isin(list(values))
        return condition

    def saved(self, spark: SparkSession) -> DataFrame:
        """Return this selection as a single-row ``dashboard_filters`` DataFrame."""
        return spark.createDataFrame(
            [{"filter_id": 0, **asdict(self)}], RAW_TABLES["dashboard_filters"]
        )


def match_saved_selections(sales: DataFrame, selections: DataFrame) -> DataFrame:
    """Return one row per labelled sale and matching saved selection, tagged with ``filter_id``.

    A small set of selections is inlined as predicates to avoid a join and a shuffle. Larger sets
    are joined to the sales on ``sale_date``.
    """
    count, total_size = selections.agg(
        F.count("*"), F.sum(F.length(F.to_json(F.struct("*"))))
    ).first()
    can_inline = 0 < count <= MAX_INLINE_SELECTIONS and total_size <= MAX_INLINE_BYTES
    matched = (_match_inline if can_inline else _match_by_day_join)(sales, selections)
    return matched.select("filter_id", *sales.columns)


def _match_inline(sales: DataFrame, selections: DataFrame) -> DataFrame:
    def build_match_expr(filter_id: int, **criteria) -> Column:
        return F.when(Selection(**criteria).predicate(), F.lit(filter_id).cast("long"))

    filter_ids = F.array(
        *(build_match_expr(**row.asDict()) for row in selections.collect())
    )
    enriched = sales.withColumns(
        {"year": F.year("sale_date"), "month": F.month("sale_date")}
    )
    return enriched.withColumn("filter_id", F.explode_outer(filter_ids)).dropna(
        subset="filter_id"
    )


def _match_by_day_join(sales: DataFrame, selections: DataFrame) -> DataFrame:
    sales = materialize(sales, "labelled-sales")
    sale_date = F.col("sale_date")
    in_range = sale_date.between(
        F.coalesce("start_date", sale_date), F.coalesce("end_date", sale_date)
    )
    with_dates = selections.withColumn(
        "days", sales.select(F.collect_set(sale_date)).scalar()
    )
    daily_selections = with_dates.select(
        *selections.columns, F.explode("days").alias("sale_date")
    ).where(in_range)
    matched = sales.join(daily_selections, "sale_date")
    for name, column in SELECTION_LISTS.items():
        matched = matched.where(
            F.col(name).isNull() | F.array_contains(name, F.col(column))
        )
    return matched
