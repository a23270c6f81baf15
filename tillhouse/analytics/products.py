"""Revenue and margin analysis by product and supplier."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import has_timestamp, month_index, month_start
from tillhouse.functions.money import has_revenue, money_sum, safe_divide
from tillhouse.operators.joins import join_dimension


def rank_top_products(
    sales: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top products by revenue per month and category, with their prior-month rank.

    Only products in the dimension are ranked. Ranking runs after aggregation, so each window
    partition holds at most one row per product.
    """
    totals = (
        sales.where(has_timestamp() & has_revenue())
        .groupBy(month_start(), "product_id")
        .agg(
            money_sum("calculated_total").alias("revenue"),
            F.sum("quantity").alias("units"),
        )
    )
    rank_window = Window.partitionBy("month_start", "category").orderBy(
        F.desc("revenue"), "product_id"
    )
    product_window = Window.partitionBy("product_id").orderBy(
        month_index("month_start")
    )
    return (
        join_dimension(totals, products, "category", "product_name", how="inner")
        .withColumn("position", F.row_number().over(rank_window))
        .select(
            "month_start",
            "category",
            "position",
            "product_id",
            "product_name",
            "revenue",
            "units",
            F.max("position")
            .over(product_window.rangeBetween(-1, -1))
            .alias("previous_position"),
        )
        .where(F.col("position") <= top_n)
    )


def assign_abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign ABC classes per store, using the cumulative revenue share of higher-ranked products.

    Each store's window partition holds one row per product, regardless of sales volume.
    """
    totals = (
        sales.dropna(subset=["store_id", "product_id"])
        .groupBy("store_id", "product_id")
        .agg(money_sum("calculated_total").alias("revenue"))
        .where(F.col("revenue") > 0)
    )
    store_window = Window.partitionBy("store_id").orderBy(
        F.desc("revenue"), "product_id"
    )
    full_window = store_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_totals = totals.withColumns(
        {
            "so_far": F.sum("revenue").over(store_window),
            "total": F.sum("revenue").over(full_window),
        }
    )
    preceding_x100 = 100 * (F.col("so_far") - F.col("revenue"))
    total = F.col("total")
    abc_class = F.when(preceding_x100 < a_percent * total, "A").when(
        preceding_x100 < b_percent * total, "B"
    )
    return running_totals.select(
        *totals.columns,
        safe_divide("so_far", "total").alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def compute_margin_bridge(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Reconcile list value to profit via price changes, discounts and cost, per supplier and year.

    ``discount_loss_orders`` counts loss-making sales whose pre-discount price would have covered
    the cost.
    """
    pricing = products.withColumnRenamed("unit_price", "list_price")
    pricing = pricing.dropna(subset=["list_price", "cost_price"])
    quantity = F.col("quantity")
    revenue = F.col("calculated_total")
    list_value = quantity * F.col("list_price")
    gross_value = quantity * F.col("unit_price")
    cost = quantity * F.col("cost_price")
    eligible_sales = sales.where(has_timestamp() & has_revenue())
    return (
        join_dimension(
            eligible_sales, pricing, "supplier", "list_price", "cost_price", how="inner"
        )
        .groupBy("supplier", "year")
        .agg(
            money_sum(list_value).alias("list_value"),
            money_sum(gross_value - list_value).alias("price_effect"),
            money_sum(revenue - gross_value).alias("discount_effect"),
            money_sum(revenue).alias("revenue"),
            money_sum(cost).alias("cost"),
            money_sum(revenue - cost).alias("profit"),
            F.count_if(revenue < cost).alias("loss_orders"),
            F.count_if((revenue < cost) & (gross_value >= cost)).alias(
                "discount_loss_orders"
            ),
        )
    )
