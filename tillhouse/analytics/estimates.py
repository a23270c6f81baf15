"""Approximate aggregations with known error bounds, using fixed-size sketches or sampling."""

from decimal import Decimal
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tillhouse.functions.dates import has_timestamp, month_start
from tillhouse.functions.money import has_revenue, coalesce_zero
from tillhouse.schemas import DATE, LONG, TEXT, table
from tillhouse.storage.tables import checkpoint, read_parquet, write_parquet

DAILY_SKETCH_SCHEMA = table(
    sale_date=DATE, region=TEXT, orders=LONG, customers=BinaryType()
)

# 2**14 registers take 8 kB and give a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
# Counts are overestimated by at most 3.5 / _MAX_TRACKED_ITEMS of the total row count.
_MAX_TRACKED_ITEMS = 10_000
_MERGE_PARTITIONS = 256


def write_customer_sketches(sales: DataFrame, output_dir: str) -> DataFrame:
    """Write order counts and HyperLogLog customer sketches by day and region; read them back."""
    # Hash the IDs first, because the sketch would ignore an empty-string ID.
    customer_hash = F.when(F.col("customer_id").isNotNull(), F.xxhash64("customer_id"))
    sketch = F.hll_sketch_agg(customer_hash, _SKETCH_BITS).alias("customers")
    daily_groups = sales.where(has_timestamp()).groupBy("sale_date", "region")
    path = f"{output_dir}/customer_sketches"
    write_parquet(daily_groups.agg(F.count("*").alias("orders"), sketch), path)
    return read_parquet(sales.sparkSession, path, DAILY_SKETCH_SCHEMA)


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Roll up orders and approximate distinct customers by region-month, region and grand total."""
    orders = F.sum("orders").alias("orders")
    merged_sketch = F.hll_union_agg("customers")
    return (
        sketches.groupBy("region", month_start())
        .agg(orders, merged_sketch.alias("customers"))
        .rollup("region", "month_start")
        .agg(
            F.get(
                F.lit(["month", "region", "total"]), F.bit_count(F.grouping_id())
            ).alias("grain"),
            orders,
            F.hll_sketch_estimate(merged_sketch).alias("customers"),
        )
        .select("grain", "region", "month_start", "orders", "customers")
    )


def estimate_order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Compute exact min/max and approximate p50/p90/p99 order values per category and channel."""
    revenue = F.col("calculated_total")
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        revenue, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        sales.where(has_revenue())
        .groupBy("category", "sales_channel")
        .agg(
            F.count("*").alias("orders"),
            F.min(revenue).alias("lowest"),
            F.max(revenue).alias("highest"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def estimate_frequent_values(
    df: DataFrame, columns: list[str], min_share: float = 0.005
) -> DataFrame:
    """Find each string column's values that occur in at least ``min_share`` of rows, in one pass.

    There are no false negatives, but counts may be overestimated by up to 0.035% of the row count.
    Only sketches are shuffled, and they are merged in two stages so that no task receives them all.
    """
    if min_share < 10 / _MAX_TRACKED_ITEMS:
        raise ValueError(
            f"Shares below {10 / _MAX_TRACKED_ITEMS} are lost in the sketch's error."
        )
    sketch = F.expr(f"approx_top_k_accumulate(value, {_MAX_TRACKED_ITEMS})")
    combine_sql = f"approx_top_k_combine(sketch, {_MAX_TRACKED_ITEMS})"
    candidates = F.expr(f"approx_top_k_estimate({combine_sql}, {ceil(2 / min_share)})")
    is_frequent = F.col("estimated_rows") >= F.col("total_rows") * Decimal(
        str(min_share)
    )
    return (
        df.unpivot([], columns, "column_name", "value")
        .withColumn("merger", F.spark_partition_id() % _MERGE_PARTITIONS)
        .groupBy("column_name", "merger")
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        .groupBy("column_name")
        .agg(candidates.alias("top"), F.sum("rows").alias("total_rows"))
        .select(
            "column_name",
            F.inline("top").alias("value", "estimated_rows"),
            "total_rows",
        )
        .where(F.col("value").isNotNull() & is_frequent)
    )


def preview_sample(
    sales: DataFrame, output_dir: str, target_size: int = 200, min_rate: float = 0.02
) -> DataFrame:
    """Write a stratified sample of priced sales with a ``weight``; estimate revenue per category.

    Each category yields about ``target_size`` rows, at a sampling rate of at least ``min_rate``.
    Rows are selected by a hash of the transaction ID, so the sample is independent of row order.
    """
    sales = sales.where(has_revenue())
    rate = F.least(F.greatest(target_size / F.count("*"), F.lit(min_rate)), F.lit(1.0))
    category_stats = sales.groupBy("category").agg(
        F.count("*").alias("orders"), rate.alias("rate")
    )
    rates = checkpoint(category_stats)

    hash_fraction = F.pmod(F.xxhash64("transaction_id"), F.lit(2**53)) / 2**53
    # This predicate depends only on the ID, so Spark pushes it below the deduplication shuffle.
    candidates = sales.where(hash_fraction < F.lit(rates.agg(F.max("rate")).first()[0]))
    sampled_sales = candidates.join(rates, "category").where(
        hash_fraction < F.col("rate")
    )
    sample = sampled_sales.select(*sales.columns, (1 / F.col("rate")).alias("weight"))
    path = f"{output_dir}/preview_sample"
    write_parquet(sample, path)

    grouped = read_parquet(sales.sparkSession, path, sample.schema).groupBy("category")
    totals = grouped.agg(
        F.count("*").alias("sampled"), F.sum("calculated_total").alias("revenue")
    )
    return rates.join(totals, "category", "left").select(
        *rates.columns,
        F.coalesce("sampled", F.lit(0)).alias("sampled"),
        (coalesce_zero("revenue") / F.col("rate")).alias("estimated_revenue"),
    )
