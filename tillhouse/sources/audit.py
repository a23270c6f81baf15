"""Reconciliation of source records against the rows loaded into the fact table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import has_timestamp
from tillhouse.functions.money import money_sum
from tillhouse.operators.dedup import DELIVERY_ORDER, first_per_key
from tillhouse.operators.fact import is_valid_sale
from tillhouse.operators.joins import join_null_safe
from tillhouse.schemas import SALE_SCHEMA
from tillhouse.sources.intake import dedup_order
from tillhouse.storage.tables import materialize

LATE_AFTER_DAYS = 7


def compute_stage_counts(
    lines: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Count each batch's raw rows, duplicates, invalid first occurrences and loaded sales.

    ``masking_rows`` are invalid first occurrences that keep a valid duplicate from being loaded.
    ``late_rows`` are loaded sales delivered more than ``late_after_days`` after the sale date.
    """
    delay_days = F.datediff("delivered_on", F.col("transaction_timestamp").cast("date"))
    is_late = delay_days > late_after_days
    line_status = F.struct(
        *DELIVERY_ORDER, is_valid_sale().alias("sound"), is_late.alias("late")
    )
    transactions = lines.groupBy("transaction_id").agg(
        F.min(line_status).alias("first"),
        F.max(is_valid_sale()).alias("has_sound_copy"),
    )
    is_valid = F.col("first.sound")
    outcome_counts = transactions.groupBy("first.file_name").agg(
        F.count_if(~is_valid).alias("invalid_rows"),
        F.count_if(is_valid).alias("loaded_rows"),
        F.count_if(~is_valid & F.col("has_sound_copy")).alias("masking_rows"),
        F.count_if(is_valid & F.col("first.late")).alias("late_rows"),
    )
    raw_counts = lines.groupBy("file_name").agg(F.count("*").alias("raw_rows"))
    duplicate_count = F.col("raw_rows") - F.col("invalid_rows") - F.col("loaded_rows")
    return (
        raw_counts.join(outcome_counts, "file_name", "left")
        .fillna(0)
        .select(
            "file_name",
            "raw_rows",
            duplicate_count.alias("duplicate_rows"),
            *outcome_counts.columns[1:]
        )
    )


def compute_delivery_delays(sales: DataFrame) -> DataFrame:
    """Aggregate sales by store and delivery delay in weeks, with the cumulative share delivered.

    This shows how long late-arriving data keeps changing a day's figures.
    """
    delay_weeks = F.ceil(F.datediff("delivered_on", "sale_date") / 7).alias(
        "weeks_to_delivery"
    )
    store_window = Window.partitionBy("store_id")
    cumulative_orders = F.sum("orders").over(store_window.orderBy("weeks_to_delivery"))
    return (
        sales.where(has_timestamp())
        .groupBy("store_id", delay_weeks)
        .agg(
            F.count("*").alias("orders"), money_sum("calculated_total").alias("revenue")
        )
        .withColumn(
            "share_delivered", cumulative_orders / F.sum("orders").over(store_window)
        )
    )


def overlap_between_sources(accepted: DataFrame) -> DataFrame:
    """Count dropped duplicates for each pair of retained and dropped sources.

    Counts are split by whether a duplicate is identical to the retained record or conflicts with it.
    """
    duplicate_keys = (
        accepted.groupBy("transaction_id").count().where(F.col("count") > 1)
    )
    duplicates = join_null_safe(
        accepted, duplicate_keys, ["transaction_id"], "left_semi"
    )
    records = materialize(duplicates, "contested-records").withColumn(
        "sale", F.struct(SALE_SCHEMA.names)
    )
    retained = first_per_key(records, "transaction_id", dedup_order()).select(
        "transaction_id",
        F.col("source").alias("winner_source"),
        F.col("sale").alias("winner"),
    )
    copy_source = F.col("source").alias("copy_source")
    version_counts = records.groupBy("transaction_id", copy_source, "sale").count()
    is_identical = F.col("sale") == F.col("winner")
    includes_retained = is_identical & (F.col("copy_source") == F.col("winner_source"))
    dropped_count = F.col("count") - includes_retained.cast("long")
    return (
        join_null_safe(version_counts, retained, ["transaction_id"])
        .where(dropped_count > 0)
        .groupBy("winner_source", "copy_source")
        .agg(
            F.sum(dropped_count).alias("copies"),
            F.sum(F.when(is_identical, dropped_count).otherwise(0)).alias("identical"),
            F.sum(F.when(is_identical, 0).otherwise(dropped_count)).alias(
                "conflicting"
            ),
        )
    )
