"""Deduplication of records that were delivered more than once.

Keys are compared as exact strings, and all null keys are treated as the same key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.sieve import build_bloom_filter, split_duplicate_candidates
from tillhouse.schemas import SALE_SCHEMA
from tillhouse.session import small_tasks
from tillhouse.storage.tables import estimated_bytes, is_large, materialize

DELIVERY_ORDER = ("file_name", "line_no")

# The history is considered large when it exceeds this multiple of the incoming batch size.
_LARGE_HISTORY_RATIO = 10


def first_per_key(df: DataFrame, key: str, order: Sequence[Column | str]) -> DataFrame:
    """Return the first row for each key in the given order.

    Spark applies the ``row_number`` limit both before and after the shuffle, so even a heavily
    skewed key shuffles only one row per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return (
        df.withColumn("_place", row_number).where(F.col("_place") == 1).drop("_place")
    )


def first_copies(
    df: DataFrame, order: Sequence[Column | str] = DELIVERY_ORDER, reused: bool = False
) -> DataFrame:
    """Deduplicate transactions, keeping the first delivered row regardless of its contents.

    For a large table, only duplicate candidates are shuffled, at the cost of three scans. Use
    :func:`first_per_key` if the input is expensive to compute or is shuffled by id anyway.

    Set ``reused`` if the result is evaluated more than once, as when writing a large fact table.
    The candidates are then deduplicated eagerly and materialized with all their columns, so each
    evaluation costs one scan and no shuffle.
    """
    candidates, unique_rows = split_duplicate_candidates(df, ["transaction_id"])
    deduplicated = first_per_key(candidates, "transaction_id", order)
    if reused and is_large(df):
        with small_tasks(df.sparkSession):
            deduplicated = materialize(deduplicated, "first-copies")
    return deduplicated.unionByName(unique_rows)


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return each transaction's first delivered row, with ``copies`` and ``versions`` counts.

    Grouping by version first spreads a heavily duplicated id across tasks to reduce skew.
    """
    value_columns = [name for name in SALE_SCHEMA.names if name != "transaction_id"]
    versions = df.groupBy(SALE_SCHEMA.names).agg(
        F.min(F.struct(*DELIVERY_ORDER)).alias("delivery"), F.count("*").alias("copies")
    )
    transactions = versions.groupBy("transaction_id").agg(
        F.min_by(F.struct(*value_columns), "delivery").alias("sale"),
        F.min("delivery").alias("delivery"),
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
    )
    return transactions.select(
        "transaction_id", "sale.*", "delivery.*", "copies", "versions"
    )


def filter_new_transactions(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Return transactions whose id is not in ``history``. Null ids match each other.

    A large history is first semi-joined to the incoming ids. As long as those are small enough
    for Spark to broadcast, the history is only scanned, with no shuffle or sort.
    """
    incoming_ids = transactions.select("transaction_id")
    existing_ids = history = history.select("transaction_id")
    if estimated_bytes(history) > _LARGE_HISTORY_RATIO * estimated_bytes(incoming_ids):
        existing_ids = history.join(incoming_ids, "transaction_id", "left_semi")
    is_null = F.col("transaction_id").isNull()
    new_rows = transactions.join(existing_ids, "transaction_id", "left_anti")
    return new_rows.where(~(is_null & history.where(is_null).exists())).select(
        transactions.columns
    )


def filter_new_transactions_bloom(
    transactions: DataFrame, history: DataFrame
) -> DataFrame:
    """Like :func:`filter_new_transactions`, for stored tables that may both be too big to broadcast.

    If the history is large, each side is prefiltered with a Bloom filter of the other's ids. Only
    possible matches are shuffled and joined exactly, at the cost of extra scans.
    """
    if not is_large(history):
        return filter_new_transactions(transactions, history)
    filtered_history, _ = build_bloom_filter(
        transactions.select("transaction_id")
    ).split(history)
    candidates, new_rows = build_bloom_filter(
        filtered_history.select("transaction_id")
    ).split(transactions)
    return filter_new_transactions(candidates, filtered_history).unionByName(new_rows)


def split_dimension_rejects(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split a raw dimension into valid rows and rejected rows with a ``reason``.

    For each non-null key, the row with the lowest ``row_seq`` is the valid one.
    """
    valid_df = first_per_key(df.where(F.col(key).isNotNull()), key, ["row_seq"])
    reason = F.when(F.col(key).isNull(), "null_key").otherwise("repeated_key")
    rejected_df = df.join(valid_df, "row_seq", "left_anti").withColumn("reason", reason)
    return valid_df.drop("row_seq"), rejected_df
