"""Default labels, so that sales with unknown stores, products or channels appear in reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FACETS = ("sales_channel", "region", "store_name", "category")

# Fallback values shown in reports when a label is null.
DEFAULT_LABELS = {
    "region": "Other / Custom",
    "category": "General Retail",
    "sales_channel": "Direct",
}


def label(column: str) -> Column:
    """Fill nulls with the column's default label. ``store_name`` falls back to ``store_id``."""
    fallback = (
        F.col("store_id") if column == "store_name" else F.lit(DEFAULT_LABELS[column])
    )
    return F.coalesce(column, fallback).alias(column)
