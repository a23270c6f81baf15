"""Detect IDs and labels that differ only in case or whitespace.

All jobs match strings exactly, so these variants appear as orphan keys or separate groups. The
checks suggest the likely spelling so it can be fixed at the source; they do not modify data.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.dedup import first_per_key
from tillhouse.operators.joins import union_by_name
from tillhouse.quality.keys import orphans
from tillhouse.schemas import DIMENSION_KEYS
from tillhouse.storage.tables import checkpoint


def find_misspelt_ids(
    sales: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Find orphan IDs that match a dimension key once normalized, with their orders and revenue.

    If there are multiple ``candidates``, ``member_id`` is the first in code point order.
    """
    members = union_by_name(
        df.select(
            F.lit(name).alias("dimension"),
            F.col(DIMENSION_KEYS[name]).alias("member_id"),
        )
        for name, df in dimensions.items()
    )
    normalized_keys = members.groupBy("dimension", _normalize_text("member_id")).agg(
        F.min("member_id").alias("member_id"), F.count("*").alias("candidates")
    )
    return (
        orphans(sales, dimensions)
        .select("*", _normalize_text("orphan_id"))
        .join(normalized_keys, ["dimension", "plain"])
        .select(
            "dimension", "orphan_id", "member_id", "candidates", "orders", "revenue"
        )
    )


def find_label_variants(sales: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each label variant alongside its most frequent spelling, ``usual_label``."""
    label_counts = checkpoint(
        sales.unpivot([], list(columns), "column_name", "label")
        .dropna()
        .groupBy("column_name", "label")
        .agg(F.count("*").alias("orders"))
    ).withColumn("meaning", F.struct("column_name", _normalize_text("label")))
    canonical_labels = first_per_key(
        label_counts, "meaning", [F.desc("orders"), "label"]
    ).select(
        "meaning",
        F.col("label").alias("usual_label"),
        F.col("orders").alias("usual_orders"),
    )
    variants = label_counts.join(canonical_labels, "meaning").where(
        F.col("label") != F.col("usual_label")
    )
    return variants.drop("meaning")


def _normalize_text(column: str) -> Column:
    return F.lower(F.regexp_replace(column, r"[\t\n\r\p{Z}]+", "")).alias("plain")
