"""Exact ranks in groups of any size, without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_null_safe
from tillhouse.storage.tables import materialize

# Each bucket is about 6% wider than the previous one.
_BUCKETS_PER_LOG_UNIT = 16


def rank_distinct_values(
    df: DataFrame, group_keys: Sequence[str], value_col: str
) -> DataFrame:
    """For each group and distinct non-null value, count rows ``at`` it, ``below`` it and in ``total``.

    Values are bucketed on a logarithmic scale, giving at most a few thousand buckets per group.
    Cumulative counts are computed within each bucket and, separately, across bucket totals.
    """
    value = F.col(value_col).cast("double")
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    counts = (
        df.where(value.isNotNull())
        .groupBy(*group_keys, value_col)
        .agg(F.count("*").alias("at"))
    )
    bucketed = materialize(counts, "value-counts").withColumn("band", bucket)

    group_window = Window.partitionBy(*group_keys)
    bucket_window = Window.partitionBy(*group_keys, "band").orderBy(value_col)
    offsets = bucketed.groupBy(*group_keys, "band").agg(
        (F.sum(F.sum("at")).over(group_window.orderBy("band")) - F.sum("at")).alias(
            "below_band"
        ),
        F.sum(F.sum("at")).over(group_window).alias("total"),
    )
    local_ranks = bucketed.withColumn(
        "below", F.sum("at").over(bucket_window) - F.col("at")
    )
    return join_null_safe(local_ranks, offsets, [*group_keys, "band"]).select(
        *group_keys,
        value_col,
        "at",
        (F.col("below_band") + F.col("below")).alias("below"),
        "total"
    )
