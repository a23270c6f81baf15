"""Shared join and union helpers.

Dimension joins use no hints: Spark broadcasts a side only when its measured size allows it,
and otherwise splits partitions skewed by hot keys, such as a shared walk-in account.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_dimension(
    df: DataFrame, dimension: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Add attributes from a dimension, using its first column as the join key.

    Unmatched rows get null attributes, or are dropped with ``how="inner"``.
    """
    join_key = dimension.columns[0]
    return df.join(dimension.select(join_key, *columns), join_key, how)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
