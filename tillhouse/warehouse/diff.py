"""Compute row-level differences between two warehouse releases."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.sieve import build_bloom_filter
from tillhouse.quality.keys import PRIMARY_KEYS
from tillhouse.schemas import MONEY, WAREHOUSE_TABLES
from tillhouse.session import small_tasks
from tillhouse.storage.tables import (
    materialize,
    read_parquet,
    run_concurrently,
    write_parquet,
)
from tillhouse.warehouse.catalog import ReleasedWarehouse

CHANGE_TYPES = ("added", "removed", "changed")
REVENUE_COLUMNS = {
    "fact_sales": "calculated_total",
    "agg_daily_sales": "total_revenue",
    "agg_category_performance": "category_revenue",
}


def compare_releases(
    warehouse: ReleasedWarehouse,
    live_release: str,
    staged_release: str,
    report_folder: str,
) -> DataFrame:
    """Return each table's row count and revenue in both releases, change counts and changed columns.

    Rows are joined on primary key and compared by a null-safe 128-bit hash of their exact values.
    A table is joined a second time only to identify the changed columns. Every differing ``key``
    is written as JSON, with its ``table_name``, ``kind`` and ``columns``, to a per-table subfolder
    of ``report_folder``. The warehouse is not modified.
    """
    for release in (live_release, staged_release):
        warehouse.require_staged(release)

    def compare_table(table_name: str) -> DataFrame:
        live_df, staged_df = (
            warehouse.read_release(release, table_name)
            for release in (live_release, staged_release)
        )
        diff_df = _differences(table_name, live_df, staged_df)
        path = f"{report_folder}/{table_name}_differences"
        write_parquet(diff_df, path)
        return _summarize_diff(
            table_name,
            live_df,
            staged_df,
            read_parquet(warehouse.spark, path, diff_df.schema),
        )

    comparisons = [
        partial(compare_table, table_name) for table_name in WAREHOUSE_TABLES
    ]
    with small_tasks(warehouse.spark):
        return union_by_name(run_concurrently(warehouse.spark, comparisons))


def _differences(
    table_name: str, live_df: DataFrame, staged_df: DataFrame
) -> DataFrame:
    key_cols = PRIMARY_KEYS[table_name]
    old = F.col("old")
    new = F.col("new")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    diff_cols = [
        *(F.coalesce(old, new)[c].alias(c) for c in key_cols),
        change_type.alias("kind"),
    ]
    hash_diff_df = _find_differing_rows(
        _hash_rows(live_df, key_cols), _hash_rows(staged_df, key_cols), key_cols, "full"
    )
    is_changed = F.col("kind") == "changed"
    observation = Observation()
    diff_keys_df = hash_diff_df.select(diff_cols).observe(
        observation, F.count_if(is_changed).alias("changed")
    )
    diff_keys_df = materialize(diff_keys_df, "differing-keys")

    if num_changed := observation.get["changed"]:
        bloom_filter = build_bloom_filter(
            diff_keys_df.where(is_changed).select(*key_cols), num_changed
        )
        candidate_dfs = bloom_filter.split(live_df)[0], bloom_filter.split(staged_df)[0]
    else:
        candidate_dfs = live_df.limit(0), staged_df.limit(0)
    changed_cols = (
        F.when(~old[c].eqNullSafe(new[c]), c) for c in sorted(live_df.columns)
    )
    changed_df = _find_differing_rows(*candidate_dfs, key_cols, "inner")
    changed_df = changed_df.select(
        *diff_cols, F.array_compact(F.array(*changed_cols)).alias("columns")
    )
    return union_by_name([changed_df, diff_keys_df.where(~is_changed)]).select(
        F.lit(table_name).alias("table_name"),
        F.to_json(F.struct(*key_cols), {"ignoreNullFields": "false"}).alias("key"),
        "kind",
        "columns",
    )


def _hash_rows(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each row's key and 128-bit hash. Null flags are hashed too, as Spark's hash skips nulls."""
    hash_inputs = [expr for c in df.columns for expr in (F.isnull(c), F.col(c))]
    hash_cols = (
        F.xxhash64(F.lit(salt), *hash_inputs).alias(f"digest_{salt}")
        for salt in range(2)
    )
    return df.select(*key_cols, *hash_cols)


def _find_differing_rows(
    live_df: DataFrame, staged_df: DataFrame, key_cols: Sequence[str], how: str
) -> DataFrame:
    old, new = F.col("old"), F.col("new")
    old_df = live_df.select(F.struct("*").alias("old"))
    new_df = staged_df.select(F.struct("*").alias("new"))
    joined_df = old_df.join(new_df, [old[c].eqNullSafe(new[c]) for c in key_cols], how)
    return joined_df.where(~old.eqNullSafe(new))


def _summarize_diff(
    table_name: str, live_df: DataFrame, staged_df: DataFrame, diff_df: DataFrame
) -> DataFrame:
    def compute_totals(df: DataFrame) -> Column:
        revenue = money_sum(REVENUE_COLUMNS.get(table_name, F.lit(None).cast(MONEY)))
        return df.select(
            F.struct(F.count("*").alias("rows"), revenue.alias("revenue"))
        ).scalar()

    changed_cols = (
        F.max(F.when(F.array_contains("columns", c), c))
        for c in sorted(live_df.columns)
    )
    counts_df = diff_df.agg(
        *(
            F.count_if(F.col("kind") == change_type).alias(change_type)
            for change_type in CHANGE_TYPES
        ),
        F.array(*changed_cols).alias("columns"),
    )
    return counts_df.withColumns(
        {"live": compute_totals(live_df), "staged": compute_totals(staged_df)}
    ).select(
        F.lit(table_name).alias("table_name"),
        F.col("live.rows").alias("live_rows"),
        F.col("staged.rows").alias("staged_rows"),
        *CHANGE_TYPES,
        (F.col("live.rows") - F.col("removed") - F.col("changed")).alias("unchanged"),
        F.array_compact("columns").alias("changed_columns"),
        F.col("live.revenue").alias("live_revenue"),
        F.col("staged.revenue").alias("staged_revenue"),
    )
