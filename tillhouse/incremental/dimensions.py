"""Full-snapshot dimension merges (SCD Type 1). No history is kept."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import period
from tillhouse.functions.money import money_sum
from tillhouse.operators.dedup import split_dimension_rejects
from tillhouse.operators.fact import with_costs
from tillhouse.operators.summaries import collect_distinct_periods
from tillhouse.schemas import (
    DIMENSION_KEYS,
    DIMENSION_SCHEMAS,
    FACT_SCHEMA,
    INT,
    LONG,
    MONEY,
    TEXT,
    select_fields,
    table,
)
from tillhouse.session import small_tasks
from tillhouse.storage.journal import RunJournal
from tillhouse.storage.processed import ProcessedFolder, sort_partitions_by_day
from tillhouse.storage.tables import (
    MONTH_PARTITIONS,
    literal_table,
    read_parquet,
    replace_partitions,
    run_concurrently,
    write_parquet,
)

_RESTATEMENT_SCHEMA = table(
    product_id=TEXT,
    old_category=TEXT,
    new_category=TEXT,
    period=INT,
    orders=LONG,
    old_profit=MONEY,
    new_profit=MONEY,
)


def merge_dimension(
    processed: ProcessedFolder, name: str, delivery: DataFrame, run_folder: str
) -> DataFrame:
    """Merge a full snapshot into a stored dimension and return the ``action`` for each member.

    The action is ``insert``, ``update``, ``delete`` or ``keep``; the ``old`` and ``new`` structs
    hold the member's attributes. The ``changes`` and the rejected rows (``set_aside``) are staged
    in ``run_folder`` first, so an interrupted run can be resumed by calling again with the same
    folder. For products use :func:`restate_costs`, which also updates the fact table.
    """
    spark = processed.spark
    key = DIMENSION_KEYS[name]
    schema = DIMENSION_SCHEMAS[name]
    journal = RunJournal(spark, run_folder)
    attr_schema = select_fields(schema, schema.names[1:])

    def stage_changes() -> list[str]:
        current_df = (
            processed.read(name)
            if processed.has(name)
            else literal_table(spark, [], schema)
        )
        valid_df, rejected_df = split_dimension_rejects(delivery, key)
        outputs = {
            "changes": _diff_dimension(current_df, valid_df, name),
            "set_aside": rejected_df,
        }
        writes = [
            partial(write_parquet, outputs[subdir], f"{run_folder}/{subdir}")
            for subdir in outputs
        ]
        run_concurrently(spark, writes)
        return list(processed.for_updating().as_csv)

    # The table's format cannot be detected after an interrupted write, so the journal records it.
    target = replace(processed, as_csv=journal.once("prepare", stage_changes))
    change_schema = table(
        select_fields(schema, [key]), action=TEXT, old=attr_schema, new=attr_schema
    )
    changes_df = read_parquet(spark, f"{run_folder}/changes", change_schema)

    def apply_changes() -> None:
        if not changes_df.where(F.col("action") != "keep").isEmpty():
            target.write(
                name, changes_df.where(F.col("action") != "delete").select(key, "new.*")
            )

    journal.once("apply", apply_changes)
    return changes_df


def restate_costs(
    processed: ProcessedFolder, delivery: DataFrame, run_folder: str
) -> DataFrame:
    """Overwrite the product dimension and restate category, cost and profit in all stored tables.

    Only month partitions with affected sales are rewritten. They are staged in ``run_folder``
    first, so an interrupted run can be resumed by calling again with the same folder. Returns the
    old and new category and profit of each affected product.
    """
    spark, processed = processed.spark, processed.for_updating()
    journal = RunJournal(spark, run_folder)
    prepared = ProcessedFolder(spark, run_folder)
    periods = journal.once(
        "prepare", partial(_stage_restatement, processed, delivery, prepared)
    )

    def replace_fact_and_summaries() -> None:
        with small_tasks(spark):
            restated_df = sort_partitions_by_day(prepared.read("fact_sales"))
            replace_partitions(
                restated_df, processed.path("fact_sales"), MONTH_PARTITIONS
            )
        processed.refresh_summaries(periods)

    def apply_restatement() -> None:
        replace_products = partial(
            processed.write, "dim_products", prepared.read("dim_products")
        )
        run_concurrently(spark, [replace_fact_and_summaries, replace_products])

    journal.once("apply", apply_restatement)
    return (
        read_parquet(spark, prepared.path("restated"), _RESTATEMENT_SCHEMA)
        .groupBy("product_id", "old_category", "new_category")
        .agg(
            F.sum("orders").alias("orders"),
            money_sum("old_profit").alias("old_profit"),
            money_sum("new_profit").alias("new_profit"),
        )
    )


def _diff_dimension(
    current_df: DataFrame, incoming_df: DataFrame, name: str
) -> DataFrame:
    key = DIMENSION_KEYS[name]
    attributes = F.struct(DIMENSION_SCHEMAS[name].names[1:])
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(old != new, "update")
        .otherwise("keep")
    )
    return (
        current_df.select(key, attributes.alias("old"))
        .join(incoming_df.select(key, attributes.alias("new")), key, "full")
        .select(key, action.alias("action"), old, new)
    )


def _stage_restatement(
    processed: ProcessedFolder, delivery: DataFrame, prepared: ProcessedFolder
) -> list[int]:
    """Stage the new products and restated fact partitions, and return the affected periods."""
    spark = processed.spark
    fact = processed.read("fact_sales")
    valid_df, rejected_df = split_dimension_rejects(delivery, "product_id")
    products_df, _ = run_concurrently(
        spark,
        [
            partial(prepared.write, "dim_products", valid_df),
            partial(write_parquet, rejected_df, prepared.path("set_aside")),
        ],
    )

    cost_attrs = F.struct("category", "cost_price")
    baseline_df = fact.withColumns(
        {"old": cost_attrs, "old_profit": F.col("gross_profit")}
    )
    category_cols = F.col("old.category").alias("old_category"), F.col(
        "category"
    ).alias("new_category")
    summary_df = (
        with_costs(baseline_df, products_df)
        .where(F.col("old") != cost_attrs)
        .groupBy("product_id", *category_cols, period())
        .agg(
            F.count("*").alias("orders"),
            money_sum("old_profit").alias("old_profit"),
            money_sum("gross_profit").alias("new_profit"),
        )
    )
    write_parquet(summary_df, prepared.path("restated"))

    periods = collect_distinct_periods(
        read_parquet(spark, prepared.path("restated"), _RESTATEMENT_SCHEMA), "period"
    )
    restated_df = with_costs(fact.where(period().isin(periods)), products_df)
    write_parquet(restated_df.select(FACT_SCHEMA.names), prepared.path("fact_sales"))
    return periods
