"""Inferred members for late-arriving dimensions, which keep the sales foreign keys valid."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tillhouse.functions.labels import DEFAULT_LABELS
from tillhouse.operators.dedup import split_dimension_rejects
from tillhouse.operators.joins import union_by_name
from tillhouse.quality.gate import QualityError
from tillhouse.quality.keys import orphans
from tillhouse.schemas import DIMENSION_SCHEMAS, LONG, table
from tillhouse.storage.journal import RunJournal
from tillhouse.storage.processed import ProcessedFolder
from tillhouse.storage.tables import read_parquet, run_concurrently, write_parquet

# The main attribute that reports group by, per dimension.
MAIN_LABELS = {
    "dim_stores": "region",
    "dim_products": "category",
    "dim_customers": "loyalty_tier",
}

_INFERRED_FLAG_SCHEMA = table(inferred=BooleanType())
_HISTORY_SCHEMA = table(was_inferred=BooleanType(), orders=LONG)


def add_inferred_members(
    processed: ProcessedFolder,
    run_folder: str,
    deliveries: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Add a dimension member, flagged ``inferred``, for each orphaned key in the fact table.

    An inferred member uses its id as its name and gets the default labels for unknown members.
    Any ``deliveries`` first overwrite their dimensions, including inferred members; a deleted
    member becomes inferred if it has sales. Updated dimensions are written as Parquet. They are
    staged in ``run_folder``, so an interrupted run can be resumed with the same folder.

    Returns every member with its main ``label``, ``orders`` count and ``was_inferred`` flag.
    """
    journal, deliveries = RunJournal(processed.spark, run_folder), deliveries or {}
    updates = [
        partial(_update_dimension, processed, journal, name, deliveries.get(name))
        for name in DIMENSION_SCHEMAS
    ]
    members_df = union_by_name(run_concurrently(processed.spark, updates))
    star = processed.star()
    if orphan_count := orphans(star.fact, star.dimensions).count():
        raise QualityError(
            f"{orphan_count} ids in {processed.folder} are still unlisted."
        )
    return members_df


def _update_dimension(
    processed: ProcessedFolder,
    journal: RunJournal,
    name: str,
    delivery: DataFrame | None,
) -> DataFrame:
    spark = processed.spark
    schema = table(DIMENSION_SCHEMAS[name], _INFERRED_FLAG_SCHEMA)
    staging_path = f"{journal.run_folder}/{name}"

    def stage_dimension() -> None:
        if name in processed.for_updating().as_csv:
            current_df = processed.read(name).withColumn("inferred", F.lit(False))
        else:
            current_df = read_parquet(spark, processed.path(name), schema).fillna(
                {"inferred": False}
            )
        master_df = current_df.where(~F.col("inferred"))
        if delivery is not None:
            master_df, rejected_df = split_dimension_rejects(delivery, schema.names[0])
            write_parquet(rejected_df, f"{staging_path}_set_aside")
        write_parquet(
            _with_inferred_members(
                name, master_df, current_df, processed.read("fact_sales")
            ),
            staging_path,
        )

    journal.once(f"prepare-{name}", stage_dimension)
    members_df = read_parquet(spark, staging_path, table(schema, _HISTORY_SCHEMA))
    write_dimension = partial(
        write_parquet, members_df.select(schema.names), processed.path(name)
    )
    journal.once(f"apply-{name}", write_dimension)
    aliases = zip(
        [*schema.names[:2], MAIN_LABELS[name]], ["member_id", "member_name", "label"]
    )
    return members_df.select(
        F.lit(name).alias("dimension"),
        *(F.col(column).alias(alias) for column, alias in aliases),
        "inferred",
        *_HISTORY_SCHEMA.names,
    )


def _with_inferred_members(
    name: str, master_df: DataFrame, current_df: DataFrame, fact: DataFrame
) -> DataFrame:
    key, name_col, *attributes = DIMENSION_SCHEMAS[name].names
    order_counts_df = (
        fact.dropna(subset=key).groupBy(key).agg(F.count("*").alias("orders"))
    )
    defaults: dict[str, Column] = {name_col: F.col(key)}
    defaults |= {
        column: F.lit(DEFAULT_LABELS[column])
        for column in attributes
        if column in DEFAULT_LABELS
    }
    fill_exprs = {
        column: F.when(F.col("inferred"), value).otherwise(F.col(column))
        for column, value in defaults.items()
    }
    return (
        master_df.select(key, name_col, *attributes, F.lit(False).alias("inferred"))
        .join(order_counts_df, key, "full")
        .join(
            current_df.select(key, F.col("inferred").alias("was_inferred")), key, "left"
        )
        .fillna({"inferred": True, "orders": 0})
        .withColumns(fill_exprs)
    )
