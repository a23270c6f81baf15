"""Ingestion of the store, product and customer dimension files."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillhouse.functions.parsing import parse_text
from tillhouse.operators.joins import union_by_name
from tillhouse.schemas import DIMENSION_SCHEMAS
from tillhouse.sources.delimited import read_records
from tillhouse.sources.files import InputFolder
from tillhouse.sources.headers import HeaderRules
from tillhouse.storage.folders import exists
from tillhouse.storage.tables import materialize, run_concurrently

log = logging.getLogger(__name__)


def find_dimension_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Locate each dimension's ``<name>.csv`` file or folder of part files. All three must exist."""
    paths = {name: f"{folder}/{name}.csv" for name in DIMENSION_SCHEMAS}
    if missing_paths := [path for path in paths.values() if not exists(spark, path)]:
        raise FileNotFoundError(f"Missing dimension files: {', '.join(missing_paths)}")
    return paths


def ingest_dimensions(
    spark: SparkSession, paths: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Parse the given dimension files using their declared schemas and log the row counts.

    Master data loads are all-or-nothing: a missing column or a malformed row fails the job.
    """
    tables = run_concurrently(
        spark, [partial(_ingest_dimension, spark, *item) for item in paths.items()]
    )
    return dict(zip(paths, tables))


def union_dimension_members(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Union all dimensions with common ``dimension``, ``member_id`` and ``member_name`` columns."""

    def standardize_columns(name: str, members: DataFrame) -> DataFrame:
        renamed = members.toDF("member_id", "member_name", *members.columns[2:])
        return renamed.select(F.lit(name).alias("dimension"), "*")

    return union_by_name(standardize_columns(*item) for item in dimensions.items())


def _ingest_dimension(spark: SparkSession, name: str, path: str) -> DataFrame:
    rules = HeaderRules(DIMENSION_SCHEMAS[name])
    is_complete = (F.size("cells") == F.col("width")) & ~F.array_contains(
        "positions", 0
    )
    parse_error = F.raise_error(
        F.concat(F.lit(f"Not a row of {name} in {path}: "), "text")
    )

    def parse_field(field: StructField) -> Column:
        text = rules.cell(field.name)
        parsed = F.coalesce(parse_text(text, field.dataType), parse_error)
        return (
            F.when(~is_complete, parse_error)
            .when(text.isNotNull(), parsed)
            .alias(field.name)
        )

    records = read_records(InputFolder(spark, path), rules).where(F.col("position") > 0)
    members = materialize(records.select(*map(parse_field, rules.schema)), name)
    log.info("Took in %s: %d rows", name, members.count())
    return members
