"""Export of the data model for BI tools."""

from functools import partial

from pyspark.sql import DataFrame

from tillhouse.quality.gate import QualityError
from tillhouse.quality.keys import key_report
from tillhouse.reports.periods import build_calendar
from tillhouse.storage.processed import ProcessedFolder
from tillhouse.storage.tables import is_large, run_concurrently, write_csv


def export_model(
    processed: ProcessedFolder, export_dir: str, plain: bool = False
) -> None:
    """Export the stored star schema, daily summary and a date dimension as CSV with headers.

    The BI tool requires many-to-one relationships from the fact table to each dimension, so
    nothing is exported if a dimension has duplicate keys. CSV takes several times a table's stored
    size, so the part files of large tables are gzipped (``.csv.gz``) unless ``plain`` is set.
    """
    star = processed.star()
    invalid_dimensions = (
        key_report(star.dimensions).where("repeated_keys > 0").select("table_name")
    )
    if names := [name for (name,) in invalid_dimensions.collect()]:
        raise QualityError(f"Links to {', '.join(names)} are not many-to-one.")

    def export_table(name: str, df: DataFrame) -> None:
        compression = "gzip" if not plain and is_large(df) else None
        write_csv(df, f"{export_dir}/{name}", compression)

    tables = {**star.tables(), "agg_daily_sales": processed.read("agg_daily_sales")}
    export_tasks = [partial(export_table, *item) for item in tables.items()]
    export_tasks.append(
        lambda: write_csv(build_calendar(star.fact), f"{export_dir}/dim_date")
    )
    run_concurrently(processed.spark, export_tasks)
