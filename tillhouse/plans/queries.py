"""End-to-end jobs over a directory of raw tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.dataset import Dataset
from tillhouse.plans.bi_export import export_model
from tillhouse.reports.measures import monthly_category_measures
from tillhouse.storage.folders import new_work_path
from tillhouse.storage.tables import materialize, run_concurrently


def bi_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the BI model and evaluate its twelve measures by month and category."""
    processed = Dataset(spark, data_dir).processed()
    export_model(processed, new_work_path(spark, "bi-model"))
    return monthly_category_measures(processed.star())
