"""Warehouse jobs over a folder of raw tables. Loads run twice to demonstrate idempotency."""

from contextlib import nullcontext
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.dataset import Dataset
from tillhouse.functions.dates import date_literal
from tillhouse.operators.dedup import first_copies, split_dimension_rejects
from tillhouse.operators.star import build_star_schema
from tillhouse.schemas import DIMENSION_KEYS
from tillhouse.storage.folders import new_work_path
from tillhouse.storage.tables import materialize, run_concurrently
from tillhouse.warehouse.diff import compare_releases
