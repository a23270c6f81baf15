"""Tests for physical plan properties that matter when all tables are too large to broadcast."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame

from tests.support import made_up
from tillhouse.cli import discover_queries
from tillhouse.operators.dedup import filter_new_transactions
from tillhouse.schemas import BATCH_LINE_SCHEMA
from tillhouse.session import setting
from tillhouse.streaming.ledger import BUCKETS_SETTING, Ledger

pytestmark = pytest.mark.usefixtures("without_broadcasts")

QUERIES = discover_queries()


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def test_stream_history_is_not_shuffled(spark, tmp_path):
    lines = made_up.lines(spark, *[{}] * 100)
    ledger = Ledger(spark, str(tmp_path), BATCH_LINE_SCHEMA)
    with setting(spark, BUCKETS_SETTING, 5):
        assert len(ledger.admit(lines, 0).inputFiles()) == 5
    plan = get_query_plan(filter_new_transactions(lines, spark.table(ledger.name)))
    assert re.search(
        r"Sort \[transaction_id.*\n(.*(Project|Filter).*\n)*.*Bucketed: true", plan
    )


def test_large_history_is_semi_joined_to_incoming_ids(spark):
    existing_ids = spark.range(1, 100_000).selectExpr(
        "concat('T', id) AS transaction_id"
    )
    new_sales = filter_new_transactions(made_up.lines(spark, {}, {}), existing_ids)
    assert "LeftSemi" in get_query_plan(new_sales)
    assert [sale.transaction_id for sale in new_sales.collect()] == ["T0"]
