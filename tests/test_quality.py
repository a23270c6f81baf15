"""Tests for the data quality checks, covering both passing and failing cases."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import made_up
from tests.support.compare import assert_same_rows
from tests.test_query_plans import get_query_plan
from tillhouse.quality import columns, gate, health, reconcile
from tillhouse.quality.health import HealthPolicy
from tillhouse.session import setting
from tillhouse.storage.processed import ProcessedFolder


def test_missing_tables_are_reported_and_skip_remaining_checks(spark, tmp_path, caplog):
    processed = ProcessedFolder(spark, str(tmp_path))
    processed.write("fact_sales", made_up.star(spark, {}).fact)
    assert_same_rows(
        gate.quality_report(processed),
        [("tables_present", 5, 0, False), ("overall", 5, 0, False)],
    )
    assert "agg_daily_sales" in caplog.text
    assert "dim_stores" in gate.check_for_publishing(processed).missing_tables


def test_thresholds_are_inclusive(spark):
    lines = made_up.lines(spark, {"store_id": None}, *[{}] * 19).select("store_id")

    def run_checks(**thresholds) -> tuple:
        return columns.check_null_rates({"lines": lines}, **thresholds).first()[-2:]

    assert run_checks(min_rows=20, max_null_rate=0.05) == (True, True)
    assert run_checks(min_rows=21, max_null_rate=0.049) == (False, False)


def test_missing_columns_and_type_mismatches_are_reported(spark):
    stores = made_up.make_raw_df(spark, "dim_stores", []).drop("city")
    stores = stores.withColumns(
        {"region": F.lit(1), "square_feet": F.lit(1).cast("long")}
    )
    failed = columns.check_constraints({"dim_stores": stores}).where("NOT passed")
    expected = [("city", "present"), ("region", "type")]
    assert_same_rows(failed.select("column_name", "rule"), expected)


def test_empty_fact_table_warns_or_blocks_depending_on_policy(spark, tmp_path, caplog):
    processed = ProcessedFolder(spark, str(tmp_path))
    processed.write_all(made_up.star(spark))
    lenient = gate.check_for_publishing(processed, HealthPolicy(min_rows=1))
    assert lenient.passed
    assert [name for name in lenient.warnings if "fact_sales" in name] == [
        "fact_sales.min_rows"
    ]
    assert "min_rows" in caplog.text
    strict = gate.check_for_publishing(
        processed, HealthPolicy(min_rows=1, blocking=["min_rows"])
    )
    assert (strict.passed, strict.issues) == (False, {"fact_sales.min_rows": 1})
    assert strict.warnings.keys() == lenient.warnings.keys() - strict.issues.keys()
    with pytest.raises(ValueError, match="weather"):
        HealthPolicy(blocking=["weather"])


def test_violations_are_reported_with_affected_columns(spark, tmp_path):
    star = made_up.star(spark, {}, {}, {"store_id": "unlisted"}, {"customer_id": None})
    # Deliberately corrupt gross_profit for the first two sales.
    profit_sql = (
        "CASE transaction_id WHEN 'T0' THEN 1 WHEN 'T1' THEN NULL ELSE gross_profit END"
    )
    processed = ProcessedFolder(spark, str(tmp_path))
    processed.write_all(star)
    fact = processed.write(
        "fact_sales", star.fact.withColumn("gross_profit", F.expr(profit_sql))
    )
    assert reconcile.check_profit_integrity(fact).first().violations == 2

    report = gate.check_for_publishing(processed, HealthPolicy(min_rows=1))
    assert report.passed and len(report.health) == 14
    fact_failures = [
        c for c in report.health if c.table_name == "fact_sales" and c.violations
    ]
    assert [(c.check_name, c.violations, c.columns) for c in fact_failures] == [
        ("null_rate", 2, ["customer_id", "gross_profit"]),
        ("schema", 2, ["customer_id", "gross_profit"]),
        ("foreign_keys", 1, ["store_id"]),
        ("profit_identity", 2, ["gross_profit"]),
    ]


def test_row_level_checks_share_one_scan_per_table(spark, tmp_path, monkeypatch):
    processed = ProcessedFolder(spark, str(tmp_path))
    processed.write_all(made_up.star(spark, {}))
    df_class = type(processed.read("fact_sales"))
    executed_dfs = []

    def spy_on(action):
        return lambda df: executed_dfs.append(df) or action(df)

    monkeypatch.setattr(df_class, "collect", spy_on(df_class.collect))
    monkeypatch.setattr(df_class, "count", spy_on(df_class.count))
    with setting(spark, "spark.sql.maxMetadataStringLength", 1000):
        assert gate.check_for_publishing(processed).passed
        plans = "".join(get_query_plan(df.select("*")) for df in executed_dfs)
    assert plans.count(processed.path("fact_sales")) == 2
    assert plans.count(processed.path("dim_customers")) == 3


def test_quality_gate_counts_undated_duplicate_and_null_id_sales_across_months(
    spark, tmp_path
):
    undated = {
        "transaction_id": "twice",
        "transaction_timestamp": None,
        "store_id": None,
    }
    null_id = {"transaction_id": None, "transaction_timestamp": datetime(2023, 1, 1)}
    processed = ProcessedFolder(spark, str(tmp_path))
    processed.write_all(made_up.star(spark, {}, undated, undated, null_id))
    report = gate.check_for_publishing(processed)
    assert report.issues == {"null_transaction_id": 1, "null_store_id": 2}
    assert (report.bad_sales, report.total_records) == (3, 4)
