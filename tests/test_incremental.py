"""Tests for incremental merges: unaffected partitions, idempotency and failure recovery."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import made_up
from tests.support.compare import assert_same_rows
from tests.support.made_up import to_batch_csv, line
from tillhouse.incremental import dimensions, placeholders
from tillhouse.incremental.uploads import UploadedSales
from tillhouse.storage.processed import ProcessedFolder

LAST_YEAR = {"transaction_timestamp": datetime(2023, 1, 1)}


def list_data_files(table_dir: Path) -> set[Path]:
    return set(table_dir.rglob("*.parquet"))


def inject_failure_after(monkeypatch, target: object, attr_name: str) -> None:
    """Patch a callable so that its next call completes and then raises, simulating a job crash."""
    original = getattr(target, attr_name)

    def call_then_fail(*args, **kwargs):
        original(*args, **kwargs)
        monkeypatch.undo()
        raise InterruptedError

    monkeypatch.setattr(target, attr_name, call_then_fail)


def test_inferred_members_preserve_referential_integrity_until_replaced(
    spark, tmp_path, monkeypatch
):
    processed = ProcessedFolder(spark, f"{tmp_path}/processed", as_csv=["dim_products"])
    processed.write_all(
        made_up.star(spark, {}, {"product_id": "P2"}, {"product_id": None})
    )
    inject_failure_after(monkeypatch, placeholders, "write_parquet")
    with pytest.raises(InterruptedError):
        placeholders.add_inferred_members(processed, f"{tmp_path}/first")
    for run in ("first", "second"):
        placeholders.add_inferred_members(processed, f"{tmp_path}/{run}")
        inferred_df = processed.read("dim_products").where("product_id != 'P1'")
        assert_same_rows(
            inferred_df, [("P2", "P2", "General Retail", None, None, None)]
        )

    rows = [{"row_seq": 1, "product_id": "P2"}, {"row_seq": 2, "product_id": None}]
    reloads = {"dim_products": made_up.make_raw_df(spark, "product_reload", rows)}
    members_df = placeholders.add_inferred_members(
        processed, f"{tmp_path}/third", reloads
    )
    assert_same_rows(
        members_df.where("dimension = 'dim_products'").drop("dimension"),
        [
            ("P1", "P1", "General Retail", True, False, 1),
            ("P2", None, None, False, True, 1),
        ],
    )
    assert spark.read.parquet(f"{tmp_path}/third/dim_products_set_aside").count() == 1


def test_restatement_rewrites_only_affected_month_partitions(spark, tmp_path):
    processed = ProcessedFolder(spark, str(tmp_path))
    processed.write_all(made_up.star(spark, LAST_YEAR, {"product_id": "P2"}))
    unaffected_files = list_data_files(tmp_path / "fact_sales/year=2023")
    product_rows = [
        made_up.DEFAULT_DIMENSION_ROWS["dim_products"],
        {"product_id": "P2", "cost_price": Decimal(1)},
    ]
    reload_df = made_up.make_raw_df(spark, "product_reload", product_rows)

    report_df = dimensions.restate_costs(processed, reload_df, str(tmp_path / "first"))
    assert_same_rows(report_df, [("P2", None, None, 1, None, 9)])
    assert list_data_files(tmp_path / "fact_sales/year=2023") == unaffected_files
    assert dimensions.restate_costs(
        processed, reload_df, str(tmp_path / "second")
    ).isEmpty()
    assert_same_rows(
        processed.read("agg_daily_sales").select("total_gross_profit"), [(4,), (9,)]
    )


def test_reupload_upserts_deletes_and_restores_shadowed_rows(
    spark, tmp_path, monkeypatch
):
    def make_upload(upload_id: int, file_name: str, *lines: dict) -> dict:
        return {
            "upload_id": upload_id,
            "file_name": file_name,
            "body": to_batch_csv(*lines),
        }

    first_batch = [
        make_upload(1, "a.csv", line(1), line(2), line(3)),
        make_upload(2, "b.csv", line(1, quantity=5)),
    ]
    second_batch = [
        make_upload(3, "a.csv", line(2, quantity=2), line(4), line(5, quantity="few"))
    ]
    uploaded_sales = UploadedSales(spark, str(tmp_path))
    uploaded_sales.apply(made_up.make_raw_df(spark, "upload_files", first_batch))
    inject_failure_after(monkeypatch, uploaded_sales.sales, "replace")
    with pytest.raises(InterruptedError):
        uploaded_sales.apply(made_up.make_raw_df(spark, "upload_files", second_batch))

    for batch in (second_batch, first_batch + second_batch):
        uploaded_sales.apply(made_up.make_raw_df(spark, "upload_files", batch))
        current_df = uploaded_sales.read().select(
            "transaction_id", "quantity", "upload_id"
        )
        assert_same_rows(current_df, [("T1", 5, 2), ("T2", 2, 3), ("T4", 1, 3)])
    assert_same_rows(
        uploaded_sales.rejected().select("file_name", "reason"),
        [("a.csv", "bad_number")],
    )
