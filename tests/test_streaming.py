"""Tests for exactly-once stream processing across restarts, replays and duplicate batches."""

from collections.abc import Callable
from datetime import date, timedelta
from json import dumps
from os import utime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests.support import made_up
from tests.support.compare import assert_same_rows
from tests.support.made_up import NOON, to_batch_csv, line
from tillhouse.streaming import ledger
from tillhouse.streaming.aggregates import SlidingRevenue
from tillhouse.streaming.intake import BatchGate, FeedToFact, FirstCopies, LandingFolder
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.visits import CustomerVisits


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def job_of(spark, inbox, tmp_path) -> Callable[..., StreamJob]:
    return lambda job_class, *args: job_class(
        spark, str(inbox), str(tmp_path / "the job"), *args
    )


def feed_lines(lines: DataFrame, job: StreamJob) -> StreamJob:
    lines.write.mode("append").parquet(job.inbox)
    return job


def crash_and_resume(job: StreamJob) -> None:
    """Fail the job after a micro-batch is written but before Spark commits it, then restart."""
    original_apply = job.apply

    def apply_and_crash(batch: DataFrame, batch_id: int) -> None:
        original_apply(batch, batch_id)
        raise InterruptedError("made up for the test")

    job.apply = apply_and_crash
    with pytest.raises(StreamingQueryException, match="made up for the test"):
        job.catch_up()
    job.apply = original_apply
    job.catch_up()


def test_running_stream_deduplicates_across_micro_batches(spark, job_of):
    job = job_of(FirstCopies)
    query = job.start(every="100 milliseconds")
    try:
        for count in (1, 1, 3):
            feed_lines(
                made_up.lines(spark, *[{"quantity": count}] * count).coalesce(1), job
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.read().select("line_no", "quantity"), [(0, 1), (1, 3), (2, 3)])


def test_late_sale_updates_all_seven_sliding_windows(spark, job_of):
    job = job_of(SlidingRevenue, made_up.star(spark).dimensions["dim_stores"])
    feed_lines(
        made_up.lines(spark, {}, {"transaction_timestamp": None}), job
    ).catch_up()
    late_sale = {"transaction_timestamp": NOON - timedelta(6), "quantity": 3}
    crash_and_resume(feed_lines(made_up.lines(spark, {}, {}, late_sale), job))
    assert job.read().count() == 13
    assert_same_rows(
        job.read().where("orders > 1"),
        [(date(2024, 3, 9), "Coast", date(2024, 3, 16), 2, 4, 40, 30)],
    )


def test_late_sale_merges_sessions(spark, job_of):
    def sale_at(seconds: int) -> dict:
        timestamp = NOON + timedelta(seconds=seconds)
        return {"transaction_id": str(seconds), "transaction_timestamp": timestamp}

    job = job_of(CustomerVisits)
    other_customer_sale = sale_at(1) | {"customer_id": "C2"}
    feed_lines(
        made_up.lines(
            spark, sale_at(0), sale_at(3600), sale_at(5401), other_customer_sale
        ),
        job,
    ).catch_up()
    assert job.read().count() == 4
    crash_and_resume(feed_lines(made_up.lines(spark, sale_at(1800), sale_at(0)), job))
    assert_same_rows(
        job.read().selectExpr(
            "customer_id", "visit_end - visit_start", "orders", "revenue"
        ),
        [
            ("C1", timedelta(hours=1), 3, 30),
            ("C1", timedelta(), 1, 10),
            ("C2", timedelta(), 1, 10),
        ],
    )


def test_batches_are_accepted_or_quarantined_in_full(spark, job_of):
    valid = [{"file_name": "good"}] * 10
    undersized = [{"file_name": "short"}] * 9
    invalid = [{"file_name": "faulty"}] * 10 + [
        {"file_name": "faulty", "store_id": None}
    ]
    job = job_of(BatchGate)
    feed_lines(made_up.lines(spark, *valid, *undersized), job).catch_up()
    crash_and_resume(feed_lines(made_up.lines(spark, *valid, *invalid), job))
    expected = [("good", True), ("short", False), ("faulty", False)]
    assert_same_rows(job.read().select("file_name", "passed"), expected)
    assert (job.accepted.read().count(), job.quarantine.read().count()) == (10, 20)


def test_files_are_ingested_exactly_once_regardless_of_size_name_or_age(inbox, job_of):
    job = job_of(LandingFolder, 500)
    (inbox / "sales_batch_1.csv").write_text(to_batch_csv(line(1), line(1)))
    (inbox / "sales_batch_[2].csv").write_text(
        to_batch_csv(line(2, quantity="many"), line(3))
    )
    (inbox / "notes.csv").write_text(to_batch_csv(line(4)))
    job.catch_up()

    (inbox / "sales_batch_[large] 3.csv").write_text(
        to_batch_csv(*map(line, range(20)))
    )
    (inbox / "sales_batch_old.csv").write_text(to_batch_csv(line(5)))
    utime(inbox / "sales_batch_old.csv", (1e9, 1e9))
    crash_and_resume(job)
    expected_counts = {"1": 2, "[2]": 1, "[large] 3": 20, "old": 1}
    assert_same_rows(
        job.read().groupBy("file_name").count(),
        [(f"sales_batch_{name}.csv", count) for name, count in expected_counts.items()],
    )
    assert_same_rows(job.rejected().select("reason"), [("bad_number",)])


def test_feed_documents_are_loaded_into_fact_table_exactly_once(spark, inbox, job_of):
    def write_document(name: str, *sales: dict) -> None:
        (inbox / name).write_text(dumps({"data": sales}, default=str))

    job = job_of(FeedToFact, made_up.star(spark).dimensions["dim_products"])
    write_document("1.json", line(1), line(1, quantity=9), line(2, quantity=0))
    job.catch_up()
    write_document("2.json", line(1, quantity=8), line(2), line(3, quantity=2))
    (inbox / "3.json").write_text('{"data": [')
    crash_and_resume(job)
    assert_same_rows(
        job.read().select("transaction_id", "gross_profit"), [("T1", 4), ("T3", 8)]
    )
    assert_same_rows(
        job.rejected().select("file_name", "reason"), [("3.json", "unreadable")]
    )
