"""Tests for shuffle, spill and file-size optimizations, using synthetic tables treated as large."""

import csv
import gzip
import re
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tests.support import made_up
from tests.support.compare import assert_same_rows
from tests.test_query_plans import get_query_plan
from tillhouse.analytics.baskets import find_frequent_pairs
from tillhouse.dataset import Dataset
from tillhouse.incremental.dimensions import restate_costs
from tillhouse.models.recommendations import recommend
from tillhouse.operators import sieve
from tillhouse.operators.dedup import first_copies
from tillhouse.plans.bi_export import export_model
from tillhouse.quality.queries import dq_quarantine
from tillhouse.schemas import FACT_SCHEMA
from tillhouse.session import SMALL_TASK_BYTES, setting, small_tasks
from tillhouse.sources.batches import ingest_batches
from tillhouse.storage import tables
from tillhouse.storage.processed import ProcessedFolder
from tillhouse.warehouse import diff

SCAN_SIZE_KEY = "spark.sql.files.maxPartitionBytes"
SMALL_SCAN_SIZE = str(SMALL_TASK_BYTES[SCAN_SIZE_KEY])


class RecordedWrite(NamedTuple):
    path: str
    plan: str
    scan_size: str


@pytest.fixture(autouse=True)
def as_if_large(monkeypatch) -> None:
    monkeypatch.setattr(tables, "LARGE_TABLE_BYTES", 0)
    monkeypatch.setattr(tables, "MIN_ROWS_PER_FILE", 1)


@pytest.fixture
def writes(monkeypatch) -> list[RecordedWrite]:
    """Record the path, query plan and scan partition size of every Parquet write."""
    original_parquet = DataFrameWriter.parquet
    recorded_writes = []

    def record_write(writer, path):
        recorded_writes.append(
            RecordedWrite(
                path, get_query_plan(writer._df), writer._spark.conf.get(SCAN_SIZE_KEY)
            )
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return recorded_writes


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> Dataset:
    """Build four sales: T0 is duplicated, T2 has no timestamp, T3 has no store and one has no ID."""
    line_overrides = [
        {},
        {"transaction_id": "T0", "quantity": 2},
        {"transaction_timestamp": None},
        {"store_id": None, "transaction_timestamp": datetime(2024, 5, 1)},
        {"transaction_id": None},
        {"quantity": 0},
    ]
    raw_tables = {name: [row] for name, row in made_up.DEFAULT_DIMENSION_ROWS.items()}
    raw_tables["sales_batches"] = [
        made_up.line(i, **overrides) for i, overrides in enumerate(line_overrides)
    ]
    return Dataset(
        spark, made_up.write_raw_tables(tmp_path_factory.mktemp("raw"), raw_tables)
    )


def filter_writes_by_table(
    writes: list[RecordedWrite], table_name: str
) -> Iterator[RecordedWrite]:
    return (write for write in writes if re.search(f"/{table_name}(-|$)", write.path))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    df = spark.range(20_000)
    keys_df = spark.range(0, 20_000, 20)
    matched_df, unmatched_df = sieve.build_bloom_filter(keys_df).split(df)
    assert unmatched_df.where("id % 20 = 0").isEmpty()
    assert 20_000 - unmatched_df.count() == matched_df.count() < 1500

    monkeypatch.setattr(sieve, "MAX_WORDS", 2)
    saturated_filter = sieve.build_bloom_filter(keys_df)
    assert saturated_filter.words.count() == 2
    assert saturated_filter.split(keys_df)[1].isEmpty()


def test_task_sizes_are_only_lowered_and_restored_after_last_context_exits(spark):
    with setting(spark, SCAN_SIZE_KEY, "1m"), small_tasks(spark):
        assert spark.conf.get(SCAN_SIZE_KEY) == "1m"
    with ExitStack() as stack:
        with small_tasks(spark):
            stack.enter_context(small_tasks(spark))
        assert spark.conf.get(SCAN_SIZE_KEY) == SMALL_SCAN_SIZE
    assert not any(spark.conf.get(conf_key, None) for conf_key in SMALL_TASK_BYTES)


def test_release_diff_hashes_distinguish_nulls_and_similar_strings(spark, writes):
    def make_stores_df(*rows: tuple) -> DataFrame:
        columns = ["store_id", "city", "region"]
        return made_up.make_raw_df(
            spark, "dim_stores", [dict(zip(columns, row)) for row in rows]
        )

    common_rows = [("same", "a", "b"), ("twice", "a", "b")]
    live_df = make_stores_df(
        *common_rows, (None, "a", None), ("cut", "ab", "c"), ("empty", None), ("old",)
    )
    changed_rows = [
        (None, None, "a"),
        ("cut", "a", "bc"),
        ("empty", ""),
        ("twice", "A", "b"),
    ]
    staged_df = make_stores_df(*common_rows, *changed_rows)
    expected = [
        ('{"store_id":null}', "changed", ["city", "region"]),
        ('{"store_id":"cut"}', "changed", ["city", "region"]),
        ('{"store_id":"empty"}', "changed", ["city"]),
        ('{"store_id":"twice"}', "changed", ["city"]),
        ('{"store_id":"old"}', "removed", None),
    ]
    assert_same_rows(
        diff._differences("dim_stores", live_df, staged_df).drop("table_name"), expected
    )
    [keys_write] = filter_writes_by_table(writes, "differing-keys")
    keys_df = spark.read.parquet(keys_write.path).drop("kind")
    assert_same_rows(keys_df, [(None,), ("cut",), ("empty",), ("twice",), ("old",)])


def test_changed_keys_are_written_only_once(data, writes):
    stores_df = data.table("dim_stores")
    diff_df = diff._differences(
        "dim_stores", stores_df, stores_df.withColumn("city", F.lit("moved"))
    )
    assert_same_rows(diff_df.select("kind", "columns"), [("changed", ["city"])])
    assert not list(filter_writes_by_table(writes, "key-hashes"))


def test_diff_without_changed_rows_uses_single_scan(data):
    stores_df = data.table("dim_stores")
    staged_df = stores_df.union(stores_df.withColumn("store_id", F.lit("new")))
    diff_df = diff._differences("dim_stores", stores_df, staged_df)
    assert get_query_plan(diff_df).count("FileScan") == 1
    assert_same_rows(diff_df, [("dim_stores", '{"store_id":"new"}', "added", None)])


def test_reused_deduplication_ranks_once_and_scans_once_per_use(spark, data, writes):
    deduplicated_df = first_copies(data.table("sales_batches"), reused=True)
    with setting(spark, "spark.sql.maxMetadataStringLength", 1000):
        plan = get_query_plan(deduplicated_df)
    assert plan.count("sales_batches.parquet") == 1 and "hashpartitioning" not in plan
    assert [write.scan_size for write in writes if "/first-copies-" in write.path] == [
        SMALL_SCAN_SIZE
    ]
    expected = [(None, 1), ("T0", 1), ("T2", 1), ("T3", 1), ("T5", 0)]
    assert_same_rows(deduplicated_df.select("transaction_id", "quantity"), expected)


def is_rebalanced(write: RecordedWrite) -> bool:
    return "REBALANCE" in write.plan


def test_large_fact_table_is_rebalanced_by_month_only_to_avoid_small_files(
    spark, data, writes, monkeypatch, tmp_path
):
    processed = ProcessedFolder(spark, str(tmp_path))
    fact_df = data.fact()
    expected = fact_df.collect()
    assert_same_rows(processed.write("fact_sales", fact_df), expected)
    monkeypatch.setattr(tables, "MIN_ROWS_PER_FILE", 3)
    assert_same_rows(processed.write("fact_sales", fact_df), expected)
    fact_writes = [
        (is_rebalanced(write), write.scan_size)
        for write in filter_writes_by_table(writes, "fact_sales")
    ]
    assert fact_writes == [(False, SMALL_SCAN_SIZE), (True, SMALL_SCAN_SIZE)]


def get_compression_codecs(table_dir: Path) -> set[str]:
    return {path.suffixes[-2] for path in table_dir.rglob("*.parquet")}


def test_batch_ingestion_deduplicates_with_bloom_filter(spark, tmp_path):
    lines = [made_up.line(0), made_up.line(1), made_up.line(0, quantity=2)]
    (tmp_path / "sales_batch_1.csv").write_text(made_up.to_batch_csv(*lines))
    deduplicated_df = ingest_batches(spark, str(tmp_path), str(tmp_path / "report"))
    assert "Union" in get_query_plan(deduplicated_df)
    assert_same_rows(
        deduplicated_df.select("transaction_id", "quantity"), [("T0", 1), ("T1", 1)]
    )


def test_restated_partitions_are_sorted_in_small_tasks(data, writes, tmp_path):
    processed = data.processed()
    cost_update = {
        "row_seq": F.lit(1),
        "cost_price": F.lit(4).cast(FACT_SCHEMA["cost_price"].dataType),
    }
    restate_costs(
        processed, data.table("dim_products").withColumns(cost_update), str(tmp_path)
    )
    scan_sizes = [
        write.scan_size
        for write in writes
        if write.path == processed.path("fact_sales")
    ]
    assert scan_sizes == [SMALL_SCAN_SIZE, SMALL_SCAN_SIZE]
    assert_same_rows(
        processed.read("fact_sales").select("gross_profit"), [(Decimal(6),)] * 4
    )


def test_model_export_is_complete_when_fact_table_is_not_rebalanced(
    spark, data, writes, tmp_path
):
    export_model(data.processed(), str(tmp_path))
    assert not is_rebalanced(next(filter_writes_by_table(writes, "fact_sales")))
    exported_df = tables.read_csv(spark, f"{tmp_path}/fact_sales", FACT_SCHEMA)
    assert_same_rows(
        exported_df.select("transaction_id"), [(None,), ("T0",), ("T2",), ("T3",)]
    )


def test_preference_aggregation_reuses_customer_partitioning(spark, writes):
    pairs = [(f"C{n}", f"P{(n + offset) % 8}") for n in range(8) for offset in range(3)]
    sales_df = made_up.sales(
        spark,
        *(
            {"customer_id": customer, "product_id": product}
            for customer, product in pairs
        ),
    )
    products_df = made_up.make_raw_df(
        spark, "dim_products", [{"product_id": f"P{n}"} for n in range(8)]
    )
    assert recommend(sales_df, products_df, date(2025, 1, 1)).count() == 8 * 5
    plans = [write.plan for write in filter_writes_by_table(writes, "tastes")]
    assert plans and all("REPARTITION_BY_COL" in plan for plan in plans)
    assert not re.search(
        r"hashpartitioning\(customer_id.*ENSURE_REQUIREMENTS", "".join(plans)
    )


def test_baskets_are_built_in_small_tasks(spark, writes):
    items = (
        {"customer_id": customer, "product_id": product}
        for customer in "xy"
        for product in "ab"
    )
    assert_same_rows(
        find_frequent_pairs(made_up.sales(spark, *items)),
        [("a", "b", 2, 2, 2, 1.0, 1.0)],
    )
    assert {write.scan_size for write in writes} == {SMALL_SCAN_SIZE}


def test_sales_passing_quality_checks_are_published_in_small_tasks(spark, data, writes):
    quarantined_df = dq_quarantine(spark, data.folder).select(
        "transaction_id", "reasons"
    )
    assert_same_rows(
        quarantined_df, [(None, ["null_transaction_id"]), ("T3", ["null_store_id"])]
    )
    assert "Union" in next(filter_writes_by_table(writes, "unchecked-sales")).plan
    assert (
        next(filter_writes_by_table(writes, "fact_sales")).scan_size == SMALL_SCAN_SIZE
    )


def make_unsorted_sales() -> list[dict]:
    """Build one month of sales for two products, sorted by neither product nor quantity."""
    return [
        {
            "transaction_timestamp": datetime(2024, 5, day),
            "product_id": product,
            "quantity": quantity,
        }
        for day, (product, quantity) in enumerate(
            [("P2", 1), ("P1", 2), ("P2", 1), ("P1", 1)], 1
        )
    ]


def read_row_order(table_dir: Path) -> list[tuple]:
    [file] = table_dir.rglob("month=5/*.parquet")
    sales = pq.ParquetFile(file).read().to_pylist()
    return [(sale["product_id"], sale["quantity"]) for sale in sales]


def test_large_tables_are_exported_as_equivalent_gzipped_csv(
    data, monkeypatch, tmp_path
):
    def read_exported_rows(
        export_dir: str, pattern: str, decompress=bytes
    ) -> list[list[str]]:
        records = []
        for part_file in (tmp_path / export_dir / "fact_sales").glob(pattern):
            header, *rows = csv.reader(
                decompress(part_file.read_bytes()).decode().splitlines()
            )
            assert header == FACT_SCHEMA.names
            records += rows
        return sorted(records)

    processed = data.processed()
    export_model(processed, str(tmp_path / "large"))
    export_model(processed, str(tmp_path / "plain"), plain=True)
    monkeypatch.setattr(tables, "LARGE_TABLE_BYTES", 2**20)
    export_model(processed, str(tmp_path / "small"))
    decompressed_rows = read_exported_rows("large", "*.csv.gz", gzip.decompress)
    assert len(decompressed_rows) == 4 and not read_exported_rows("large", "*.csv")
    assert (
        decompressed_rows
        == read_exported_rows("plain", "*.csv")
        == read_exported_rows("small", "*.csv")
    )


def test_sales_are_deduplicated_in_small_tasks_before_quality_checks(
    spark, data, writes
):
    assert dq_quarantine(spark, data.folder).count() == 2
    assert [
        write.scan_size for write in filter_writes_by_table(writes, "unchecked-sales")
    ] == [SMALL_SCAN_SIZE]
