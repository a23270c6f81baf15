"""Tests for raw file ingestion. All file contents, including malformed records, are synthetic."""

import io
import json
from urllib import request

import pytest
from pyspark.sql import functions as F

from tests.support import made_up
from tests.support.compare import assert_same_rows
from tests.support.made_up import to_batch_csv, line
from tillhouse.schemas import DIMENSION_SCHEMAS, SALE_SCHEMA
from tillhouse.sources import feed
from tillhouse.sources.batches import ingest_batches
from tillhouse.sources.dimensions import find_dimension_files, ingest_dimensions
from tillhouse.sources.files import InputFolder, save_files
from tillhouse.sources.intake import ParsedEntries
from tillhouse.tasks import feed_client

UPLOAD_HEADER = [
    "id",
    "Order_ID",
    "date",
    "store",
    "cust_id",
    "sku",
    " Quantity ",
    "price",
]


def test_batch_ingestion_aligns_columns_by_name_and_records_counts_and_rejects(
    spark, tmp_path
):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    (raw_dir / "sales_batch_1.csv").write_text(
        to_batch_csv(line(1), line(2, quantity="many"))
    )
    (raw_dir / "sales_batch_2.csv").write_text(
        "quantity,extra,transaction_id\n7,x,T1\n8,x,T2\n9\n"
    )
    (raw_dir / "sales_batch_3.csv").write_text("")
    (raw_dir / "other.csv").write_text(to_batch_csv(line(3)))

    sales = ingest_batches(spark, str(raw_dir), str(tmp_path))
    assert_same_rows(sales.select("transaction_id", "quantity"), [("T1", 1), ("T2", 8)])
    files = spark.read.parquet(str(tmp_path / "files"))
    assert_same_rows(files.select("records", "accepted"), [(2, 1), (3, 2), (0, 0)])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "rejects")).select(
            "file_name", "position", "reason"
        ),
        [("sales_batch_1.csv", 2, "bad_number"), ("sales_batch_2.csv", 3, "bad_shape")],
    )


@pytest.mark.parametrize("ingest", [ingest_batches, feed.ingest_documents])
def test_missing_input_returns_empty_dataframe_with_schema(spark, tmp_path, ingest):
    sales = ingest(spark, str(tmp_path / "absent"), str(tmp_path))
    assert sales.isEmpty()
    assert sales.drop("file_name").schema == SALE_SCHEMA


def test_json_parsing_preserves_numeric_precision(spark, tmp_path):
    sale = '{"transaction_id": 1.50, "unit_price": 1.0049999999999999999, "store_id": "no. \\"7"}'
    (tmp_path / "feed.json").write_text(f'{{"data": [{sale}]}}')
    sales = ParsedEntries(feed.read_documents(spark, str(tmp_path))).accepted()
    actual = sales.select("transaction_id", "unit_price", "store_id")
    assert_same_rows(actual, [("1.50", 1, 'no. "7')])


SALE_JSON = '{"transaction_id": "{T1"}'
JSON_DOCUMENT = f'{{"data": [{SALE_JSON}]}}'
INVALID_JSON_DOCUMENTS = [
    json.dumps(JSON_DOCUMENT),
    f"[{JSON_DOCUMENT}]",
    JSON_DOCUMENT[:-1],
    *(
        JSON_DOCUMENT + suffix
        for suffix in (
            " text",
            "]",
            ', "more"]',
            '],"x":[1',
            f",{JSON_DOCUMENT}",
            JSON_DOCUMENT,
        )
    ),
]


def test_only_json_objects_are_accepted_as_documents_and_sales(spark):
    non_objects = [
        json.dumps(SALE_JSON),
        '"{oops"',
        '"\\u007b}"',
        f"[{SALE_JSON}]",
        "1",
        "null",
    ]
    mixed = f'\n {{"data": [{", ".join([*non_objects, SALE_JSON])}]}}\n'
    bodies = [*INVALID_JSON_DOCUMENTS, mixed, json.dumps({"data": f"[{SALE_JSON}]"})]
    documents = spark.createDataFrame(
        [(body, body) for body in bodies], "file_name string, body string"
    )
    parsed = ParsedEntries(feed.parse_documents(documents))
    assert_same_rows(
        parsed.accepted().select("file_name", "transaction_id"), [(mixed, "{T1")]
    )
    assert_same_rows(
        parsed.rejected().select("file_name", "reason"),
        [(body, "unreadable") for body in INVALID_JSON_DOCUMENTS],
    )


def test_uses_fallback_when_response_is_not_a_single_json_object(spark, tmp_path):
    ok_response = {
        "url": "u",
        "http_status": 200,
        "wait_ms": 1,
        "fallback_file": "saved",
    }
    calls = [
        ok_response | {"call_id": i, "body": body}
        for i, body in enumerate(INVALID_JSON_DOCUMENTS)
    ]
    fallbacks = made_up.make_raw_df(
        spark, "api_documents", [{"file_name": "saved", "body": JSON_DOCUMENT}]
    )
    outcomes = feed.ingest_feed_responses(
        made_up.make_raw_df(spark, "api_calls", calls), fallbacks, str(tmp_path)
    )
    assert_same_rows(
        outcomes.select("origin", "accepted"), [("fallback", 1)] * len(calls)
    )


def test_save_files_prevents_path_traversal_and_preserves_names(spark, tmp_path):
    names = ["../out.csv", "_hidden", ".dot", "a+b %41:é", "x._COPYING_", "[a]*?"]
    files = spark.createDataFrame(
        [(name, name) for name in names], "file_name string, body string"
    )
    assert save_files(files, str(tmp_path / "in box")) == len(names)
    assert [path.name for path in tmp_path.iterdir()] == ["in box"]
    bodies = InputFolder(spark, str(tmp_path / "in box")).bodies()
    assert_same_rows(bodies.select("file_name", F.col("body").cast("string")), files)


def test_missing_dimension_file_error_includes_file_name(spark, tmp_path):
    (tmp_path / "dim_stores.csv").touch()
    (tmp_path / "dim_customers.csv").touch()
    with pytest.raises(FileNotFoundError, match="dim_products.csv"):
        find_dimension_files(spark, str(tmp_path))


@pytest.mark.parametrize("row", ["S1,Hub,Avon,Coast,large,2020-01-01", "S1,Hub"])
def test_malformed_dimension_row_fails_the_job(spark, tmp_path, row):
    path = tmp_path / "dim_stores.csv"
    path.write_text(f"{','.join(DIMENSION_SCHEMAS['dim_stores'].names)}\n{row}\n")
    with pytest.raises(Exception, match="Not a row of dim_stores"):
        ingest_dimensions(spark, {"dim_stores": str(path)})


def test_failed_requests_fall_back_without_affecting_other_requests(spark, tmp_path):
    def fake_get(url: str, timeout: float) -> tuple[int, str]:
        if url == "slow":
            raise TimeoutError(timeout)
        return int(url), json.dumps({"data": [{"transaction_id": "live"}]})

    calls = spark.createDataFrame(
        [
            (1, "200", "saved"),
            (2, "503", "saved"),
            (3, "slow", "saved"),
            (4, "slow", "gone"),
        ],
        "call_id long, url string, fallback_file string",
    )
    fallbacks = [
        {
            "file_name": "saved",
            "body": json.dumps({"data": [{"transaction_id": "old"}]}),
        }
    ]
    outcomes = feed.ingest_feed_responses(
        feed.request_feeds(calls, fake_get),
        made_up.make_raw_df(spark, "api_documents", fallbacks),
        str(tmp_path),
    )
    assert outcomes.where("call_id = 4").first().origin == "none"
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/feed_sales").select(
            "call_id", "origin", "transaction_id"
        ),
        [(1, "live", "live"), (2, "fallback", "old"), (3, "fallback", "old")],
    )


def test_http_client_enforces_timeout_and_rejects_non_http_urls(monkeypatch):
    class FakeResponse(io.BytesIO):
        status = 200

    monkeypatch.setattr(
        request, "urlopen", lambda url, timeout: FakeResponse("{é}".encode())
    )
    assert feed_client.http_get("https://feed.example", 10) == (200, "{é}")
    with pytest.raises(TimeoutError):
        feed_client.http_get("https://feed.example", -1)
    with pytest.raises(ValueError):
        feed_client.http_get("file:///some/file", 10)
