"""The online sales feed: JSON documents of the form ``{status, count, data: [sale, ...]}``."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum
from tillhouse.functions.parsing import parse_text
from tillhouse.operators.joins import union_by_name
from tillhouse.schemas import FEED_RESPONSE_SCHEMA, LONG, SALE_SCHEMA, TEXT, table
from tillhouse.sources.files import InputFolder
from tillhouse.sources.intake import ENTRY_SCHEMA, ingest_entries, to_entries
from tillhouse.storage.tables import (
    materialize,
    read_parquet,
    run_concurrently,
    repartition_if_small,
    write_parquet,
)
from tillhouse.tasks import feed_client

TIMEOUT_SECONDS = 10

_LINEAGE_SCHEMA = table(call_id=LONG, origin=TEXT, position=LONG)
FEED_SALE_SCHEMA = table(_LINEAGE_SCHEMA, SALE_SCHEMA)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_NEXT_JSON_NUMBER = rf'\G((?:[^"\d-]++|{_JSON_STRING})*+)({_JSON_NUMBER})(?!\s*:)'
_OBJECT_START = r"\A[ \t\r\n]*+\{"
_OBJECT_LIKE_STRING = r'([\[,]\s*+")(?=\{|\\u007[bB])'


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's saved feed documents as entries."""
    return parse_documents(InputFolder(spark, folder).bodies())


def ingest_documents(spark: SparkSession, folder: str, report_folder: str) -> DataFrame:
    """Ingest a folder's feed documents as typed sales with ``file_name``, keeping duplicates."""
    ingestion = ingest_entries(read_documents(spark, folder), report_folder)
    return ingestion.accepted().select(*SALE_SCHEMA.names, "file_name")


def parse_documents(
    documents: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse ``(file_name, body)`` documents into entries, preserving ``passthrough_cols``.

    A body that is not a single complete JSON object is rejected as ``unreadable``. Non-object
    elements of ``data`` are skipped.
    """
    envelope = F.col("envelope")
    position = F.col("position")
    # Prepend a null so that position 0 becomes the document-level entry.
    items = F.concat(F.array(F.lit(None)), F.coalesce(envelope["data"], F.array()))
    records = (
        documents.select(
            "file_name", *passthrough_cols, F.col("body").cast("string").alias("body")
        )
        .withColumn("seal", F.md5("body"))
        .withColumn("values", _parse_with_sentinel(F.col("body"), F.col("seal")))
        .withColumn("envelope", _parse_envelope(F.col("values"), F.col("seal")))
        .select(
            "file_name",
            *passthrough_cols,
            F.when(envelope.isNull(), "unreadable").alias("reason"),
            parse_text(envelope["count"], LONG).alias("declared_count"),
            items.alias("items"),
        )
        .select("*", F.posexplode_outer("items").alias("position", "detail"))
        .where((position == 0) | F.col("detail").startswith("{"))
        .withColumns(
            {
                "position": position.cast(LONG),
                "members": F.from_json(
                    "detail", table(**dict.fromkeys(SALE_SCHEMA.names, TEXT))
                ),
            }
        )
    )
    raw_fields = {
        name: F.nullif(F.col("members")[name], F.lit("")) for name in SALE_SCHEMA.names
    }
    return to_entries(records, "api", raw_fields).select(
        *ENTRY_SCHEMA.names, *passthrough_cols
    )


def _parse_with_sentinel(body: Column, sentinel: Column) -> Column:
    """Parse ``[body, sentinel]`` into JSON strings, if it is valid and the body starts as an object.

    Spark ignores anything after the first JSON value, so a sentinel that the body cannot forge is
    appended to detect trailing content. Numbers are quoted because Spark would otherwise convert
    them through a double. Spark also returns strings unquoted, so any string that could be
    mistaken for an object gets a leading space.
    """
    text = F.regexp_replace(body, _NEXT_JSON_NUMBER, '$1"$2"')
    may_need_padding = body.contains('"{') | body.contains(r'"\u007')
    text = F.when(
        may_need_padding, F.regexp_replace(text, _OBJECT_LIKE_STRING, "$1 ")
    ).otherwise(text)
    json_array = F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    return F.when(
        body.rlike(_OBJECT_START),
        F.from_json(json_array, "array<string>", _STRICT_JSON_OPTIONS),
    )


def _parse_envelope(values: Column, sentinel: Column) -> Column:
    """Extract ``count`` and the raw JSON of each ``data`` element, or null if unreadable."""
    fields = F.from_json(F.get(values, 0), "count string, data array<string>")
    return F.when(F.get(values, 1) == sentinel, fields)


def request_feeds(
    calls: DataFrame,
    http_get: feed_client.HttpGet = feed_client.http_get,
    timeout: float = TIMEOUT_SECONDS,
) -> DataFrame:
    """Fetch each call's ``url`` on the executors, without retries, and materialize the responses.

    Adds ``http_status``, ``wait_ms`` and ``body``, which are null if no response was received.
    """
    fetch_responses = partial(feed_client.answer_calls, http_get, timeout)
    responses = repartition_if_small(calls).mapInArrow(
        fetch_responses, table(calls.schema, FEED_RESPONSE_SCHEMA)
    )
    return materialize(responses, "feed-answers")


def ingest_feed_responses(
    calls: DataFrame,
    documents: DataFrame,
    folder: str,
    timeout: float = TIMEOUT_SECONDS,
) -> DataFrame:
    """Write ``feed_sales`` to a folder, falling back to saved documents for failed calls.

    A call's ``origin`` is ``live`` if it returned HTTP 200 and a complete JSON object within the
    timeout, even one with no sales. Otherwise it is ``fallback`` if ``documents`` contains its
    ``fallback_file``, else ``none``. Malformed records go to ``feed_rejects``. Returns a summary
    per call. Each saved document is parsed and aggregated once, however many calls share it.
    """
    is_success = (F.col("http_status") == 200) & (F.col("wait_ms") <= timeout * 1000)
    responses = calls.where(is_success).select(
        "call_id", F.col("url").alias("file_name"), "body"
    )
    fallback_names = calls.select(F.col("fallback_file").alias("file_name")).distinct()
    fallback_docs = repartition_if_small(documents.select("file_name", "body")).join(
        fallback_names, "file_name", "left_semi"
    )
    live_entries, saved_entries = run_concurrently(
        calls.sparkSession,
        [
            partial(
                materialize,
                parse_documents(repartition_if_small(responses), ["call_id"]),
                "live-entries",
            ),
            partial(materialize, parse_documents(fallback_docs), "saved-entries"),
        ],
    )
    saved_entries = saved_entries.withColumnRenamed("file_name", "fallback_file")
    live_entries = live_entries.where(
        (F.col("position") > 0) | F.col("reason").isNull()
    )
    failed_calls = calls.select("call_id", "fallback_file").join(
        live_entries.where(F.col("position") == 0), "call_id", "left_anti"
    )

    fallback_entries = failed_calls.join(saved_entries, "fallback_file").withColumn(
        "origin", F.lit("fallback")
    )
    records = union_by_name(
        [live_entries.withColumn("origin", F.lit("live")), fallback_entries]
    ).where("position > 0")
    outputs = {
        "feed_sales": records.where(F.col("reason").isNull()).select(
            FEED_SALE_SCHEMA.names
        ),
        "feed_rejects": records.dropna(subset="reason").select(
            *_LINEAGE_SCHEMA.names, "reason", "detail"
        ),
    }
    writes = [
        partial(write_parquet, df, f"{folder}/{name}") for name, df in outputs.items()
    ]
    run_concurrently(calls.sparkSession, writes)

    fallback_summary = failed_calls.join(
        _summarize_entries(saved_entries, "fallback_file", "fallback"),
        "fallback_file",
        "left",
    )
    fallback_summary = fallback_summary.fillna(
        {"origin": "none", "accepted": 0, "rejected": 0}
    )
    return _summarize_entries(live_entries, "call_id", "live").unionByName(
        fallback_summary.drop("fallback_file")
    )


def read_feed_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sales that :func:`ingest_feed_responses` wrote to a folder."""
    return read_parquet(spark, f"{folder}/feed_sales", FEED_SALE_SCHEMA)


def _summarize_entries(entries: DataFrame, key: str, origin: str) -> DataFrame:
    is_record = F.col("position") > 0
    is_accepted = is_record & F.col("reason").isNull()
    return entries.groupBy(key).agg(
        F.lit(origin).alias("origin"),
        F.count_if(is_accepted).alias("accepted"),
        F.count_if(is_record & ~is_accepted).alias("rejected"),
        money_sum(F.when(is_accepted, F.col("total_amount"))).alias("total_amount"),
        F.max(F.when(is_accepted, F.col("transaction_timestamp"))).alias("last_sale"),
    )
