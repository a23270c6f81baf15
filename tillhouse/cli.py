"""The command line. Each command is a function below; its exit status is 1 if a check failed."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from datetime import date
from functools import partial
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import period
from tillhouse.incremental.dimensions import merge_dimension, restate_costs
from tillhouse.incremental.placeholders import add_inferred_members
from tillhouse.incremental.sales import merge_collected_sales, merge_sales
from tillhouse.operators.fact import price_valid_sales
from tillhouse.operators.summaries import collect_distinct_periods
from tillhouse.plans import etl
from tillhouse.plans.bi_export import export_model
from tillhouse.plans.nightly import nightly_refresh
from tillhouse.quality.gate import check_for_publishing
from tillhouse.quality.health import CHECKS, HealthPolicy
from tillhouse.reports.dashboard import published_page
from tillhouse.reports.selections import SELECTION_LISTS, Selection
from tillhouse.schemas import DIMENSION_SCHEMAS
from tillhouse.session import build_session
from tillhouse.sources.batches import ingest_batches
from tillhouse.sources.feed import ingest_feed_responses, read_feed_sales, request_feeds
from tillhouse.sources.files import InputFolder
from tillhouse.storage.processed import ProcessedFolder
from tillhouse.storage.tables import write_parquet
from tillhouse.streaming.aggregates import SlidingRevenue, SummaryRefresh
from tillhouse.streaming.intake import BatchGate, FeedToFact, FirstCopies, LandingFolder
from tillhouse.streaming.visits import CustomerVisits
from tillhouse.warehouse.base import StagedWarehouse, new_name
from tillhouse.warehouse.catalog import ReleasedWarehouse
from tillhouse.warehouse.database import DatabaseWarehouse
from tillhouse.warehouse.diff import compare_releases

QUERY_PACKAGES = (
    "sources",
    "operators",
    "quality",
    "warehouse",
    "plans",
    "incremental",
    "reports",
    "analytics",
    "models",
)

# Each streaming job, followed by the dimension that it needs, if any.
STREAMS = {
    "landing": (LandingFolder,),
    "feed": (FeedToFact, "dim_products"),
    "dedup": (FirstCopies,),
    "gate": (BatchGate,),
    "summaries": (SummaryRefresh, "dim_products"),
    "sliding": (SlidingRevenue, "dim_stores"),
    "visits": (CustomerVisits,),
}


def build(spark: SparkSession, args: Namespace) -> None:
    """Build the six processed tables from folders of raw files."""
    run = etl.build_as_csv if args.csv else etl.build_partitioned
    print(json.dumps(run(spark, _get_raw_folders(args), args.processed).rows))


def check(spark: SparkSession, args: Namespace) -> bool:
    """Check the processed tables, and fail if they may not be published."""
    findings = check_for_publishing(
        ProcessedFolder(spark, args.processed), _build_health_policy(args)
    )
    print(
        json.dumps(
            {
                "passed": findings.passed,
                "warnings": findings.warnings,
                **asdict(findings),
            }
        )
    )
    return findings.passed


def load(spark: SparkSession, args: Namespace) -> None:
    """Replace the warehouse's tables by the processed ones, and publish the views."""
    print(
        json.dumps(
            _create_warehouse(spark, args).load(ProcessedFolder(spark, args.processed))
        )
    )


def stage(spark: SparkSession, args: Namespace) -> None:
    """Store the processed tables as an unpublished release, and compare it with the live one."""
    warehouse = ReleasedWarehouse(spark, args.database)
    release = new_name("staged")
    staged = warehouse.stage_all(release, ProcessedFolder(spark, args.processed))
    if live := warehouse.live_release():
        compare_releases(warehouse, live, release, args.report).show(truncate=False)
    print(json.dumps({"release": release, **staged}))


def publish(spark: SparkSession, args: Namespace) -> None:
    """Switch the readers of a catalog database to a staged release, or back to an earlier one."""
    ReleasedWarehouse(spark, args.database).publish(args.release)


def nightly(spark: SparkSession, args: Namespace) -> bool:
    """Build, check and load. Give the same run folder again to retry a run that stopped."""
    rebuild = partial(etl.build, _get_raw_folders(args))
    warehouse = _create_warehouse(spark, args)
    enforce = not args.warn_only
    run = nightly_refresh(
        spark, rebuild, warehouse, args.run_folder, enforce, _build_health_policy(args)
    )
    found = {"issues": run.findings.issues, "warnings": run.findings.warnings}
    print(json.dumps({"published": run.published, **found, **run.loaded}))
    return run.published


def merge_batches(spark: SparkSession, args: Namespace) -> None:
    """Add a folder of new batch files to the processed fact and its summaries."""
    processed = ProcessedFolder(spark, args.processed).for_updating()
    transactions = ingest_batches(spark, args.batches, args.run_folder)
    inserted = merge_sales(processed, transactions, processed.read("dim_products"))
    processed.refresh_summaries(
        collect_distinct_periods(price_valid_sales(transactions), period())
    )
    print(json.dumps({"inserted": inserted}))


def merge_feed(spark: SparkSession, args: Namespace) -> None:
    """Add what fetch-feed collected to the processed tables. The calls also need called_at."""
    processed = ProcessedFolder(spark, args.processed).for_updating()
    calls = spark.read.parquet(args.calls)
    products = processed.read("dim_products")
    inserted = merge_collected_sales(processed, calls, args.collected, products)
    sales = price_valid_sales(read_feed_sales(spark, args.collected))
    processed.refresh_summaries(collect_distinct_periods(sales, period()))
    print(json.dumps({"inserted": inserted}))


def add_placeholders(spark: SparkSession, args: Namespace) -> None:
    """Give every store, product and customer that only the sales know a placeholder."""
    members = add_inferred_members(
        ProcessedFolder(spark, args.processed), args.run_folder
    )
    members.groupBy("dimension", "inferred").count().show()


def reload_dimension(spark: SparkSession, args: Namespace) -> None:
    """Replace a processed dimension by a Parquet delivery, which also has a row_seq column."""
    processed = ProcessedFolder(spark, args.processed)
    delivery = spark.read.parquet(args.delivery)
    if args.dimension == "dim_products":
        restate_costs(processed, delivery, args.run_folder).show()
    else:
        changes = merge_dimension(processed, args.dimension, delivery, args.run_folder)
        changes.groupBy("action").count().show()


def fetch_feed(spark: SparkSession, args: Namespace) -> None:
    """Request the live feed for a Parquet table of call_id, url and fallback_file."""
    calls = spark.read.parquet(args.calls).select("call_id", "url", "fallback_file")
    saved = InputFolder(spark, args.saved_documents).bodies()
    outcomes = ingest_feed_responses(request_feeds(calls), saved, args.output)
    outcomes.groupBy("origin").sum("accepted", "rejected").show()


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over an inbox: until it has caught up, or on and on with --every."""
    kind, *needed = STREAMS[args.job]
    if needed and not args.processed:
        raise SystemExit(
            f"The {args.job} job needs --processed, for {', '.join(needed)}."
        )
    dimensions = [ProcessedFolder(spark, args.processed).read(name) for name in needed]
    job = kind(spark, args.inbox, args.folder, *dimensions)
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        job.catch_up()


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Compute a dashboard page for a selection from the processed tables."""
    selection = Selection(
        **{part.name: getattr(args, part.name) for part in fields(Selection)}
    )
    _write_or_show(
        published_page(ProcessedFolder(spark, args.processed), selection), args.output
    )


def export_bi(spark: SparkSession, args: Namespace) -> None:
    """Export the processed star schema, the daily summary and a calendar for a BI tool."""
    export_model(ProcessedFolder(spark, args.processed), args.output, args.plain)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of raw Parquet tables or over a processed folder."""
    _write_or_show(discover_queries()[args.name](spark, args.data_dir), args.output)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The functions of the ``queries`` modules that take a session and a folder of raw tables."""
    modules = (
        import_module(f"tillhouse.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if "data_dir" in inspect.signature(function).parameters
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    # Without a metastore, a database of the catalog would be gone when the command ends.
    settings = (
        {"spark.sql.catalogImplementation": "hive"}
        if vars(args).get("database")
        else {}
    )
    return 1 if args.run(build_session(settings=settings), args) is False else 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillhouse", description="A retail sales warehouse on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *paths: str) -> ArgumentParser:
        own = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        own.set_defaults(run=run)
        for path in paths:
            own.add_argument(path)
        return own

    building = command(build, "raw", "processed")
    building.add_argument(
        "--csv", action="store_true", help="write the fact as CSV too"
    )
    checking = command(check, "processed")
    loading = command(load, "processed")
    night = command(nightly, "raw", "run_folder")
    night.add_argument(
        "--warn-only", action="store_true", help="publish despite failed checks"
    )
    for checker in (checking, night):
        checker.add_argument("--min-rows", type=int, default=HealthPolicy.min_rows)
        checker.add_argument(
            "--max-null-rate", type=float, default=HealthPolicy.max_null_rate
        )
        checker.add_argument(
            "--block", nargs="+", choices=CHECKS, default=(), help="fail, not warn"
        )
    for reader in (building, night):
        reader.add_argument("--api", help="folder of saved feed documents")
        reader.add_argument(
            "--uploads", help="folder of users' CSV files and workbooks"
        )
    for writer in (loading, night):
        target = writer.add_mutually_exclusive_group(required=True)
        target.add_argument("--database", help="a database of Spark's catalog")
        target.add_argument("--jdbc-url", help="an SQL database")
        writer.add_argument(
            "--jdbc-properties", type=Path, help="JSON file, for user and password"
        )

    command(stage, "processed", "database", "report")
    command(publish, "database", "release")

    command(merge_batches, "batches", "processed", "run_folder")
    command(merge_feed, "calls", "collected", "processed")
    command(add_placeholders, "processed", "run_folder")
    reloading = command(reload_dimension, "delivery", "processed", "run_folder")
    reloading.add_argument("--dimension", choices=DIMENSION_SCHEMAS, required=True)
    command(fetch_feed, "calls", "saved_documents", "output")
    streaming = command(stream, "inbox", "folder")
    streaming.add_argument("--job", choices=STREAMS, required=True)
    streaming.add_argument(
        "--processed", help="processed folder to take dimensions from"
    )
    streaming.add_argument("--every", help="an interval such as '5 minutes'")

    page = command(dashboard, "processed")
    for bound in ("--start-date", "--end-date"):
        page.add_argument(bound, type=date.fromisoformat)
    for labels in SELECTION_LISTS:
        page.add_argument(f"--{labels.replace('_', '-')}", nargs="*")
    exporting = command(export_bi, "processed", "output")
    exporting.add_argument(
        "--plain", action="store_true", help="do not gzip large tables"
    )
    named = command(query)
    named.add_argument(
        "name", choices=discover_queries(), metavar="name", help="%(choices)s"
    )
    named.add_argument("data_dir")
    for report in (page, named):
        report.add_argument(
            "--output", help="new folder to write all rows to, as Parquet"
        )
    return parser


def _get_raw_folders(args: Namespace) -> etl.RawFolders:
    return etl.RawFolders(args.raw, args.api, args.uploads)


def _build_health_policy(args: Namespace) -> HealthPolicy:
    return HealthPolicy(args.min_rows, args.max_null_rate, args.block)


def _create_warehouse(spark: SparkSession, args: Namespace) -> StagedWarehouse:
    if args.database:
        return ReleasedWarehouse(spark, args.database)
    properties = args.jdbc_properties and json.loads(args.jdbc_properties.read_text())
    return DatabaseWarehouse(spark, args.jdbc_url, properties)


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        write_parquet(rows, output, mode="errorifexists")
    else:
        rows.show()
