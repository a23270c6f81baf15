"""Data quality checks over a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.dataset import Dataset
from tillhouse.functions.dates import date_literal
from tillhouse.operators.dedup import DELIVERY_ORDER, first_copies
from tillhouse.operators.fact import price_valid_sales, with_costs
from tillhouse.operators.joins import union_by_name
from tillhouse.quality import columns, gate, health, reconcile, spellings
from tillhouse.schemas import CUSTOMERS_SCHEMA, PRODUCTS_SCHEMA, SALE_SCHEMA


def quality_check_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six processed tables, validate the stored output and report an overall result."""
    return gate.quality_report(Dataset(spark, data_dir).processed())


def dq_thresholds(
    spark: SparkSession,
    data_dir: str,
    min_rows: int = columns.MIN_ROWS,
    max_null_rate: float = columns.MAX_NULL_RATE,
) -> DataFrame:
    """Check fact and dimension row counts and null rates against their thresholds."""
    dataset = Dataset(spark, data_dir)
    fact = dataset.fact().select(*health.NULL_CHECKED_COLUMNS)
    return columns.check_null_rates(
        {"fact_sales": fact, **dataset.dimensions()}, min_rows, max_null_rate
    )


def dq_schema_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each NOT NULL, length and precision constraint in the warehouse."""
    return columns.check_constraints(Dataset(spark, data_dir).star().tables())


def dq_misspelt_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan IDs that differ from a dimension key only in case or whitespace."""
    dataset = Dataset(spark, data_dir)
    return spellings.find_misspelt_ids(dataset.sales(), dataset.dimensions())


def dq_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split a payment method, channel or category in reports."""
    fact = Dataset(spark, data_dir).fact()
    return spellings.find_label_variants(
        fact, ["payment_method", "sales_channel", "category"]
    )


def dq_profit_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table and verify, per month, that stored profit equals revenue minus cost."""
    dataset = Dataset(spark, data_dir)
    stored_fact = dataset.empty_processed_folder().write("fact_sales", dataset.fact())
    return reconcile.check_profit_integrity(stored_fact)


def dq_amount_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose point-of-sale total differs from the recomputed revenue."""
    return reconcile.find_amount_mismatches(Dataset(spark, data_dir).delivered_sales())


def dq_stale_summary(
    spark: SparkSession, data_dir: str, built_on: date = date(2025, 9, 1)
) -> DataFrame:
    """Find daily aggregates made stale by batches delivered on or after ``built_on``."""
    dataset = Dataset(spark, data_dir)
    prior_batches = dataset.table("sales_batches").where(
        F.col("delivered_on") < date_literal(built_on)
    )
    stored_totals = reconcile.compute_control_totals(
        price_valid_sales(first_copies(prior_batches))
    )
    return reconcile.find_stale_groups(
        stored_totals, reconcile.compute_control_totals(dataset.sales())
    )


def dq_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales that pass the quality gate and return the quarantined ones."""
    dataset = Dataset(spark, data_dir)
    fact_with_lineage = with_costs(
        dataset.delivered_sales(), dataset.table("dim_products")
    )
    quarantine = gate.publish_with_quarantine(
        fact_with_lineage, dataset.empty_processed_folder()
    )
    revenue = F.col("calculated_total").alias("revenue")
    return quarantine.select(
        "transaction_id", *DELIVERY_ORDER, "store_id", "product_id", revenue, "reasons"
    )


def dq_store_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive days on which a store reported no sales while other stores did."""
    dataset = Dataset(spark, data_dir)
    return reconcile.find_feed_gaps(dataset.sales(), dataset.table("dim_stores"))
