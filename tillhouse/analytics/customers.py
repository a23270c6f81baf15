"""Customer purchase analytics: RFM scores, cohort retention and channel transitions.

A shared account can hold a large share of all sales. To limit skew, each analysis pre-aggregates
before partitioning by customer, so a customer's rows in a task are bounded by the number of days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    has_timestamp,
    month_index,
    month_start,
    local_epoch_micros,
)
from tillhouse.functions.labels import label
from tillhouse.functions.money import money_sum, coalesce_zero
from tillhouse.operators.ranks import rank_distinct_values
from tillhouse.storage.tables import materialize

NUM_SCORE_BUCKETS = 5
_MICROS_PER_DAY = MICROS_PER_SECOND * SECONDS_PER_DAY


def filter_customer_sales(sales: DataFrame) -> DataFrame:
    """Keep sales with a timestamp and a customer ID, even if the ID is not in the dimension."""
    return sales.where(has_timestamp() & F.col("customer_id").isNotNull())


def compute_rfm_values(sales: DataFrame) -> DataFrame:
    """Return each customer's days since last purchase, distinct purchase days and total spend."""
    totals = (
        filter_customer_sales(sales)
        .groupBy("customer_id")
        .agg(
            F.max("sale_date").alias("last_sale"),
            F.count_distinct("sale_date").alias("frequency"),
            coalesce_zero(F.sum("calculated_total")).alias("monetary"),
        )
    )
    customers = materialize(totals, "customer-totals")
    recency = F.datediff(customers.select(F.max("last_sale")).scalar(), "last_sale")
    return customers.select(
        "customer_id", recency.alias("recency_days"), "frequency", "monetary"
    )


def compute_rfm_scores(sales: DataFrame) -> DataFrame:
    """Add exact quintile scores (1 to 5) to :func:`compute_rfm_values`. Ties get the same score.

    Only the twelve quintile boundaries are applied back to the customer rows.
    """
    customers = compute_rfm_values(sales)
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    values = customers.withColumns(metrics).unpivot([], list(metrics), "merit", "value")
    quintiles = (
        rank_distinct_values(values, ["merit"], "value")
        .groupBy(
            "merit", F.expr(f"{NUM_SCORE_BUCKETS} * below div total").alias("quintile")
        )
        .agg(F.min("value").alias("lowest"))
        .collect()
    )

    def score_metric(metric: str) -> Column:
        quintiles_reached = (
            F.when(metrics[metric] >= lower_bound, quintile)
            for name, quintile, lower_bound in quintiles
            if name == metric
        )
        return 1 + F.array_max(F.array(F.lit(0), *quintiles_reached))

    return customers.withColumns({metric: score_metric(metric) for metric in metrics})


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    first_month = F.min("month_start").over(Window.partitionBy("customer_id"))
    months_since = month_index("month_start") - month_index("cohort_month")
    # Every customer is active in their first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        filter_customer_sales(sales)
        .groupBy("customer_id", month_start())
        .agg(money_sum("calculated_total").alias("revenue"))
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("active_customers"),
            money_sum("revenue").alias("revenue"),
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            (F.col("active_customers") / cohort_size).alias("retention"),
            "revenue",
        )
    )


def compute_channel_transitions(sales: DataFrame) -> DataFrame:
    """Count channel transitions between consecutive purchases, with the average gap in days."""
    gap_days = (F.col("moment") - F.col("previous.moment")) / _MICROS_PER_DAY
    from_channel = F.col("previous.last_channel").alias("from_channel")
    total_transitions = F.sum(F.count("*")).over(Window.partitionBy("from_channel"))
    return (
        _with_previous_purchase(_aggregate_purchases(sales))
        .select("*", from_channel, F.col("first_channel").alias("to_channel"))
        .where(F.col("previous").isNotNull())
        .groupBy("from_channel", "to_channel")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("customer_id").alias("customers"),
            (F.count("*") / total_transitions).alias("share"),
            F.avg(gap_days).alias("avg_gap_days"),
        )
    )


def _aggregate_purchases(sales: DataFrame) -> DataFrame:
    """Group by customer and timestamp, keeping the first and last channel by transaction ID."""
    sale = F.struct("transaction_id", label("sales_channel"))
    epoch_micros = local_epoch_micros(F.col("transaction_timestamp")).alias("moment")
    return (
        filter_customer_sales(sales)
        .groupBy("customer_id", "sale_date", epoch_micros)
        .agg(
            F.min(sale)["sales_channel"].alias("first_channel"),
            F.max(sale)["sales_channel"].alias("last_channel"),
        )
    )


def _with_previous_purchase(purchases: DataFrame) -> DataFrame:
    """Add the customer's ``previous`` purchase.

    The lag is computed within each day first. To limit skew, only each day's first and last
    purchases go into the window partition that spans all of the customer's days.
    """
    purchase = F.struct("moment", "last_channel")
    day_window = Window.partitionBy("customer_id", "sale_date").orderBy("moment")
    is_interior = (
        F.lag("moment").over(day_window).isNotNull()
        & F.lead("moment").over(day_window).isNotNull()
    )
    cross_day_window = Window.partitionBy("customer_id", "inner_day").orderBy("moment")
    return purchases.withColumns(
        {
            "previous": F.lag(purchase).over(day_window),
            "inner_day": F.when(is_interior, F.col("sale_date")),
        }
    ).withColumn(
        "previous", F.coalesce("previous", F.lag(purchase).over(cross_day_window))
    )
