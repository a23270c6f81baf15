"""Health checks for empty or corrupt builds. They warn unless configured to block publishing."""

from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.operators.joins import union_by_name
from tillhouse.operators.star import StarSchema
from tillhouse.quality import columns, keys, reconcile
from tillhouse.schemas import DIMENSION_KEYS, SALE_SCHEMA
from tillhouse.storage.tables import run_concurrently

CHECKS = ("min_rows", "null_rate", "schema", "foreign_keys", "profit_identity")
# The other fact columns are derived from these and would only report the same nulls again.
NULL_CHECKED_COLUMNS = (
    *SALE_SCHEMA.names,
    "calculated_total",
    "total_cost",
    "gross_profit",
)


@dataclass(frozen=True)
class HealthPolicy:
    """Health check thresholds, and which :data:`CHECKS` block a release instead of warning."""

    min_rows: int = columns.MIN_ROWS
    max_null_rate: float = columns.MAX_NULL_RATE
    blocking: Collection[str] = ()

    def __post_init__(self):
        if unknown := set(self.blocking) - set(CHECKS):
            raise ValueError(f"Unknown checks: {sorted(unknown)}")


@dataclass(frozen=True)
class CheckResult:
    """The outcome of a table check (``pass``, ``warn`` or ``block``) and its failing columns."""

    table_name: str
    check_name: str
    violations: int
    outcome: str
    columns: list[str]


def table_totals(star: StarSchema, **fact_counts: Column) -> dict[str, Row]:
    """Compute the counts for all row-level checks in a single pass per table.

    Fact table counts, including any extra ``fact_counts``, share the monthly profit check's scan.
    """

    def aggregate_table(
        table_name: str, df: DataFrame, agg_exprs: Mapping[str, Column]
    ) -> DataFrame:
        aliased_exprs = (expr.alias(alias) for alias, expr in agg_exprs.items())
        return df.agg(F.lit(table_name).alias("table_name"), *aliased_exprs)

    fact_counts |= columns.violation_count_exprs(
        "fact_sales", star.fact, NULL_CHECKED_COLUMNS
    )
    monthly_totals = reconcile.check_profit_integrity(star.fact, **fact_counts)
    monthly_totals = monthly_totals.withColumnRenamed("violations", "wrong_profits")
    sum_exprs = {
        alias: F.coalesce(F.sum(alias), F.lit(0))
        for alias in ["wrong_profits", *fact_counts]
    }
    dimension_totals = (
        aggregate_table(name, df, columns.violation_count_exprs(name, df, df.columns))
        for name, df in star.dimensions.items()
    )
    totals = union_by_name(
        [aggregate_table("fact_sales", monthly_totals, sum_exprs), *dimension_totals]
    )
    return {row.table_name: row for row in totals.collect()}


def check_health(
    star: StarSchema,
    policy: HealthPolicy = HealthPolicy(),
    totals: Mapping[str, Row] | None = None,
) -> list[CheckResult]:
    """Check row counts, null rates and constraints, plus the fact table's foreign keys and profit.

    ``min_rows`` reports one violation if a table has too few rows, and ``null_rate`` one per column
    above the threshold. The other checks count invalid values or sales. Pass precomputed
    :func:`table_totals` as ``totals`` to reuse them.
    """
    totals = totals or table_totals(star)
    violations = {
        (name, check): Counter() for name in star.tables() for check in CHECKS[:3]
    }
    violations |= {("fact_sales", check): Counter() for check in CHECKS[3:]}
    null_checked_tables = star.tables() | {
        "fact_sales": star.fact.select(*NULL_CHECKED_COLUMNS)
    }
    reports = [
        columns.check_null_rates(
            null_checked_tables, policy.min_rows, policy.max_null_rate, totals
        ),
        columns.check_constraints(star.tables(), totals),
        keys.orphans(star.fact, star.dimensions).groupBy("dimension").sum("orders"),
    ]
    null_rate_rows, constraint_rows, orphan_rows = run_concurrently(
        star.fact.sparkSession, [report.collect for report in reports]
    )
    for row in null_rate_rows:
        violations[row.table_name, "min_rows"][None] = int(not row.rows_passed)
        violations[row.table_name, "null_rate"][row.column_name] = int(
            not row.nulls_passed
        )
    for row in constraint_rows:
        violations[row.table_name, "schema"][row.column_name] += row.violations
    for dimension, orders in orphan_rows:
        violations["fact_sales", "foreign_keys"][DIMENSION_KEYS[dimension]] = orders
    violations["fact_sales", "profit_identity"]["gross_profit"] = totals[
        "fact_sales"
    ].wrong_profits

    def build_result(table_name: str, check: str, counts: Counter) -> CheckResult:
        outcome = (
            "pass"
            if not counts.total()
            else "block" if check in policy.blocking else "warn"
        )
        return CheckResult(
            table_name, check, counts.total(), outcome, sorted(filter(None, +counts))
        )

    return [
        build_result(name, check, counts)
        for (name, check), counts in violations.items()
    ]
