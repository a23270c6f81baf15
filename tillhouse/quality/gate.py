"""Quality gate that determines whether a build can be published."""

import logging
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import union_by_name
from tillhouse.quality.health import (
    CheckResult,
    HealthPolicy,
    check_health,
    table_totals,
)
from tillhouse.quality.keys import repeated_keys
from tillhouse.schemas import DIMENSION_KEYS, LONG, table
from tillhouse.session import small_tasks
from tillhouse.storage.processed import ProcessedFolder
from tillhouse.storage.tables import (
    literal_table,
    materialize,
    read_parquet,
    run_concurrently,
    write_parquet,
)

log = logging.getLogger(__name__)

CRITICAL_COLUMNS = ("transaction_id", "store_id", "product_id", "calculated_total")


class QualityError(RuntimeError):
    """Raised when tables fail a required quality gate."""


def sale_violation_conditions() -> dict[str, Column]:
    """Return the conditions that make a sale invalid for publishing, keyed by check name."""
    return {
        **{f"null_{name}": F.col(name).isNull() for name in CRITICAL_COLUMNS},
        "quantity_not_positive": F.col("quantity") <= 0,
        "total_not_positive": F.col("calculated_total") <= 0,
    }


def has_violations() -> Column:
    """Return a predicate for sales that match any of the :func:`sale_violation_conditions`."""
    return F.coalesce(reduce(or_, sale_violation_conditions().values()), F.lit(False))


@dataclass(frozen=True)
class Findings:
    """Violation counts per check, and the number of fact records with at least one violation."""

    violations: dict[str, int]
    missing_tables: list[str]
    total_records: int = 0
    bad_sales: int = 0
    health: list[CheckResult] = field(default_factory=list)

    @classmethod
    def from_dict(cls, data: dict) -> "Findings":
        """Deserialize findings from the output of :func:`dataclasses.asdict`."""
        return cls(
            **data
            | {"health": [CheckResult(**result) for result in data.get("health", ())]}
        )

    @property
    def issues(self) -> dict[str, int]:
        """The failed checks that block publishing."""
        failed = {check: count for check, count in self.violations.items() if count}
        return failed | self._with_outcome("block")

    @property
    def warnings(self) -> dict[str, int]:
        """The failed checks that do not block publishing."""
        return self._with_outcome("warn")

    @property
    def passed(self) -> bool:
        """Whether all blocking checks passed."""
        return not self.issues

    def _with_outcome(self, outcome: str) -> dict[str, int]:
        matching = (result for result in self.health if result.outcome == outcome)
        return {
            f"{result.table_name}.{result.check_name}": result.violations
            for result in matching
        }


def check_for_publishing(
    processed: ProcessedFolder, policy: HealthPolicy = HealthPolicy()
) -> Findings:
    """Check that all six tables exist and, if so, validate every sale and dimension key.

    ``repeated_keys`` counts duplicate dimension keys, which would cause join fan-out in the
    views. The :mod:`tillhouse.quality.health` checks also run, using ``policy``.
    The fact table is scanned twice: once for foreign keys and once for all other checks.
    """
    if missing := _find_missing_tables(processed):
        return Findings({"tables_present": len(missing)}, missing)
    star = processed.star()
    count_exprs = _sale_violation_count_exprs()
    duplicate_keys = union_by_name(
        repeated_keys(star.dimensions[name].dropna(subset=key), [key]).select("copies")
        for name, key in DIMENSION_KEYS.items()
    )
    checks = [partial(table_totals, star, **count_exprs), duplicate_keys.count]
    totals, duplicate_key_count = run_concurrently(processed.spark, checks)
    health_results = check_health(star, policy, totals)
    for result in health_results:
        if result.violations:
            log.warning("In %s: %s", processed.folder, result)
    fact_counts = {name: totals["fact_sales"][name] for name in count_exprs}
    counts = {"tables_present": 0, **fact_counts, "repeated_keys": duplicate_key_count}
    total_records = counts.pop("total_records")
    bad_sales = counts.pop("bad_sales")
    return Findings(counts, [], total_records, bad_sales, health_results)


def quality_report(processed: ProcessedFolder) -> DataFrame:
    """Return one row per check plus an ``overall`` row. Failures are reported, not raised.

    If tables are missing, they are logged and the fact table checks are skipped.
    """
    if missing := _find_missing_tables(processed):
        counts = literal_table(processed.spark, [(0,)], table(total_records=LONG))
    else:
        counts = _count_sale_violations(processed.read("fact_sales")).drop("bad_sales")
    counts = counts.withColumn("tables_present", F.lit(len(missing)))
    overall = sum(F.col(check) for check in counts.columns if check != "total_records")
    return (
        counts.withColumn("overall", overall)
        .unpivot("total_records", None, "check_name", "violations")
        .select("check_name", "violations", "total_records")
        .withColumn("passed", F.col("violations") == 0)
    )


def publish_with_quarantine(fact: DataFrame, processed: ProcessedFolder) -> DataFrame:
    """Write valid sales to the fact table and invalid sales to ``quarantine``.

    Return the quarantined sales with all their columns, plus the failed checks in ``reasons``.
    """
    with small_tasks(processed.spark):
        sales = materialize(fact, "unchecked-sales")
    quarantine_path = processed.path("quarantine")
    reasons = F.array_compact(
        F.array(
            *(
                F.when(condition, name)
                for name, condition in sale_violation_conditions().items()
            )
        )
    )
    invalid_sales = sales.where(has_violations()).withColumn("reasons", reasons)
    published, _ = run_concurrently(
        processed.spark,
        [
            partial(processed.write, "fact_sales", sales.where(~has_violations())),
            partial(write_parquet, invalid_sales, quarantine_path),
        ],
    )
    if invalid_count := _count_sale_violations(published).first().bad_sales:
        raise QualityError(
            f"{invalid_count} faulty sales are still in {processed.folder}"
        )
    return read_parquet(processed.spark, quarantine_path, invalid_sales.schema)


def _find_missing_tables(processed: ProcessedFolder) -> list[str]:
    if missing := processed.missing():
        log.error("Missing tables in %s: %s", processed.folder, ", ".join(missing))
    return missing


def _sale_violation_count_exprs() -> dict[str, Column]:
    return {
        "total_records": F.count("*"),
        "bad_sales": F.count_if(has_violations()),
        **{
            name: F.count_if(condition)
            for name, condition in sale_violation_conditions().items()
        },
    }


def _count_sale_violations(fact: DataFrame) -> DataFrame:
    return fact.agg(
        *(expr.alias(name) for name, expr in _sale_violation_count_exprs().items())
    )
