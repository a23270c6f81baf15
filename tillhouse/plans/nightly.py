"""The nightly pipeline: build, validate and load."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import SparkSession

from tillhouse.operators.summaries import SUMMARIES
from tillhouse.quality.gate import Findings, check_for_publishing
from tillhouse.quality.health import HealthPolicy
from tillhouse.schemas import DIMENSION_SCHEMAS
from tillhouse.storage.journal import RunJournal
from tillhouse.storage.processed import ProcessedFolder
from tillhouse.storage.tables import run_concurrently
from tillhouse.warehouse.base import StagedWarehouse, new_name

log = logging.getLogger(__name__)

# Tables within a step are loaded concurrently.
LOAD_STEPS = (tuple(DIMENSION_SCHEMAS), ("fact_sales",), tuple(SUMMARIES))


@dataclass(frozen=True)
class RunReport:
    """A run's data quality findings and, if it was published, the rows loaded per table."""

    findings: Findings
    published: bool
    loaded: dict[str, int] = field(default_factory=dict)


def nightly_refresh(
    spark: SparkSession,
    build: Callable[[ProcessedFolder], object],
    warehouse: StagedWarehouse,
    run_dir: str,
    enforce_checks: bool = True,
    policy: HealthPolicy = HealthPolicy(),
) -> RunReport:
    """Build the six tables outside the warehouse, validate them, and publish them if they pass.

    ``build`` writes the tables to the given folder. Each run needs its own ``run_dir``; reusing
    one retries that run and skips completed stages. Nothing is visible to readers until the final
    stage. ``policy`` sets which health issues block publishing in addition to quality gate
    failures. If ``enforce_checks`` is false, findings are only logged.
    """
    journal = RunJournal(spark, run_dir)
    processed = ProcessedFolder(spark, f"{run_dir}/processed")

    def build_release() -> str:
        build(processed)
        return new_name("run")

    release = journal.once("build", build_release)
    check_results = journal.once(
        "check", lambda: asdict(check_for_publishing(processed, policy))
    )
    findings = Findings.from_dict(check_results)
    if not findings.passed:
        if enforce_checks:
            log.error(
                "Run %s failed and is not published: %s", run_dir, findings.issues
            )
            return RunReport(findings, published=False)
        log.warning("Run %s is published despite: %s", run_dir, findings.issues)

    def load_table(name: str) -> int:
        stage_table = partial(warehouse.stage, release, name)
        return journal.once(f"load-{name}", lambda: stage_table(processed.read(name)))

    row_counts = {}
    for names in LOAD_STEPS:
        row_counts.update(
            zip(
                names,
                run_concurrently(spark, [partial(load_table, name) for name in names]),
            )
        )
    journal.once("publish", partial(warehouse.publish, release))
    log.info("Run %s is published as %s: %s", run_dir, release, row_counts)
    return RunReport(findings, published=True, loaded=row_counts)
