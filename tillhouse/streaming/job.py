"""Base classes and input sources for Structured Streaming jobs."""

import math
from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.dedup import DELIVERY_ORDER
from tillhouse.operators.fact import price_valid_sales
from tillhouse.schemas import BATCH_LINE_SCHEMA, SALE_SCHEMA, select_fields
from tillhouse.session import limit_listing_parallelism
from tillhouse.sources.files import BINARY_FILE_SCHEMA
from tillhouse.storage.folders import make_folder, temporary_folder
from tillhouse.storage.journal import RunJournal
from tillhouse.storage.tables import known_bytes, read_parquet, write_parquet
from tillhouse.streaming.ledger import Ledger

# Maximum steps per micro-batch. Each step's ID is batch_id * MAX_STEPS plus its index.
MAX_STEPS = 10_000

# By default, Spark ignores files modified more than a week before the newest file.
_MAX_FILE_AGE = "36500d"

_PRICING_COLUMNS = (
    "transaction_id",
    "transaction_timestamp",
    "quantity",
    "unit_price",
    "discount_pct",
    "total_amount",
)


class StreamJob(ABC):
    """A streaming job that reads from ``inbox`` and stores its tables and checkpoint in ``folder``.

    After a restart, Spark replays the unfinished micro-batch with the same batch ID. Every write
    is keyed by that ID, so no data is lost or duplicated.

    A backlog is processed in steps of about ``step_bytes``, so a restart repeats at most one step.
    """

    step_bytes = 2**36

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        self.spark = spark
        self.inbox = inbox
        self.folder = folder

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming DataFrame that reads from ``inbox``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or run once if omitted."""
        make_folder(self.spark, self.inbox)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.source()
            .writeStream.foreachBatch(self._apply_in_steps)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        with limit_listing_parallelism(self.spark):
            self.start().awaitTermination()

    def arriving_lines(self) -> DataFrame:
        """Stream typed batch lines from Parquet files. A batch's files must appear together."""
        return self.spark.readStream.load(
            self.inbox, "parquet", BATCH_LINE_SCHEMA, maxFileAge=_MAX_FILE_AGE
        )

    def arriving_files(self, pattern: str = "*", **options: object) -> DataFrame:
        """Stream raw files matching a glob. Each file must appear atomically, e.g. via a rename."""
        reader = self.spark.readStream.options(
            pathGlobFilter=pattern, maxFileAge=_MAX_FILE_AGE
        )
        return reader.load(self.inbox, "binaryFile", BINARY_FILE_SCHEMA, **options)

    def _apply_in_steps(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch in steps of complete deliveries, ordered by ``file_name``.

        Spark's per-trigger limits split on physical files by age, which could break up a delivery.
        """
        journal = RunJournal(self.spark, f"{self.folder}/backlogs/{batch_id}")
        num_steps = min(math.ceil(known_bytes(batch_df) / self.step_bytes), MAX_STEPS)
        if "file_name" not in batch_df.columns or (
            num_steps <= 1 and not journal.has_finished("plan")
        ):
            self.apply(batch_df, batch_id * MAX_STEPS)
            return
        boundaries = journal.once(
            "plan", partial(_find_boundary_file_names, batch_df, num_steps)
        )
        step_col = F.size(
            F.filter(F.lit(boundaries), lambda boundary: boundary < F.col("file_name"))
        )
        with temporary_folder(self.spark, "backlog") as temp_dir:
            write_parquet(
                batch_df.withColumn("step", step_col), temp_dir, ["step"], mode="append"
            )
            for step in range(len(boundaries)):
                step_df = read_parquet(
                    batch_df.sparkSession, f"{temp_dir}/step={step}", batch_df.schema
                )
                apply_step = partial(self.apply, step_df, batch_id * MAX_STEPS + step)
                journal.once(f"step-{step}", apply_step)


class SalesJob(StreamJob):
    """A streaming job that deduplicates sales across batches and processes each one once.

    ``columns`` lists the sale columns the job needs in addition to the ID, timestamp and amounts.
    """

    columns: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        super().__init__(spark, inbox, folder)
        ledger_schema = select_fields(SALE_SCHEMA, [*_PRICING_COLUMNS, *self.columns])
        self.ledger = Ledger(spark, f"{folder}/ledger", ledger_schema)

    @abstractmethod
    def add_sales(self, sales_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch's new sales, which are already dated and priced."""

    def source(self) -> DataFrame:
        """Stream incoming batch lines, selecting only the columns the job needs."""
        return self.arriving_lines().select(*self.ledger.schema.names, *DELIVERY_ORDER)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate the batch, then price the valid sales and pass them to :meth:`add_sales`."""
        self.add_sales(
            price_valid_sales(self.ledger.admit(batch_df, batch_id)), batch_id
        )


def _find_boundary_file_names(rows: DataFrame, steps: int) -> list[str]:
    """Return the last file name in each of at most ``steps`` ranges with similar row counts."""
    row_count = F.col("count")
    window = Window.orderBy("file_name")
    offset = F.sum(row_count).over(window) - row_count
    total = F.sum(row_count).over(Window.partitionBy())
    file_steps_df = (
        rows.groupBy("file_name")
        .count()
        .withColumn("step", F.floor(steps * offset / total))
    )
    return sorted(
        name
        for _, name in file_steps_df.groupBy("step").agg(F.max("file_name")).collect()
    )
