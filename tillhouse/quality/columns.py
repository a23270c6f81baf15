"""Column-level quality checks: null rates and warehouse constraints."""

import logging
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tillhouse.functions.money import divide_or_zero
from tillhouse.operators.joins import union_by_name
from tillhouse.schemas import LONG, TEXT, WAREHOUSE_TABLES, table
from tillhouse.storage.tables import literal_table

log = logging.getLogger(__name__)

MIN_ROWS = 10
MAX_NULL_RATE = 0.05

# Maps (column, rule) to a condition that is true for rows violating the rule.
ViolationConditions = dict[tuple[str, str], Column]

_VIOLATION_COUNTS_SCHEMA = table(
    table_name=TEXT, column_name=TEXT, rule=TEXT, violations=LONG, total_rows=LONG
)


@dataclass(frozen=True)
class ColumnConstraints:
    """The NOT NULL, maximum length and decimal precision constraints of a column."""

    required: bool = True
    length: int | None = None
    precision: str | None = None

    def breaches(self, value: Column) -> Iterator[tuple[str, Column]]:
        """Yield the name and violation condition of each applicable rule."""
        if self.required:
            yield "required", value.isNull()
        if self.length:
            yield "length", F.length(value) > self.length
        if self.precision:
            yield "precision", ~value.try_cast(self.precision).eqNullSafe(value)


# The NOT NULL, length and precision constraints that SQL clients of the warehouse rely on.
COLUMN_CONSTRAINTS = {
    "dim_stores": {
        "store_id": ColumnConstraints(length=50),
        "store_name": ColumnConstraints(length=100),
        "city": ColumnConstraints(length=50),
        "region": ColumnConstraints(length=50),
    },
    "dim_products": {
        "product_id": ColumnConstraints(length=50),
        "product_name": ColumnConstraints(length=150),
        "category": ColumnConstraints(length=50),
        "unit_price": ColumnConstraints(),
        "cost_price": ColumnConstraints(),
        "supplier": ColumnConstraints(required=False, length=100),
    },
    "dim_customers": {
        "customer_id": ColumnConstraints(length=50),
        "customer_name": ColumnConstraints(length=100),
        "gender": ColumnConstraints(required=False, length=20),
        "loyalty_tier": ColumnConstraints(required=False, length=30),
    },
    "fact_sales": {
        "transaction_id": ColumnConstraints(length=50),
        "transaction_timestamp": ColumnConstraints(),
        "sale_date": ColumnConstraints(),
        "store_id": ColumnConstraints(length=50),
        "customer_id": ColumnConstraints(length=50),
        "product_id": ColumnConstraints(length=50),
        "quantity": ColumnConstraints(),
        "unit_price": ColumnConstraints(),
        "discount_pct": ColumnConstraints(required=False, precision="decimal(5,2)"),
        "net_unit_price": ColumnConstraints(precision="decimal(10,2)"),
        "calculated_total": ColumnConstraints(precision="decimal(12,2)"),
        "total_cost": ColumnConstraints(precision="decimal(12,2)"),
        "gross_profit": ColumnConstraints(precision="decimal(12,2)"),
        "payment_method": ColumnConstraints(required=False, length=50),
        "sales_channel": ColumnConstraints(required=False, length=50),
    },
}


def check_null_rates(
    tables: Mapping[str, DataFrame],
    min_rows: int = MIN_ROWS,
    max_null_rate: float = MAX_NULL_RATE,
    totals: Mapping[str, Row] | None = None,
) -> DataFrame:
    """Check each column's null rate and each table's row count against the thresholds.

    Pass each table's :func:`violation_count_exprs` results as ``totals`` to avoid another scan.
    """

    def count_nulls(table_name: str, df: DataFrame) -> DataFrame:
        return _count_violations(table_name, df, _null_conditions(df.columns), totals)

    null_rate = divide_or_zero("violations", "total_rows")
    return union_by_name(count_nulls(*item) for item in tables.items()).select(
        "table_name",
        "column_name",
        "total_rows",
        F.col("violations").alias("null_rows"),
        null_rate.alias("null_rate"),
        (null_rate <= max_null_rate).alias("nulls_passed"),
        (F.col("total_rows") >= min_rows).alias("rows_passed"),
    )


def check_constraints(
    tables: Mapping[str, DataFrame], totals: Mapping[str, Row] | None = None
) -> DataFrame:
    """Count constraint violations per table, column and rule.

    A declared column that is missing or has a different type family is reported under the
    ``present`` or ``type`` rule instead. These count every row as a violation and always fail.
    See :func:`check_null_rates` for ``totals``.
    """

    def check_table(table_name: str, df: DataFrame) -> DataFrame:
        if drift := detect_schema_drift(df.schema, WAREHOUSE_TABLES[table_name]):
            log.warning("Columns of %s are not as declared: %s", table_name, drift)
        return _count_violations(
            table_name, df, _constraint_violation_conditions(table_name, df), totals
        )

    passed = (F.col("violations") == 0) & ~F.col("rule").isin("present", "type")
    return union_by_name(check_table(*item) for item in tables.items()).withColumn(
        "passed", passed
    )


def violation_count_exprs(
    table_name: str, df: DataFrame, null_checked_columns: Iterable[str]
) -> dict[str, Column]:
    """Build the named aggregates for :func:`check_null_rates` and :func:`check_constraints`."""
    conditions = _null_conditions(
        null_checked_columns
    ) | _constraint_violation_conditions(table_name, df)
    count_exprs = {
        _count_alias(*key): F.count_if(condition)
        for key, condition in conditions.items()
    }
    return {"total_rows": F.count("*"), **count_exprs}


def detect_schema_drift(actual: StructType, expected: StructType) -> dict[str, str]:
    """Find columns that are missing (``present``) or have a different type family (``type``)."""
    drift = {}
    for column in expected:
        if column.name not in actual.names:
            drift[column.name] = "present"
        elif _type_family(actual[column.name].dataType) != _type_family(
            column.dataType
        ):
            drift[column.name] = "type"
    return drift


def _type_family(data_type: DataType) -> type:
    if isinstance(data_type, IntegralType):
        return IntegralType
    return TimestampNTZType if isinstance(data_type, TimestampType) else type(data_type)


def _null_conditions(columns: Iterable[str]) -> ViolationConditions:
    return {(column, "null"): F.col(column).isNull() for column in columns}


def _constraint_violation_conditions(
    table_name: str, df: DataFrame
) -> ViolationConditions:
    drift = detect_schema_drift(df.schema, WAREHOUSE_TABLES[table_name])
    conditions = dict.fromkeys(drift.items(), F.lit(True))
    for column, constraints in COLUMN_CONSTRAINTS[table_name].items():
        if column not in drift:
            conditions |= {
                (column, rule): condition
                for rule, condition in constraints.breaches(F.col(column))
            }
    return conditions


def _count_alias(column: str, rule: str) -> str:
    return f"{column}_{rule}"


def _count_violations(
    table_name: str,
    df: DataFrame,
    conditions: ViolationConditions,
    totals: Mapping[str, Row] | None,
) -> DataFrame:
    """Count the rows matching each condition in one pass, or reuse precomputed ``totals``."""
    if totals:
        row = totals[table_name]
        records = [
            (table_name, *key, row[_count_alias(*key)], row.total_rows)
            for key in conditions
        ]
        return literal_table(df.sparkSession, records, _VIOLATION_COUNTS_SCHEMA)
    counts = F.array(
        *(
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(rule).alias("rule"),
                F.count_if(condition).alias("violations"),
            )
            for (column, rule), condition in conditions.items()
        )
    )
    totals_df = df.agg(counts.alias("counts"), F.count("*").alias("total_rows"))
    return totals_df.select(
        F.lit(table_name).alias("table_name"), F.inline("counts"), "total_rows"
    )
