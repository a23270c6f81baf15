"""Explicit schemas for every table the jobs read or write. Schema inference is never used."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
LOCAL_TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(10, 2)
NET_PRICE = DecimalType(19, 6)
MONEY = DecimalType(28, 2)


def table(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``, all nullable."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return a schema containing only the named fields."""
    return StructType([schema[name] for name in names])


SALE_SCHEMA = table(
    transaction_id=TEXT,
    transaction_timestamp=LOCAL_TIMESTAMP,
    store_id=TEXT,
    customer_id=TEXT,
    product_id=TEXT,
    quantity=INT,
    unit_price=PRICE,
    discount_pct=DecimalType(7, 4),
    total_amount=DecimalType(12, 2),
    payment_method=TEXT,
    sales_channel=TEXT,
)

STORES_SCHEMA = table(
    store_id=TEXT,
    store_name=TEXT,
    city=TEXT,
    region=TEXT,
    square_feet=INT,
    opened_date=DATE,
)
PRODUCTS_SCHEMA = table(
    product_id=TEXT,
    product_name=TEXT,
    category=TEXT,
    unit_price=PRICE,
    cost_price=PRICE,
    supplier=TEXT,
)
CUSTOMERS_SCHEMA = table(
    customer_id=TEXT, customer_name=TEXT, gender=TEXT, loyalty_tier=TEXT, join_date=DATE
)

FACT_SCHEMA = table(
    SALE_SCHEMA,
    sale_date=DATE,
    year=INT,
    month=INT,
    day_of_week=TEXT,
    category=TEXT,
    cost_price=PRICE,
    net_unit_price=NET_PRICE,
    calculated_total=MONEY,
    total_cost=MONEY,
    gross_profit=MONEY,
)
DAILY_SALES_SCHEMA = table(
    sale_date=DATE,
    store_id=TEXT,
    sales_channel=TEXT,
    total_transactions=LONG,
    total_units_sold=LONG,
    total_revenue=MONEY,
    total_gross_profit=MONEY,
    avg_order_value=MONEY,
)
CATEGORY_PERFORMANCE_SCHEMA = table(
    category=TEXT,
    year=INT,
    month=INT,
    transactions_count=LONG,
    category_revenue=MONEY,
    category_profit=MONEY,
)

DIMENSION_SCHEMAS = {
    "dim_stores": STORES_SCHEMA,
    "dim_products": PRODUCTS_SCHEMA,
    "dim_customers": CUSTOMERS_SCHEMA,
}
DIMENSION_KEYS = {name: schema.names[0] for name, schema in DIMENSION_SCHEMAS.items()}

# In load order: dimensions, then the fact table, then its aggregates.
WAREHOUSE_TABLES = {
    **DIMENSION_SCHEMAS,
    "fact_sales": FACT_SCHEMA,
    "agg_daily_sales": DAILY_SALES_SCHEMA,
    "agg_category_performance": CATEGORY_PERFORMANCE_SCHEMA,
}

BATCH_LINE_SCHEMA = table(SALE_SCHEMA, file_name=TEXT, line_no=LONG)
DELIVERED_LINE_SCHEMA = table(BATCH_LINE_SCHEMA, delivered_on=DATE)
FEED_RESPONSE_SCHEMA = table(http_status=INT, wait_ms=INT, body=TEXT)

RAW_TABLES = {
    **DIMENSION_SCHEMAS,
    "sales_batches": DELIVERED_LINE_SCHEMA,
    "batch_files": table(file_name=TEXT, landed_at=LOCAL_TIMESTAMP, body=TEXT),
    "api_documents": table(file_name=TEXT, saved_at=LOCAL_TIMESTAMP, body=TEXT),
    "api_calls": table(
        table(call_id=LONG, called_at=LOCAL_TIMESTAMP, url=TEXT),
        FEED_RESPONSE_SCHEMA,
        fallback_file=TEXT,
    ),
    "upload_files": table(
        upload_id=LONG, file_name=TEXT, uploaded_at=LOCAL_TIMESTAMP, body=TEXT
    ),
    "upload_workbooks": table(
        upload_id=LONG, file_name=TEXT, uploaded_at=LOCAL_TIMESTAMP, body=BinaryType()
    ),
    "product_reload": table(table(row_seq=LONG), PRODUCTS_SCHEMA),
    "customer_reload": table(table(row_seq=LONG), CUSTOMERS_SCHEMA),
    "dashboard_filters": table(
        filter_id=LONG,
        start_date=DATE,
        end_date=DATE,
        channels=ArrayType(TEXT),
        regions=ArrayType(TEXT),
        store_names=ArrayType(TEXT),
        categories=ArrayType(TEXT),
        payment_methods=ArrayType(TEXT),
    ),
}
