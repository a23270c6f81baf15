"""Inputs that are made up for the tests. The damaged files and odd values are deliberate."""

import csv
import io
import json
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.operators.fact import price_valid_sales
from tillhouse.operators.star import StarSchema, build_star_schema
from tillhouse.schemas import RAW_TABLES, SALE_SCHEMA

NOON = datetime(2024, 3, 15, 12)
DEFAULT_DIMENSION_ROWS = {
    "dim_stores": {"store_id": "S1", "store_name": "Hub", "region": "Coast"},
    "dim_products": {
        "product_id": "P1",
        "category": "Pantry",
        "cost_price": Decimal(6),
    },
    "dim_customers": {"customer_id": "C1", "join_date": date(2021, 5, 5)},
}
EDGE_CASE_STRINGS = [
    "",
    " padded ",
    "007",
    'say "hi", twice',
    '"',
    "two\nlines",
    "two\r\nlines\r\n\r\n",
    "back\\slash\\",
    "#hash",
    "null",
    "Téléphone",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "\N{SHOPPING BAGS}",
    "long " * 500,
]
EDGE_CASE_TIMESTAMPS = [
    "2024-02-29",
    "2024-03-10T02:30:00",
    "2023-02-29",
    "2024-1-5",
    " 2024-01-05",
    "2024-01-05 25:00:00",
    "2024-01-05 10:00",
    "2024-01-05 10:00:00Z",
    "soon",
]
EDGE_CASE_NUMBERS = [
    "3.0",
    "2.5",
    "-0.005",
    "0012",
    "NaN",
    "1e3",
    "1,000",
    " 1",
    "+1",
    ".5",
    "9" * 11,
]


def line(number: int, **changes) -> dict:
    """Build a valid batch line with revenue 10.00, applying ``changes`` as field overrides."""
    return {
        "transaction_id": f"T{number}",
        "transaction_timestamp": NOON,
        "store_id": "S1",
        "customer_id": "C1",
        "product_id": "P1",
        "quantity": 1,
        "unit_price": Decimal("10.00"),
        "discount_pct": Decimal(0),
        "total_amount": Decimal("10.00"),
        "payment_method": "Cash",
        "sales_channel": "Shop",
        "file_name": "sales_batch_1.csv",
        "line_no": number,
        "delivered_on": NOON.date(),
    } | changes


def make_raw_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame with the given raw table's schema. Omitted columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), RAW_TABLES[table_name]
    )


def lines(spark: SparkSession, *changes: Mapping) -> DataFrame:
    """Build batch lines with sequential IDs, one per mapping of overrides to :func:`line`."""
    return make_raw_df(
        spark,
        "sales_batches",
        (line(i, **overrides) for i, overrides in enumerate(changes)),
    )


def sales(spark: SparkSession, *changes: Mapping) -> DataFrame:
    """Build sales with date and pricing columns from :func:`lines`."""
    return price_valid_sales(lines(spark, *changes))


def star(spark: SparkSession, *changes: Mapping) -> StarSchema:
    """Build a star schema from :func:`lines` and :data:`DEFAULT_DIMENSION_ROWS`."""
    dimensions = {
        name: make_raw_df(spark, name, [row])
        for name, row in DEFAULT_DIMENSION_ROWS.items()
    }
    return build_star_schema(lines(spark, *changes), dimensions)


def to_csv_text(rows: Iterable[Sequence], line_terminator: str = "\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue()


def to_batch_csv(*batch_lines: Mapping) -> str:
    return to_csv_text(
        [
            SALE_SCHEMA.names,
            *([row[name] for name in SALE_SCHEMA.names] for row in batch_lines),
        ]
    )


def workbook(rows: Sequence[Sequence], shared_strings: bool = True) -> bytes:
    """Build an .xlsx file whose first sheet is stored as sheet2.xml. Non-string cells are numeric."""
    strings = []

    def render_cell(address: str, value) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        strings.append("<t>" + escape(value, {"\r": "&#13;"}) + "</t>")
        if shared_strings:
            return f'<c r="{address}" t="s"><v>{len(strings) - 1}</v></c>'
        return f'<c r="{address}" t="inlineStr"><is>{strings[-1]}</is></c>'

    def render_row(number: int, values: Sequence) -> str:
        cells = (
            render_cell(f"{chr(ord('A') + i)}{number}", value)
            for i, value in enumerate(values)
        )
        return f'<row r="{number}">{"".join(cells)}</row>'

    def render_relationships(*targets: tuple[str, str]) -> str:
        relationships_xml = "".join(
            f'<Relationship Id="r{i}" Type="urn:x/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="urn:links">{relationships_xml}</Relationships>'

    sheet_xml = "".join(
        render_row(number, values) for number, values in enumerate(rows, 1)
    )
    zip_entries = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": '<workbook xmlns="urn:x" xmlns:r="urn:r">'
        '<sheets><sheet r:id="r1"/><sheet r:id="r0"/></sheets></workbook>',
        "xl/worksheets/sheet1.xml": '<worksheet xmlns="urn:x"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": '<worksheet xmlns="urn:x">'
        f"<sheetData>{sheet_xml}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f'<sst xmlns="urn:x"><si>{"</si><si>".join(strings)}</si></sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in zip_entries.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def write_raw_tables(output_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write every raw table to ``output_dir`` as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in RAW_TABLES:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, ())), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _to_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(RAW_TABLES[table_name]))
