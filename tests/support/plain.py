"""Pure-Python, row-by-row reference implementation of the ingestion rules, to compare with Spark."""

import csv
import io
import json
import re
import zipfile
from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from xml.dom import minidom

import pyarrow.parquet as pq

from tillhouse.schemas import SALE_SCHEMA

REQUIRED_COLUMNS = SALE_SCHEMA.names[:7]
SOURCES = ["batch", "api", "upload", "workbook"]
# Precision and scale of the decimal sale columns.
DECIMALS = {"unit_price": (10, 2), "discount_pct": (7, 4), "total_amount": (12, 2)}


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def values(rows: Iterable[dict], columns: Iterable[str]) -> list[tuple]:
    return [tuple(row[column] for column in columns) for row in rows]


def total(amounts: Iterable) -> Decimal | None:
    non_null_amounts = [amount for amount in amounts if amount is not None]
    return sum(non_null_amounts) if non_null_amounts else None


def group_rows(rows: Iterable[dict], *columns: str) -> dict[tuple, list[dict]]:
    groups = {}
    for row in rows:
        groups.setdefault(tuple(row[column] for column in columns), []).append(row)
    return groups


def round_to_scale(number: Decimal, scale: int = 2) -> Decimal:
    return number.quantize(Decimal(10) ** -scale, ROUND_HALF_UP, Context(prec=200))


def revenue(sale: dict) -> Decimal | None:
    if None in (sale["quantity"], sale["unit_price"], sale["discount_pct"]):
        return None
    return round_to_scale(
        sale["quantity"] * sale["unit_price"] * (1 - sale["discount_pct"])
    )


def parse_cell(column: str, cell: str | Decimal | None):
    """Parse a cell into its column's type. A Decimal input represents a numeric workbook cell."""
    if cell in (None, ""):
        return None
    if column == "transaction_timestamp":
        if isinstance(cell, Decimal):
            return datetime(1899, 12, 30) + timedelta(
                seconds=int(round_to_scale(cell * 86400, 0))
            )
        if not re.fullmatch(r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?", cell, re.ASCII):
            raise ValueError(cell)
        return datetime.fromisoformat(cell)
    if column != "quantity" and column not in DECIMALS:
        return str(cell)
    if isinstance(cell, str) and not re.fullmatch(r"-?\d+(\.\d+)?", cell, re.ASCII):
        raise ValueError(cell)
    number = Decimal(cell)
    if column == "quantity":
        if number != int(number) or not -(2**31) <= number < 2**31:
            raise ValueError(cell)
        return int(number)
    precision, scale = DECIMALS[column]
    if abs(round_to_scale(number, scale)) >= 10 ** (precision - scale):
        raise ValueError(cell)
    return round_to_scale(number, scale)


def parse_record(cells: dict) -> dict:
    """Parse a record's cells into a typed sale, or return only the rejection ``reason``."""
    sale = {"reason": None}
    for column in SALE_SCHEMA.names:
        try:
            sale[column] = parse_cell(column, cells.get(column))
        except (ValueError, OverflowError):
            return {
                "reason": "bad_timestamp" if "timestamp" in column else "bad_number"
            }
    return sale


def parse_csv_rows(body: str) -> list[list[str]]:
    buffer = io.StringIO(body.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    return [row for row in csv.reader(buffer) if row] or [[]]


def parse_upload_record(row: list, column_indices: dict[str, int]) -> dict:
    defaults = {
        "discount_pct": "0",
        "payment_method": "Credit Card",
        "sales_channel": "Custom Upload",
    }
    sale = parse_record(
        defaults | {column: row[index] for column, index in column_indices.items()}
    )
    if not sale["reason"] and "total_amount" not in column_indices:
        amount = revenue(sale)
        sale["total_amount"] = (
            amount if amount is not None and abs(amount) < 10**10 else None
        )
    return sale


def parse_json_object(body: str | None) -> dict | None:
    """Parse a JSON object, keeping numbers as strings. Return None for any other input."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            body or "", parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def parse_json_records(body: str | None) -> list[dict]:
    data = (parse_json_object(body) or {}).get("data")
    items = data if isinstance(data, list) else []
    return [parse_record(item) for item in items if isinstance(item, dict)]


def read_sheet_rows(body: bytes) -> list[list]:
    """Read a workbook's first sheet as rows of 26 cells. Return ``[[]]`` if it is corrupt or empty."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(body))
    except zipfile.BadZipFile:
        return [[]]

    def read_elements(entry_name: str, tag: str) -> list:
        if entry_name not in archive.namelist():
            return []
        return minidom.parseString(archive.read(entry_name)).getElementsByTagName(tag)

    def get_text(element, tag: str) -> str:
        return "".join(
            node.data
            for child in element.getElementsByTagName(tag)
            for node in child.childNodes
        )

    rel_id = read_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    relationships = read_elements("xl/_rels/workbook.xml.rels", "Relationship")
    (target,) = (
        rel.getAttribute("Target")
        for rel in relationships
        if rel.getAttribute("Id") == rel_id
    )
    shared_strings = [
        get_text(item, "t") for item in read_elements("xl/sharedStrings.xml", "si")
    ]
    rows = []
    for row in read_elements(f"xl/{target}", "row"):
        rows.append([None] * 26)
        for cell in row.getElementsByTagName("c"):
            cell_type = cell.getAttribute("t")
            content = get_text(cell, "v") or get_text(cell, "t")
            if content and cell_type in ("s", "n", ""):
                content = (
                    shared_strings[int(content)]
                    if cell_type == "s"
                    else Decimal(content)
                )
            rows[-1][ord(cell.getAttribute("r")[0]) - ord("A")] = (
                None if content == "" else content
            )
    return rows or [[]]


def latest(uploads: list[dict], suffix: str) -> list[dict]:
    latest_by_name = {
        u["file_name"]: u
        for u in sorted(uploads, key=lambda upload: upload["upload_id"])
    }
    return [upload for name, upload in latest_by_name.items() if name.endswith(suffix)]


def _check_row_shape(row: list, header: list) -> dict | None:
    return {"reason": "bad_shape"} if len(row) != len(header) else None


def read_batch_lines(data_dir: str) -> list[dict]:
    lines = table(data_dir, "sales_batches")
    return sorted(lines, key=lambda line: (line["file_name"], line["line_no"]))


def deduplicate_transactions(records: Iterable[dict]) -> list[dict]:
    return [group[0] for group in group_rows(records, "transaction_id").values()]


def fact(data_dir: str, records: Iterable[dict]) -> list[dict]:
    """Build deduplicated fact rows from records that are already sorted by precedence."""
    products = {
        product["product_id"]: product for product in table(data_dir, "dim_products")
    }
    valid_sales = (
        s
        for s in deduplicate_transactions(records)
        if min(s["quantity"] or 0, s["total_amount"] or 0) > 0
    )
    return [
        _build_fact_row(sale, products.get(sale["product_id"], {}))
        for sale in valid_sales
    ]


def _build_fact_row(sale: dict, product: dict) -> dict:
    timestamp = sale["transaction_timestamp"]
    cost_price = product.get("cost_price")
    amount = revenue(sale)
    cost = None if cost_price is None else sale["quantity"] * cost_price
    net_price = (
        None if amount is None else sale["unit_price"] * (1 - sale["discount_pct"])
    )
    return sale | {
        "sale_date": timestamp and timestamp.date(),
        "year": timestamp and timestamp.year,
        "month": timestamp and timestamp.month,
        "day_of_week": timestamp and f"{timestamp:%A}",
        "category": product.get("category"),
        "cost_price": cost_price,
        "net_unit_price": net_price,
        "calculated_total": amount,
        "total_cost": cost,
        "gross_profit": None if None in (amount, cost) else amount - cost,
    }
