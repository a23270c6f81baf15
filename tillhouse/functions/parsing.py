"""Strict parsing of raw cells into typed values. Unparseable values become null.

Spark's casts are too permissive for sales records: they trim whitespace and accept ``1e3`` as a
price and ``2024`` as a timestamp. Each parser therefore validates the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillhouse.functions.dates import SECONDS_PER_DAY
from tillhouse.schemas import DATE, INT, LONG, LOCAL_TIMESTAMP, TEXT

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_PRECISE_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}(?:\.\d{{1,6}})?)?"
_INTEGER_PATTERN = r"-?\d++(?:\.0++)?"
_DECIMAL_PATTERN = r"-?\d++(?:\.\d++)?"
_PATTERNS_BY_TYPE = {
    DATE: _DATE_PATTERN,
    LOCAL_TIMESTAMP: rf"{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN})?",
    INT: _INTEGER_PATTERN,
    LONG: _INTEGER_PATTERN,
}

# Epoch for spreadsheet serial dates. The range covers the years 1 to 9999.
_SERIAL_EPOCH = "1899-12-30"
_SERIAL_SECONDS_RANGE = (-693_593 * SECONDS_PER_DAY, 2_958_466 * SECONDS_PER_DAY - 1)


def parse_text(
    text: Column, data_type: DataType, allow_microseconds: bool = False
) -> Column:
    """Parse text as a date, timestamp, integer or decimal, rounded to the scale of ``data_type``.

    Timestamps with fractional seconds are accepted only if ``allow_microseconds`` is set.
    """
    if data_type == TEXT:
        return text
    pattern = _PATTERNS_BY_TYPE.get(data_type, _DECIMAL_PATTERN)
    if allow_microseconds and data_type == LOCAL_TIMESTAMP:
        pattern = _PRECISE_TIMESTAMP_PATTERN
    normalized = F.substring_index(text, ".", 1) if data_type in (INT, LONG) else text
    return F.when(text.rlike(rf"\A{pattern}\z"), normalized.try_cast(data_type))


def parse_numeric_cell(raw_value: Column, data_type: DataType) -> Column:
    """Parse a numeric spreadsheet cell by its stored value. Dates are serial day numbers."""
    if data_type == LOCAL_TIMESTAMP:
        seconds = F.round(raw_value.try_cast("decimal(28,20)") * SECONDS_PER_DAY).cast(
            "long"
        )
        elapsed = F.when(seconds.between(*_SERIAL_SECONDS_RANGE), seconds).cast(
            "interval second"
        )
        return F.lit(_SERIAL_EPOCH).cast(LOCAL_TIMESTAMP) + elapsed
    if data_type == INT:
        value = raw_value.try_cast("decimal(38,27)")
        return F.when(value == F.floor(value), value.try_cast(INT))
    return raw_value.try_cast(data_type)
