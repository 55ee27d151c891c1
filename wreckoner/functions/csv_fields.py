"""Strict parsing of a single CSV record stored in a string column.

Spark's CSV reader tolerates stray quotes, which can shift values into the wrong columns. These
expressions reject such lines instead. A field must either contain no double quotes or be fully
quoted with inner quotes doubled. Backslashes are literal and whitespace is not trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
# Matches a field and its comma in a well-formed record, capturing it without enclosing quotes.
_VALUE_PATTERN = r'"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?+,'

INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+\.[0-9]+\z"
TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def is_blank(line: Column) -> Column:
    return F.trim(line) == ""


def parse_header(line: Column) -> Column:
    """Parse a header into trimmed, lower-case column names without quotes or byte order marks."""
    cleaned = F.translate(line, BYTE_ORDER_MARK + '"', "")
    return F.transform(F.split(cleaned, ","), lambda name: F.lower(F.trim(name)))


def split_record(line: Column) -> Column:
    """Split a line into unquoted, unescaped values, or return null if its quoting is malformed."""
    values = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_VALUE_PATTERN), 1)
    unescaped = F.transform(
        values, lambda value: F.replace(value, F.lit('""'), F.lit('"'))
    )
    return (
        F.when(~line.contains('"'), F.split(line, ","))
        .when(~line.rlike(_RECORD_PATTERN), None)
        .when(line.contains('""'), unescaped)
        .otherwise(values)
    )


def try_cast_sql(column: str, data_type: str) -> str:
    """Build SQL that casts a string column to ``data_type``, yielding null if empty or invalid."""
    if data_type == "string":
        return f"if({column} = '', NULL, {column})"
    if data_type in ("int", "bigint"):
        return f"CASE WHEN {column} RLIKE r'{INTEGER_PATTERN}' THEN try_cast({column} AS {data_type}) END"
    return f"try_cast({column} AS {data_type})"
