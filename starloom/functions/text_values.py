"""Null handling and strict type parsing for CSV fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.money import AMOUNT

# Strings treated as null, whether quoted or not.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN")

# Validate formats first, because Spark's casts also accept padded numbers, exponents, partial dates and time zones.
_INTEGER = r"-?[0-9]+"
_FORMATS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    AMOUNT: _INTEGER + r"(\.[0-9]{1,2})?",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?",
}
_NULL_LIST = ", ".join(f"'{token}'" for token in NULL_TOKENS)


def parse_value(column: str, sql_type: str) -> Column:
    """Parse a string column as `sql_type`, returning null for null tokens and malformed values."""
    if sql_type == "string":
        return F.expr(f"if(`{column}` IN ({_NULL_LIST}), NULL, `{column}`)")
    return F.expr(
        rf"if(`{column}` RLIKE r'\A{_FORMATS[sql_type]}\z', try_cast(`{column}` AS {sql_type}), NULL)"
    )


def is_mistyped(raw_column: str, parsed_column: str) -> Column:
    """Return whether `parse_value` produced null for a value that is not a null token."""
    return F.expr(f"`{parsed_column}` IS NULL AND `{raw_column}` NOT IN ({_NULL_LIST})")
