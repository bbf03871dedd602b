"""Strict parsers for numbers and dates stored as strings.

Invalid input returns null regardless of the session's ANSI setting. Each cast is guarded by a
regex because Spark's casts accept values that should be invalid in a data file, such as ``5f``,
``0x1p2`` or a year-only date.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
)

DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the pattern matches the entire string, including any trailing newline."""
    return text.rlike(rf"^(?:{pattern})\z")


def finite_number(value: Column) -> Column:
    """Parse a decimal as a double, ignoring surrounding spaces. NaN and infinity return null."""
    text = value.cast("string")
    number = text.try_cast("double")
    is_decimal = is_full_match(text, f" *{DECIMAL_PATTERN} *")
    # Fast path: nearly every rating is a single digit and can skip the regex.
    is_digit = (F.octet_length(text) == 1) & text.between("0", "9")
    return F.when(is_digit | (is_decimal & (F.abs(number) < float("inf"))), number)


def parse_integer(
    text: Column, data_type: DataType | str, *, signed: bool = True
) -> Column:
    """Parse digits as an integer of the given type, returning null on overflow."""
    return F.when(
        is_full_match(text, r"[+-]?\d+" if signed else r"\d+"), text.try_cast(data_type)
    )


def calendar_day(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string, returning null if it is not a valid date."""
    return F.when(
        is_full_match(text, r"(?!0000)\d{4}-\d\d-\d\d"), text.try_cast("date")
    )


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``, which must be an integer, date or string type."""
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type)
    if isinstance(data_type, DateType):
        return calendar_day(text)
    if isinstance(data_type, StringType):
        return text
    raise ValueError(f"cannot parse text as {data_type.simpleString()}")


def is_missing(value: Column, data_type: DataType) -> Column:
    """Return whether a value is null or NaN, including the literal "NaN" in string columns."""
    if isinstance(data_type, StringType):
        return F.coalesce(is_full_match(value, " *(?i:nan) *"), F.lit(True))
    if isinstance(data_type, (FloatType, DoubleType)):
        return value.isNull() | F.isnan(value)
    return value.isNull()
