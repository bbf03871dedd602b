"""Date and timestamp expressions."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def year_month(day: Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.date_format(day, "yyyy-MM")


def is_since_year(day: Column, year: int) -> Column:
    """Return whether a date falls in ``year`` or later.

    Compares the date column directly to allow Parquet predicate pushdown. A filter on the
    extracted year is not pushed down to the scan.
    """
    return day >= F.lit(datetime.date(year, 1, 1).isoformat()).cast("date")


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )
