"""Calendar parts in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _utc(date: str) -> Column:
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col(date).cast("timestamp_ntz"))


def utc_year(date: str = "date") -> Column:
    """Calendar year."""
    return F.year(_utc(date))


def utc_month(date: str = "date") -> Column:
    """Midnight of the month's first day."""
    return F.make_timestamp(F.year(_utc(date)), F.month(_utc(date)), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
