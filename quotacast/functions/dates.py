"""Calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quarter_start(col: Column) -> Column:
    """First day of the date's calendar quarter, as a date (``date_trunc`` would give a timestamp)."""
    return F.trunc(col, "quarter")


def month_start(col: Column) -> Column:
    """First day of the date's calendar month, as a date."""
    return F.trunc(col, "month")


def utc_date(col: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), col.cast("timestamp_ntz")))
