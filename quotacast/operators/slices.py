"""The three slices every quarter report starts from.

Each slice compares the date column with one maximum over the whole table, written as a scalar subquery. On a
date-partitioned table Catalyst turns that into a partition filter, so only the newest partitions are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotacast.functions.dates import quarter_start


def newest(df: DataFrame, date_col: str):
    """Scalar subquery: the greatest ``date_col`` of ``df``."""
    return df.select(F.max(date_col)).scalar()


def current_quarter_bookings(bookings: DataFrame) -> DataFrame:
    """Bookings dated in the calendar quarter of the newest booking date, from its first day up to that date."""
    start = bookings.select(quarter_start(F.max("booking_date"))).scalar()
    return bookings.where(F.col("booking_date") >= start)


def latest_opportunity_snapshot(pipeline: DataFrame) -> DataFrame:
    """Pipeline rows on the newest snapshot date of the whole table (one maximum, not one per account)."""
    return pipeline.where(F.col("snapshot_date") == newest(pipeline, "snapshot_date"))


def latest_usage_snapshot(usage: DataFrame) -> DataFrame:
    """Product usage rows on the newest usage date of the whole table."""
    return usage.where(F.col("usage_date") == newest(usage, "usage_date"))


CURRENT_QUARTER_BOOKINGS_SQL = """
SELECT * FROM bookings
WHERE booking_date >= (SELECT date_trunc('quarter', max(booking_date))::DATE FROM bookings)
"""

LATEST_OPPORTUNITY_SNAPSHOT_SQL = """
SELECT * FROM pipeline_snapshots
WHERE snapshot_date = (SELECT max(snapshot_date) FROM pipeline_snapshots)
"""

LATEST_USAGE_SNAPSHOT_SQL = """
SELECT * FROM product_usage
WHERE usage_date = (SELECT max(usage_date) FROM product_usage)
"""
