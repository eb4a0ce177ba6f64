"""How many accounts booked in any range of dates, from one small stored summary per day.

A summary is a HyperLogLog sketch: a few kilobytes however many bookings the day has. Sketches of several days merge
into that of the whole range, in which an account that booked on many days counts once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotacast.sources import store

# 2^15 registers: a standard error of 0.6 %, so an error of 5 % does not occur in practice.
SKETCH_SIZE = 15
RANGE_DAYS = (7, 30, 90)


def store_daily_accounts(bookings: DataFrame, base: str) -> DataFrame:
    """Write one row per booking date with the sketch of its accounts under ``base``, and read it back."""
    days = bookings.groupBy("booking_date").agg(F.hll_sketch_agg("account_id", SKETCH_SIZE).alias("accounts"))
    path = os.path.join(base, "daily_accounts")
    store.write_table(days, path)
    return store.read_stored(bookings.sparkSession, path, days.schema)


def ranges_ending_daily(daily: DataFrame) -> DataFrame:
    """The ranges of 7, 30 and 90 days that end on each stored date."""
    first = F.explode(F.array(*[F.date_sub("booking_date", days - 1) for days in RANGE_DAYS]))
    return daily.select(first.alias("first_date"), F.col("booking_date").alias("last_date"))


def accounts_in_ranges(daily: DataFrame, ranges: DataFrame) -> DataFrame:
    """Approximate number of distinct accounts for each different range (first_date, last_date, both included) from
    the stored summaries alone; 0 where there are none, also for a range that ends before it begins."""
    asked = ranges.select("first_date", "last_date").distinct()
    day = F.when(F.col("first_date") <= F.col("last_date"), F.sequence("first_date", "last_date"))
    by_day = asked.withColumn("booking_date", F.explode_outer(day)).join(daily, "booking_date", "left")
    merged = by_day.groupBy("first_date", "last_date").agg(F.hll_union_agg("accounts").alias("accounts"))
    estimate = F.hll_sketch_estimate("accounts").cast("double")
    return merged.select("first_date", "last_date", F.coalesce(estimate, F.lit(0.0)).alias("approx_accounts"))
