"""Reports held against what happened afterwards."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotacast import params
from quotacast.functions.dates import quarter_start
from quotacast.functions.numeric import money, ratio
from quotacast.operators.risk import account_risk_unranked


def forecast_backtest(bookings: DataFrame, pipeline: DataFrame) -> DataFrame:
    """What each past snapshot projected per region, what was booked in the end, and the share of the pipeline that
    really turned into bookings. Covers the quarters before the newest one.

    Each snapshot meets the bookings known on its day. Bookings are summed per region and day first, so both sides
    are small; then one running total per region and quarter passes bookings and snapshots in order of date,
    instead of comparing every snapshot with every earlier booking.
    """
    newest = bookings.select(quarter_start(F.max("booking_date"))).scalar()
    none = F.lit(None).cast("decimal(38,2)")
    days = (
        bookings.where(F.col("booking_date") < newest).groupBy("region_code", F.col("booking_date").alias("day"))
        .agg(F.sum("booking_amount_usd").cast("decimal(38,2)").alias("booked")).withColumn("pipeline", none)
    )
    snapshots = (
        pipeline.where(F.col("snapshot_date") < newest).groupBy("region_code", F.col("snapshot_date").alias("day"))
        .agg(F.sum("weighted_pipeline_usd").cast("decimal(38,2)").alias("pipeline")).withColumn("booked", none)
    )
    quarter = Window.partitionBy("region_code", quarter_start(F.col("day")))
    # Rows of one day are peers: bookings of the snapshot's own day count.
    so_far = quarter.orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    met = days.unionByName(snapshots).select(
        "region_code", F.col("day").alias("snapshot_date"),
        F.coalesce(F.sum("booked").over(so_far), F.lit(0)).cast("double").alias("booked_usd"),
        F.col("pipeline").cast("double").alias("weighted_pipeline_usd"),
        F.sum("booked").over(quarter).cast("double").alias("actual_usd"),
    )
    booked, waiting, actual = F.col("booked_usd"), F.col("weighted_pipeline_usd"), F.col("actual_usd")
    projected = booked + F.lit(params.PIPELINE_CONVERSION) * waiting
    # Quarters without bookings have nothing to compare with.
    return met.where(waiting.isNotNull() & actual.isNotNull()).select(
        "region_code", "snapshot_date", "booked_usd", "weighted_pipeline_usd", projected.alias("projected_usd"), "actual_usd",
        ((ratio(projected, actual) - 1) * 100).alias("error_pct"), ratio(actual - booked, waiting).alias("realized_conversion"),
    )


def risk_backtest(accounts: DataFrame, bookings: DataFrame, pipeline: DataFrame, usage: DataFrame) -> DataFrame:
    """What accounts under each recommended action booked in the quarter after they were scored.

    Each quarter before the newest one is judged by the last snapshot of the quarter before it, from rows dated up
    to that snapshot. An account whose regions have different actions counts under each of them.
    """
    newest = bookings.select(quarter_start(F.max("booking_date"))).first()[0]
    following = F.add_months(quarter_start(F.col("snapshot_date")), 3)
    # One row per quarter of the calendar.
    scored_on = pipeline.groupBy(following.alias("quarter")).agg(F.max("snapshot_date").alias("day")).where(F.col("quarter") < F.lit(newest)).collect()

    def actions(quarter: dt.date, day: dt.date) -> DataFrame:
        known = account_risk_unranked(accounts, pipeline.where(F.col("snapshot_date") <= F.lit(day)), usage.where(F.col("usage_date") <= F.lit(day)))
        dates = F.lit(quarter).cast("date").alias("quarter_start"), F.lit(day).cast("date").alias("snapshot_date")
        return known.select(*dates, "account_id", "recommended_action").distinct()

    # Without any quarter to judge, a day before all data gives no rows.
    judged = reduce(DataFrame.unionByName, [actions(*q) for q in scored_on or [(dt.date(1900, 1, 1), dt.date(1900, 1, 1))]])
    booked = bookings.groupBy("account_id", quarter_start(F.col("booking_date")).alias("quarter_start")).agg(
        F.sum("booking_amount_usd").alias("booked"), F.sum("target_amount_usd").alias("target")
    )
    results = judged.join(booked, ["account_id", "quarter_start"], "left").groupBy("quarter_start", "recommended_action").agg(
        F.max("snapshot_date").alias("snapshot_date"), F.count(F.lit(1)).alias("accounts"), F.count_if(F.col("booked").isNull()).alias("silent_accounts"),
        money(F.col("booked")).alias("bookings_usd"), money(F.col("target")).alias("target_usd"),
    )
    return results.withColumn("attainment_pct", ratio(F.col("bookings_usd"), F.col("target_usd")) * 100)


FORECAST_BACKTEST_SQL = """
WITH b AS (SELECT region_code, booking_date, date_trunc('quarter', booking_date) AS q, booking_amount_usd AS v FROM bookings),
     s AS (SELECT region_code, snapshot_date, date_trunc('quarter', snapshot_date) AS q, sum(weighted_pipeline_usd)::DOUBLE AS w
           FROM pipeline_snapshots GROUP BY ALL),
     m AS (SELECT s.region_code, snapshot_date, coalesce(sum(v) FILTER (WHERE booking_date <= snapshot_date), 0)::DOUBLE AS booked,
                  w, sum(v)::DOUBLE AS actual
           FROM s JOIN b USING (region_code, q) WHERE q < (SELECT max(q) FROM b) GROUP BY ALL)
SELECT region_code, snapshot_date, booked AS booked_usd, w AS weighted_pipeline_usd, booked + 0.08 * w AS projected_usd,
       actual AS actual_usd, CASE WHEN actual <> 0 THEN ((booked + 0.08 * w) / actual - 1) * 100 END AS error_pct,
       CASE WHEN w <> 0 THEN (actual - booked) / w END AS realized_conversion
FROM m
"""
