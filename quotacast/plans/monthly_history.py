"""One monthly history per account, on fact tables stored by account and month.

The facts are written once in buckets of equal account and month. Reports that group or join them by these columns
read the buckets as they are, without moving rows again. The month is part of the arrangement so that an account
with very many rows fills several buckets instead of one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotacast.functions.dates import month_start
from quotacast.functions.numeric import mean, money
from quotacast.sources.tables import Tables

KEY = ("account_id", "month")
FACT_DATES = {"bookings": "booking_date", "pipeline_snapshots": "snapshot_date", "product_usage": "usage_date"}


def store_by_account(tables: Tables, base: str, prefix: str = "by_account", buckets: int | None = None) -> dict[str, DataFrame]:
    """Write the three fact tables under ``base`` in buckets of account and month, as catalog tables named
    ``<prefix>_<table>``, and return them with their ``month``.

    ``buckets`` defaults to the session's number of shuffle partitions; tables meet without a shuffle when they
    have the same number.
    """
    spark = tables.spark
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = {}
    for name, date in FACT_DATES.items():
        # Each task writes whole buckets, so a bucket is one file and not one per task.
        rows = tables.get(name).withColumn("month", month_start(F.col(date))).repartition(buckets, *KEY)
        writer = rows.write.bucketBy(buckets, *KEY).sortBy(*KEY).option("path", os.path.join(base, name))
        writer.mode("overwrite").saveAsTable(f"{prefix}_{name}")
        stored[name] = spark.table(f"{prefix}_{name}")
    return stored


def account_monthly_history(facts: dict[str, DataFrame], accounts: DataFrame) -> DataFrame:
    """Bookings, newest pipeline and mean usage of every account in every month in which it has any rows.

    Pipeline counts only on the newest snapshot date that the whole table has in the month. Repeated rows count
    each time; ``segment`` is null for an account without a contract row.
    """
    booked = facts["bookings"].groupBy(*KEY).agg(
        money(F.col("booking_amount_usd")).alias("bookings_usd"), money(F.col("target_amount_usd")).alias("target_usd")
    )
    pipeline = facts["pipeline_snapshots"]
    # One row per month of the calendar.
    newest = F.broadcast(pipeline.groupBy("month").agg(F.max("snapshot_date").alias("newest")))
    current = F.col("snapshot_date") == F.col("newest")
    sold = pipeline.join(newest, "month").groupBy(*KEY).agg(
        F.count(F.when(current, 1)).alias("opportunities"), money(F.when(current, F.col("weighted_pipeline_usd"))).alias("weighted_pipeline_usd")
    )
    used = facts["product_usage"].groupBy(*KEY).agg(
        mean(F.col("active_users")).alias("avg_active_users"), mean(F.col("support_tickets")).alias("avg_support_tickets"),
        mean(F.col("satisfaction_score")).alias("avg_satisfaction_score"),
    )
    segments = accounts.groupBy("account_id").agg(F.max("segment").alias("segment"))
    months = booked.join(sold, list(KEY), "full").join(used, list(KEY), "full")
    filled = months.na.fill(0, ["bookings_usd", "target_usd", "opportunities", "weighted_pipeline_usd"])
    return filled.join(segments, "account_id", "left").select(
        *KEY, "segment", "bookings_usd", "target_usd", "opportunities", "weighted_pipeline_usd",
        "avg_active_users", "avg_support_tickets", "avg_satisfaction_score",
    )


ACCOUNT_MONTHLY_HISTORY_SQL = """
WITH b AS (SELECT account_id, date_trunc('month', booking_date)::DATE AS month, sum(booking_amount_usd)::DOUBLE AS bookings_usd,
                  sum(target_amount_usd)::DOUBLE AS target_usd FROM bookings GROUP BY ALL),
     p AS (SELECT account_id, date_trunc('month', snapshot_date)::DATE AS month, snapshot_date, weighted_pipeline_usd FROM pipeline_snapshots),
     n AS (SELECT month, max(snapshot_date) AS newest FROM p GROUP BY ALL),
     o AS (SELECT account_id, month, count(*) FILTER (WHERE snapshot_date = newest) AS opportunities,
                  coalesce(sum(weighted_pipeline_usd) FILTER (WHERE snapshot_date = newest), 0)::DOUBLE AS weighted_pipeline_usd
           FROM p JOIN n USING (month) GROUP BY ALL),
     u AS (SELECT account_id, date_trunc('month', usage_date)::DATE AS month, avg(active_users) AS avg_active_users,
                  avg(support_tickets) AS avg_support_tickets, avg(satisfaction_score)::DOUBLE AS avg_satisfaction_score
           FROM product_usage GROUP BY ALL),
     s AS (SELECT DISTINCT account_id, segment FROM accounts)
SELECT account_id, month, segment, coalesce(bookings_usd, 0) AS bookings_usd, coalesce(target_usd, 0) AS target_usd,
       coalesce(opportunities, 0) AS opportunities, coalesce(weighted_pipeline_usd, 0) AS weighted_pipeline_usd,
       avg_active_users, avg_support_tickets, avg_satisfaction_score
FROM b FULL JOIN o USING (account_id, month) FULL JOIN u USING (account_id, month) LEFT JOIN s USING (account_id)
"""
