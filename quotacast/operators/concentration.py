"""How much of a region's pipeline hangs on few accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotacast.functions.ranking import with_running_total
from quotacast.functions.numeric import ratio
from quotacast.operators.slices import latest_opportunity_snapshot


def account_concentration(pipeline: DataFrame) -> DataFrame:
    """Per region of the newest snapshot: accounts, pipeline, the largest account with its share, and how few
    accounts hold half of the pipeline. The last two are null for a region without pipeline above zero.

    Accounts are passed from the largest down; the running totals spread over tasks whatever the size of a region.
    """
    accounts = latest_opportunity_snapshot(pipeline).groupBy("region_code", "account_id").agg(F.sum("weighted_pipeline_usd").alias("held"))
    passed = with_running_total(accounts, "region_code", [F.desc("held"), F.col("account_id")], "held")
    totals = passed.groupBy("region_code").agg(F.sum("held").alias("total"), F.count(F.lit(1)).alias("accounts"))
    # Every account of a region meets the region's total: one row per region.
    half = passed.join(totals, "region_code").where(2 * F.col("running_total") >= F.col("total")).groupBy("region_code").agg(F.min("position").alias("for_half"))
    first = passed.where("position = 1").select("region_code", "account_id", "held")
    total = F.col("total")
    return totals.join(first, "region_code").join(half, "region_code", "left").select(
        "region_code", "accounts", total.cast("double").alias("weighted_pipeline_usd"), F.col("account_id").alias("top_account_id"),
        F.when(total > 0, ratio(F.col("held"), total)).alias("top_account_share"),
        F.when(total > 0, F.col("for_half")).alias("accounts_for_half"),
    )


ACCOUNT_CONCENTRATION_SQL = """
WITH a AS (SELECT region_code, account_id, sum(weighted_pipeline_usd) AS w FROM pipeline_snapshots
           WHERE snapshot_date = (SELECT max(snapshot_date) FROM pipeline_snapshots) GROUP BY ALL),
     r AS (SELECT *, row_number() OVER o AS n, sum(w) OVER o AS running, sum(w) OVER (PARTITION BY region_code) AS t
           FROM a WINDOW o AS (PARTITION BY region_code ORDER BY w DESC, account_id ROWS UNBOUNDED PRECEDING))
SELECT region_code, count(*) AS accounts, any_value(t)::DOUBLE AS weighted_pipeline_usd,
       min(account_id) FILTER (WHERE n = 1) AS top_account_id,
       CASE WHEN any_value(t) > 0 THEN max(w) FILTER (WHERE n = 1)::DOUBLE / any_value(t)::DOUBLE END AS top_account_share,
       CASE WHEN any_value(t) > 0 THEN min(n) FILTER (WHERE 2 * running >= t) END AS accounts_for_half
FROM r GROUP BY region_code
"""
