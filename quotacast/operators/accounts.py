"""Account-level views: renewals ahead, usage decline, intervention flags and the one-row-per-account 360.

Every fact table is reduced to one row per account (with map-side combining) before it is joined, and all
joins are on ``account_id``, so after the first shuffle the later joins reuse the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotacast import params
from quotacast.functions.dates import month_start, quarter_start
from quotacast.functions.numeric import mean, money, round_even
from quotacast.operators.forecast import renewal_exposure
from quotacast.operators.risk import ACCOUNT_RISK_SQL, account_risk_unranked
from quotacast.operators.slices import (
    current_quarter_bookings,
    latest_opportunity_snapshot,
    latest_usage_snapshot,
    newest,
)


def _exposed_ids(accounts: DataFrame, usage: DataFrame) -> DataFrame:
    """Distinct account ids with at least one renewal-exposure row."""
    return renewal_exposure(accounts, usage).select("account_id").distinct()


def renewal_exposure_two_quarters(accounts: DataFrame, usage: DataFrame) -> DataFrame:
    """Contract value renewing in the two quarters after the newest usage date's quarter, by region and quarter.

    ``at_risk_contract_value_usd`` is the part of it from accounts that already have a renewal-exposure row.
    """
    first = F.add_months(quarter_start(newest(usage, "usage_date")), 3)
    last = F.add_months(quarter_start(newest(usage, "usage_date")), 9)
    renewing = accounts.distinct().where((F.col("renewal_date") >= first) & (F.col("renewal_date") < last))
    flagged = renewing.join(
        _exposed_ids(accounts, usage).withColumn("_exposed", F.lit(True)), "account_id", "left"
    )
    value = F.col("contract_value_usd")
    return flagged.groupBy("region_code", quarter_start(F.col("renewal_date")).alias("renewal_quarter")).agg(
        F.count_distinct("account_id").alias("accounts"),
        money(value).alias("contract_value_usd"),
        money(F.when(F.col("_exposed"), value)).alias("at_risk_contract_value_usd"),
    )


def usage_decline_accounts(usage: DataFrame, months_back: int = 3) -> DataFrame:
    """Accounts whose mean active users fell from the month ``months_back`` before the newest usage month.

    Only the two months are read; each account's two means come from one grouped pass.
    """
    recent_month = month_start(newest(usage, "usage_date"))
    prior_month = F.add_months(recent_month, -months_back)
    month = month_start(F.col("usage_date"))
    two_months = usage.where((month == recent_month) | (month == prior_month))
    users = F.col("active_users")
    means = two_months.groupBy("account_id").agg(
        mean(F.when(month == recent_month, users)).alias("recent_avg_users"),
        mean(F.when(month == prior_month, users)).alias("prior_avg_users"),
    )
    recent, prior = F.col("recent_avg_users"), F.col("prior_avg_users")
    return means.where((prior > 0) & (recent < prior)).select(
        "account_id",
        "prior_avg_users",
        "recent_avg_users",
        round_even((F.lit(1.0) - recent / prior) * 100, 1).alias("decline_pct"),
    )


def intervention_candidates(
    accounts: DataFrame,
    usage: DataFrame,
    tickets_at_least: int = params.TICKETS_AT_LEAST,
    window_days: int = params.RENEWAL_WINDOW_DAYS,
) -> DataFrame:
    """Accounts flagged for usage decline, support drag (tickets on the newest date) or a near renewal."""
    d = newest(usage, "usage_date")
    renewal = accounts.groupBy("account_id").agg(
        F.coalesce(F.max(F.col("renewal_date") <= F.date_add(d, window_days)), F.lit(False)).alias("renewal_due")
    )
    drag = (
        latest_usage_snapshot(usage)
        .groupBy("account_id")
        .agg(F.max(F.coalesce(F.col("support_tickets") >= tickets_at_least, F.lit(False))).alias("support_drag"))
    )
    decline = usage_decline_accounts(usage).select("account_id", F.lit(True).alias("usage_decline"))
    flags = (
        renewal.join(decline, "account_id", "left")
        .join(drag, "account_id", "left")
        .select(
            "account_id",
            F.coalesce(F.col("usage_decline"), F.lit(False)).alias("usage_decline"),
            F.coalesce(F.col("support_drag"), F.lit(False)).alias("support_drag"),
            "renewal_due",
        )
    )
    count = sum(F.col(c).cast("int") for c in ("usage_decline", "support_drag", "renewal_due"))
    return flags.withColumn("flags", count.cast("int")).where(F.col("flags") >= 1)


def account_360(accounts: DataFrame, bookings: DataFrame, pipeline: DataFrame, usage: DataFrame) -> DataFrame:
    """One row per account: contract, newest-quarter bookings, newest pipeline, newest usage, risk, renewal flag."""
    base = accounts.dropDuplicates(["account_id"]).select(
        "account_id",
        "region_code",
        "segment",
        F.col("contract_value_usd").cast("double").alias("contract_value_usd"),
        "renewal_date",
    )
    booked = current_quarter_bookings(bookings).groupBy("account_id").agg(
        F.sum("booking_amount_usd").alias("_b")
    )
    piped = latest_opportunity_snapshot(pipeline).groupBy("account_id").agg(
        F.sum("weighted_pipeline_usd").alias("_w")
    )
    used = latest_usage_snapshot(usage).groupBy("account_id").agg(
        mean(F.col("satisfaction_score")).alias("avg_satisfaction_score"),
        mean(F.col("support_tickets")).alias("avg_support_tickets"),
    )
    scored = account_risk_unranked(accounts, pipeline, usage).groupBy("account_id", "region_code").agg(
        F.max("risk_score").alias("risk_score")
    )
    exposed = _exposed_ids(accounts, usage).withColumn("_exposed", F.lit(True))
    joined = (
        base.join(booked, "account_id", "left")
        .join(piped, "account_id", "left")
        .join(used, "account_id", "left")
        .join(scored, ["account_id", "region_code"], "left")
        .join(exposed, "account_id", "left")
    )
    return joined.select(
        "account_id",
        "region_code",
        "segment",
        "contract_value_usd",
        "renewal_date",
        F.coalesce(F.col("_b"), F.lit(0)).cast("double").alias("quarter_bookings_usd"),
        F.coalesce(F.col("_w"), F.lit(0)).cast("double").alias("weighted_pipeline_usd"),
        "avg_satisfaction_score",
        "avg_support_tickets",
        "risk_score",
        F.coalesce(F.col("_exposed"), F.lit(False)).alias("renewal_at_risk"),
    )


_LU = "(SELECT * FROM product_usage WHERE usage_date = (SELECT max(usage_date) FROM product_usage))"
_EXPOSED = f"""
SELECT DISTINCT u.account_id FROM {_LU} u JOIN accounts a ON a.account_id = u.account_id
WHERE coalesce(u.satisfaction_score < 76, false) OR coalesce(u.support_tickets >= 12, false)
   OR coalesce(a.renewal_date <= u.usage_date + INTERVAL 120 DAY, false)
"""

RENEWAL_EXPOSURE_TWO_QUARTERS_SQL = f"""
WITH q AS (SELECT date_trunc('quarter', max(usage_date))::DATE AS qs FROM product_usage),
     r AS (SELECT DISTINCT a.* FROM accounts a, q
           WHERE a.renewal_date >= q.qs + INTERVAL 3 MONTH AND a.renewal_date < q.qs + INTERVAL 9 MONTH)
SELECT region_code, date_trunc('quarter', renewal_date)::DATE AS renewal_quarter,
       count(DISTINCT account_id) AS accounts, coalesce(sum(contract_value_usd), 0)::DOUBLE AS contract_value_usd,
       coalesce(sum(contract_value_usd) FILTER (WHERE account_id IN ({_EXPOSED})), 0)::DOUBLE
         AS at_risk_contract_value_usd
FROM r GROUP BY 1, 2
"""

USAGE_DECLINE_ACCOUNTS_SQL = """
WITH m AS (SELECT date_trunc('month', max(usage_date))::DATE AS m0 FROM product_usage),
     g AS (SELECT account_id,
                  sum(active_users) FILTER (WHERE date_trunc('month', usage_date) = m0)::DOUBLE
                    / count(active_users) FILTER (WHERE date_trunc('month', usage_date) = m0) AS recent,
                  sum(active_users) FILTER (WHERE date_trunc('month', usage_date) = m0 - INTERVAL 3 MONTH)::DOUBLE
                    / count(active_users) FILTER (WHERE date_trunc('month', usage_date) = m0 - INTERVAL 3 MONTH)
                    AS prior
           FROM product_usage, m GROUP BY account_id)
SELECT account_id, prior AS prior_avg_users, recent AS recent_avg_users,
       round_even((1.0 - recent / prior) * 100 * 10, 0) / 10 AS decline_pct
FROM g WHERE prior > 0 AND recent < prior
"""

INTERVENTION_CANDIDATES_SQL = f"""
WITH d AS (SELECT max(usage_date) AS d FROM product_usage),
     dec AS ({USAGE_DECLINE_ACCOUNTS_SQL}),
     f AS (SELECT a.account_id,
                  a.account_id IN (SELECT account_id FROM dec) AS usage_decline,
                  a.account_id IN (SELECT account_id FROM product_usage, d
                                   WHERE usage_date = d.d AND support_tickets >= 12) AS support_drag,
                  coalesce(bool_or(a.renewal_date <= d.d + INTERVAL 120 DAY), false) AS renewal_due
           FROM accounts a, d GROUP BY a.account_id)
SELECT account_id, usage_decline, support_drag, renewal_due,
       (usage_decline::INT + support_drag::INT + renewal_due::INT)::INT AS flags
FROM f WHERE usage_decline OR support_drag OR renewal_due
"""

ACCOUNT_360_SQL = f"""
WITH a AS (SELECT account_id, any_value(region_code) AS region_code, any_value(segment) AS segment,
                  any_value(contract_value_usd)::DOUBLE AS contract_value_usd, any_value(renewal_date) AS renewal_date
           FROM accounts GROUP BY account_id),
     b AS (SELECT account_id, sum(booking_amount_usd) AS q FROM bookings
           WHERE booking_date >= (SELECT date_trunc('quarter', max(booking_date))::DATE FROM bookings) GROUP BY 1),
     p AS (SELECT account_id, sum(weighted_pipeline_usd) AS w FROM pipeline_snapshots
           WHERE snapshot_date = (SELECT max(snapshot_date) FROM pipeline_snapshots) GROUP BY 1),
     u AS (SELECT account_id, sum(satisfaction_score)::DOUBLE / count(satisfaction_score) AS s,
                  sum(support_tickets)::DOUBLE / count(support_tickets) AS t FROM {_LU} GROUP BY 1),
     r AS (SELECT account_id, region_code, max(risk_score) AS risk_score FROM ({{risk}}) GROUP BY 1, 2)
SELECT a.account_id, a.region_code, a.segment, a.contract_value_usd, a.renewal_date,
       coalesce(b.q, 0)::DOUBLE AS quarter_bookings_usd, coalesce(p.w, 0)::DOUBLE AS weighted_pipeline_usd,
       u.s AS avg_satisfaction_score, u.t AS avg_support_tickets, r.risk_score,
       a.account_id IN ({_EXPOSED}) AS renewal_at_risk
FROM a LEFT JOIN b USING (account_id) LEFT JOIN p USING (account_id) LEFT JOIN u USING (account_id)
       LEFT JOIN r ON r.account_id = a.account_id AND r.region_code = a.region_code
""".replace("{risk}", ACCOUNT_RISK_SQL)
