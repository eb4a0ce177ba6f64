"""Account risk: score, recommended action, ranked queue, alerts and risk roll-ups.

The newest pipeline snapshot is aggregated per account and region before any join, so the hot account (one
that holds a large share of the opportunities) is reduced by map-side combining to one row per region.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotacast import params
from quotacast.functions.numeric import mean, money, round_even
from quotacast.functions.ranking import top, with_position, with_small_position
from quotacast.functions.text import one_decimal, whole_money
from quotacast.operators.forecast import FORECAST_SUMMARY_SQL, REGIONAL_FORECAST_SQL
from quotacast.operators.slices import latest_opportunity_snapshot, latest_usage_snapshot


def risk_order() -> list[Column]:
    """Ranking of account risk: score descending with NULL last, pipeline descending, account, region."""
    return [
        F.desc_nulls_last("risk_score"),
        F.desc("weighted_pipeline_usd"),
        F.asc("account_id"),
        F.asc("region_code"),
    ]


def recommended_action(score: Column) -> Column:
    """Action for a rounded score: escalate at 62, recover at 44, otherwise (or NULL) monitor."""
    return (
        F.when(score >= params.ESCALATE_AT, F.lit(params.ACTION_ESCALATE))
        .when(score >= params.RECOVER_AT, F.lit(params.ACTION_RECOVER))
        .otherwise(F.lit(params.ACTION_MONITOR))
    )


def account_risk_unranked(accounts: DataFrame, pipeline: DataFrame, usage: DataFrame) -> DataFrame:
    """Risk score and action per (account, region) of the newest snapshot, before ranking.

    ``risk_score = round1((1-p)*40 + h*12 + t/M*18 + (100-s)/100*30)``, where p is the mean commit
    probability, h the rows rated exactly ``high``, t and s the newest-date means of tickets and satisfaction,
    and M the largest t over the result. NULL when any term is NULL or M is 0.
    """
    lp = latest_opportunity_snapshot(pipeline)
    per_group = lp.groupBy("account_id", "region_code").agg(
        money(F.col("weighted_pipeline_usd")).alias("weighted_pipeline_usd"),
        mean(F.col("commit_probability")).alias("avg_commit_probability"),
        F.count_if(F.col("slippage_risk") == "high").alias("high_risk_flags"),
    )
    lu = latest_usage_snapshot(usage)
    usage_means = lu.groupBy("account_id").agg(
        mean(F.col("active_users")).alias("active_users"),
        mean(F.col("support_tickets")).alias("support_tickets"),
        mean(F.col("satisfaction_score")).alias("satisfaction_score"),
    )
    contracts = accounts.select(
        "account_id",
        "region_code",
        "account_name",
        "segment",
        "product_family",
        F.col("contract_value_usd").cast("double").alias("contract_value_usd"),
        "renewal_date",
    )
    # All sides grow with the accounts, so they are merged and never broadcast.
    joined = per_group.join(contracts.hint("merge"), ["account_id", "region_code"], "left").join(
        usage_means.hint("merge"), "account_id", "left"
    )
    # The largest mean ticket count over the output, as a one-row side of a broadcast cross join. Every account
    # of the snapshot is in the output, so the usage means of those accounts are enough.
    largest = usage_means.join(lp.select("account_id").hint("merge"), "account_id", "left_semi").agg(
        F.max("support_tickets").alias("_max_tickets")
    )
    p = F.col("avg_commit_probability")
    h = F.col("high_risk_flags")
    t = F.col("support_tickets")
    s = F.col("satisfaction_score")
    m = F.col("_max_tickets")
    raw = (
        (F.lit(1.0) - p) * params.RISK_WEIGHT_PROBABILITY
        + h * params.RISK_WEIGHT_HIGH_FLAG
        + F.try_divide(t, F.when(m != 0, m)) * params.RISK_WEIGHT_TICKETS
        + ((F.lit(100.0) - s) / 100) * params.RISK_WEIGHT_SATISFACTION
    )
    score = round_even(raw, 1)
    return (
        joined.crossJoin(F.broadcast(largest))
        .withColumn("risk_score", score)
        .withColumn("recommended_action", recommended_action(F.col("risk_score")))
        .select(
            "account_id",
            "region_code",
            "account_name",
            "segment",
            "product_family",
            "contract_value_usd",
            "renewal_date",
            "weighted_pipeline_usd",
            "avg_commit_probability",
            F.col("high_risk_flags").cast("bigint").alias("high_risk_flags"),
            "active_users",
            "support_tickets",
            "satisfaction_score",
            "risk_score",
            "recommended_action",
        )
    )


def risk_migration(accounts: DataFrame, pipeline: DataFrame, usage: DataFrame) -> DataFrame:
    """Accounts and regions whose recommended action differs between the newest pipeline snapshot and the one
    before it, with both scores. The earlier score uses only what was known then; without an earlier snapshot
    there are no rows."""
    newest = pipeline.agg(F.max("snapshot_date"))
    previous = pipeline.where(F.col("snapshot_date") < newest.scalar()).agg(F.max("snapshot_date")).scalar()
    key = ["account_id", "region_code"]
    scored = lambda p, u: account_risk_unranked(accounts, p, u).select(*key, "risk_score", "recommended_action").distinct()
    now = scored(pipeline, usage)
    before = scored(pipeline.where(F.col("snapshot_date") <= previous), usage.where(F.col("usage_date") <= previous))
    before = before.withColumnsRenamed({"risk_score": "previous_risk_score", "recommended_action": "previous_action"})
    return now.join(before, key).where(F.col("previous_action") != F.col("recommended_action")).select(
        *key, "previous_risk_score", "risk_score", "previous_action", "recommended_action"
    )


def account_risk(accounts: DataFrame, pipeline: DataFrame, usage: DataFrame) -> DataFrame:
    """Every (account, region) of the newest snapshot with risk score, action and 1-based rank.

    Rank: score descending with NULL last, then pipeline descending, then account id and region code. The
    ranking is distributed (``with_position``), since the result has one row per account.
    """
    return with_position(account_risk_unranked(accounts, pipeline, usage), risk_order())


def clamp_limit(limit: int | None, cap: int | None = None) -> int:
    """A caller's row limit clamped to 1..50 (and to ``cap`` when given); ``None`` means the default of 10."""
    asked = params.QUEUE_DEFAULT if limit is None else int(limit)
    upper = params.QUEUE_MAX if cap is None else min(params.QUEUE_MAX, cap)
    return max(params.QUEUE_MIN, min(upper, asked))


def risk_queue(
    accounts: DataFrame,
    pipeline: DataFrame,
    usage: DataFrame,
    limit: int | None = None,
    cap: int | None = None,
) -> DataFrame:
    """The first ``clamp(limit, 1, 50)`` rows of the account risk ranking, as a distributed top-k.

    ``cap`` bounds the rows further, e.g. ``cap=12`` serves only what a saved dashboard snapshot holds.
    """
    ranked = top(account_risk_unranked(accounts, pipeline, usage), risk_order(), clamp_limit(limit, cap))
    return ranked.select(
        "position",
        "account_id",
        "region_code",
        "account_name",
        "weighted_pipeline_usd",
        "risk_score",
        "recommended_action",
    )


def account_alerts(risk_top: DataFrame) -> DataFrame:
    """Alert rows for ranked risk rows: severity, copied keys, message and action; keeps ``position``."""
    score = F.col("risk_score")
    name = F.coalesce(F.col("account_name"), F.lit("nan"))
    return risk_top.select(
        F.col("position"),
        F.when(score >= params.ESCALATE_AT, F.lit("high")).otherwise(F.lit("medium")).alias("severity"),
        "account_id",
        "region_code",
        F.concat(name, F.lit(" is carrying elevated forecast risk with score "), one_decimal(score), F.lit("."))
        .alias("message"),
        "recommended_action",
    )


def portfolio_alert(summary: DataFrame) -> DataFrame:
    """The portfolio forecast-gap alert: one row when the gap is above 0, else none."""
    gap = F.col("forecast_gap_usd")
    return summary.where(gap > 0).select(
        F.lit(0).alias("position"),
        F.when(gap > params.GAP_HIGH_ABOVE, F.lit("high")).otherwise(F.lit("medium")).alias("severity"),
        F.lit("portfolio").alias("account_id"),
        F.lit("all").alias("region_code"),
        F.concat(F.lit("Current-quarter forecast gap remains $"), whole_money(gap), F.lit(".")).alias("message"),
        F.lit(params.PORTFOLIO_ACTION).alias("recommended_action"),
    )


def forecast_alerts(
    summary: DataFrame,
    accounts: DataFrame,
    pipeline: DataFrame,
    usage: DataFrame,
    accounts_alerted: int = params.ACCOUNT_ALERTS,
) -> DataFrame:
    """The alert list: the optional portfolio alert first, then the top accounts of the risk ranking.

    Both parts are at most six rows; ``position`` numbers the combined list from 1.
    """
    ranked = top(account_risk_unranked(accounts, pipeline, usage), risk_order(), accounts_alerted)
    return alerts_from_ranked(summary, ranked, accounts_alerted)


def alerts_from_ranked(
    summary: DataFrame, ranked: DataFrame, accounts_alerted: int = params.ACCOUNT_ALERTS
) -> DataFrame:
    """The alert list from a summary row and already ranked risk rows (only positions up to the limit)."""
    chosen = ranked.where(F.col("position") <= accounts_alerted)
    alerts = portfolio_alert(summary).unionByName(account_alerts(chosen))
    return with_small_position(alerts.withColumnRenamed("position", "_rank"), [F.asc("_rank")]).select(
        "position", "severity", "account_id", "region_code", "message", "recommended_action"
    )


def regional_alerts(regional: DataFrame) -> DataFrame:
    """A forecast-gap alert for each region of the regional forecast with a gap above 0."""
    gap = F.col("forecast_gap_usd")
    return regional.where(gap > 0).select(
        "position",
        "region_code",
        F.when(gap > params.GAP_HIGH_ABOVE, F.lit("high")).otherwise(F.lit("medium")).alias("severity"),
        gap.alias("forecast_gap_usd"),
        F.concat(
            F.lit("Region "), F.col("region_code"), F.lit(" forecast gap remains $"), whole_money(gap), F.lit(".")
        ).alias("message"),
        F.lit(params.PORTFOLIO_ACTION).alias("recommended_action"),
    )


def risk_by(risk: DataFrame, key: str) -> DataFrame:
    """Risk concentration by one account column: rows, pipeline, mean score and escalations per value."""
    return risk.groupBy(key).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("weighted_pipeline_usd").alias("weighted_pipeline_usd"),
        F.avg("risk_score").alias("avg_risk_score"),
        F.count_if(F.col("recommended_action") == params.ACTION_ESCALATE).alias("escalations"),
    )


def risk_score_quantiles_approx(risk: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of the non-null risk scores, one row each.

    ``percentile_approx`` keeps a bounded sketch per partition (relative rank error ``1 / accuracy``) and
    returns one of the input values; no rows when there are no scores.
    """
    quantiles = [0.5, 0.9, 0.99]
    scored = risk.where(F.col("risk_score").isNotNull())
    sketch = scored.agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("risk_score", quantiles, accuracy).alias("_values"),
    )
    return sketch.where(F.col("_n") > 0).select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(q) for q in quantiles]).alias("quantile"),
                F.col("_values").alias("risk_score"),
            )
        )
    )


ACCOUNT_RISK_SQL = """
WITH lp AS (SELECT * FROM pipeline_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM pipeline_snapshots)),
     lu AS (SELECT * FROM product_usage WHERE usage_date = (SELECT max(usage_date) FROM product_usage)),
     g AS (SELECT account_id, region_code, sum(weighted_pipeline_usd)::DOUBLE AS weighted_pipeline_usd,
                  sum(commit_probability)::DOUBLE / count(commit_probability) AS avg_commit_probability,
                  count(*) FILTER (WHERE slippage_risk = 'high') AS high_risk_flags
           FROM lp GROUP BY 1, 2),
     u AS (SELECT account_id, sum(active_users)::DOUBLE / count(active_users) AS active_users,
                  sum(support_tickets)::DOUBLE / count(support_tickets) AS support_tickets,
                  sum(satisfaction_score)::DOUBLE / count(satisfaction_score) AS satisfaction_score
           FROM lu GROUP BY 1),
     j AS (SELECT g.account_id, g.region_code, a.account_name, a.segment, a.product_family,
                  a.contract_value_usd::DOUBLE AS contract_value_usd, a.renewal_date,
                  g.weighted_pipeline_usd, g.avg_commit_probability, g.high_risk_flags::BIGINT AS high_risk_flags,
                  u.active_users, u.support_tickets, u.satisfaction_score
           FROM g LEFT JOIN accounts a ON a.account_id = g.account_id AND a.region_code = g.region_code
                  LEFT JOIN u ON u.account_id = g.account_id),
     m AS (SELECT max(support_tickets) AS mt FROM j),
     s AS (SELECT j.*, round_even(((1.0 - avg_commit_probability) * 40 + high_risk_flags * 12
                  + support_tickets / nullif(mt, 0) * 18 + ((100.0 - satisfaction_score) / 100) * 30) * 10, 0) / 10
                  AS risk_score
           FROM j, m)
SELECT *, CASE WHEN risk_score >= 62 THEN 'Escalate commercial review and tighten close plan'
               WHEN risk_score >= 44 THEN 'Run renewal recovery plan and inspect stage slippage'
               ELSE 'Monitor account momentum and update scenario assumptions' END AS recommended_action,
       row_number() OVER (ORDER BY risk_score DESC NULLS LAST, weighted_pipeline_usd DESC, account_id,
                          region_code)::INT AS position
FROM s
"""

RISK_QUEUE_SQL = f"""
SELECT position, account_id, region_code, account_name, weighted_pipeline_usd, risk_score, recommended_action
FROM ({ACCOUNT_RISK_SQL}) WHERE position <= 10
"""

RISK_BY_SEGMENT_SQL = f"""
SELECT segment, count(*) AS accounts, sum(weighted_pipeline_usd) AS weighted_pipeline_usd,
       avg(risk_score) AS avg_risk_score,
       count(*) FILTER (WHERE recommended_action = 'Escalate commercial review and tighten close plan') AS escalations
FROM ({ACCOUNT_RISK_SQL}) GROUP BY segment
"""

RISK_BY_PRODUCT_FAMILY_SQL = f"""
SELECT product_family, count(*) AS accounts, sum(weighted_pipeline_usd) AS weighted_pipeline_usd,
       avg(risk_score) AS avg_risk_score,
       count(*) FILTER (WHERE recommended_action = 'Escalate commercial review and tighten close plan') AS escalations
FROM ({ACCOUNT_RISK_SQL}) GROUP BY product_family
"""

REGIONAL_ALERTS_SQL_TEMPLATE = """
SELECT position, region_code,
       CASE WHEN forecast_gap_usd > 400000 THEN 'high' ELSE 'medium' END AS severity, forecast_gap_usd,
       'Region ' || region_code || ' forecast gap remains $' || format('{{:,.0f}}', forecast_gap_usd) || '.' AS message,
       'Review conversion assumptions, renewal slippage, and regional recovery plans.' AS recommended_action
FROM ({regional}) WHERE forecast_gap_usd > 0
"""

FORECAST_ALERTS_SQL_TEMPLATE = """
WITH s AS ({summary}),
     r AS ({risk}),
     a AS (
       SELECT 0 AS k, CASE WHEN forecast_gap_usd > 400000 THEN 'high' ELSE 'medium' END AS severity,
              'portfolio' AS account_id, 'all' AS region_code,
              'Current-quarter forecast gap remains $' || format('{{:,.0f}}', forecast_gap_usd) || '.' AS message,
              'Review conversion assumptions, renewal slippage, and regional recovery plans.' AS recommended_action
       FROM s WHERE forecast_gap_usd > 0
       UNION ALL
       SELECT position, CASE WHEN risk_score >= 62 THEN 'high' ELSE 'medium' END, account_id, region_code,
              coalesce(account_name, 'nan') || ' is carrying elevated forecast risk with score '
                || coalesce(printf('%.1f', risk_score), 'nan') || '.',
              recommended_action
       FROM r WHERE position <= 5)
SELECT row_number() OVER (ORDER BY k)::INT AS position, severity, account_id, region_code, message,
       recommended_action
FROM a
"""

REGIONAL_ALERTS_SQL = REGIONAL_ALERTS_SQL_TEMPLATE.format(regional=REGIONAL_FORECAST_SQL)

FORECAST_ALERTS_SQL = FORECAST_ALERTS_SQL_TEMPLATE.format(summary=FORECAST_SUMMARY_SQL, risk=ACCOUNT_RISK_SQL)
