"""Warehouse views and history reports over the whole fact tables.

These mirror a reporting warehouse: quarterly attainment by region, pipeline history by account, the
executive KPI row, and trend and mix reports. Aggregates are partial (map-side) before every shuffle, and
one-to-many joins are replaced by per-account counts, so a hot account never fans out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotacast.functions.dates import month_start, quarter_start
from quotacast.functions.numeric import exact_sum, mean, money, ratio, round_even
from quotacast.functions.ranking import top, with_small_position
from quotacast.operators.slices import latest_opportunity_snapshot

# Rank of each exact slippage rating when "most severe" is wanted instead of the alphabetical maximum.
SEVERITY_RANK = (("high", 3), ("medium", 2), ("low", 1))


def regional_quarterly(bookings: DataFrame) -> DataFrame:
    """Bookings, target and attainment ratio per region and calendar quarter over the whole history.

    The ratio is ``bookings / target`` rounded to 4 places, halves away from zero, NULL when target is 0.
    Sums stay exact decimals.
    """
    grouped = bookings.groupBy("region_code", quarter_start(F.col("booking_date")).alias("quarter_start")).agg(
        F.sum("booking_amount_usd").alias("bookings_usd"), F.sum("target_amount_usd").alias("target_usd")
    )
    quotient = F.try_divide(F.col("bookings_usd"), F.col("target_usd"))
    return grouped.select(
        "region_code",
        "quarter_start",
        "bookings_usd",
        "target_usd",
        F.round(quotient, 4).cast("decimal(38,4)").alias("attainment_ratio"),
    )


def quarterly_performance(bookings: DataFrame) -> DataFrame:
    """Regional quarterly attainment, numbered newest quarter first, then by region code.

    The result has one row per region and quarter, bounded by the calendar and the region domain.
    """
    order = [F.desc("quarter_start"), F.asc("region_code")]
    return with_small_position(regional_quarterly(bookings), order)


def regional_quarter_over_quarter(bookings: DataFrame) -> DataFrame:
    """Each region's quarterly bookings with the previous calendar quarter's and the growth between them.

    The previous quarter is looked up by date, never by skipping to an older row.
    """
    quarterly = regional_quarterly(bookings).select(
        "region_code", "quarter_start", F.col("bookings_usd").cast("double").alias("bookings_usd")
    )
    prior = quarterly.select(
        "region_code",
        F.add_months(F.col("quarter_start"), 3).alias("quarter_start"),
        F.col("bookings_usd").alias("prior_bookings_usd"),
    )
    b, p = F.col("bookings_usd"), F.col("prior_bookings_usd")
    return quarterly.join(prior, ["region_code", "quarter_start"], "left").select(
        "region_code",
        "quarter_start",
        "bookings_usd",
        "prior_bookings_usd",
        round_even((ratio(b, p) - 1) * 100, 1).alias("growth_pct"),
    )


def opportunity_totals(pipeline: DataFrame, *more_keys: str) -> DataFrame:
    """Pipeline per region, account and rating text (and ``more_keys``), as totals that can be added up further."""
    return pipeline.groupBy("region_code", "account_id", "slippage_risk", *more_keys).agg(
        F.max("snapshot_date").alias("latest_snapshot_date"),
        F.sum("weighted_pipeline_usd").alias("weighted_pipeline_usd"),
        F.sum("commit_probability").alias("probability_sum"),
        F.count("commit_probability").alias("probability_rows"),
    )


def account_opportunity_history(pipeline: DataFrame, slippage: str = "text") -> DataFrame:
    """Pipeline per region and account summed over every snapshot.

    ``slippage='text'`` keeps the greatest rating text in code-point order (``high`` < ``low`` < ``medium``),
    so an account is ``high`` only when every row says exactly ``high``. ``slippage='severity'`` keeps the
    most severe exact rating seen instead.

    Rows are summed per rating first, which Spark does by hashing; the greatest text is then sought among a few
    rows per account instead of by sorting all snapshots.
    """
    return history_from_totals(opportunity_totals(pipeline), slippage)


def history_from_totals(per_rating: DataFrame, slippage: str = "text") -> DataFrame:
    """``account_opportunity_history`` from ``opportunity_totals``."""
    if slippage == "text":
        rating = F.max("slippage_risk")
    elif slippage == "severity":
        rank = F.lit(None).cast("int")
        for text, value in SEVERITY_RANK:
            rank = F.when(F.col("slippage_risk") == text, F.lit(value)).otherwise(rank)
        best = F.max(rank)
        rating = F.lit(None).cast("string")
        for text, value in SEVERITY_RANK:
            rating = F.when(best == value, F.lit(text)).otherwise(rating)
    else:
        raise ValueError("slippage must be 'text' or 'severity'")
    money_type = per_rating.schema["weighted_pipeline_usd"].dataType
    probability = F.sum("probability_sum").cast("double") / F.sum("probability_rows").cast("double")
    return per_rating.groupBy("region_code", "account_id").agg(
        F.max("latest_snapshot_date").alias("latest_snapshot_date"),
        F.sum("weighted_pipeline_usd").cast(money_type).alias("weighted_pipeline_usd"),
        F.when(F.sum("probability_rows") > 0, probability).alias("avg_commit_probability"),
        rating.alias("slippage_risk"),
    )


def high_slippage_accounts(pipeline: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` largest-pipeline history rows whose slippage text is exactly ``high``, numbered."""
    history = account_opportunity_history(pipeline).where(F.col("slippage_risk") == "high")
    order = [F.desc("weighted_pipeline_usd"), F.asc("account_id"), F.asc("region_code")]
    return top(history, order, k).select(
        "account_id", "region_code", "weighted_pipeline_usd", "avg_commit_probability", "slippage_risk", "position"
    )


def _as_of(as_of: dt.date | str | None) -> Column:
    if as_of is None:
        return F.current_date()
    return F.lit(as_of).cast("date")


def usage_totals(usage: DataFrame, *more_keys: str) -> DataFrame:
    """Usage rows and satisfaction per account (and ``more_keys``), as totals that can be added up further."""
    return usage.groupBy("account_id", *more_keys).agg(
        F.count(F.lit(1)).alias("usage_rows"),
        F.sum("satisfaction_score").alias("score_sum"),
        F.count("satisfaction_score").alias("score_rows"),
    )


def exec_kpis(
    accounts: DataFrame, usage: DataFrame, pipeline: DataFrame, as_of: dt.date | str | None = None
) -> DataFrame:
    """The executive KPI row with the warehouse view's one-to-many weighting kept.

    The view joins each account row to all its usage rows and all its pipeline-history rows. Instead of
    building that fan-out, usage and history are reduced to counts per account and each account row is
    weighted by them: contract value counts ``max(usage rows, 1) * max(history rows, 1)`` times. No row when
    there are no accounts.
    """
    return kpis_from_totals(accounts, usage_totals(usage), account_opportunity_history(pipeline), as_of)


def kpis_from_totals(
    accounts: DataFrame, per_usage: DataFrame, history: DataFrame, as_of: dt.date | str | None = None
) -> DataFrame:
    """``exec_kpis`` from usage totals with one row per account and the account opportunity history."""
    per_history = history.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("history_rows"),
        F.count_if(F.col("slippage_risk") == "high").alias("high_rows"),
    )
    joined = accounts.select("account_id", "contract_value_usd").join(per_usage, "account_id", "left").join(
        per_history, "account_id", "left"
    )
    u = F.greatest(F.coalesce(F.col("usage_rows"), F.lit(0)), F.lit(1))
    h = F.greatest(F.coalesce(F.col("history_rows"), F.lit(0)), F.lit(1))
    kpis = joined.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("account_id").alias("accounts_in_scope"),
        exact_sum(F.col("contract_value_usd") * u * h).alias("total_contract_value_usd"),
        (exact_sum(F.col("score_sum") * h) / exact_sum(F.col("score_rows") * h)).alias("avg_satisfaction_score"),
        F.coalesce(F.sum(F.coalesce(F.col("high_rows"), F.lit(0)) * u), F.lit(0)).alias("high_pipeline_accounts"),
    )
    return kpis.where(F.col("_rows") > 0).select(
        _as_of(as_of).alias("snapshot_date"),
        F.col("accounts_in_scope").cast("bigint").alias("accounts_in_scope"),
        "total_contract_value_usd",
        "avg_satisfaction_score",
        F.col("high_pipeline_accounts").cast("bigint").alias("high_pipeline_accounts"),
    )


def exec_kpis_per_account(
    accounts: DataFrame, usage: DataFrame, pipeline: DataFrame, as_of: dt.date | str | None = None
) -> DataFrame:
    """The executive KPI row with each account counted once.

    Contract value sums over distinct account rows; satisfaction is the mean over usage rows of known
    accounts; the high count is distinct accounts with an all-``high`` history row.
    """
    distinct_accounts = accounts.distinct()
    known = accounts.select("account_id").distinct()
    # Usage is reduced per account before the semi join, so an account with a huge share of usage rows
    # reaches the join as one row.
    per_account = usage.groupBy("account_id").agg(
        F.sum("satisfaction_score").alias("_sum"), F.count("satisfaction_score").alias("_n")
    )
    score = per_account.join(known, "account_id", "left_semi").agg(
        (F.sum("_sum").cast("double") / F.sum("_n").cast("double")).alias("avg_satisfaction_score")
    )
    high_ids = (
        account_opportunity_history(pipeline).where(F.col("slippage_risk") == "high").select("account_id").distinct()
    )
    high = distinct_accounts.select("account_id").distinct().join(high_ids, "account_id", "left_semi").agg(
        F.count(F.lit(1)).alias("high_pipeline_accounts")
    )
    totals = distinct_accounts.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("account_id").alias("accounts_in_scope"),
        exact_sum(F.col("contract_value_usd")).alias("total_contract_value_usd"),
    )
    return totals.crossJoin(score).crossJoin(high).where(F.col("_rows") > 0).select(
        _as_of(as_of).alias("snapshot_date"),
        F.col("accounts_in_scope").cast("bigint").alias("accounts_in_scope"),
        "total_contract_value_usd",
        "avg_satisfaction_score",
        F.col("high_pipeline_accounts").cast("bigint").alias("high_pipeline_accounts"),
    )


def opportunity_trend_by_region(pipeline: DataFrame) -> DataFrame:
    """Per snapshot date and region: opportunities, pipeline, rows rated exactly ``high``, mean probability."""
    return pipeline.groupBy("snapshot_date", "region_code").agg(
        F.count(F.lit(1)).alias("opportunities"),
        money(F.col("weighted_pipeline_usd")).alias("weighted_pipeline_usd"),
        F.count_if(F.col("slippage_risk") == "high").alias("high_risk_rows"),
        mean(F.col("commit_probability")).alias("avg_commit_probability"),
    )


def slippage_mix_by_region(pipeline: DataFrame) -> DataFrame:
    """How each region's newest pipeline splits over exact slippage texts, with each text's share."""
    mix = latest_opportunity_snapshot(pipeline).groupBy("region_code", "slippage_risk").agg(
        F.count(F.lit(1)).alias("opportunities"), F.sum("weighted_pipeline_usd").alias("_w")
    )
    # The window runs over the aggregated mix: a handful of ratings per region.
    total = F.sum("_w").over(Window.partitionBy("region_code"))
    return mix.select(
        "region_code",
        "slippage_risk",
        "opportunities",
        F.col("_w").cast("double").alias("weighted_pipeline_usd"),
        ratio(F.col("_w"), total).alias("share_of_region"),
    )


def stage_mix(pipeline: DataFrame) -> DataFrame:
    """Newest pipeline per exact stage name: opportunities, pipeline and mean commit probability."""
    return latest_opportunity_snapshot(pipeline).groupBy("stage_name").agg(
        F.count(F.lit(1)).alias("opportunities"),
        money(F.col("weighted_pipeline_usd")).alias("weighted_pipeline_usd"),
        mean(F.col("commit_probability")).alias("avg_commit_probability"),
    )


def discount_by_channel(bookings: DataFrame) -> DataFrame:
    """Per exact channel text and quarter over all bookings: rows, amount and mean discount fraction."""
    return bookings.groupBy("channel", quarter_start(F.col("booking_date")).alias("quarter_start")).agg(
        F.count(F.lit(1)).alias("bookings"),
        money(F.col("booking_amount_usd")).alias("bookings_usd"),
        mean(F.col("discount_pct")).alias("avg_discount_pct"),
    )


def renewal_calendar(accounts: DataFrame) -> DataFrame:
    """Contract value renewing per region and month, over distinct account rows with a renewal date."""
    dated = accounts.distinct().where(F.col("renewal_date").isNotNull())
    return dated.groupBy("region_code", month_start(F.col("renewal_date")).alias("renewal_month")).agg(
        F.count_distinct("account_id").alias("accounts"),
        money(F.col("contract_value_usd")).alias("contract_value_usd"),
    )


_HISTORY = """
SELECT region_code, account_id, max(snapshot_date) AS latest_snapshot_date,
       sum(weighted_pipeline_usd) AS weighted_pipeline_usd,
       sum(commit_probability)::DOUBLE / count(commit_probability) AS avg_commit_probability,
       max(slippage_risk) AS slippage_risk
FROM pipeline_snapshots GROUP BY 1, 2
"""

REGIONAL_QUARTERLY_SQL = """
SELECT region_code, date_trunc('quarter', booking_date)::DATE AS quarter_start,
       sum(booking_amount_usd)::DECIMAL(24,2) AS bookings_usd, sum(target_amount_usd)::DECIMAL(24,2) AS target_usd,
       round(sum(booking_amount_usd)::DECIMAL(38,10) / nullif(sum(target_amount_usd), 0), 4)::DECIMAL(38,4)
         AS attainment_ratio
FROM bookings GROUP BY 1, 2
"""

QUARTERLY_PERFORMANCE_SQL = f"""
SELECT *, row_number() OVER (ORDER BY quarter_start DESC, region_code)::INT AS position
FROM ({REGIONAL_QUARTERLY_SQL})
"""

REGIONAL_QUARTER_OVER_QUARTER_SQL = f"""
WITH q AS (SELECT region_code, quarter_start, bookings_usd::DOUBLE AS b FROM ({REGIONAL_QUARTERLY_SQL}))
SELECT q.region_code, q.quarter_start, q.b AS bookings_usd, p.b AS prior_bookings_usd,
       round_even((q.b / nullif(p.b, 0) - 1) * 100 * 10, 0) / 10 AS growth_pct
FROM q LEFT JOIN q p ON p.region_code = q.region_code AND p.quarter_start + INTERVAL 3 MONTH = q.quarter_start
"""

ACCOUNT_OPPORTUNITY_HISTORY_SQL = _HISTORY

HIGH_SLIPPAGE_ACCOUNTS_SQL = f"""
SELECT account_id, region_code, weighted_pipeline_usd, avg_commit_probability, slippage_risk,
       row_number() OVER (ORDER BY weighted_pipeline_usd DESC, account_id, region_code)::INT AS position
FROM ({_HISTORY}) WHERE slippage_risk = 'high'
ORDER BY position LIMIT 25
"""

ACCOUNT_SLIPPAGE_SEVERITY_SQL = """
SELECT region_code, account_id, max(snapshot_date) AS latest_snapshot_date,
       sum(weighted_pipeline_usd) AS weighted_pipeline_usd,
       sum(commit_probability)::DOUBLE / count(commit_probability) AS avg_commit_probability,
       CASE WHEN bool_or(slippage_risk = 'high') THEN 'high' WHEN bool_or(slippage_risk = 'medium') THEN 'medium'
            WHEN bool_or(slippage_risk = 'low') THEN 'low' END AS slippage_risk
FROM pipeline_snapshots GROUP BY 1, 2
"""

# The warehouse view as written: the plain one-to-many join, which the operator reproduces by weighting.
EXEC_KPIS_SQL = f"""
SELECT current_date AS snapshot_date, count(DISTINCT a.account_id) AS accounts_in_scope,
       sum(a.contract_value_usd)::DOUBLE AS total_contract_value_usd,
       avg(u.satisfaction_score::DOUBLE) AS avg_satisfaction_score,
       sum(CASE WHEN p.slippage_risk = 'high' THEN 1 ELSE 0 END)::BIGINT AS high_pipeline_accounts
FROM accounts a
LEFT JOIN product_usage u ON u.account_id = a.account_id
LEFT JOIN ({_HISTORY}) p ON p.account_id = a.account_id
GROUP BY 1
"""

EXEC_KPIS_PER_ACCOUNT_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM accounts)
SELECT current_date AS snapshot_date, (SELECT count(DISTINCT account_id) FROM accounts) AS accounts_in_scope,
       (SELECT sum(contract_value_usd)::DOUBLE FROM a) AS total_contract_value_usd,
       (SELECT sum(satisfaction_score)::DOUBLE / count(satisfaction_score) FROM product_usage
        WHERE account_id IN (SELECT account_id FROM accounts)) AS avg_satisfaction_score,
       (SELECT count(DISTINCT account_id) FROM a WHERE account_id IN
          (SELECT account_id FROM ({_HISTORY}) WHERE slippage_risk = 'high')) AS high_pipeline_accounts
WHERE EXISTS (SELECT 1 FROM accounts)
"""

OPPORTUNITY_TREND_BY_REGION_SQL = """
SELECT snapshot_date, region_code, count(*) AS opportunities,
       sum(weighted_pipeline_usd)::DOUBLE AS weighted_pipeline_usd,
       count(*) FILTER (WHERE slippage_risk = 'high') AS high_risk_rows,
       sum(commit_probability)::DOUBLE / count(commit_probability) AS avg_commit_probability
FROM pipeline_snapshots GROUP BY 1, 2
"""

SLIPPAGE_MIX_BY_REGION_SQL = """
WITH m AS (SELECT region_code, slippage_risk, count(*) AS opportunities, sum(weighted_pipeline_usd) AS w
           FROM pipeline_snapshots
           WHERE snapshot_date = (SELECT max(snapshot_date) FROM pipeline_snapshots) GROUP BY 1, 2)
SELECT region_code, slippage_risk, opportunities, w::DOUBLE AS weighted_pipeline_usd,
       w::DOUBLE / nullif(sum(w) OVER (PARTITION BY region_code), 0)::DOUBLE AS share_of_region
FROM m
"""

STAGE_MIX_SQL = """
SELECT stage_name, count(*) AS opportunities, sum(weighted_pipeline_usd)::DOUBLE AS weighted_pipeline_usd,
       sum(commit_probability)::DOUBLE / count(commit_probability) AS avg_commit_probability
FROM pipeline_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM pipeline_snapshots)
GROUP BY 1
"""

DISCOUNT_BY_CHANNEL_SQL = """
SELECT channel, date_trunc('quarter', booking_date)::DATE AS quarter_start, count(*) AS bookings,
       sum(booking_amount_usd)::DOUBLE AS bookings_usd,
       sum(discount_pct)::DOUBLE / count(discount_pct) AS avg_discount_pct
FROM bookings GROUP BY 1, 2
"""

RENEWAL_CALENDAR_SQL = """
SELECT region_code, date_trunc('month', renewal_date)::DATE AS renewal_month, count(DISTINCT account_id) AS accounts,
       coalesce(sum(contract_value_usd), 0)::DOUBLE AS contract_value_usd
FROM (SELECT DISTINCT * FROM accounts) WHERE renewal_date IS NOT NULL GROUP BY 1, 2
"""
