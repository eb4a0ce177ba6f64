"""Quarter forecast: portfolio summary, renewal exposure, regional forecast and what-if scenarios.

Sums run on the exact decimal columns and are cast to double once, so results do not depend on how rows are
spread over partitions. One-row aggregates are combined with ``crossJoin``; Spark broadcasts a one-row side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotacast import params
from quotacast.functions.dates import quarter_start
from quotacast.functions.numeric import floor_zero, money, ratio, round_even, round_exact
from quotacast.functions.ranking import with_small_position
from quotacast.functions.skew import split_hot_join
from quotacast.operators.slices import (
    current_quarter_bookings,
    latest_opportunity_snapshot,
    latest_usage_snapshot,
)

SUMMARY_COLUMNS = (
    "accounts_in_scope",
    "current_quarter_bookings_usd",
    "quarterly_target_usd",
    "attainment_pct",
    "weighted_pipeline_usd",
    "projected_renewal_risk_usd",
    "forecast_gap_usd",
)


def _at_risk(
    usage_date: Column,
    renewal_date: Column,
    satisfaction: Column,
    tickets: Column,
    satisfaction_below: float,
    tickets_at_least: int,
    window_days: int,
) -> Column:
    """The renewal-risk test; a comparison with NULL counts as false."""
    test = (
        (satisfaction < F.lit(satisfaction_below))
        | (tickets >= F.lit(tickets_at_least))
        | (renewal_date <= F.date_add(usage_date, window_days))
    )
    return F.coalesce(test, F.lit(False))


def renewal_exposure(
    accounts: DataFrame,
    usage: DataFrame,
    satisfaction_below: float = params.SATISFACTION_BELOW,
    tickets_at_least: int = params.TICKETS_AT_LEAST,
    window_days: int = params.RENEWAL_WINDOW_DAYS,
) -> DataFrame:
    """Pairs of a newest-date usage row and an account row of the same id whose contract is at renewal risk.

    There is no lower bound on the renewal date. Repeated usage or account rows repeat the output; a usage
    row without an account row gives nothing.
    """
    lu = latest_usage_snapshot(usage)
    contracts = accounts.select("account_id", "contract_value_usd", "renewal_date")
    # Raw usage rows meet account rows here, so an account with a large share of the rows is split.
    pairs = split_hot_join(lu, contracts, ["account_id"], "inner")
    keep = _at_risk(
        F.col("usage_date"),
        F.col("renewal_date"),
        F.col("satisfaction_score"),
        F.col("support_tickets"),
        satisfaction_below,
        tickets_at_least,
        window_days,
    )
    return pairs.where(keep).select(
        "account_id",
        F.col("contract_value_usd").cast("double").alias("contract_value_usd"),
        "renewal_date",
        "satisfaction_score",
        "support_tickets",
        "usage_date",
    )


def renewal_risk_by(
    accounts: DataFrame,
    usage: DataFrame,
    keys: tuple[str, ...] = (),
    satisfaction_below: float = params.SATISFACTION_BELOW,
    tickets_at_least: int = params.TICKETS_AT_LEAST,
    window_days: int = params.RENEWAL_WINDOW_DAYS,
) -> DataFrame:
    """Exact sum of contract value over the renewal-exposure pairs, grouped by account columns ``keys``.

    All newest-date usage rows share one date, so the test splits into a usage part (satisfaction, tickets)
    and an account part (renewal date). Usage is first reduced to two counts per account, with map-side
    combining, and only then joined: a pair sum becomes contract value times the number of qualifying rows.
    Returns a column ``renewal_risk`` (exact decimal, NULL when nothing qualifies).
    """
    lu = latest_usage_snapshot(usage)
    flagged = (F.col("satisfaction_score") < F.lit(satisfaction_below)) | (
        F.col("support_tickets") >= F.lit(tickets_at_least)
    )
    per_account = lu.groupBy("account_id").agg(
        F.max("usage_date").alias("usage_date"),
        F.count(F.lit(1)).alias("usage_rows"),
        F.count_if(flagged).alias("flagged_rows"),
    )
    renewing = F.col("renewal_date") <= F.date_add(F.col("usage_date"), window_days)
    weight = F.when(renewing, F.col("usage_rows")).otherwise(F.col("flagged_rows"))
    pairs = accounts.select("account_id", "contract_value_usd", "renewal_date", *keys).join(
        per_account, "account_id"
    )
    return pairs.groupBy(*keys).agg(F.sum(F.col("contract_value_usd") * weight).alias("renewal_risk"))


def forecast_summary(
    accounts: DataFrame,
    bookings: DataFrame,
    pipeline: DataFrame,
    usage: DataFrame,
    conversion: float = params.PIPELINE_CONVERSION,
) -> DataFrame:
    """One row of portfolio KPIs for the newest quarter.

    B and T are summed over the newest quarter's bookings, W over the newest pipeline snapshot; the gap is
    ``max(T - (B + conversion * W), 0)``. Money is rounded to 2 places and attainment to 1, halves to even.
    """
    qb = current_quarter_bookings(bookings).agg(
        money(F.col("booking_amount_usd")).alias("B"), money(F.col("target_amount_usd")).alias("T")
    )
    lp = latest_opportunity_snapshot(pipeline).agg(money(F.col("weighted_pipeline_usd")).alias("W"))
    risk = renewal_risk_by(accounts, usage).select(
        F.coalesce(F.col("renewal_risk"), F.lit(0)).cast("double").alias("R")
    )
    scope = accounts.agg(F.count_distinct("account_id").alias("accounts_in_scope"))
    b, t, w = F.col("B"), F.col("T"), F.col("W")
    attainment = F.when(t == 0, F.lit(0.0)).otherwise(round_exact(ratio(b, t) * 100, 1))
    return scope.crossJoin(qb).crossJoin(lp).crossJoin(risk).select(
        F.col("accounts_in_scope").cast("bigint").alias("accounts_in_scope"),
        round_exact(b, 2).alias("current_quarter_bookings_usd"),
        round_exact(t, 2).alias("quarterly_target_usd"),
        attainment.alias("attainment_pct"),
        round_exact(w, 2).alias("weighted_pipeline_usd"),
        round_exact(F.col("R"), 2).alias("projected_renewal_risk_usd"),
        round_exact(floor_zero(t - (b + w * conversion)), 2).alias("forecast_gap_usd"),
    )


def regional_totals(bookings: DataFrame, pipeline: DataFrame) -> DataFrame:
    """Unrounded B, T and W per region of the newest quarter's bookings; W is 0 for a region without pipeline."""
    booked = current_quarter_bookings(bookings).groupBy("region_code").agg(
        money(F.col("booking_amount_usd")).alias("bookings_usd"),
        money(F.col("target_amount_usd")).alias("target_usd"),
    )
    piped = latest_opportunity_snapshot(pipeline).groupBy("region_code").agg(
        money(F.col("weighted_pipeline_usd")).alias("weighted_pipeline_usd")
    )
    return booked.join(piped, "region_code", "left").withColumn(
        "weighted_pipeline_usd", F.coalesce("weighted_pipeline_usd", F.lit(0.0))
    )


def regional_forecast(
    bookings: DataFrame, pipeline: DataFrame, conversion: float = params.PIPELINE_CONVERSION
) -> DataFrame:
    """Newest-quarter attainment, projected attainment and forecast gap per region, ranked by gap.

    A region with pipeline but no bookings is absent. One row per region code, so the ranking runs on a
    result bounded by the region domain.
    """
    b, t, w = F.col("bookings_usd"), F.col("target_usd"), F.col("weighted_pipeline_usd")
    projection = b + w * conversion
    ranked = regional_totals(bookings, pipeline).select(
        "region_code",
        "bookings_usd",
        "target_usd",
        "weighted_pipeline_usd",
        round_even(ratio(b, t) * 100, 1).alias("attainment_pct"),
        round_even(ratio(projection, t) * 100, 1).alias("projected_attainment_pct"),
        round_even(floor_zero(t - projection), 2).alias("forecast_gap_usd"),
    )
    order = [F.desc("forecast_gap_usd"), F.desc("weighted_pipeline_usd"), F.asc("region_code")]
    return with_small_position(ranked, order)


def scenario_table(spark) -> DataFrame:
    """The what-if parameters: name, conversion lift ``a``, renewal recovery share ``b``, note, position."""
    rows = [(i + 1, name, float(a), float(b), note) for i, (name, a, b, note) in enumerate(params.SCENARIOS)]
    return spark.createDataFrame(
        rows, "position int, scenario_name string, a double, b double, note string"
    )


def forecast_scenarios(summary: DataFrame, conversion: float = params.PIPELINE_CONVERSION) -> DataFrame:
    """Three what-if scenarios on the rounded quarter forecast of ``forecast_summary``.

    ``base = B + conversion * W`` and ``proj = base + a * W + b * R``; uplift is ``proj - base`` and attainment
    ``proj / T * 100`` (NULL when T is 0).
    """
    b = F.col("current_quarter_bookings_usd")
    t = F.col("quarterly_target_usd")
    w = F.col("weighted_pipeline_usd")
    r = F.col("projected_renewal_risk_usd")
    base = b + w * conversion
    proj = base + w * F.col("a") + r * F.col("b")
    return (
        summary.crossJoin(F.broadcast(scenario_table(summary.sparkSession)))
        .select(
            "position",
            "scenario_name",
            round_exact(proj - base, 2).alias("revenue_uplift_usd"),
            round_exact(ratio(proj, t) * 100, 1).alias("attainment_pct"),
            F.array(F.col("note")).alias("notes"),
        )
    )


def scenario_lookup(scenarios: DataFrame, scenario_name: str) -> DataFrame:
    """The scenario whose name equals ``scenario_name`` exactly; empty when none does."""
    return scenarios.where(F.col("scenario_name") == F.lit(scenario_name)).select(
        "scenario_name", "revenue_uplift_usd", "attainment_pct", "notes"
    )


def gap_closing_uplift(summary: DataFrame) -> DataFrame:
    """Extra conversion rate that closes the forecast gap: ``G / W`` rounded to 4 places, NULL when W is 0."""
    g, w = F.col("forecast_gap_usd"), F.col("weighted_pipeline_usd")
    return summary.select(
        g.alias("forecast_gap_usd"),
        w.alias("weighted_pipeline_usd"),
        round_exact(ratio(g, w), 4).alias("required_conversion_uplift"),
    )


def regional_scenarios(
    accounts: DataFrame,
    bookings: DataFrame,
    pipeline: DataFrame,
    usage: DataFrame,
    conversion: float = params.PIPELINE_CONVERSION,
) -> DataFrame:
    """The three scenarios applied to each region's unrounded newest-quarter B, T and W.

    R of a region is the renewal risk of the accounts whose own region code is that region.
    """
    totals = regional_totals(bookings, pipeline)
    risk = renewal_risk_by(accounts, usage, ("region_code",))
    b, t, w = F.col("bookings_usd"), F.col("target_usd"), F.col("weighted_pipeline_usd")
    r = F.coalesce(F.col("renewal_risk"), F.lit(0)).cast("double")
    base = b + w * conversion
    proj = base + w * F.col("a") + r * F.col("b")
    return (
        totals.join(risk, "region_code", "left")
        .crossJoin(F.broadcast(scenario_table(bookings.sparkSession)))
        .select(
            "region_code",
            "scenario_name",
            round_even(r, 2).alias("renewal_risk_usd"),
            round_even(proj - base, 2).alias("revenue_uplift_usd"),
            round_even(ratio(proj, t) * 100, 1).alias("attainment_pct"),
        )
    )


def quarterly_forecast_history(
    bookings: DataFrame, pipeline: DataFrame, conversion: float = params.PIPELINE_CONVERSION
) -> DataFrame:
    """The quarter forecast for every quarter with bookings, using the newest snapshot inside each quarter.

    Pipeline is first summed per snapshot date (one row per date), then each quarter keeps its newest date.
    """
    booked = bookings.groupBy(quarter_start(F.col("booking_date")).alias("quarter_start")).agg(
        money(F.col("booking_amount_usd")).alias("bookings_usd"),
        money(F.col("target_amount_usd")).alias("target_usd"),
    )
    per_date = pipeline.groupBy("snapshot_date").agg(money(F.col("weighted_pipeline_usd")).alias("W"))
    per_quarter = per_date.groupBy(quarter_start(F.col("snapshot_date")).alias("quarter_start")).agg(
        F.max("snapshot_date").alias("snapshot_date"),
        F.max_by("W", "snapshot_date").alias("weighted_pipeline_usd"),
    )
    b, t = F.col("bookings_usd"), F.col("target_usd")
    w = F.coalesce(F.col("weighted_pipeline_usd"), F.lit(0.0))
    projection = b + w * conversion
    return booked.join(per_quarter, "quarter_start", "left").select(
        "quarter_start",
        "snapshot_date",
        "bookings_usd",
        "target_usd",
        w.alias("weighted_pipeline_usd"),
        round_even(ratio(b, t) * 100, 1).alias("attainment_pct"),
        round_even(ratio(projection, t) * 100, 1).alias("projected_attainment_pct"),
        round_even(floor_zero(t - projection), 2).alias("forecast_gap_usd"),
    )


def attainment_by_segment(accounts: DataFrame, bookings: DataFrame) -> DataFrame:
    """Newest-quarter bookings, target and attainment by the booking account's segment.

    Bookings are summed per account before the join, so the join moves one row per account. An id without an
    account row, or with a null segment, falls into the null group.
    """
    per_account = current_quarter_bookings(bookings).groupBy("account_id").agg(
        F.sum("booking_amount_usd").alias("B"), F.sum("target_amount_usd").alias("T")
    )
    segments = accounts.select("account_id", "segment").dropDuplicates(["account_id"])
    grouped = per_account.join(segments, "account_id", "left").groupBy("segment").agg(
        money(F.col("B")).alias("bookings_usd"), money(F.col("T")).alias("target_usd")
    )
    return grouped.select(
        "segment",
        "bookings_usd",
        "target_usd",
        round_even(ratio(F.col("bookings_usd"), F.col("target_usd")) * 100, 1).alias("attainment_pct"),
    )


def risk_adjusted_coverage(
    bookings: DataFrame,
    pipeline: DataFrame,
    keep: tuple[tuple[str, float], ...] = params.SLIPPAGE_KEEP,
    keep_other: float = params.SLIPPAGE_KEEP_OTHER,
) -> DataFrame:
    """Pipeline coverage of the target still open this quarter, per region and for the portfolio.

    ``remaining_target_usd = max(T - B, 0)`` over the newest quarter's bookings. The newest snapshot's
    pipeline is discounted by slippage rating (``keep`` share per rating) into ``risk_adjusted_pipeline_usd``.
    Coverage ratios divide pipeline by the remaining target (NULL when nothing remains). Regions from either
    side appear; the portfolio row has ``region_code = 'all'`` and sums the unrounded region totals.
    """
    rating = F.lower(F.trim(F.col("slippage_risk")))
    share = F.lit(keep_other)
    for text, value in reversed(keep):
        share = F.when(rating == text, F.lit(value)).otherwise(share)
    booked = current_quarter_bookings(bookings).groupBy("region_code").agg(
        F.sum("booking_amount_usd").alias("B"), F.sum("target_amount_usd").alias("T")
    )
    piped = latest_opportunity_snapshot(pipeline).groupBy("region_code").agg(
        F.sum("weighted_pipeline_usd").alias("W"),
        F.sum(F.col("weighted_pipeline_usd").cast("double") * share).alias("A"),
    )
    regional = booked.join(piped, "region_code", "full").select(
        "region_code",
        F.coalesce(F.col("B"), F.lit(0)).cast("double").alias("B"),
        F.coalesce(F.col("T"), F.lit(0)).cast("double").alias("T"),
        F.coalesce(F.col("W"), F.lit(0)).cast("double").alias("W"),
        F.coalesce(F.col("A"), F.lit(0.0)).alias("A"),
    )
    # One row per region, so the portfolio total is a second small aggregate over the same rows.
    portfolio = regional.agg(
        F.lit("all").alias("region_code"),
        F.coalesce(F.sum("B"), F.lit(0.0)).alias("B"),
        F.coalesce(F.sum("T"), F.lit(0.0)).alias("T"),
        F.coalesce(F.sum("W"), F.lit(0.0)).alias("W"),
        F.coalesce(F.sum("A"), F.lit(0.0)).alias("A"),
    )
    both = regional.unionByName(portfolio)
    remaining = floor_zero(F.col("T") - F.col("B"))
    open_target = F.when(remaining > 0, remaining)
    return both.select(
        "region_code",
        round_even(F.col("B"), 2).alias("bookings_usd"),
        round_even(F.col("T"), 2).alias("target_usd"),
        round_even(remaining, 2).alias("remaining_target_usd"),
        round_even(F.col("W"), 2).alias("weighted_pipeline_usd"),
        round_even(F.col("A"), 2).alias("risk_adjusted_pipeline_usd"),
        round_even(ratio(F.col("W"), open_target), 4).alias("coverage_ratio"),
        round_even(ratio(F.col("A"), open_target), 4).alias("risk_adjusted_coverage_ratio"),
    )


# Reference SQL (DuckDB) for the queries above, over tables registered under their own names.

_QB = "(SELECT * FROM bookings WHERE booking_date >= (SELECT date_trunc('quarter', max(booking_date))::DATE FROM bookings))"
_LP = "(SELECT * FROM pipeline_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM pipeline_snapshots))"
_LU = "(SELECT * FROM product_usage WHERE usage_date = (SELECT max(usage_date) FROM product_usage))"

_RENEWAL_PAIRS = f"""
SELECT u.account_id, a.contract_value_usd, a.renewal_date, a.region_code,
       u.satisfaction_score, u.support_tickets, u.usage_date
FROM {_LU} u JOIN accounts a ON a.account_id = u.account_id
WHERE coalesce(u.satisfaction_score < 76, false) OR coalesce(u.support_tickets >= 12, false)
   OR coalesce(a.renewal_date <= u.usage_date + INTERVAL 120 DAY, false)
"""

RENEWAL_EXPOSURE_SQL = f"""
SELECT account_id, contract_value_usd::DOUBLE AS contract_value_usd, renewal_date,
       satisfaction_score, support_tickets, usage_date
FROM ({_RENEWAL_PAIRS})
"""

FORECAST_SUMMARY_SQL = f"""
WITH qb AS (SELECT coalesce(sum(booking_amount_usd), 0)::DOUBLE AS B,
                   coalesce(sum(target_amount_usd), 0)::DOUBLE AS T FROM {_QB}),
     lp AS (SELECT coalesce(sum(weighted_pipeline_usd), 0)::DOUBLE AS W FROM {_LP}),
     rr AS (SELECT coalesce(sum(contract_value_usd), 0)::DOUBLE AS R FROM ({_RENEWAL_PAIRS})),
     sc AS (SELECT count(DISTINCT account_id) AS n FROM accounts)
SELECT n::BIGINT AS accounts_in_scope,
       round_even(B * 100, 0) / 100 AS current_quarter_bookings_usd,
       round_even(T * 100, 0) / 100 AS quarterly_target_usd,
       CASE WHEN T = 0 THEN 0.0 ELSE round_even(B / T * 100 * 10, 0) / 10 END AS attainment_pct,
       round_even(W * 100, 0) / 100 AS weighted_pipeline_usd,
       round_even(R * 100, 0) / 100 AS projected_renewal_risk_usd,
       round_even(greatest(T - (B + W * 0.08), 0) * 100, 0) / 100 AS forecast_gap_usd
FROM sc, qb, lp, rr
"""

REGIONAL_FORECAST_SQL = f"""
WITH b AS (SELECT region_code, sum(booking_amount_usd)::DOUBLE AS B, sum(target_amount_usd)::DOUBLE AS T
           FROM {_QB} GROUP BY region_code),
     p AS (SELECT region_code, sum(weighted_pipeline_usd)::DOUBLE AS W FROM {_LP} GROUP BY region_code),
     m AS (SELECT b.region_code, B, T, coalesce(W, 0.0) AS W FROM b LEFT JOIN p USING (region_code)),
     f AS (SELECT region_code, B AS bookings_usd, T AS target_usd, W AS weighted_pipeline_usd,
                  round_even(B / nullif(T, 0) * 100 * 10, 0) / 10 AS attainment_pct,
                  round_even((B + W * 0.08) / nullif(T, 0) * 100 * 10, 0) / 10 AS projected_attainment_pct,
                  round_even(greatest(T - (B + W * 0.08), 0) * 100, 0) / 100 AS forecast_gap_usd
           FROM m)
SELECT *, row_number() OVER (ORDER BY forecast_gap_usd DESC, weighted_pipeline_usd DESC, region_code)::INT
       AS position
FROM f
"""

_SCENARIOS_VALUES = ", ".join(
    f"({i + 1}, '{name}', {a}, {b}, '{note}')" for i, (name, a, b, note) in enumerate(params.SCENARIOS)
)

FORECAST_SCENARIOS_SQL = f"""
WITH s AS ({FORECAST_SUMMARY_SQL}),
     p(position, scenario_name, lift_a, share_b, note) AS (VALUES {_SCENARIOS_VALUES})
SELECT position::INT AS position, scenario_name,
       round_even(((current_quarter_bookings_usd + weighted_pipeline_usd * 0.08) + weighted_pipeline_usd * lift_a
                   + projected_renewal_risk_usd * share_b
                   - (current_quarter_bookings_usd + weighted_pipeline_usd * 0.08)) * 100, 0) / 100
         AS revenue_uplift_usd,
       round_even(((current_quarter_bookings_usd + weighted_pipeline_usd * 0.08) + weighted_pipeline_usd * lift_a
                   + projected_renewal_risk_usd * share_b) / nullif(quarterly_target_usd, 0) * 100 * 10, 0) / 10
         AS attainment_pct,
       [note] AS notes
FROM s, p
"""

GAP_CLOSING_UPLIFT_SQL = f"""
SELECT forecast_gap_usd, weighted_pipeline_usd,
       round_even(forecast_gap_usd / nullif(weighted_pipeline_usd, 0) * 10000, 0) / 10000
         AS required_conversion_uplift
FROM ({FORECAST_SUMMARY_SQL})
"""

REGIONAL_SCENARIOS_SQL = f"""
WITH f AS ({REGIONAL_FORECAST_SQL}),
     r AS (SELECT region_code, sum(contract_value_usd)::DOUBLE AS R FROM ({_RENEWAL_PAIRS}) GROUP BY 1),
     p(position, scenario_name, lift_a, share_b, note) AS (VALUES {_SCENARIOS_VALUES}),
     j AS (SELECT f.region_code, scenario_name, bookings_usd AS B, target_usd AS T, weighted_pipeline_usd AS W,
                  coalesce(R, 0.0) AS R, lift_a, share_b
           FROM f LEFT JOIN r USING (region_code), p)
SELECT region_code, scenario_name, round_even(R * 100, 0) / 100 AS renewal_risk_usd,
       round_even(((B + W * 0.08) + W * lift_a + R * share_b - (B + W * 0.08)) * 100, 0) / 100 AS revenue_uplift_usd,
       round_even(((B + W * 0.08) + W * lift_a + R * share_b) / nullif(T, 0) * 100 * 10, 0) / 10 AS attainment_pct
FROM j
"""

QUARTERLY_FORECAST_HISTORY_SQL = """
WITH b AS (SELECT date_trunc('quarter', booking_date)::DATE AS quarter_start,
                  sum(booking_amount_usd)::DOUBLE AS B, sum(target_amount_usd)::DOUBLE AS T
           FROM bookings GROUP BY 1),
     d AS (SELECT date_trunc('quarter', snapshot_date)::DATE AS quarter_start, max(snapshot_date) AS snapshot_date
           FROM pipeline_snapshots GROUP BY 1),
     w AS (SELECT snapshot_date, sum(weighted_pipeline_usd)::DOUBLE AS W FROM pipeline_snapshots GROUP BY 1),
     m AS (SELECT b.quarter_start, d.snapshot_date, B, T, coalesce(w.W, 0.0) AS W
           FROM b LEFT JOIN d USING (quarter_start) LEFT JOIN w ON w.snapshot_date = d.snapshot_date)
SELECT quarter_start, snapshot_date, B AS bookings_usd, T AS target_usd, W AS weighted_pipeline_usd,
       round_even(B / nullif(T, 0) * 100 * 10, 0) / 10 AS attainment_pct,
       round_even((B + W * 0.08) / nullif(T, 0) * 100 * 10, 0) / 10 AS projected_attainment_pct,
       round_even(greatest(T - (B + W * 0.08), 0) * 100, 0) / 100 AS forecast_gap_usd
FROM m
"""

ATTAINMENT_BY_SEGMENT_SQL = f"""
WITH seg AS (SELECT account_id, any_value(segment) AS segment FROM accounts GROUP BY account_id),
     g AS (SELECT s.segment, sum(q.booking_amount_usd)::DOUBLE AS B, sum(q.target_amount_usd)::DOUBLE AS T
           FROM {_QB} q LEFT JOIN seg s USING (account_id) GROUP BY s.segment)
SELECT segment, B AS bookings_usd, T AS target_usd,
       round_even(B / nullif(T, 0) * 100 * 10, 0) / 10 AS attainment_pct
FROM g
"""

SCENARIO_LOOKUP_SQL = f"""
SELECT scenario_name, revenue_uplift_usd, attainment_pct, notes FROM ({FORECAST_SCENARIOS_SQL})
WHERE scenario_name = 'combined_play'
"""

RISK_ADJUSTED_COVERAGE_SQL = f"""
WITH b AS (SELECT region_code, sum(booking_amount_usd) AS B, sum(target_amount_usd) AS T FROM {_QB} GROUP BY 1),
     p AS (SELECT region_code, sum(weighted_pipeline_usd) AS W,
                  sum(weighted_pipeline_usd::DOUBLE * CASE lower(trim(slippage_risk)) WHEN 'low' THEN 1.0
                      WHEN 'medium' THEN 0.75 WHEN 'high' THEN 0.5 ELSE 0.75 END) AS A
           FROM {_LP} GROUP BY 1),
     r AS (SELECT coalesce(b.region_code, p.region_code) AS region_code, coalesce(B, 0)::DOUBLE AS B,
                  coalesce(T, 0)::DOUBLE AS T, coalesce(W, 0)::DOUBLE AS W, coalesce(A, 0.0) AS A
           FROM b FULL JOIN p ON b.region_code = p.region_code),
     u AS (SELECT * FROM r UNION ALL SELECT 'all', sum(B), sum(T), sum(W), sum(A) FROM r)
SELECT region_code, round_even(B * 100, 0) / 100 AS bookings_usd, round_even(T * 100, 0) / 100 AS target_usd,
       round_even(greatest(T - B, 0) * 100, 0) / 100 AS remaining_target_usd,
       round_even(W * 100, 0) / 100 AS weighted_pipeline_usd,
       round_even(A * 100, 0) / 100 AS risk_adjusted_pipeline_usd,
       round_even(W / nullif(greatest(T - B, 0), 0) * 10000, 0) / 10000 AS coverage_ratio,
       round_even(A / nullif(greatest(T - B, 0), 0) * 10000, 0) / 10000 AS risk_adjusted_coverage_ratio
FROM u
"""
