"""One entry point per report: ``job(spark, root, ...)`` reads the tables under ``root`` and returns a DataFrame.

These are thin: they open the tables with their declared schemas and call the operator. Jobs that store
tables (loads, refreshes, streams) take an ``out_dir``; by default they write under the session's checkpoint
folder (``spark.checkpoint.dir``), which on a cluster is the shared folder the cluster names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import os

from quotacast import params
from quotacast import schemas
from quotacast.operators import (
    accounts,
    alerts,
    backtests,
    concentration,
    forecast,
    outlook,
    quality,
    reconciliation,
    risk,
    signals,
    slices,
    warehouse,
)
from quotacast.plans import account_counts, loads, monthly_history, planning, refresh, views
from quotacast.session import work_dir
from quotacast.sources import store
from quotacast.sources.tables import open_tables, table_path
from quotacast.streaming import feeds, rollups


# Slices ---------------------------------------------------------------------------------------------------


def current_quarter_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Bookings of the calendar quarter of the newest booking date."""
    return slices.current_quarter_bookings(open_tables(spark, root).bookings)


def latest_opportunity_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Pipeline rows of the newest snapshot date."""
    return slices.latest_opportunity_snapshot(open_tables(spark, root).pipeline)


def latest_usage_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Product usage rows of the newest usage date."""
    return slices.latest_usage_snapshot(open_tables(spark, root).usage)


# Forecast -------------------------------------------------------------------------------------------------


def forecast_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row of newest-quarter portfolio KPIs."""
    t = open_tables(spark, root)
    return forecast.forecast_summary(t.accounts, t.bookings, t.pipeline, t.usage)


def renewal_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Newest-date usage rows whose account contract is at renewal risk."""
    t = open_tables(spark, root)
    return forecast.renewal_exposure(t.accounts, t.usage)


def regional_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Newest-quarter attainment, projection and gap per region, ranked by gap."""
    t = open_tables(spark, root)
    return forecast.regional_forecast(t.bookings, t.pipeline)


def forecast_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """The three what-if scenarios on the rounded quarter forecast."""
    return forecast.forecast_scenarios(forecast_summary(spark, root))


def scenario_lookup(spark: SparkSession, root: str, scenario_name: str = "combined_play") -> DataFrame:
    """One scenario by exact name; empty when the name is unknown."""
    return forecast.scenario_lookup(forecast_scenarios(spark, root), scenario_name)


def gap_closing_uplift(spark: SparkSession, root: str) -> DataFrame:
    """The extra conversion rate that would close the forecast gap."""
    return forecast.gap_closing_uplift(forecast_summary(spark, root))


def regional_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """The three what-if scenarios applied to each region's forecast."""
    t = open_tables(spark, root)
    return forecast.regional_scenarios(t.accounts, t.bookings, t.pipeline, t.usage)


def quarterly_forecast_history(spark: SparkSession, root: str) -> DataFrame:
    """The quarter forecast for every quarter with bookings."""
    t = open_tables(spark, root)
    return forecast.quarterly_forecast_history(t.bookings, t.pipeline)


def risk_adjusted_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Slippage-discounted pipeline coverage of the open target, per region and in total."""
    t = open_tables(spark, root)
    return forecast.risk_adjusted_coverage(t.bookings, t.pipeline)


def attainment_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Newest-quarter bookings, target and attainment per account segment."""
    t = open_tables(spark, root)
    return forecast.attainment_by_segment(t.accounts, t.bookings)


# Risk -----------------------------------------------------------------------------------------------------


def account_risk(spark: SparkSession, root: str) -> DataFrame:
    """Risk score, action and rank for every account and region of the newest snapshot."""
    t = open_tables(spark, root)
    return risk.account_risk(t.accounts, t.pipeline, t.usage)


def risk_migration(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose recommended action changed since the previous snapshot."""
    t = open_tables(spark, root)
    return risk.risk_migration(t.accounts, t.pipeline, t.usage)


def risk_queue(spark: SparkSession, root: str, limit: int | None = params.QUEUE_DEFAULT) -> DataFrame:
    """The first rows of the risk ranking, for a clamped caller limit."""
    t = open_tables(spark, root)
    return risk.risk_queue(t.accounts, t.pipeline, t.usage, limit)


def forecast_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The portfolio gap alert (when there is a gap) and the top five account alerts."""
    t = open_tables(spark, root)
    summary = forecast.forecast_summary(t.accounts, t.bookings, t.pipeline, t.usage)
    return risk.forecast_alerts(summary, t.accounts, t.pipeline, t.usage)


def regional_alerts(spark: SparkSession, root: str) -> DataFrame:
    """A gap alert for each region expected to miss its target."""
    return risk.regional_alerts(regional_forecast(spark, root))


def risk_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Risk concentration per account segment."""
    t = open_tables(spark, root)
    return risk.risk_by(risk.account_risk_unranked(t.accounts, t.pipeline, t.usage), "segment")


def risk_by_product_family(spark: SparkSession, root: str) -> DataFrame:
    """Risk concentration per product family."""
    t = open_tables(spark, root)
    return risk.risk_by(risk.account_risk_unranked(t.accounts, t.pipeline, t.usage), "product_family")


def risk_score_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile risk scores."""
    t = open_tables(spark, root)
    return risk.risk_score_quantiles_approx(risk.account_risk_unranked(t.accounts, t.pipeline, t.usage))


# Warehouse views and history ------------------------------------------------------------------------------


def regional_quarterly(spark: SparkSession, root: str) -> DataFrame:
    """Bookings, target and attainment ratio per region and quarter, whole history."""
    return warehouse.regional_quarterly(open_tables(spark, root).bookings)


def quarterly_performance(spark: SparkSession, root: str) -> DataFrame:
    """Regional quarterly attainment, newest quarter first."""
    return warehouse.quarterly_performance(open_tables(spark, root).bookings)


def regional_quarter_over_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Regional quarterly bookings with the previous quarter's and the growth."""
    return warehouse.regional_quarter_over_quarter(open_tables(spark, root).bookings)


def account_opportunity_history(spark: SparkSession, root: str) -> DataFrame:
    """Pipeline per region and account over all snapshots (alphabetical slippage)."""
    return warehouse.account_opportunity_history(open_tables(spark, root).pipeline)


def account_slippage_severity(spark: SparkSession, root: str) -> DataFrame:
    """Pipeline history per region and account with the most severe slippage seen."""
    return warehouse.account_opportunity_history(open_tables(spark, root).pipeline, slippage="severity")


def high_slippage_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The 25 largest-pipeline accounts rated high in every snapshot."""
    return warehouse.high_slippage_accounts(open_tables(spark, root).pipeline)


def exec_kpis(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The executive KPI row, weighted as the warehouse view's joins weight it."""
    t = open_tables(spark, root)
    return warehouse.exec_kpis(t.accounts, t.usage, t.pipeline, as_of)


def exec_kpis_per_account(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The executive KPI row with each account counted once."""
    t = open_tables(spark, root)
    return warehouse.exec_kpis_per_account(t.accounts, t.usage, t.pipeline, as_of)


def opportunity_trend_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Pipeline size, count, high-risk rows and probability per region and snapshot."""
    return warehouse.opportunity_trend_by_region(open_tables(spark, root).pipeline)


def slippage_mix_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Each region's newest pipeline split by slippage rating."""
    return warehouse.slippage_mix_by_region(open_tables(spark, root).pipeline)


def stage_mix(spark: SparkSession, root: str) -> DataFrame:
    """Newest pipeline per sales stage."""
    return warehouse.stage_mix(open_tables(spark, root).pipeline)


def discount_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Bookings and mean discount per channel and quarter."""
    return warehouse.discount_by_channel(open_tables(spark, root).bookings)


def renewal_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Contract value renewing per region and month."""
    return warehouse.renewal_calendar(open_tables(spark, root).accounts)


# Account views --------------------------------------------------------------------------------------------


def renewal_exposure_two_quarters(spark: SparkSession, root: str) -> DataFrame:
    """Contract value renewing in the next two quarters, and the part at risk."""
    t = open_tables(spark, root)
    return accounts.renewal_exposure_two_quarters(t.accounts, t.usage)


def usage_decline_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose active users fell over the last three months."""
    return accounts.usage_decline_accounts(open_tables(spark, root).usage)


def intervention_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Accounts flagged for usage decline, support drag or a near renewal."""
    t = open_tables(spark, root)
    return accounts.intervention_candidates(t.accounts, t.usage)


def account_360(spark: SparkSession, root: str) -> DataFrame:
    """One row per account across contract, bookings, pipeline, usage, risk and renewal."""
    t = open_tables(spark, root)
    return accounts.account_360(t.accounts, t.bookings, t.pipeline, t.usage)


def account_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Per region: the largest account's share of the newest pipeline, and how few accounts hold half of it."""
    return concentration.account_concentration(open_tables(spark, root).pipeline)


# Looking ahead and back -----------------------------------------------------------------------------------


def account_bookings_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Every account's predicted bookings for the newest quarter, next to the actual ones, and for the coming one."""
    t = open_tables(spark, root)
    return outlook.account_bookings_outlook(t.bookings, t.pipeline, t.usage)


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """What each past snapshot projected per region, next to what was booked."""
    t = open_tables(spark, root)
    return backtests.forecast_backtest(t.bookings, t.pipeline)


def risk_backtest(spark: SparkSession, root: str) -> DataFrame:
    """What accounts under each recommended action booked in the quarter after they were scored."""
    t = open_tables(spark, root)
    return backtests.risk_backtest(t.accounts, t.bookings, t.pipeline, t.usage)


# Signals and alerts ---------------------------------------------------------------------------------------


def normalize_signals(spark: SparkSession, root: str, ingested_at: str | None = None) -> DataFrame:
    """Cleaned, validated and routed signal records."""
    return signals.normalize_signals(open_tables(spark, root).signal_batches, ingested_at)


def signal_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Signal records normalization drops, with the first failing test."""
    return signals.signal_rejects(open_tables(spark, root).signal_batches)


def signal_batch_acceptance(spark: SparkSession, root: str) -> DataFrame:
    """Per signal batch: deliveries, records, accepted and rejected."""
    return signals.signal_batch_acceptance(open_tables(spark, root).signal_batches)


def late_signals(spark: SparkSession, root: str, max_days: int = params.LATE_SIGNAL_DAYS) -> DataFrame:
    """Accepted signals older than ``max_days`` at delivery."""
    return signals.late_signals(open_tables(spark, root).signal_batches, max_days)


def signal_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """Signal batches delivered more than once."""
    return signals.signal_redeliveries(open_tables(spark, root).signal_batches)


def latest_signal_per_account(spark: SparkSession, root: str) -> DataFrame:
    """The most recently delivered accepted signal per account and target table."""
    return signals.latest_signal_per_account(open_tables(spark, root).signal_batches)


def signal_volume_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Accepted signals per target table and delivery date."""
    return signals.signal_volume_by_day(open_tables(spark, root).signal_batches)


def signal_accounts_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct signalling accounts per delivery date."""
    return signals.signal_accounts_approx(open_tables(spark, root).signal_batches)


def booking_signal_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per account and day: announced bookings against those that arrived."""
    t = open_tables(spark, root)
    return reconciliation.booking_signal_reconciliation(t.signal_batches, t.bookings)


def route_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Notification rows for every inbound alert."""
    return alerts.route_alerts(open_tables(spark, root).alert_batches)


def alert_batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per alert batch: deliveries and notifications per delivery."""
    return alerts.alert_batch_counts(open_tables(spark, root).alert_batches)


def forecast_alert_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Notification rows for the computed forecast alerts."""
    return alerts.forecast_alert_notifications(forecast_alerts(spark, root))


# Data quality ---------------------------------------------------------------------------------------------


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows each declared warehouse constraint would refuse."""
    t = open_tables(spark, root)
    return quality.constraint_violations({name: t.get(name) for name in schemas.WAREHOUSE_TABLES})


def duplicate_booking_keys(spark: SparkSession, root: str) -> DataFrame:
    """Booking keys carried by more than one row."""
    return quality.duplicate_booking_keys(open_tables(spark, root).bookings)


def validate_fact_tables(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Triage every fact row into validated or quarantined; counts per outcome."""
    return loads.validate_fact_tables(open_tables(spark, root), work_dir(spark, "validate_fact_tables", out_dir))


# Loads and refreshes --------------------------------------------------------------------------------------


def load_source_tables(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Store the five extracts as typed tables; rows stored per table."""
    return loads.load_source_tables(open_tables(spark, root), work_dir(spark, "load_source_tables", out_dir))


def load_account_dimension(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Insert accounts with absent ids into the stored dimension."""
    return loads.load_account_dimension(open_tables(spark, root), work_dir(spark, "load_account_dimension", out_dir))


def load_booking_facts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Insert bookings with absent keys into the stored fact table."""
    return loads.load_booking_facts(open_tables(spark, root), work_dir(spark, "load_booking_facts", out_dir))


def load_opportunity_facts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Insert pipeline rows with absent keys into the stored snapshot table."""
    return loads.load_opportunity_facts(open_tables(spark, root), work_dir(spark, "load_opportunity_facts", out_dir))


def load_usage_facts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Insert usage rows with absent keys into the stored usage table."""
    return loads.load_usage_facts(open_tables(spark, root), work_dir(spark, "load_usage_facts", out_dir))


def seed_regions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Seed the standard regions into the stored regions table, which starts as a copy of the extract when
    nothing is stored yet."""
    path = os.path.join(work_dir(spark, "seed_regions", out_dir), "regions")
    store.write_table(open_tables(spark, root).regions, path, mode="ignore")
    return loads.seed_regions(spark, path)


def export_source_tables(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """CSV exports of the source tables, with a row count and the rows lost (none) for each."""
    return loads.export_source_tables(open_tables(spark, root), work_dir(spark, "export_source_tables", out_dir))


def warehouse_views(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The warehouse's views and KPI table made queryable by name, with their row counts and those of the two
    sample questions asked through them."""
    return views.warehouse_views(open_tables(spark, root), work_dir(spark, "warehouse_views", out_dir))


def planning_run_from_extracts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The extracts loaded and validated, the forecast of their clean rows, and the notifications it sends."""
    return planning.planning_run(open_tables(spark, root), work_dir(spark, "planning_run", out_dir))


def planning_refresh(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The batch refresh, read back: records and weighted pipeline of each written output."""
    return refresh.planning_refresh(open_tables(spark, root), work_dir(spark, "planning_refresh", out_dir))


def account_monthly_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Bookings, pipeline and usage per account and month, on fact tables stored by account and month."""
    tables = open_tables(spark, root)
    facts = monthly_history.store_by_account(tables, work_dir(spark, "account_monthly_history", out_dir))
    return monthly_history.account_monthly_history(facts, tables.accounts)


def booking_accounts_any_range_approx(
    spark: SparkSession, root: str, ranges: list[tuple] | None = None, out_dir: str | None = None
) -> DataFrame:
    """Approximate number of accounts that booked in each of ``ranges``, pairs of first and last date; by default the
    7, 30 and 90 days up to every booking date."""
    daily = account_counts.store_daily_accounts(open_tables(spark, root).bookings, work_dir(spark, "daily_accounts", out_dir))
    asked = account_counts.ranges_ending_daily(daily) if ranges is None else spark.createDataFrame(ranges, "first_date date, last_date date")
    return account_counts.accounts_in_ranges(daily, asked)


def exec_kpis_refresh(
    spark: SparkSession, root: str, as_of: str | None = None, out_dir: str | None = None, table: str = "exec_kpis"
) -> DataFrame:
    """Replace the stored executive KPI table with the current row."""
    base = work_dir(spark, "exec_kpis_refresh", out_dir)
    return loads.exec_kpis_refresh(open_tables(spark, root), base, table, as_of)


# Dashboard snapshot ---------------------------------------------------------------------------------------


def report_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """All dashboard sections as one nested row."""
    return refresh.report_snapshot(open_tables(spark, root))


def executive_highlights(spark: SparkSession, root: str) -> DataFrame:
    """Portfolio KPIs with the top-gap region and the riskiest account."""
    return refresh.executive_highlights(open_tables(spark, root))


def snapshot_section(
    spark: SparkSession, root: str, section: str = "pipeline_risk", out_dir: str | None = None
) -> DataFrame:
    """One section served from a saved dashboard snapshot."""
    return refresh.snapshot_section(open_tables(spark, root), work_dir(spark, "snapshot_section", out_dir), section)


def risk_csv_readback(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The account risk report after a CSV write and typed read-back."""
    return refresh.risk_csv_readback(open_tables(spark, root), work_dir(spark, "risk_csv_readback", out_dir))


# Streams --------------------------------------------------------------------------------------------------


def signal_ingest_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Staged signal rows written by the ingest stream over every delivery."""
    source = table_path(root, "signal_batches")
    return feeds.signal_ingest_stream(spark, source, work_dir(spark, "signal_ingest_stream", out_dir))


def alert_outbox_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Outbox rows written by the alert stream over every delivery."""
    source = table_path(root, "alert_batches")
    return feeds.alert_outbox_stream(spark, source, work_dir(spark, "alert_outbox_stream", out_dir))


def signal_volume_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The daily signal volume as maintained by the roll-up stream over every delivery."""
    source = table_path(root, "signal_batches")
    paths = feeds.StreamPaths(work_dir(spark, "signal_volume_stream", out_dir))
    feeds.run_to_end([feeds.start_signal_rollups(spark, source, paths)])
    return feeds.stored_signal_volume(spark, paths)


def latest_signal_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The newest accepted signal per account and target table as maintained by the roll-up stream."""
    source = table_path(root, "signal_batches")
    paths = feeds.StreamPaths(work_dir(spark, "latest_signal_stream", out_dir))
    feeds.run_to_end([feeds.start_signal_rollups(spark, source, paths)])
    return feeds.stored_latest_signals(spark, paths)


def usage_rollup_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The monthly usage per account as a stream over all telemetry maintains it."""
    paths = feeds.StreamPaths(work_dir(spark, "usage_rollup_stream", out_dir))
    rollup = rollups.usage_rollup(paths.table("monthly_usage"))
    telemetry = feeds.read_deliveries(spark, table_path(root, "product_usage"), "product_usage")
    feeds.run_to_end([rollups.start_usage_rollup(telemetry, rollup, paths.checkpoint("monthly_usage"))])
    return rollups.monthly_usage(rollup.read(spark))
