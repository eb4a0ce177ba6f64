"""Stored-table jobs: insert-only merges are idempotent, seeding reruns change nothing, the KPI refresh swaps
versions, CSV and JSON round trips lose nothing, and streams equal batch across a restart."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from comparing import assert_same_frames, rows_of_spark
from quotacast import jobs, schemas
from quotacast.operators import  risk, signals
from quotacast.plans import refresh
from quotacast.sources import store
from quotacast.sources.tables import open_tables
from quotacast.streaming import feeds


def _same(a, b):
    assert sorted(map(repr, rows_of_spark(a))) == sorted(map(repr, rows_of_spark(b)))


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="quotacast-out-")


def test_load_source_tables_counts_every_row(spark, odd_dir, out_dir):
    counts = {r.table_name: r.rows for r in jobs.load_source_tables(spark, odd_dir, out_dir).collect()}
    for name in schemas.WAREHOUSE_TABLES:
        assert counts[name] == pq.ParquetFile(os.path.join(odd_dir, f"{name}.parquet")).metadata.num_rows
    stored = store.read_stored(spark, os.path.join(out_dir, "accounts"), schemas.ACCOUNTS)
    assert stored.where(F.col("region_code") == "NA").count() > 0
    assert stored.columns == schemas.ACCOUNTS.fieldNames()


def test_merge_keeps_stored_rows(spark, out_dir):
    path = os.path.join(out_dir, "accounts")
    old = spark.createDataFrame(
        [("ACC-1", "Old name", "NA", "enterprise", "core-monitoring", None, None)], schemas.ACCOUNTS
    )
    store.write_table(old, path)
    extract = spark.createDataFrame(
        [
            ("ACC-1", "New name", "EU", "commercial", "core-monitoring", None, None),
            ("ACC-2", "Second", "EU", "commercial", "core-monitoring", None, None),
            (None, "No id", "EU", "commercial", "core-monitoring", None, None),
        ],
        schemas.ACCOUNTS,
    )
    store.insert_absent(spark, extract.where("account_id IS NOT NULL"), path, schemas.ACCOUNTS, ["account_id"])
    stored = {r.account_id: r.account_name for r in store.read_stored(spark, path, schemas.ACCOUNTS).collect()}
    assert stored == {"ACC-1": "Old name", "ACC-2": "Second"}


def test_exec_kpis_refresh_replaces_the_stored_table(spark, sf_small, sf_mid, out_dir):
    first = jobs.exec_kpis_refresh(spark, sf_small, as_of="2026-03-31", out_dir=out_dir, table="kpi_refresh_test")
    assert first.count() == 1
    second = jobs.exec_kpis_refresh(spark, sf_mid, as_of="2026-04-01", out_dir=out_dir, table="kpi_refresh_test")
    _same(second, jobs.exec_kpis(spark, sf_mid, as_of="2026-04-01"))
    _same(spark.table("kpi_refresh_test"), jobs.exec_kpis(spark, sf_mid, as_of="2026-04-01"))


def test_risk_csv_round_trip_keeps_values(spark, odd_dir, out_dir):
    back = jobs.risk_csv_readback(spark, odd_dir, out_dir)
    _same(back, jobs.account_risk(spark, odd_dir))


def test_csv_round_trip_keeps_na_nulls_and_odd_text(spark, out_dir):
    # Made-up rows for the test: a region code that CSV readers often take for a missing value, NULL and
    # empty text, and text with commas, quotes, accents, other scripts and a line break.
    schema = "code string, name string, note string"
    df = spark.createDataFrame(
        [("NA", None, ""), ("EU", 'Quote " and, comma', "Ünïcödé 日本 🚀"), ("AP", "two\nlines", None)], schema
    )
    path = os.path.join(out_dir, "csv")
    store.write_csv(df, path)
    back = store.read_csv(spark, path, df.schema)
    _same(back, df)


def test_csv_files_hold_a_bounded_number_of_rows(spark, out_dir, monkeypatch):
    monkeypatch.setattr(store, "CSV_FILE_ROWS", 10)
    df = spark.range(35).selectExpr("id", "concat('line\\n', id) AS note").coalesce(1)
    path = os.path.join(out_dir, "many")
    store.write_csv(df, path)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 4
    _same(store.read_csv(spark, path, df.schema), df)


def test_snapshot_sections_serve_saved_rows(spark, sf_mid, out_dir):
    tables = open_tables(spark, sf_mid)
    snapshot = refresh.report_snapshot(tables)
    path = os.path.join(out_dir, "snap")
    refresh.write_snapshot(snapshot, path)
    served = refresh.read_section(spark, path, snapshot.schema, "pipeline_risk").collect()
    assert [r.position for r in served] == list(range(1, len(served) + 1))
    assert len(served) == min(12, jobs.account_risk(spark, sf_mid).count())
    top12 = jobs.account_risk(spark, sf_mid).where("position <= 12").orderBy("position").collect()
    assert [r.account_id for r in served] == [r.account_id for r in top12]
    regions = refresh.read_section(spark, path, snapshot.schema, "regions").collect()
    assert len(regions) == min(8, jobs.regional_forecast(spark, sf_mid).count())
    summary = refresh.read_section(spark, path, snapshot.schema, "summary").collect()
    assert summary[0].asDict() == jobs.forecast_summary(spark, sf_mid).collect()[0].asDict()
    alerts_served = refresh.read_section(spark, path, snapshot.schema, "alerts").collect()
    assert [r.position for r in alerts_served] == list(range(1, len(alerts_served) + 1))


def _split_copy(spark, source: str, target: str, parts: int) -> list[str]:
    """Write the feed as ``parts`` files into separate staging folders, to be moved in one by one."""
    df = spark.read.parquet(source).repartition(parts, "batch_id")
    staging = target + "_staging"
    df.write.parquet(staging)
    return sorted(os.path.join(staging, f) for f in os.listdir(staging) if f.endswith(".parquet"))


def test_signal_stream_equals_batch_across_restart(spark, sf_small, out_dir):
    source = os.path.join(sf_small, "signal_batches.parquet")
    inbox = os.path.join(out_dir, "inbox")
    os.makedirs(inbox)
    files = _split_copy(spark, source, inbox, 4)
    paths = feeds.StreamPaths(os.path.join(out_dir, "stream"))
    half = len(files) // 2
    for f in files[:half]:
        shutil.copy(f, inbox)
    feeds.run_to_end(feeds.start_signal_ingest(spark, inbox, paths, files_per_trigger=1))
    for f in files[half:]:
        shutil.copy(f, inbox)
    feeds.run_to_end(feeds.start_signal_ingest(spark, inbox, paths, files_per_trigger=1))
    schema = signals.normalize_signals(spark.createDataFrame([], schemas.SIGNAL_BATCHES)).schema
    staged = feeds.read_output(spark, paths, "staging", schema).drop("ingested_at")
    batch = signals.normalize_signals(spark.read.parquet(source)).drop("ingested_at")
    _same(staged.select(*batch.columns), batch)
    rejects = feeds.read_output(
        spark, paths, "rejects", signals.signal_rejects(spark.createDataFrame([], schemas.SIGNAL_BATCHES)).schema
    )
    _same(rejects, signals.signal_rejects(spark.read.parquet(source)))


def test_signal_ingest_stream_job_matches_normalize(spark, sf_small, out_dir):
    streamed = jobs.signal_ingest_stream(spark, sf_small, out_dir).drop("ingested_at")
    _same(streamed, jobs.normalize_signals(spark, sf_small).drop("ingested_at"))


def test_account_risk_positions_are_a_permutation(spark, odd_dir):
    ranked = jobs.account_risk(spark, odd_dir)
    positions = sorted(r.position for r in ranked.select("position").collect())
    assert positions == list(range(1, len(positions) + 1))
    expected = [r.account_id for r in risk.account_risk_unranked(
        *(open_tables(spark, odd_dir).get(n) for n in ("accounts", "pipeline_snapshots", "product_usage"))
    ).orderBy(*risk.risk_order()).collect()]
    assert [r.account_id for r in ranked.orderBy("position").collect()] == expected


def test_reports_over_the_partitioned_store_equal_the_extracts_and_prune(spark, sf_mid, out_dir):
    from quotacast.operators import forecast
    from quotacast.sources.tables import open_store

    jobs.load_source_tables(spark, sf_mid, out_dir)
    stored = open_store(spark, out_dir)
    extracts = open_tables(spark, sf_mid)
    for tables in (stored, extracts):
        assert tables.bookings.columns == schemas.BOOKINGS.fieldNames()
    _same(
        forecast.forecast_summary(stored.accounts, stored.bookings, stored.pipeline, stored.usage),
        forecast.forecast_summary(extracts.accounts, extracts.bookings, extracts.pipeline, extracts.usage),
    )
    _same(risk.account_risk(stored.accounts, stored.pipeline, stored.usage), jobs.account_risk(spark, sf_mid))
    from quotacast.operators.slices import latest_opportunity_snapshot

    latest = latest_opportunity_snapshot(stored.pipeline)
    latest.collect()
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan and "subquery" in plan.lower()


def test_signal_rollups_stream_equals_batch_across_restart(spark, sf_small, out_dir):
    source = os.path.join(sf_small, "signal_batches.parquet")
    inbox = os.path.join(out_dir, "inbox")
    os.makedirs(inbox)
    files = _split_copy(spark, source, inbox, 4)
    paths = feeds.StreamPaths(os.path.join(out_dir, "rollups"))
    for chunk in (files[:1], files[1:]):
        for f in chunk:
            shutil.copy(f, inbox)
        feeds.run_to_end([feeds.start_signal_rollups(spark, inbox, paths, files_per_trigger=1)])
    batches = spark.read.parquet(source)
    assert_same_frames(feeds.stored_signal_volume(spark, paths), signals.signal_volume_by_day(batches))
    _same(feeds.stored_latest_signals(spark, paths), signals.latest_signal_per_account(batches))


def test_views_answer_the_sample_questions(spark, sf_mid, out_dir):
    from quotacast.plans import views

    tables = open_tables(spark, sf_mid)
    views.register_views(tables)
    by_view = views.newest_quarters_first(spark)
    assert_same_frames(by_view, jobs.quarterly_performance(spark, sf_mid).drop("position"))
    top = views.riskiest_accounts(spark).collect()
    expected = jobs.high_slippage_accounts(spark, sf_mid).orderBy("position").collect()
    assert [r.account_id for r in top] == [r.account_id for r in expected]
    assert_same_frames(spark.table("vw_pipeline_risk"), jobs.account_opportunity_history(spark, sf_mid))
    kpis = views.materialize_exec_kpis(tables, out_dir, table="mv_exec_kpis_test", as_of="2026-03-31")
    assert_same_frames(kpis, jobs.exec_kpis(spark, sf_mid, as_of="2026-03-31"))


def test_refresh_writes_every_output(spark, sf_small, out_dir):
    tables = open_tables(spark, sf_small)
    copy = os.path.join(out_dir, "dashboard_copy")
    paths = refresh.refresh(tables, os.path.join(out_dir, "refresh"), dashboard_copy=copy)
    summary = spark.read.schema(jobs.forecast_summary(spark, sf_small).schema).json(paths["summary"])
    assert_same_frames(summary, jobs.forecast_summary(spark, sf_small))
    ranked = jobs.account_risk(spark, sf_small)
    assert_same_frames(store.read_csv(spark, paths["pipeline_risk"], ranked.schema), ranked)
    regional = jobs.regional_forecast(spark, sf_small)
    assert_same_frames(store.read_csv(spark, paths["regional_forecast"], regional.schema), regional)
    snapshot = refresh.report_snapshot(tables)
    first = spark.read.schema(snapshot.schema).json(paths["snapshot"]).collect()
    second = spark.read.schema(snapshot.schema).json(copy).collect()
    assert first == second and len(first) == 1
    assert first[0].title and len(first[0].scenarios) == 3


def test_saved_section_is_served_without_the_source_tables(spark, sf_small, out_dir):
    tables = open_tables(spark, sf_small)
    assert refresh.report_snapshot(tables).schema.simpleString() == schemas.SNAPSHOT.simpleString()
    first = refresh.snapshot_section(tables, out_dir, "regions").collect()
    gone = open_tables(spark, os.path.join(out_dir, "no-tables-here"))
    assert refresh.snapshot_section(gone, out_dir, "regions").collect() == first


def test_half_written_attempt_is_not_read(spark, sf_small, tmp_path):
    source = os.path.join(sf_small, "signal_batches.parquet")
    paths = feeds.StreamPaths(str(tmp_path))
    # What a crashed attempt leaves: one row of the first batch under a name that sorts first.
    row = signals.accepted_signals(spark.read.parquet(source)).limit(1)
    feeds._volume_totals(row).write.parquet(os.path.join(paths.table("signal_volume"), "parts", "0-0"))
    feeds.run_to_end([feeds.start_signal_rollups(spark, source, paths)])
    assert_same_frames(feeds.stored_signal_volume(spark, paths), signals.signal_volume_by_day(spark.read.parquet(source)))


def test_second_runs_keep_stored_rows(spark, odd_dir, out_dir):
    jobs.seed_regions(spark, odd_dir, out_dir=out_dir)
    own = spark.createDataFrame([(900, "ZZ", "Own region", "EMEA")], schemas.REGIONS)
    own.write.mode("append").parquet(os.path.join(out_dir, "regions"))
    assert jobs.seed_regions(spark, odd_dir, out_dir=out_dir).where("region_code = 'ZZ'").count() == 1
    rejects = os.path.join(out_dir, "rejected", "bookings")
    jobs.load_booking_facts(spark, odd_dir, out_dir=out_dir)
    before = spark.read.parquet(rejects).count()
    jobs.load_booking_facts(spark, odd_dir, out_dir=out_dir)
    assert spark.read.parquet(rejects).count() == before > 0


def test_exports_refresh_and_views_report_what_they_hold(spark, odd_dir, out_dir):
    # Made-up texts that a CSV reader could take for something else.
    odd = spark.createDataFrame([("\\N", "NA"), ("\\\\N", ""), (None, " x\n\"y\\"), ("\\", "a,b")], "a string, b string")
    store.write_csv(odd, os.path.join(out_dir, "odd"))
    assert sorted(map(str, store.read_csv(spark, os.path.join(out_dir, "odd"), odd.schema).collect())) == sorted(map(str, odd.collect()))
    exported = jobs.export_source_tables(spark, odd_dir, out_dir=out_dir).collect()
    assert len(exported) == 4 and all(r.unmatched_rows == 0 and r.rows > 0 for r in exported)
    for _ in range(2):
        written = {r.output_name: r.rows for r in jobs.planning_refresh(spark, odd_dir, out_dir=out_dir).collect()}
        assert written == {
            "forecast_summary": 1, "regional_forecast": jobs.regional_forecast(spark, odd_dir).count(),
            "pipeline_risk": jobs.account_risk(spark, odd_dir).count(), "dashboard_snapshot": 1,
        }
    named = {r.name: r.rows for r in jobs.warehouse_views(spark, odd_dir, out_dir=out_dir).collect()}
    assert named["mv_exec_kpis"] == 1 and named["high_slippage_accounts"] <= 25 and named["quarterly_performance"] == named["vw_regional_forecast"]


def test_signed_nan_and_missing_scores(spark):
    from quotacast.functions.text import one_decimal

    got = spark.createDataFrame([("+nan",), ("-NaN",), ("nan",)], "v string").select(signals._parse_number(F.col("v")).alias("v")).collect()
    assert all(r.v != r.v for r in got)
    assert spark.range(1).select(one_decimal(F.lit(None).cast("double"))).first()[0] == "nan"


def test_changed_actions_between_snapshots(spark, sf_mid):
    got = jobs.risk_migration(spark, sf_mid).collect()
    now = {(r.account_id, r.region_code): r for r in jobs.account_risk(spark, sf_mid).collect()}
    assert got and all(r.previous_action != r.recommended_action == now[r.account_id, r.region_code].recommended_action for r in got)
