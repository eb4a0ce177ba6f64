"""Predictions held against the quarter they predict, and reports whose groups are spread over tasks."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from comparing import assert_same_frames
from quotacast import jobs
from quotacast.functions.ranking import with_running_total
from quotacast.operators import backtests, concentration, outlook, reconciliation
from quotacast.schemas import TABLES
from quotacast.sources.tables import open_tables


def _outlook(tables, bookings=None, pipeline=None, usage=None):
    given = lambda df, own: own if df is None else df
    return outlook.account_bookings_outlook(given(bookings, tables.bookings), given(pipeline, tables.pipeline), given(usage, tables.usage))


def test_outlook_beats_expecting_the_last_quarter_again(spark, sf_mid):
    result = jobs.account_bookings_outlook(spark, sf_mid)
    error = outlook.outlook_error(result).first()
    assert error.accounts >= 500 and error.share_of_plain_error < 0.75
    rows = result.collect()
    assert all(r.predicted_bookings_usd >= 0 for r in rows)
    assert len({(r.account_id, r.quarter_start) for r in rows}) == len(rows)
    newest, coming = sorted({r.quarter_start for r in rows})
    assert (newest, coming) == (dt.date(2026, 1, 1), dt.date(2026, 4, 1))
    assert all((r.actual_bookings_usd is None) == (r.quarter_start == coming) for r in rows)

    bookings = open_tables(spark, sf_mid).bookings
    for quarter in (newest, coming):
        known = {r.account_id for r in bookings.where(F.col("booking_date") < F.lit(quarter)).select("account_id").distinct().collect()}
        assert {r.account_id for r in rows if r.quarter_start == quarter} == known
    sums = {
        (r.account_id, r.q): float(r.v)
        for r in bookings.groupBy("account_id", F.trunc("booking_date", "quarter").alias("q")).agg(F.sum("booking_amount_usd").alias("v")).collect()
    }
    for r in rows:
        before = newest if r.quarter_start == coming else dt.date(2025, 10, 1)
        assert r.previous_bookings_usd == pytest.approx(sums.get((r.account_id, before), 0.0))
        if r.quarter_start == newest:
            assert r.actual_bookings_usd == pytest.approx(sums.get((r.account_id, newest), 0.0))


def test_rows_of_the_newest_quarter_do_not_reach_its_prediction(spark, sf_mid):
    tables = open_tables(spark, sf_mid)
    start = F.lit(dt.date(2026, 1, 1))
    changed = tables.bookings.where((F.col("booking_date") < start) | (F.crc32("account_id") % 3 == 0)).withColumn(
        "booking_amount_usd", F.when(F.col("booking_date") < start, F.col("booking_amount_usd")).otherwise(F.lit(Decimal("7.00")))
    )
    other = _outlook(
        tables, changed, tables.pipeline.where(F.col("snapshot_date") < start), tables.usage.where(F.col("usage_date") < start)
    )
    columns = ["account_id", "quarter_start", "previous_bookings_usd", "predicted_bookings_usd"]
    held_back = lambda df: df.where(F.col("quarter_start") == start).select(*columns)
    assert_same_frames(held_back(other), held_back(_outlook(tables)))


def test_outlook_of_short_histories(spark, sf_small):
    tables = open_tables(spark, sf_small)
    made_up = lambda *dates: spark.createDataFrame(
        [(dt.date.fromisoformat(d), "NA", "A", "x", Decimal(v), Decimal(v), None, None) for d, v in dates], TABLES["bookings"][0]
    )
    assert _outlook(tables, made_up()).isEmpty()
    # With nothing to learn from, the quarter is expected to repeat.
    only, = _outlook(tables, made_up(("2026-01-05", "100.00"), ("2026-02-05", "50.00"))).collect()
    assert (only.quarter_start, only.previous_bookings_usd, only.predicted_bookings_usd, only.actual_bookings_usd) == (dt.date(2026, 4, 1), 150.0, 150.0, None)


def test_running_totals_equal_one_window_per_group(spark):
    rng = random.Random(2)
    # One group holds most rows, values repeat, and one group has a single row.
    rows = [("big" if rng.random() < 0.8 else rng.choice("abc"), i, rng.choice([0, 1, 1, 5, -2])) for i in range(3000)] + [("single", 1, 4)]
    df = spark.createDataFrame(rows, "grp string, id long, v long").repartition(6)
    order = [F.desc("v"), F.col("id")]
    got = with_running_total(df, "grp", order, "v", partitions=7)
    df.createOrReplaceTempView("running_rows")
    expected = spark.sql(
        """SELECT grp, id, v, count(*) OVER w AS position, sum(v) OVER w AS running_total FROM running_rows
           WINDOW w AS (PARTITION BY grp ORDER BY v DESC, id ROWS UNBOUNDED PRECEDING)"""
    )
    assert_same_frames(got, expected)


def test_regions_without_pipeline_have_no_concentration(spark):
    day = dt.date(2026, 3, 25)
    row = lambda region, account, value: (day, f"{region}{account}{value}", account, region, None, Decimal(value), None, None, "low")
    schema = TABLES["pipeline_snapshots"][0]
    pipeline = spark.createDataFrame([row("A", "x", 0), row("B", "x", 5), row("B", "y", 5), row("B", "z", 1), row("C", "x", -3)], schema)
    got = {r.region_code: tuple(r)[1:] for r in concentration.account_concentration(pipeline).collect()}
    assert got == {"A": (1, 0.0, "x", None, None), "B": (3, 11.0, "x", 5 / 11, 2), "C": (1, -3.0, "x", None, None)}
    assert concentration.account_concentration(spark.createDataFrame([], schema)).isEmpty()


def test_backtest_counts_bookings_of_the_snapshot_day(spark):
    booking = lambda day, value: (dt.date.fromisoformat(day), "NA", "A", "x", Decimal(value), Decimal(1), None, None)
    bookings = spark.createDataFrame(
        [booking("2025-01-25", 10), booking("2025-01-26", 20), booking("2025-03-01", 70), booking("2025-04-01", 1)], TABLES["bookings"][0]
    )
    snapshot = lambda day, region, value: (dt.date.fromisoformat(day), "o", "A", region, None, Decimal(value), None, None, "low")
    pipeline = spark.createDataFrame(
        [snapshot("2025-01-25", "NA", 1000), snapshot("2025-02-25", "NA", 0), snapshot("2025-02-25", "XX", 5), snapshot("2025-04-25", "NA", 5)],
        TABLES["pipeline_snapshots"][0],
    )
    got = {r.snapshot_date.month: tuple(r)[2:] for r in backtests.forecast_backtest(bookings, pipeline).collect()}
    assert got == {1: (10.0, 1000.0, 90.0, 100.0, pytest.approx(-10.0), 0.09), 2: (30.0, 0.0, 30.0, 100.0, pytest.approx(-70.0), None)}


def test_signals_meet_bookings_once(spark):
    # Made-up deliveries: one repeated, one with a date that does not exist, one value that is no amount.
    record = lambda day, value, kind="booking": {"event_type": kind, "account_id": " A ", "event_date": day, "value": value}
    now = dt.datetime(2026, 1, 10)
    first = (1, now, "feed", [record("2026-01-01", "10.10"), record("2026-01-01", "5"), record("2026-02-30", "1"), record("2026-01-04", "NaN")])
    second = (2, now, "feed", [record("2026-01-02", "7"), record("2026-01-03", "7", "usage")])
    batches = spark.createDataFrame([first, first, second], TABLES["signal_batches"][0])
    booking = lambda day, value: (dt.date(2026, 1, day), "NA", "A", "x", Decimal(value), Decimal(1), None, None)
    bookings = spark.createDataFrame([booking(1, "15.10"), booking(3, "7.00"), booking(4, "0.01")], TABLES["bookings"][0])
    got = {r.booking_date.day: tuple(r)[2:] for r in reconciliation.booking_signal_reconciliation(batches, bookings).collect()}
    assert got == {
        1: (2, pytest.approx(15.1), 1, 15.1, "equal"), 2: (1, 7.0, 0, 0.0, "missing_booking"),
        3: (0, 0.0, 1, 7.0, "unannounced"), 4: (1, 0.0, 1, 0.01, "different"),
    }
