"""The planning run from raw extracts, and the risk report held against later bookings."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from comparing import assert_same_frames
from quotacast.operators import backtests, risk
from quotacast.sources.tables import open_tables


def test_risk_backtest_looks_one_quarter_ahead(spark, sf_small):
    t = open_tables(spark, sf_small)
    got = backtests.risk_backtest(t.accounts, t.bookings, t.pipeline, t.usage)
    rows = {(r.quarter_start, r.recommended_action): r for r in got.collect()}
    assert {q for q, _ in rows} == {dt.date(2025, m, 1) for m in (1, 4, 7, 10)}

    quarter, day = dt.date(2025, 7, 1), dt.date(2025, 6, 25)
    scored = risk.account_risk_unranked(t.accounts, t.pipeline.where(F.col("snapshot_date") <= day), t.usage.where(F.col("usage_date") <= day))
    under = defaultdict(set)
    for r in scored.collect():
        under[r.recommended_action].add(r.account_id)
    booked = Counter()
    for r in t.bookings.where((F.col("booking_date") >= quarter) & (F.col("booking_date") < dt.date(2025, 10, 1))).collect():
        booked[r.account_id] += r.booking_amount_usd
    assert {a for q, a in rows if q == quarter} == set(under)
    for action, accounts in under.items():
        r = rows[quarter, action]
        assert (r.snapshot_date, r.accounts, r.silent_accounts) == (day, len(accounts), len(accounts - set(booked)))
        assert r.bookings_usd == pytest.approx(float(sum(booked[a] for a in accounts)))
        assert r.attainment_pct == pytest.approx(r.bookings_usd / r.target_usd * 100)

    # Rows of the quarter itself don't decide who carries which action.
    early = lambda df, date: df.where(F.col(date) < quarter)
    other = backtests.risk_backtest(t.accounts, t.bookings, early(t.pipeline, "snapshot_date"), early(t.usage, "usage_date"))
    counted = lambda df: df.where(F.col("quarter_start") == quarter)
    assert_same_frames(counted(other), counted(got))
    assert backtests.risk_backtest(t.accounts, t.bookings, t.pipeline.limit(0), t.usage).isEmpty()
