"""Approximate reports stay within their stated error against exact answers computed from the same tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from comparing import duck_connection
from quotacast import jobs
from quotacast.operators import signals
from quotacast.sources.tables import open_tables


@pytest.fixture(scope="module", params=["sf_mid", "odd_dir"])
def root(request):
    return request.getfixturevalue(request.param)


def test_risk_score_quantiles_within_rank_error(spark, root):
    scores = sorted(r.risk_score for r in jobs.account_risk(spark, root).collect() if r.risk_score is not None)
    n = len(scores)
    rows = {r.quantile: r.risk_score for r in jobs.risk_score_quantiles_approx(spark, root).collect()}
    assert sorted(rows) == [0.5, 0.9, 0.99]
    for q, v in rows.items():
        assert v in scores
        not_above = sum(1 for s in scores if s <= v)
        assert math.floor((q - 0.01) * n) <= not_above <= math.ceil((q + 0.01) * n), (q, v, not_above, n)


def test_signal_accounts_within_five_percent(spark, root):
    approx = {r.received_date: r.approx_accounts for r in jobs.signal_accounts_approx(spark, root).collect()}
    accepted = signals.accepted_signals(open_tables(spark, root).signal_batches)
    exact = {
        r.d: r.n
        for r in accepted.groupBy(F.to_date("received_at").alias("d")).agg(F.count_distinct("account_id").alias("n")).collect()
    }
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n, (day, approx[day], n)


def test_accounts_of_any_range_from_daily_summaries(spark, root):
    got = {(r.first_date, r.last_date): r.approx_accounts for r in jobs.booking_accounts_any_range_approx(spark, root).collect()}
    con = duck_connection(root)
    exact = con.sql(
        """WITH d AS (SELECT DISTINCT booking_date AS last_date, booking_date - (n - 1)::INT AS first_date
                      FROM bookings, (VALUES (7), (30), (90)) AS v(n))
           SELECT first_date, last_date, count(DISTINCT account_id) FROM d JOIN bookings ON booking_date BETWEEN first_date AND last_date
           GROUP BY ALL"""
    ).fetchall()
    assert len(exact) == len(got)
    assert all(abs(got[first, last] - n) <= 0.05 * n for first, last, n in exact)
    day = dt.date(2001, 1, 1)
    none = jobs.booking_accounts_any_range_approx(spark, root, [(day, day), (day, day), (dt.date(2026, 1, 1), day)]).collect()
    assert sorted(r.approx_accounts for r in none) == [0.0, 0.0]
