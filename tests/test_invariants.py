"""Invariants: results do not depend on how the inputs are partitioned, and gaps are never negative."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from comparing import assert_same_frames
from quotacast.operators import forecast, risk, warehouse
from quotacast.sources.tables import open_tables


@pytest.fixture(scope="module")
def shuffled(spark, odd_dir):
    """The odd tables spread over many partitions in a different row order."""
    tables = open_tables(spark, odd_dir)
    names = ("accounts", "bookings", "pipeline_snapshots", "product_usage")
    return tables, {n: tables.get(n).repartition(13, F.xxhash64(*tables.get(n).columns)) for n in names}


def test_summary_and_regions_ignore_partitioning(shuffled):
    tables, moved = shuffled
    plain = (tables.accounts, tables.bookings, tables.pipeline, tables.usage)
    spread = (moved["accounts"], moved["bookings"], moved["pipeline_snapshots"], moved["product_usage"])
    assert_same_frames(forecast.forecast_summary(*spread), forecast.forecast_summary(*plain), rel=0)
    assert_same_frames(
        forecast.regional_forecast(spread[1], spread[2]), forecast.regional_forecast(plain[1], plain[2]), rel=0
    )


def test_risk_ranking_ignores_partitioning(shuffled):
    tables, moved = shuffled
    spread = risk.account_risk(moved["accounts"], moved["pipeline_snapshots"], moved["product_usage"])
    plain = risk.account_risk(tables.accounts, tables.pipeline, tables.usage)
    assert_same_frames(spread, plain, rel=0)


def test_history_ignores_partitioning(shuffled):
    tables, moved = shuffled
    assert_same_frames(
        warehouse.account_opportunity_history(moved["pipeline_snapshots"]),
        warehouse.account_opportunity_history(tables.pipeline),
        rel=0,
    )


def test_gaps_are_never_negative(shuffled):
    tables, _ = shuffled
    assert forecast.forecast_summary(tables.accounts, tables.bookings, tables.pipeline, tables.usage).first()[
        "forecast_gap_usd"
    ] >= 0
    gaps = [r.forecast_gap_usd for r in forecast.regional_forecast(tables.bookings, tables.pipeline).collect()]
    assert gaps and min(gaps) >= 0
    history = forecast.quarterly_forecast_history(tables.bookings, tables.pipeline).collect()
    assert all(r.forecast_gap_usd >= 0 for r in history)
