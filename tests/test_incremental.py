"""Results kept current by changed dates equal a full computation after every load."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from comparing import assert_same_frames
from quotacast.operators import warehouse
from quotacast.plans import incremental
from quotacast.sources.tables import open_tables

AS_OF = "2026-04-01"


def _assert_full(spark, base, facts, accounts):
    stored = incremental.stored_results(spark, base)
    pipeline = facts["pipeline_snapshots"]
    assert_same_frames(stored["regional_quarterly"], warehouse.regional_quarterly(facts["bookings"]))
    assert_same_frames(stored["account_opportunity_history"], warehouse.account_opportunity_history(pipeline))
    assert_same_frames(stored["exec_kpis"], warehouse.exec_kpis(accounts, facts["product_usage"], pipeline, AS_OF))


def test_late_deleted_and_repeated_dates(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "MAX_PARTS", 2)
    base, tables = str(tmp_path), open_tables(spark, odd_dir)
    whole = {name: tables.get(name) for name in incremental.FACT_DATES}
    until = lambda day: {name: df.where(F.col(incremental.FACT_DATES[name]) < day) for name, df in whole.items()}
    dates = lambda facts: sum(facts[name].select(date).distinct().count() for name, date in incremental.FACT_DATES.items())
    assert incremental.stored_results(spark, base) == {}

    first = until("2025-06-01")
    assert incremental.refresh_changed(first, tables.accounts, base, AS_OF) == dates(first)
    _assert_full(spark, base, first, tables.accounts)
    assert incremental.refresh_changed(first, tables.accounts, base, AS_OF) == 0

    # New dates arrive, an old date is gone, and one booking row of another date arrives again.
    again = whole["bookings"].where("booking_date = '2025-01-02'").limit(1)
    second = {**until("2025-09-01")}
    second["bookings"] = second["bookings"].where("booking_date <> '2025-01-03'").unionByName(again)
    gone = first["bookings"].where("booking_date = '2025-01-03'").limit(1).count()
    expected = dates(until("2025-09-01")) - dates(first) + gone + again.count()
    assert incremental.refresh_changed(second, tables.accounts, base, AS_OF) == expected
    _assert_full(spark, base, second, tables.accounts)

    # A refresh that stops before its last step leaves the results as they were.
    with monkeypatch.context() as broken:
        broken.setattr(warehouse, "kpis_from_totals", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental.refresh_changed(whole, tables.accounts, base, AS_OF)
    _assert_full(spark, base, second, tables.accounts)
    incremental.refresh_changed(whole, tables.accounts, base, AS_OF)
    _assert_full(spark, base, whole, tables.accounts)
    assert any(name.endswith("-all") for name in os.listdir(os.path.join(base, "totals", "bookings")))


def test_swapped_nulls_change_a_date(spark):
    rows = "SELECT date'2026-01-01' AS usage_date, {} AS a, {} AS b"
    one, other = (incremental._fingerprints("product_usage", spark.sql(rows.format(*v))).first() for v in ((1, "null"), ("null", 1)))
    assert one != other
