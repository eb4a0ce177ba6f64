"""Stored roll-ups stay equal to a batch computation whatever happens to the stream that keeps them."""

from __future__ import annotations

import os

import pytest

from comparing import assert_same_rows, duck_connection
from quotacast.sources import store
from quotacast.sources.tables import open_tables
from quotacast.streaming import feeds, rollups


class Stopped(Exception):
    """Stands for a crash in the middle of a micro-batch."""


def _folders(rollup):
    return sum(len(os.listdir(os.path.join(rollup.base, kind))) for kind in ("parts", "states"))


def test_usage_rollup_survives_stops_and_keeps_few_folders(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(rollups, "MAX_PARTS", 3)
    inbox = str(tmp_path / "inbox")
    # Late rows: the files don't follow the dates.
    open_tables(spark, odd_dir).usage.repartition(14, "active_users", "account_id").write.parquet(inbox)
    base, checkpoint = str(tmp_path / "usage"), str(tmp_path / "checkpoint")

    # The stream stops twice while a batch is being added: before its state is written, and right after.
    calls, written = [], []
    real = rollups.usage_totals

    def stops_before(rows):
        calls.append(rows)
        if len(calls) == 5:
            raise Stopped
        return real(rows)

    class StopsAfter(rollups.Rollup):
        def add(self, totals, batch):
            super().add(totals, batch)
            written.append(batch)
            if len(written) == 3:
                raise Stopped

    def run(rollup):
        stream = feeds.read_deliveries(spark, inbox, "product_usage", files_per_trigger=1)
        feeds.run_to_end([rollups.start_usage_rollup(stream, rollup, checkpoint)])

    monkeypatch.setattr(rollups, "usage_totals", stops_before)
    with pytest.raises(Exception, match="Stopped"):
        run(rollups.usage_rollup(base))
    monkeypatch.setattr(rollups, "usage_totals", real)
    with pytest.raises(Exception, match="Stopped"):
        run(StopsAfter(base, rollups.USAGE_PARTIALS, rollups.merge_usage))
    last = rollups.usage_rollup(base)
    run(last)
    assert_same_rows(rollups.monthly_usage(last.read(spark)), duck_connection(odd_dir), rollups.USAGE_ROLLUP_SQL)
    assert len(last._parts(spark)) <= 4
    run(last)
    assert_same_rows(rollups.monthly_usage(last.read(spark)), duck_connection(odd_dir), rollups.USAGE_ROLLUP_SQL)


def test_merged_folders_are_removed_by_the_run_that_wrote_them(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(rollups, "MAX_PARTS", 2)
    earlier, later = rollups.usage_rollup(str(tmp_path / "usage")), rollups.usage_rollup(str(tmp_path / "usage"))
    rows = spark.createDataFrame([("A", "2026-01-05", 3)], "account_id string, day string, active_users int").selectExpr(
        "account_id", "date(day) AS usage_date", "active_users", "1 AS weekly_sessions", "null AS support_tickets", "null AS satisfaction_score"
    )
    totals = rollups.usage_totals(rows)
    earlier.add(totals, 0)
    own = _folders(earlier)
    sizes = []
    for batch in range(1, 13):
        later.add(totals, batch)
        sizes.append(_folders(later))
    assert max(sizes) <= own + 12 and sizes[-1] < 2 * 13
    got = rollups.monthly_usage(later.read(spark)).collect()
    assert [tuple(r)[2:] for r in got] == [(13, 3.0, 13, None, None)]
    # The first run's folders are not the second one's to remove.
    assert all(os.path.exists(p) for p in earlier._recent)
    store.remove_own(spark, earlier._recent[0])
    assert not os.path.exists(earlier._recent[0])
