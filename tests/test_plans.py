"""Physical plans: no Python in any report, newest-date slices prune partitions, explicit broadcasts are small."""

from __future__ import annotations

import inspect

import pytest

from quotacast import jobs
from quotacast.operators import slices
from quotacast.sources.tables import open_store

WRITING = {
    "validate_fact_tables",
    "load_source_tables",
    "load_account_dimension",
    "load_booking_facts",
    "load_opportunity_facts",
    "load_usage_facts",
    "seed_regions",
    "exec_kpis_refresh",
    "snapshot_section",
    "risk_csv_readback",
    "signal_ingest_stream",
    "alert_outbox_stream",
    "signal_volume_stream",
    "latest_signal_stream",
}

READ_ONLY = sorted(
    name
    for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and name not in WRITING
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_in_plan(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan, (name, marker)


def test_newest_slices_prune_partitions(spark, sf_small, tmp_path):
    jobs.load_source_tables(spark, sf_small, str(tmp_path))
    stored = open_store(spark, str(tmp_path))
    cases = [
        (slices.latest_opportunity_snapshot(stored.pipeline), "snapshot_date"),
        (slices.latest_usage_snapshot(stored.usage), "usage_date"),
        (slices.current_quarter_bookings(stored.bookings), "booking_date"),
    ]
    for df, column in cases:
        df.collect()
        plan = _plan(df)
        assert f"PartitionFilters: [isnotnull({column}" in plan, plan
        scan = [line for line in plan.splitlines() if "FileScan" in line and column in line][0]
        assert "subquery" in scan.lower()


def test_column_pruning_reaches_the_scan(spark, sf_small):
    plan = _plan(jobs.regional_forecast(spark, sf_small))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans and all("discount_pct" not in s and "opportunity_id" not in s for s in scans)


def test_facts_stored_by_account_meet_without_a_shuffle(spark, sf_small, tmp_path):
    from quotacast.plans import monthly_history
    from quotacast.sources.tables import open_tables

    tables = open_tables(spark, sf_small)
    facts = monthly_history.store_by_account(tables, str(tmp_path), "plan_test")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = monthly_history.account_monthly_history(facts, tables.accounts)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert "Bucketed: true" in plan and shuffles
    # Only the months that bookings and pipeline have been joined to move on, to meet usage.
    assert len([s for s in shuffles if "month" in s and "account_id" in s]) == 1


def test_constraints_scan_each_table_once(spark, sf_small):
    plan = _plan(jobs.constraint_violations(spark, sf_small))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 5 and plan.count("Exchange hashpartitioning(constraint#") <= 2
    # Rows are dealt into even parts before their keys are gathered, so no task holds those of a large file.
    assert plan.count("REBALANCE_PARTITIONS_BY_NONE") == 5


def test_contracts_are_not_broadcast(spark, sf_small):
    plan = _plan(jobs.renewal_exposure(spark, sf_small))
    joins = [line for line in plan.splitlines() if "Join [account_id#" in line and "_salt#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
