"""Worked values and edge cases of the forecast, risk, alert, signal and warehouse rules on hand-built rows.

All rows here are made up for the tests; account ids, amounts and texts are invented.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quotacast import params, schemas
from quotacast.functions.numeric import round_even
from quotacast.functions.ranking import with_position
from quotacast.functions.text import strip
from quotacast.operators import forecast, risk, signals, warehouse

D = dt.date
M = Decimal


def _accounts(spark, rows):
    return spark.createDataFrame(rows, schemas.ACCOUNTS)


def _bookings(spark, rows):
    return spark.createDataFrame(rows, schemas.BOOKINGS)


def _pipeline(spark, rows):
    return spark.createDataFrame(rows, schemas.PIPELINE)


def _usage(spark, rows):
    return spark.createDataFrame(rows, schemas.USAGE)


def acct(aid, region="NA", value="1000.00", renewal=D(2027, 1, 1), name=None):
    return (aid, name or f"{aid} Co", region, "enterprise", "core-monitoring", M(value) if value else None, renewal)


def booking(day, amount, target, region="NA", aid="ACC-1"):
    return (day, region, aid, "core-monitoring", M(amount), M(target), M("0.050"), "direct")


def opp(day, oid, aid, amount, prob, risk_text="low", region="NA"):
    return (day, oid, aid, region, "proposal", M(amount), M(prob) if prob is not None else None, day, risk_text)


def use(day, aid, users=10, tickets=1, score="90.00"):
    return (day, aid, users, users * 5, tickets, M(score) if score is not None else None)


# Worked values ------------------------------------------------------------------------------------------


@pytest.fixture()
def portfolio(spark):
    accounts = _accounts(spark, [acct("ACC-1")])
    bookings = _bookings(spark, [booking(D(2026, 3, 10), "10358305.65", "13625346.51")])
    pipeline = _pipeline(spark, [opp(D(2026, 3, 25), "O1", "ACC-1", "27318768.12", "0.500")])
    usage = _usage(spark, [use(D(2026, 3, 22), "ACC-1")])
    return accounts, bookings, pipeline, usage


def test_summary_worked_values(portfolio):
    row = forecast.forecast_summary(*portfolio).collect()[0]
    assert row.attainment_pct == 76.0
    assert row.forecast_gap_usd == 1081539.41
    assert row.current_quarter_bookings_usd == 10358305.65
    assert row.accounts_in_scope == 1


def test_scenarios_worked_values(spark, portfolio):
    summary = forecast.forecast_summary(*portfolio).withColumn(
        "projected_renewal_risk_usd", F.lit(34741211.0)
    )
    rows = {r.scenario_name: r for r in forecast.forecast_scenarios(summary).collect()}
    assert (rows["baseline_plus_conversion"].revenue_uplift_usd, rows["baseline_plus_conversion"].attainment_pct) == (
        819563.04,
        98.1,
    )
    assert (rows["renewal_recovery"].revenue_uplift_usd, rows["renewal_recovery"].attainment_pct) == (2779296.88, 112.5)
    assert (rows["combined_play"].revenue_uplift_usd, rows["combined_play"].attainment_pct) == (3598859.92, 118.5)
    assert [r.position for r in forecast.forecast_scenarios(summary).orderBy("position").collect()] == [1, 2, 3]


def test_portfolio_alert_worked_value(spark, portfolio):
    summary = forecast.forecast_summary(*portfolio)
    accounts, _, pipeline, usage = portfolio
    first = risk.forecast_alerts(summary, accounts, pipeline, usage).orderBy("position").first()
    assert first.severity == "high"
    assert first.message == "Current-quarter forecast gap remains $1,081,539."
    assert first.account_id == "portfolio" and first.region_code == "all"


def test_regional_worked_values(spark):
    bookings = _bookings(
        spark,
        [
            booking(D(2026, 2, 1), "1624984.02", "2131599.87", region="EU"),
            booking(D(2026, 2, 1), "2873730.44", "3811983.39", region="NA"),
        ],
    )
    pipeline = _pipeline(
        spark,
        [
            opp(D(2026, 3, 25), "O1", "ACC-1", "2511559.84", "0.5", region="EU"),
            opp(D(2026, 3, 25), "O2", "ACC-2", "10165336.06", "0.5", region="NA"),
        ],
    )
    rows = {r.region_code: r for r in forecast.regional_forecast(bookings, pipeline).collect()}
    eu, na = rows["EU"], rows["NA"]
    assert (eu.attainment_pct, eu.projected_attainment_pct, eu.forecast_gap_usd, eu.position) == (
        76.2,
        85.7,
        305691.06,
        1,
    )
    assert (na.attainment_pct, na.projected_attainment_pct, na.forecast_gap_usd, na.position) == (
        75.4,
        96.7,
        125026.07,
        2,
    )


def test_risk_score_worked_values(spark):
    accounts = _accounts(spark, [acct("ACC-A"), acct("ACC-B")])
    day = D(2026, 3, 25)
    pipeline = _pipeline(
        spark,
        [opp(day, f"A{i}", "ACC-A", "100.00", "0.299", "high") for i in range(4)]
        + [opp(day, "B0", "ACC-B", "100.00", "0.481", "high"), opp(day, "B1", "ACC-B", "100.00", "0.481", "high")]
        + [opp(day, "B2", "ACC-B", "100.00", "0.481", "high"), opp(day, "B3", "ACC-B", "100.00", "0.482", "medium")],
    )
    usage = _usage(spark, [use(D(2026, 3, 22), "ACC-A", tickets=21, score="75.27"),
                           use(D(2026, 3, 22), "ACC-B", tickets=35, score="87.25")])
    rows = {r.account_id: r for r in risk.account_risk(accounts, pipeline, usage).collect()}
    assert rows["ACC-A"].risk_score == 94.3 and rows["ACC-A"].position == 1
    assert rows["ACC-B"].risk_score == 78.6 and rows["ACC-B"].position == 2
    assert rows["ACC-A"].recommended_action == params.ACTION_ESCALATE


# Edge cases ---------------------------------------------------------------------------------------------


def test_newest_quarter_starts_on_its_first_day(spark):
    bookings = _bookings(spark, [booking(D(2026, 3, 31), "5.00", "1.00"), booking(D(2026, 4, 1), "7.00", "1.00")])
    pipeline = _pipeline(spark, [opp(D(2026, 3, 25), "O1", "ACC-1", "0.00", "0.5")])
    accounts = _accounts(spark, [acct("ACC-1")])
    usage = _usage(spark, [use(D(2026, 3, 22), "ACC-1")])
    row = forecast.forecast_summary(accounts, bookings, pipeline, usage).collect()[0]
    assert row.current_quarter_bookings_usd == 7.0


def test_account_only_in_older_snapshot_is_absent(spark):
    accounts = _accounts(spark, [acct("ACC-1"), acct("ACC-2")])
    pipeline = _pipeline(
        spark, [opp(D(2026, 2, 25), "O1", "ACC-2", "5.00", "0.5"), opp(D(2026, 3, 25), "O2", "ACC-1", "5.00", "0.5")]
    )
    usage = _usage(spark, [use(D(2026, 3, 22), "ACC-1"), use(D(2026, 3, 22), "ACC-2")])
    ids = [r.account_id for r in risk.account_risk(accounts, pipeline, usage).collect()]
    assert ids == ["ACC-1"]


def test_renewal_exposure_thresholds(spark):
    day = D(2026, 3, 22)
    far = D(2030, 1, 1)
    accounts = _accounts(
        spark,
        [
            acct("S1", renewal=far),
            acct("S2", renewal=far),
            acct("T1", renewal=far),
            acct("T2", renewal=far),
            acct("R1", renewal=day + dt.timedelta(days=120)),
            acct("R2", renewal=day + dt.timedelta(days=121)),
            acct("R3", renewal=day - dt.timedelta(days=1)),
        ],
    )
    usage = _usage(
        spark,
        [
            use(day, "S1", score="75.99"),
            use(day, "S2", score="76.00"),
            use(day, "T1", tickets=12),
            use(day, "T2", tickets=11),
            use(day, "R1"),
            use(day, "R2"),
            use(day, "R3"),
        ],
    )
    hits = sorted(r.account_id for r in forecast.renewal_exposure(accounts, usage).collect())
    assert hits == ["R1", "R3", "S1", "T1"]
    total = forecast.forecast_summary(
        accounts, _bookings(spark, [booking(day, "1.00", "1.00")]),
        _pipeline(spark, [opp(day, "O", "S1", "1.00", "0.5")]), usage
    ).collect()[0]
    assert total.projected_renewal_risk_usd == 4000.0


def test_regions_with_only_bookings_only_pipeline_or_above_target(spark):
    bookings = _bookings(
        spark, [booking(D(2026, 3, 1), "50.00", "100.00", region="EU"), booking(D(2026, 3, 1), "200.00", "100.00", region="AP")]
    )
    pipeline = _pipeline(spark, [opp(D(2026, 3, 25), "O1", "ACC-1", "500.00", "0.5", region="LA")])
    rows = {r.region_code: r for r in forecast.regional_forecast(bookings, pipeline).collect()}
    assert set(rows) == {"EU", "AP"}
    assert rows["EU"].weighted_pipeline_usd == 0.0
    assert rows["AP"].forecast_gap_usd == 0.0


def test_recommended_action_tiers(spark):
    df = spark.createDataFrame([(62.0,), (61.9,), (44.0,), (43.9,), (61.96,), (None,)], "raw double")
    actions = [
        r.a for r in df.select(risk.recommended_action(round_even(F.col("raw"), 1)).alias("a")).collect()
    ]
    assert actions == [
        params.ACTION_ESCALATE,
        params.ACTION_RECOVER,
        params.ACTION_RECOVER,
        params.ACTION_MONITOR,
        params.ACTION_ESCALATE,
        params.ACTION_MONITOR,
    ]


def test_missing_usage_or_zero_tickets_give_null_scores_ranked_last(spark):
    day = D(2026, 3, 25)
    accounts = _accounts(spark, [acct("ACC-1"), acct("ACC-2"), acct("ACC-3", region="EU")])
    pipeline = _pipeline(
        spark,
        [
            opp(day, "O1", "ACC-1", "9.00", "0.5"),
            opp(day, "O2", "ACC-2", "1.00", "0.5"),
            opp(day, "O3", "ACC-3", "5.00", "0.5", region="NA"),
        ],
    )
    usage = _usage(spark, [use(D(2026, 3, 22), "ACC-1", tickets=0), use(D(2026, 3, 22), "ACC-3", tickets=0)])
    rows = risk.account_risk(accounts, pipeline, usage).orderBy("position").collect()
    assert all(r.risk_score is None for r in rows)
    assert all(r.recommended_action == params.ACTION_MONITOR for r in rows)
    mismatched = [r for r in rows if r.account_id == "ACC-3"][0]
    assert mismatched.account_name is None and mismatched.region_code == "NA"
    assert [r.account_id for r in rows] == ["ACC-1", "ACC-3", "ACC-2"]


def test_queue_limit_is_clamped(spark):
    day = D(2026, 3, 25)
    ids = [f"ACC-{i:03d}" for i in range(60)]
    accounts = _accounts(spark, [acct(a) for a in ids])
    pipeline = _pipeline(spark, [opp(day, f"O{i}", a, f"{i + 1}.00", "0.5") for i, a in enumerate(ids)])
    usage = _usage(spark, [use(D(2026, 3, 22), a, tickets=i % 7) for i, a in enumerate(ids)])
    sizes = [risk.risk_queue(accounts, pipeline, usage, n).count() for n in (0, 10, 99)]
    assert sizes == [1, 10, 50]
    assert risk.risk_queue(accounts, pipeline, usage, None).count() == 10


@pytest.mark.parametrize("gap,expected", [(0.0, None), (400000.0, "medium"), (400000.01, "high")])
def test_portfolio_alert_severity(spark, gap, expected):
    summary = spark.createDataFrame([(gap,)], "forecast_gap_usd double")
    rows = risk.portfolio_alert(summary).collect()
    assert (rows[0].severity if rows else None) == expected


def test_zero_target(spark):
    accounts = _accounts(spark, [acct("ACC-1")])
    bookings = _bookings(spark, [booking(D(2026, 3, 1), "10.00", "0.00")])
    pipeline = _pipeline(spark, [opp(D(2026, 3, 25), "O1", "ACC-1", "100.00", "0.5")])
    usage = _usage(spark, [use(D(2026, 3, 22), "ACC-1")])
    summary = forecast.forecast_summary(accounts, bookings, pipeline, usage)
    assert summary.collect()[0].attainment_pct == 0.0
    region = forecast.regional_forecast(bookings, pipeline).collect()[0]
    assert region.attainment_pct is None and region.projected_attainment_pct is None
    assert all(r.attainment_pct is None for r in forecast.forecast_scenarios(summary).collect())
    assert warehouse.regional_quarterly(bookings).collect()[0].attainment_ratio is None


def test_slippage_text_maximum_and_severity(spark):
    day = D(2026, 3, 25)
    pipeline = _pipeline(
        spark,
        [
            opp(day, "A1", "ACC-A", "1.00", "0.5", "high"),
            opp(day, "A2", "ACC-A", "1.00", "0.5", "low"),
            opp(day, "B1", "ACC-B", "1.00", "0.5", "high"),
            opp(day, "B2", "ACC-B", "1.00", "0.5", "medium"),
            opp(day, "C1", "ACC-C", "1.00", None, "high"),
            opp(day, "D1", "ACC-D", "1.00", "0.5", "High"),
        ],
    )
    text = {r.account_id: r.slippage_risk for r in warehouse.account_opportunity_history(pipeline).collect()}
    assert text == {"ACC-A": "low", "ACC-B": "medium", "ACC-C": "high", "ACC-D": "High"}
    severe = {
        r.account_id: r.slippage_risk
        for r in warehouse.account_opportunity_history(pipeline, slippage="severity").collect()
    }
    assert severe == {"ACC-A": "high", "ACC-B": "high", "ACC-C": "high", "ACC-D": None}
    history = {r.account_id: r for r in warehouse.account_opportunity_history(pipeline).collect()}
    assert history["ACC-C"].avg_commit_probability is None


def test_exec_kpis_weighting(spark):
    accounts = _accounts(spark, [acct("ACC-1", value="100.00"), acct("ACC-2", value="50.00")])
    usage = _usage(spark, [use(D(2026, 3, d), "ACC-1") for d in (1, 8, 15)])
    pipeline = _pipeline(spark, [opp(D(2026, 3, 25), "O1", "ACC-9", "1.00", "0.5")])
    weighted = warehouse.exec_kpis(accounts, usage, pipeline, "2026-03-31").collect()[0]
    once = warehouse.exec_kpis_per_account(accounts, usage, pipeline, "2026-03-31").collect()[0]
    assert weighted.total_contract_value_usd == 350.0
    assert once.total_contract_value_usd == 150.0
    assert weighted.snapshot_date == D(2026, 3, 31)
    empty = _accounts(spark, [])
    assert warehouse.exec_kpis(empty, usage, pipeline, "2026-03-31").count() == 0
    assert warehouse.exec_kpis_per_account(empty, usage, pipeline, "2026-03-31").count() == 0


def _signal_batch(spark, records):
    return spark.createDataFrame(
        [(1, dt.datetime(2026, 3, 30, 12, 0), "test", records)], schemas.SIGNAL_BATCHES
    )


def test_signal_rules(spark):
    # Invented records exercising padding, case, blanks, missing values and unparseable values.
    records = [
        (" booking\t", "ACC-1", "2026-03-01", "12.345"),
        ("Booking", "ACC-1", "2026-03-01", "1"),
        ("usage", "   ", "2026-03-01", "1"),
        ("usage", "ACC-2", "2026-03-01", None),
        ("usage", "ACC-3", "2026-03-01", "abc"),
        ("usage", "ACC-4", "", "1"),
        ("usage", "ACC-5", "2026-03-01", " NaN "),
        ("booking", "　ACC-6 ", "2026/03/01", "-1e3"),
        (None, None, None, None),
    ]
    batch = _signal_batch(spark, records)
    kept = {r.record_index: r for r in signals.normalize_signals(batch, "2026-04-01 00:00:00").collect()}
    assert sorted(kept) == [0, 3, 6, 7]
    assert kept[0].target_table == "fact_daily_bookings" and kept[0].value == round(12.345, 2)
    assert kept[3].value == 0.0 and kept[3].target_table == "fact_product_usage"
    assert kept[6].value != kept[6].value
    assert kept[7].account_id == "ACC-6" and kept[7].value == -1000.0 and kept[7].event_date == "2026/03/01"
    rejected = {r.record_index: r.reason for r in signals.signal_rejects(batch).collect()}
    assert rejected == {1: "bad_type", 2: "missing_account", 4: "bad_value", 5: "missing_date", 8: "bad_type"}
    counts = signals.signal_batch_acceptance(batch).collect()[0]
    assert (counts.records, counts.accepted, counts.rejected, counts.deliveries) == (9, 4, 5, 1)


def test_strip_matches_python(spark):
    samples = [" a ", "\ta\n", " a　", "\x1ca\x1f", "a​", "", " "]
    got = [r.s for r in spark.createDataFrame([(s,) for s in samples], "t string").select(strip(F.col("t")).alias("s")).collect()]
    assert got == [s.strip() for s in samples]


def test_with_position_matches_a_global_sort(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 17).alias("a"), (F.col("id") * 7919 % 5000).alias("b")
    ).repartition(13)
    ranked = with_position(df, [F.desc("a"), F.asc("b")], partitions=7).orderBy("position").collect()
    expected = df.orderBy(F.desc("a"), F.asc("b")).collect()
    assert [r.position for r in ranked] == list(range(1, 5001))
    assert [(r.a, r.b) for r in ranked] == [(r.a, r.b) for r in expected]


def test_exact_rounding_matches_python(spark):
    from quotacast.functions.numeric import round_exact

    values = [2.675, 12.345, 0.125, 0.375, 1.005, -2.675, 1081539.405, 2.5, 3.5, -0.5, 1e14 + 0.125, 123.456789]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.y for r in df.select(round_exact(F.col("x"), 2).alias("y")).collect()]
    assert got == [round(v, 2) for v in values]
    rng = random.Random(6)
    large = [217751606397278.22, *(rng.choice([-1, 1]) * 10 ** rng.uniform(-3, 16) for _ in range(20000))]
    spread = spark.createDataFrame([(v,) for v in large], "x double")
    assert [r.y for r in spread.select(round_exact(F.col("x"), 2).alias("y")).collect()] == [round(v, 2) for v in large]
    one = [r.y for r in df.select(round_exact(F.col("x"), 0).alias("y")).collect()]
    assert one == [float(round(v)) for v in values]


def test_queue_cap_serves_only_the_snapshot_rows(spark):
    assert risk.clamp_limit(50, cap=12) == 12
    assert risk.clamp_limit(5, cap=12) == 5
    assert risk.clamp_limit(None) == 10 and risk.clamp_limit(0) == 1 and risk.clamp_limit(99) == 50


@pytest.mark.parametrize("how", ["inner", "left"])
def test_split_hot_join_equals_plain_join(spark, how):
    from comparing import assert_same_frames
    from quotacast.functions.skew import hot_keys, split_hot_join

    # Invented rows: key "hot" carries half of the left side; key "lonely" has no right rows.
    left = spark.createDataFrame(
        [("hot", i, i % 3) for i in range(600)] + [(f"k{i % 40}", i, 1) for i in range(560)]
        + [("lonely", 1, 1), (None, 2, 2)],
        "k string, n int, m int",
    )
    right = spark.createDataFrame([("hot", "H1"), ("hot", "H2")] + [(f"k{i}", f"V{i}") for i in range(40)],
                                  "k string, v string")
    assert [r.k for r in hot_keys(left, ["k"], 0.1).collect()] == ["hot"]
    got = split_hot_join(left, right, ["k"], how, share=0.1, salts=8)
    assert_same_frames(got.select("k", "n", "m", "v"), left.join(right, ["k"], how).select("k", "n", "m", "v"))


def test_late_signals_threshold_and_date_forms(spark):
    # Invented records: ISO dates at 7 and 8 days before delivery, a slash date, an impossible date.
    records = [
        ("usage", "ACC-1", "2026-03-23", "1"),
        ("usage", "ACC-2", "2026-03-22", "1"),
        ("usage", "ACC-3", "2026/03/01", "1"),
        ("usage", "ACC-4", "2025-02-30", "1"),
        ("booking", "ACC-5", " 2026-01-30 ", "1"),
    ]
    batch = _signal_batch(spark, records)
    late = {r.account_id: r.days_late for r in signals.late_signals(batch).collect()}
    assert late == {"ACC-2": 8, "ACC-5": 59}
    assert {r.account_id for r in signals.late_signals(batch, max_days=60).collect()} == set()
