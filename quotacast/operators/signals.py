"""Signal ingest: clean, validate and route booking and usage signal records, with rejects and feed reports.

A delivery is one ``signal_batches`` row holding a list of loosely typed records. Record checks are written
once as column expressions over a record struct, so they serve both the exploded row path and the per-delivery
counts, which use higher-order array functions and never explode.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotacast import params
from quotacast.functions.dates import utc_date
from quotacast.functions.numeric import round_exact
from quotacast.functions.text import ISO_DATE_PATTERN, is_number, strip

REJECT_REASONS = ("bad_value", "bad_type", "missing_account", "missing_date")


def _parse_number(text: Column) -> Column:
    """Double of number text already validated by ``is_number``.

    Spark's cast reads NaN and the infinities in any case and with a sign, except a NaN with a sign.
    """
    return F.when(F.lower(text).isin("-nan", "+nan"), F.lit(float("nan"))).otherwise(text.try_cast("double"))


def record_checks(record: Column) -> dict[str, Column]:
    """Cleaned fields and test outcomes of one record struct (event_type, account_id, event_date, value)."""
    event_type = strip(F.coalesce(record["event_type"], F.lit("")))
    account_id = strip(F.coalesce(record["account_id"], F.lit("")))
    event_date = strip(F.coalesce(record["event_date"], F.lit("")))
    raw_value = record["value"]
    value_text = strip(raw_value)
    accepted_types = [t for t, _ in params.SIGNAL_TARGETS]
    value_ok = raw_value.isNull() | F.coalesce(is_number(value_text), F.lit(False))
    type_ok = event_type.isin(*accepted_types)
    account_ok = F.length(account_id) > 0
    date_ok = F.length(event_date) > 0
    target = F.lit(None).cast("string")
    for event, table in params.SIGNAL_TARGETS:
        target = F.when(event_type == event, F.lit(table)).otherwise(target)
    return {
        "event_type": event_type,
        "account_id": account_id,
        "event_date": event_date,
        "value": F.when(raw_value.isNull(), F.lit(0.0)).otherwise(_parse_number(value_text)),
        "value_ok": value_ok,
        "type_ok": type_ok,
        "account_ok": account_ok,
        "date_ok": date_ok,
        "kept": value_ok & type_ok & account_ok & date_ok,
        "target_table": target,
        "reason": F.when(~value_ok, F.lit("bad_value"))
        .when(~type_ok, F.lit("bad_type"))
        .when(~account_ok, F.lit("missing_account"))
        .when(~date_ok, F.lit("missing_date")),
    }


def signal_records(batches: DataFrame) -> DataFrame:
    """One row per record of every delivery, in list order (``record_index`` from 0); a null list has none."""
    return batches.select(
        "batch_id",
        "received_at",
        F.posexplode("records").alias("record_index", "record"),
    ).withColumn("record_index", F.col("record_index").cast("int"))


def accepted_signals(batches: DataFrame) -> DataFrame:
    """Kept records with their cleaned fields, rounded value and delivery time.

    The parsed value is projected once before rounding: the rounding expression uses its input many times,
    and Spark keeps a projection of a costly expression separate rather than repeating it.
    """
    records = signal_records(batches)
    checks = record_checks(F.col("record"))
    parsed = records.where(checks["kept"]).select(
        "batch_id",
        "record_index",
        "received_at",
        checks["target_table"].alias("target_table"),
        checks["account_id"].alias("account_id"),
        checks["event_date"].alias("event_date"),
        checks["value"].alias("_parsed"),
    )
    return parsed.select(
        "batch_id",
        "record_index",
        "received_at",
        "target_table",
        "account_id",
        "event_date",
        round_exact(F.col("_parsed"), 2).alias("value"),
    )


def _ingest_time(ingested_at: dt.datetime | str | None) -> Column:
    if ingested_at is None:
        return F.current_timestamp()
    return F.lit(ingested_at).cast("timestamp")


def normalize_signals(batches: DataFrame, ingested_at: dt.datetime | str | None = None) -> DataFrame:
    """Warehouse-ready signal rows: target table, stripped id and date text, value rounded to 2 places.

    No deduplication: a repeated delivery gives its rows again. ``ingested_at`` defaults to the query time.
    """
    return accepted_signals(batches).select(
        "batch_id",
        "record_index",
        "target_table",
        "account_id",
        "event_date",
        "value",
        _ingest_time(ingested_at).alias("ingested_at"),
    )


def signal_rejects(batches: DataFrame) -> DataFrame:
    """Every record normalization does not keep, with the first failing test and the raw fields as sent."""
    records = signal_records(batches)
    checks = record_checks(F.col("record"))
    return records.where(~checks["kept"]).select(
        "batch_id",
        "record_index",
        checks["reason"].alias("reason"),
        F.col("record.event_type").alias("event_type"),
        F.col("record.account_id").alias("account_id"),
        F.col("record.event_date").alias("event_date"),
        F.col("record.value").alias("value"),
    )


def _accepted_in_list(records: Column) -> Column:
    return F.array_size(F.filter(records, lambda r: record_checks(r)["kept"]))


def signal_batch_acceptance(batches: DataFrame) -> DataFrame:
    """Per batch: deliveries, records per delivery, and records accepted and rejected per delivery.

    Counts are taken on each delivery's list with array functions, then grouped by batch id; deliveries of
    one batch are equal rows, so one delivery's counts stand for the batch.
    """
    per_delivery = batches.select(
        "batch_id",
        F.coalesce(F.array_size("records"), F.lit(0)).alias("_records"),
        F.coalesce(_accepted_in_list(F.col("records")), F.lit(0)).alias("_accepted"),
    )
    grouped = per_delivery.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.max("_records").alias("records"),
        F.max("_accepted").alias("accepted"),
    )
    return grouped.select(
        "batch_id",
        "deliveries",
        F.col("records").cast("int").alias("records"),
        F.col("accepted").cast("int").alias("accepted"),
        (F.col("records") - F.col("accepted")).cast("int").alias("rejected"),
    )


def late_signals(batches: DataFrame, max_days: int = params.LATE_SIGNAL_DAYS) -> DataFrame:
    """Accepted signals whose ISO event date lies more than ``max_days`` before the delivery's UTC date."""
    accepted = accepted_signals(batches)
    text = F.col("event_date")
    event_day = F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
    days = F.datediff(utc_date(F.col("received_at")), event_day)
    return (
        accepted.select(
            "batch_id",
            "record_index",
            "account_id",
            event_day.alias("event_date"),
            "received_at",
            days.alias("days_late"),
        )
        .where(F.col("days_late") > max_days)
        .withColumn("days_late", F.col("days_late").cast("int"))
    )


def signal_redeliveries(batches: DataFrame) -> DataFrame:
    """Batches delivered more than once: deliveries, earliest delivery time and records per delivery."""
    return (
        batches.groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("received_at").alias("received_at"),
            F.max(F.coalesce(F.array_size("records"), F.lit(0))).cast("int").alias("records"),
        )
        .where(F.col("deliveries") >= 2)
    )


def latest_signal_per_account(batches: DataFrame) -> DataFrame:
    """The most recently delivered accepted signal per target table and account.

    Ties on delivery time go to the greatest batch id, then record index. ``max_by`` aggregates partially on
    each partition, so an account sending a large share of the records costs no single-task hot spot.
    """
    accepted = accepted_signals(batches)
    order = F.struct("received_at", "batch_id", "record_index")
    latest = accepted.groupBy("target_table", "account_id").agg(
        F.max_by(F.struct("event_date", "value", "received_at", "batch_id"), order).alias("_latest")
    )
    return latest.select("target_table", "account_id", "_latest.*")


def signal_volume_by_day(batches: DataFrame) -> DataFrame:
    """Accepted signals per target table and UTC delivery date: rows, distinct accounts, sum of finite values."""
    accepted = accepted_signals(batches)
    value = F.col("value")
    finite = F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)
    return accepted.groupBy("target_table", utc_date(F.col("received_at")).alias("received_date")).agg(
        F.count(F.lit(1)).alias("accepted_records"),
        F.count_distinct("account_id").alias("accounts"),
        F.coalesce(F.sum(finite), F.lit(0.0)).alias("value_total"),
    )


def signal_accounts_approx(batches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct accounts sending accepted signals per UTC delivery date (HyperLogLog++)."""
    accepted = accepted_signals(batches)
    return accepted.groupBy(utc_date(F.col("received_at")).alias("received_date")).agg(
        F.approx_count_distinct("account_id", rsd).cast("double").alias("approx_accounts")
    )


# Reference SQL (DuckDB). Python's str.strip is approximated with the common white-space characters.
_WS = "'^[\\s\\x{0b}\\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+|[\\s\\x{0b}\\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+$'"

_RECORDS = f"""
WITH r AS (SELECT b.batch_id, b.received_at, (u.i - 1)::INT AS record_index, b.records[u.i] AS rec
           FROM signal_batches b, LATERAL (SELECT unnest(generate_series(1, len(b.records))) AS i) u),
     c AS (SELECT batch_id, received_at, record_index, rec,
                  regexp_replace(coalesce(rec.event_type, ''), {_WS}, '', 'g') AS et,
                  regexp_replace(coalesce(rec.account_id, ''), {_WS}, '', 'g') AS aid,
                  regexp_replace(coalesce(rec.event_date, ''), {_WS}, '', 'g') AS ed,
                  regexp_replace(rec.value, {_WS}, '', 'g') AS vt
           FROM r),
     k AS (SELECT *, rec.value IS NULL OR regexp_full_match(vt,
                  '[+-]?(([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|[Nn][Aa][Nn]|[Ii][Nn][Ff]|[Ii][Nn][Ff][Ii][Nn][Ii][Tt][Yy])')
                  AS value_ok
           FROM c)
SELECT *, value_ok AND et IN ('booking', 'usage') AND length(aid) > 0 AND length(ed) > 0 AS kept FROM k
"""

NORMALIZE_SIGNALS_SQL = f"""
SELECT batch_id, record_index,
       CASE et WHEN 'booking' THEN 'fact_daily_bookings' ELSE 'fact_product_usage' END AS target_table,
       aid AS account_id, ed AS event_date,
       CASE WHEN rec.value IS NULL THEN 0.0
            WHEN isnan(vt::DOUBLE) OR isinf(vt::DOUBLE) THEN vt::DOUBLE
            ELSE round_even(vt::DOUBLE * 100, 0) / 100 END AS value,
       TIMESTAMPTZ '2026-04-01 00:00:00+00' AS ingested_at
FROM ({_RECORDS}) WHERE kept
"""

SIGNAL_REJECTS_SQL = f"""
SELECT batch_id, record_index,
       CASE WHEN NOT value_ok THEN 'bad_value' WHEN et NOT IN ('booking', 'usage') THEN 'bad_type'
            WHEN length(aid) = 0 THEN 'missing_account' ELSE 'missing_date' END AS reason,
       rec.event_type AS event_type, rec.account_id AS account_id, rec.event_date AS event_date,
       rec.value AS value
FROM ({_RECORDS}) WHERE NOT kept
"""

SIGNAL_BATCH_ACCEPTANCE_SQL = f"""
WITH d AS (SELECT batch_id, count(*) AS deliveries, max(coalesce(len(records), 0)) AS records
           FROM signal_batches GROUP BY 1),
     a AS (SELECT batch_id, record_index, bool_or(kept) AS kept FROM ({_RECORDS}) GROUP BY 1, 2),
     n AS (SELECT batch_id, count(*) FILTER (WHERE kept) AS accepted FROM a GROUP BY 1)
SELECT d.batch_id, deliveries, records::INT AS records, coalesce(accepted, 0)::INT AS accepted,
       (records - coalesce(accepted, 0))::INT AS rejected
FROM d LEFT JOIN n USING (batch_id)
"""

SIGNAL_REDELIVERIES_SQL = """
SELECT batch_id, count(*) AS deliveries, min(received_at) AS received_at,
       max(coalesce(len(records), 0))::INT AS records
FROM signal_batches GROUP BY 1 HAVING count(*) >= 2
"""

LATE_SIGNALS_SQL = f"""
WITH a AS (SELECT batch_id, record_index, aid AS account_id, TRY_CAST(ed AS DATE) AS event_date, received_at
           FROM ({_RECORDS}) WHERE kept AND regexp_full_match(ed, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'))
SELECT batch_id, record_index, account_id, event_date, received_at,
       (CAST(timezone('UTC', received_at) AS DATE) - event_date)::INT AS days_late
FROM a WHERE event_date IS NOT NULL AND CAST(timezone('UTC', received_at) AS DATE) - event_date > 7
"""

LATEST_SIGNAL_PER_ACCOUNT_SQL = f"""
WITH a AS ({NORMALIZE_SIGNALS_SQL.replace("SELECT batch_id, record_index,", "SELECT batch_id, record_index, received_at,", 1)})
SELECT target_table, account_id,
       arg_max(event_date, (received_at, batch_id, record_index)) AS event_date,
       arg_max(value, (received_at, batch_id, record_index)) AS value,
       max(received_at) AS received_at,
       arg_max(batch_id, (received_at, batch_id, record_index)) AS batch_id
FROM a GROUP BY 1, 2
"""

SIGNAL_VOLUME_BY_DAY_SQL = f"""
WITH a AS ({NORMALIZE_SIGNALS_SQL.replace("SELECT batch_id, record_index,", "SELECT batch_id, record_index, received_at,", 1)})
SELECT target_table, CAST(timezone('UTC', received_at) AS DATE) AS received_date, count(*) AS accepted_records,
       count(DISTINCT account_id) AS accounts,
       coalesce(sum(value) FILTER (WHERE NOT isnan(value) AND NOT isinf(value)), 0.0) AS value_total
FROM a GROUP BY 1, 2
"""
