"""Bookings announced by signals held against bookings that arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotacast.functions.numeric import money
from quotacast.functions.text import ISO_DATE_PATTERN
from quotacast.operators import signals


def booking_signal_reconciliation(batches: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per account and day: signals and bookings with their sums, and whether the two sides agree.

    ``outcome`` is missing_booking (only signals), unannounced (only bookings), equal (the sums agree to the cent)
    or different. Signals whose date is no calendar date are left out, and a batch delivered again counts once.
    Both sides are summed per account and day before they meet, so an account with very many rows spreads over
    its days.
    """
    accepted = signals.accepted_signals(batches).where(F.col("target_table") == "fact_daily_bookings")
    text, value = F.col("event_date"), F.col("value")
    announced = (
        accepted.dropDuplicates(["batch_id", "record_index"])
        .withColumn("booking_date", F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd")))
        .where("booking_date IS NOT NULL").groupBy("account_id", "booking_date")
        .agg(F.count(F.lit(1)).alias("signals"), F.sum(F.when(F.abs(value) < float("inf"), value)).alias("signal_value_usd"))
    )
    arrived = bookings.groupBy("account_id", "booking_date").agg(
        F.count(F.lit(1)).alias("bookings"), money(F.col("booking_amount_usd")).alias("bookings_usd")
    )
    both = announced.join(arrived, ["account_id", "booking_date"], "full").na.fill(0)
    outcome = (
        F.when(F.col("bookings") == 0, "missing_booking").when(F.col("signals") == 0, "unannounced")
        .when(F.abs(F.col("signal_value_usd") - F.col("bookings_usd")) < 0.005, "equal").otherwise("different")
    )
    return both.select("account_id", "booking_date", "signals", "signal_value_usd", "bookings", "bookings_usd", outcome.alias("outcome"))


BOOKING_SIGNAL_RECONCILIATION_SQL = f"""
WITH n AS ({signals.NORMALIZE_SIGNALS_SQL}),
     s AS (SELECT account_id, event_date::DATE AS booking_date, count(*) AS signals,
                  coalesce(sum(value) FILTER (WHERE isfinite(value)), 0) AS signal_value_usd
           FROM (SELECT DISTINCT ON (batch_id, record_index) * FROM n)
           WHERE target_table = 'fact_daily_bookings' AND regexp_full_match(event_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             AND TRY_CAST(event_date AS DATE) IS NOT NULL GROUP BY ALL),
     b AS (SELECT account_id, booking_date, count(*) AS bookings, sum(booking_amount_usd)::DOUBLE AS bookings_usd FROM bookings GROUP BY ALL)
SELECT account_id, booking_date, coalesce(signals, 0) AS signals, coalesce(signal_value_usd, 0) AS signal_value_usd,
       coalesce(bookings, 0) AS bookings, coalesce(bookings_usd, 0) AS bookings_usd,
       CASE WHEN bookings IS NULL THEN 'missing_booking' WHEN signals IS NULL THEN 'unannounced'
            WHEN round(signal_value_usd, 2) = round(bookings_usd, 2) THEN 'equal' ELSE 'different' END AS outcome
FROM s FULL JOIN b USING (account_id, booking_date)
"""
