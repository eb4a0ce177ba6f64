"""What each account will book next quarter, learned from how earlier quarters followed from what was known then.

Every account has one row per quarter since its first booking. A row's features use only what is dated before the
quarter; what was booked in the quarter is what the model learns to predict. The newest quarter is predicted by a
model that has not seen it, which measures the error; the coming one by a model that has seen all.

The model is one linear formula for all accounts, fitted by least squares with each row weighted by the account's
size, so that large accounts don't drown the others. Fitting needs only sums of products of the features, one row
per quarter, however many accounts there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotacast.functions.dates import month_start, quarter_start
from quotacast.functions.numeric import money
from quotacast.session import checkpoint_root

# The features, all in dollars a quarter. Those that begin with "steady" are zero for an account that booked
# nothing in the last month before the quarter.
FEATURES = (
    "previous_bookings",  # what the account booked in the quarter before
    "last_month_bookings",  # its last month, times three
    "last_month_target",
    "steady_bookings",  # its mean month with bookings, times three
    "steady_target",
    "steady_unused",  # steady_bookings of an account without usage in the last month
    "steady_unsold",  # steady_bookings of an account without pipeline in the last month
)


def _in_last_month(date: Column) -> Column:
    """Whether a date lies in the last month of its quarter."""
    return month_start(date) == F.add_months(quarter_start(date), 2)


def _booked_by_quarter(bookings: DataFrame) -> DataFrame:
    """Per account and quarter: months with bookings, sums of the quarter and of its last month, and whether the last
    month has any."""
    amounts = ("booking_amount_usd", "target_amount_usd")
    monthly = bookings.groupBy("account_id", month_start(F.col("booking_date")).alias("month")).agg(*[money(F.col(c)).alias(c) for c in amounts])
    last = _in_last_month(F.col("month"))
    return monthly.groupBy("account_id", quarter_start(F.col("month")).alias("quarter_start")).agg(
        F.count(F.lit(1)).alias("months"), F.bool_or(last).alias("in_last_month"),
        *[F.sum(c).alias(c) for c in amounts], *[F.sum(F.when(last, F.col(c)).otherwise(0.0)).alias(f"last_{c}") for c in amounts],
    )


def _seen_last(rows: DataFrame, date: str, name: str) -> DataFrame:
    """The accounts and quarters with rows in the quarter's last month, marked ``name``."""
    day = F.col(date)
    return rows.where(_in_last_month(day)).select("account_id", quarter_start(day).alias("quarter_start")).distinct().withColumn(name, F.lit(True))


def quarter_features(bookings: DataFrame, pipeline: DataFrame, usage: DataFrame) -> DataFrame:
    """account_id, quarter_start, ``FEATURES``, booked (in the quarter itself) and size, for every quarter after
    the account's first one up to the quarter after the newest booking."""
    key = ["account_id", "quarter_start"]
    booked = _booked_by_quarter(bookings)
    coming = F.add_months(quarter_start(bookings.select(F.max("booking_date")).scalar()), 3)
    first = booked.groupBy("account_id").agg(F.min("quarter_start").alias("first"))
    grid = first.select("account_id", F.explode(F.sequence("first", coming, F.expr("interval 3 months"))).alias("quarter_start"))
    used, sold = _seen_last(usage, "usage_date", "used"), _seen_last(pipeline, "snapshot_date", "sold")
    filled = grid.join(booked, key, "left").join(used, key, "left").join(sold, key, "left").na.fill(0).na.fill(False)

    # An account has few quarters, so its rows fit one task however many bookings it has.
    account = Window.partitionBy("account_id").orderBy("quarter_start")
    earlier = account.rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.lag(c).over(account)
    a_quarter = lambda c: 3 * F.sum(c).over(earlier) / F.sum("months").over(earlier)
    known = filled.select(
        *key, F.col("booking_amount_usd").alias("booked"), before("booking_amount_usd").alias("previous_bookings"),
        (3 * before("last_booking_amount_usd")).alias("last_month_bookings"),
        (3 * before("last_target_amount_usd")).alias("last_month_target"),
        a_quarter("booking_amount_usd").alias("usual_bookings"), a_quarter("target_amount_usd").alias("usual_target"),
        before("in_last_month").alias("steady"), before("used").alias("used"), before("sold").alias("sold"),
    ).where("previous_bookings IS NOT NULL")
    when = lambda condition, c: F.when(condition, F.col(c)).otherwise(0.0)
    steady = F.col("steady")
    return known.select(
        *key, *FEATURES[:3], when(steady, "usual_bookings").alias("steady_bookings"), when(steady, "usual_target").alias("steady_target"),
        when(steady & ~F.col("used"), "usual_bookings").alias("steady_unused"),
        when(steady & ~F.col("sold"), "usual_bookings").alias("steady_unsold"),
        "booked", F.greatest(F.abs("usual_bookings"), F.abs("usual_target"), F.lit(1.0)).alias("size"),
    )


def _fit(sums: list) -> np.ndarray:
    """Weights of the features from the summed products of some quarters. Without any, the next quarter is expected
    to repeat the last one."""
    k = len(FEATURES)
    plain = np.eye(k)[0]
    if not sums:
        return plain
    products = np.sum([s.products for s in sums], axis=0).reshape(k + 1, k + 1)
    squares, with_booked = products[:k, :k], products[:k, k]
    # A pull towards the plain guess, far weaker than the data, settles features that don't vary.
    pull = np.diag(np.maximum(np.diag(squares), 1.0)) * 1e-6
    return plain + np.linalg.solve(squares + pull, with_booked - squares @ plain)


def account_bookings_outlook(bookings: DataFrame, pipeline: DataFrame, usage: DataFrame) -> DataFrame:
    """Predicted bookings of every account for the newest quarter, next to what it did book, and for the coming one.

    One row per account and quarter if the account has an earlier booking. ``actual_bookings_usd`` is null for the
    coming quarter. Predictions for a quarter use only rows dated before it and are rounded to cents.
    """
    checkpoint_root(bookings.sparkSession)
    rows = quarter_features(bookings, pipeline, usage).checkpoint()
    newest = bookings.select(quarter_start(F.max("booking_date"))).first()[0]
    columns = [*map(F.col, FEATURES), F.col("booked")]
    products = F.array(*[F.sum(a * b / F.col("size")) for a in columns for b in columns])
    seen = rows.where(F.col("quarter_start") <= F.lit(newest)).groupBy("quarter_start").agg(products.alias("products")).collect()

    def predicted(quarters: list) -> Column:
        terms = [F.lit(float(w)) * F.col(c) for w, c in zip(_fit(quarters), FEATURES)]
        return F.greatest(F.round(sum(terms[1:], terms[0]), 2), F.lit(0.0))

    held_back = F.col("quarter_start") == F.lit(newest)
    return rows.where(F.col("quarter_start") >= F.lit(newest)).select(
        "account_id", "quarter_start", F.col("previous_bookings").alias("previous_bookings_usd"),
        F.when(held_back, predicted([s for s in seen if s.quarter_start < newest])).otherwise(predicted(seen)).alias("predicted_bookings_usd"),
        F.when(held_back, F.col("booked")).alias("actual_bookings_usd"),
    )


def outlook_error(outlook: DataFrame) -> DataFrame:
    """How good the outlook was for the quarter held back: accounts, absolute error, that of expecting the previous
    quarter again, and the first as a share of the second."""
    actual = F.col("actual_bookings_usd")
    known = outlook.where(actual.isNotNull()).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum(F.abs(F.col("predicted_bookings_usd") - actual)).alias("error_usd"),
        F.sum(F.abs(F.col("previous_bookings_usd") - actual)).alias("plain_error_usd"),
    )
    return known.withColumn("share_of_plain_error", F.try_divide("error_usd", "plain_error_usd"))
