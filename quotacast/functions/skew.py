"""Joins that split hot keys: a key carrying a large share of one side is spread over many tasks.

Used where raw rows (not per-key aggregates) must meet a dimension, for example usage rows meeting their
account's contract. The left side is counted per key (partial aggregation, so the count itself is skew-free);
keys holding at least ``share`` of the left rows are hot. There can be at most ``1 / share`` hot keys, so the
hot-key table has a proven size bound and is broadcast. Left rows of a hot key get a deterministic salt (a hash
of the whole row, stable across task retries) and the right rows of a hot key are repeated once per salt, so
the shuffle join spreads each hot key over ``salts`` tasks. Every left row still meets exactly the right rows
of its key, so the result equals the plain join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SHARE = 0.01
DEFAULT_SALTS = 32


def hot_keys(df: DataFrame, keys: Sequence[str], share: float = DEFAULT_SHARE) -> DataFrame:
    """Keys carrying at least ``share`` of ``df``'s rows: at most ``1 / share`` rows.

    NULL keys are counted like any other (they never match in the join); grouping ``df`` unfiltered keeps the
    plan below the count identical to the join's input, so Spark reuses that input instead of rescanning.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    total = per_key.agg(F.sum("_rows").alias("_total"))
    return (
        per_key.crossJoin(F.broadcast(total))
        .where(F.col("_rows") >= F.col("_total") * F.lit(share))
        .select(*keys, F.lit(True).alias("_hot"))
    )


def split_hot_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    share: float = DEFAULT_SHARE,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """``left.join(right, keys, how)`` for ``how`` in inner or left, with hot keys of ``left`` spread out."""
    if how not in ("inner", "left"):
        raise ValueError("split_hot_join supports inner and left joins")
    keys = list(keys)
    hot = F.broadcast(hot_keys(left, keys, share))
    salt = F.when(F.col("_hot"), F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(salts))).otherwise(
        F.lit(0)
    )
    salted_left = left.join(hot, keys, "left").withColumn("_salt", salt.cast("int")).drop("_hot")
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_right = right.join(hot, keys, "left").withColumn("_salt", F.explode(copies)).drop("_hot")
    # Both sides are large here; a broadcast chosen by file sizes would pass the right one through the driver.
    return salted_left.join(salted_right.hint("merge"), keys + ["_salt"], how).drop("_salt")
