"""Signal envelopes as raw JSON text: every record ends as accepted or rejected, and nothing is lost.

Senders add fields, change types and cut texts short. The text is parsed once as an open value, whose fields are
looked at one by one, so one odd field costs one record and not the whole envelope.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotacast.functions.numeric import round_exact
from quotacast.operators.signals import record_checks
from quotacast.sources import store

_FIELDS = ("event_type", "account_id", "event_date", "value")


def _is(value: Column, *kinds: str) -> Column:
    """Whether an open value is of one of the given kinds (ARRAY, OBJECT, VOID for a JSON null); false for none."""
    return F.coalesce(F.schema_of_variant(value).rlike(f"^({'|'.join(kinds)})"), F.lit(False))


def judge_envelopes(envelopes: DataFrame) -> DataFrame:
    """One row per record of every envelope (batch_id, text): record_index, outcome, the cleaned fields of accepted
    records, and ``raw``: a rejected text as it came, or a rejected record as JSON with all its fields and values.

    A text that is no JSON is one row with outcome ``bad_json``. A record whose known fields hold a list or an
    object, or that is no object itself, is a ``bad_field``, and so is a whole text whose records are no list. Other
    reasons are those of the signal rejects. Numbers count as their text, unknown fields never matter, and an
    envelope without records has no rows.
    """
    open_text = envelopes.select("batch_id", "text", F.try_parse_json("text").alias("body"))
    records = F.try_variant_get("body", "$.records", "variant")
    found = open_text.select(
        "batch_id", "text", "body", records.alias("records"), F.try_variant_get("body", "$.records", "array<variant>").alias("list"),
        F.from_json("text", "records array<string>")["records"].alias("texts"),
    )
    no_list = F.col("records").isNotNull() & ~_is(F.col("records"), "ARRAY", "VOID")
    whole = found.where(~_is(F.col("body"), "OBJECT") | no_list).select(
        "batch_id", F.lit(None).cast("int").alias("record_index"), F.when(F.col("body").isNull(), "bad_json").otherwise("bad_field").alias("outcome"),
        *[F.lit(None).cast(t).alias(c) for c, t in (("target_table", "string"), ("account_id", "string"), ("event_date", "string"), ("value", "double"))],
        F.col("text").alias("raw"),
    )
    each = found.select("batch_id", "texts", F.posexplode("list").alias("record_index", "record"))
    fields = {c: F.try_variant_get("record", f"$.{c}", "variant") for c in _FIELDS}
    odd = ~_is(F.col("record"), "OBJECT")
    for value in fields.values():
        odd = odd | _is(value, "ARRAY", "OBJECT")
    read = each.select(
        "batch_id", "record_index", F.get("texts", F.col("record_index")).alias("raw"), odd.alias("odd"),
        F.struct(*[F.try_variant_get("record", f"$.{c}", "string").alias(c) for c in _FIELDS]).alias("record"),
    )
    checks = record_checks(F.col("record"))
    kept = checks["kept"] & ~F.col("odd")
    judged = read.select(
        "batch_id", "record_index", F.when(F.col("odd"), "bad_field").when(checks["kept"], "accepted").otherwise(checks["reason"]).alias("outcome"),
        *[F.when(kept, checks[c]).alias(c) for c in ("target_table", "account_id", "event_date", "value")], F.when(~kept, F.col("raw")).alias("raw"),
    )
    # The parsed value is projected once before rounding, which uses it many times.
    return judged.withColumn("value", round_exact(F.col("value"), 2)).unionByName(whole)


def ingest_raw_envelopes(envelopes: DataFrame, base: str) -> DataFrame:
    """Land every record under ``base``, accepted ones in ``staging`` and the others with reason and raw text in
    ``rejects``, and return both without the raw text."""
    spark, path = envelopes.sparkSession, os.path.join(base, "envelopes")
    judged = judge_envelopes(envelopes)
    landed = judged.withColumn("landed", F.when(F.col("outcome") == "accepted", "staging").otherwise("rejects"))
    # One pass over the texts writes both tables, as partitions of one folder.
    store.write_table(landed, path, partition_by="landed")
    return store.read_stored(spark, path, landed.schema).drop("raw", "landed")
