"""Roll-ups that a stream keeps current: totals per key, stored so that a stop at any point loses nothing.

Every micro-batch is reduced to partial totals in a folder of its own, and one small row then says which folders
together hold everything so far. A batch counts once that row is there. If a batch runs again after a crash, it
starts from the state before it, so it replaces what the first attempt wrote instead of adding to it. Once there
are many folders, a batch merges them all into one, so readers never meet more than a few.

Folders that no later state lists are removed by the run that wrote them, one merge later, so that readers of the
state before have time to finish. What a crashed run left behind is never read.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType

from quotacast.functions.dates import month_start
from quotacast.sources.store import remove_own

# Folders of partial totals after which a micro-batch merges them.
MAX_PARTS = 20

_STATE = StructType([StructField("batch", LongType()), StructField("attempt", StringType()), StructField("parts", StringType())])


@dataclass
class Rollup:
    """Partial totals under ``base``. ``merge`` adds up rows of the same key and keeps the columns of ``schema``."""

    base: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]
    # What this run wrote and may remove: folders since the last merge, and those from before it.
    _recent: list[str] = field(default_factory=list)
    _old: list[str] = field(default_factory=list)

    def _parts(self, spark: SparkSession, before: int | None = None) -> list[str]:
        """Folders that hold the state after the newest batch, or after the newest one before ``before``."""
        states = os.path.join(self.base, "states")
        spark.createDataFrame([], _STATE).write.mode("ignore").parquet(os.path.join(states, "start"))
        known = spark.read.schema(_STATE).option("recursiveFileLookup", "true").parquet(states)
        if before is not None:
            known = known.where(F.col("batch") < before)
        # Attempts of one batch hold the same rows, so any of them will do.
        newest = known.orderBy(F.desc("batch"), "attempt").first()
        return newest.parts.split(",") if newest else []

    def _read(self, spark: SparkSession, parts: list[str]) -> DataFrame:
        if not parts:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*[os.path.join(self.base, "parts", p) for p in parts])

    def read(self, spark: SparkSession) -> DataFrame:
        """The totals of all finished batches, one row per key."""
        return self.merge(self._read(spark, self._parts(spark)))

    def add(self, totals: DataFrame, batch: int) -> None:
        """Add the partial ``totals`` of micro-batch number ``batch``; adding it again changes nothing."""
        spark, attempt = totals.sparkSession, uuid.uuid4().hex[:12]
        parts, name = self._parts(spark, before=batch), f"{batch}-{attempt}"
        merges = len(parts) >= MAX_PARTS
        if merges:
            totals, parts = self.merge(totals.unionByName(self._read(spark, parts))), []
        part, state = os.path.join(self.base, "parts", name), os.path.join(self.base, "states", name)
        totals.select(*self.schema.fieldNames()).write.parquet(part)
        spark.createDataFrame([(batch, attempt, ",".join([*parts, name]))], _STATE).coalesce(1).write.parquet(state)
        if merges:
            for path in self._old:
                remove_own(spark, path)
            self._old, self._recent = self._recent, []
        self._recent += [part, state]


# Monthly usage per account ---------------------------------------------------------------------------------

_SUMS = ("active_users", "weekly_sessions", "support_tickets", "satisfaction_score")
USAGE_PARTIALS = StructType(
    [
        StructField("account_id", StringType()), StructField("usage_month", DateType()), StructField("readings", LongType()),
        *[StructField(c, DecimalType(38, 2)) for c in _SUMS],
        StructField("user_readings", LongType()), StructField("score_readings", LongType()),
    ]
)


def usage_totals(usage: DataFrame) -> DataFrame:
    """Partial totals per account and month of some telemetry rows."""
    return usage.groupBy("account_id", month_start(F.col("usage_date")).alias("usage_month")).agg(
        F.count(F.lit(1)).alias("readings"), *[F.sum(c).cast("decimal(38,2)").alias(c) for c in _SUMS],
        F.count("active_users").alias("user_readings"), F.count("satisfaction_score").alias("score_readings"),
    )


def merge_usage(partials: DataFrame) -> DataFrame:
    totals = [f.name for f in USAGE_PARTIALS if f.name not in ("account_id", "usage_month")]
    types = {f.name: f.dataType for f in USAGE_PARTIALS}
    return partials.groupBy("account_id", "usage_month").agg(*[F.sum(c).cast(types[c]).alias(c) for c in totals])


def usage_rollup(base: str) -> Rollup:
    """The stored monthly usage roll-up under ``base``."""
    return Rollup(base, USAGE_PARTIALS, merge_usage)


def monthly_usage(totals: DataFrame) -> DataFrame:
    """Readings, means and sums per account and month from merged totals; nulls add nothing, and a mean or sum of no
    values is null."""
    mean = lambda total, count: F.try_divide(F.col(total).cast("double"), F.col(count).cast("double"))
    return totals.select(
        "account_id", "usage_month", "readings", mean("active_users", "user_readings").alias("avg_active_users"),
        F.col("weekly_sessions").cast("long").alias("weekly_sessions"), F.col("support_tickets").cast("long").alias("support_tickets"),
        mean("satisfaction_score", "score_readings").alias("avg_satisfaction_score"),
    )


def start_usage_rollup(telemetry: DataFrame, rollup: Rollup, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep ``rollup`` current with a stream of telemetry rows, until its end (``once``) or every 30 seconds."""
    writer = telemetry.writeStream.foreachBatch(lambda rows, batch: rollup.add(usage_totals(rows), batch))
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")).start()


USAGE_ROLLUP_SQL = """
SELECT account_id, date_trunc('month', usage_date)::DATE AS usage_month, count(*) AS readings, avg(active_users) AS avg_active_users,
       sum(weekly_sessions)::BIGINT AS weekly_sessions, sum(support_tickets)::BIGINT AS support_tickets,
       avg(satisfaction_score)::DOUBLE AS avg_satisfaction_score
FROM product_usage GROUP BY ALL
"""
