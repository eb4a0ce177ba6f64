"""Structured Streaming versions of the signal ingest and the alert router.

Deliveries are read as a file stream with the declared envelope schema. The handlers keep no state, so each
micro-batch is a narrow projection with no shuffle and no watermark. Every output is a Parquet file sink with
its own checkpoint: the sink's commit log makes each micro-batch land exactly once, so a stop and restart
neither repeats nor loses committed rows. Accepted signals and rejects are two queries over the same source.
A third query keeps the daily volume and the newest signal per account as stored totals.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from quotacast import schemas
from quotacast.functions.dates import utc_date
from quotacast.operators import alerts, signals
from quotacast.streaming.rollups import Rollup

# Delivery files one micro-batch takes; a backlog is worked off in as many batches as it needs.
FILES_PER_TRIGGER = 1000


@dataclass(frozen=True)
class StreamPaths:
    """Where one stream writes: output tables and their checkpoints, all under ``base``."""

    base: str

    def table(self, name: str) -> str:
        return os.path.join(self.base, "tables", name)

    def checkpoint(self, name: str) -> str:
        return os.path.join(self.base, "checkpoints", name)


def as_stream_source(path: str) -> str:
    """A file stream needs a folder or a glob. Turn ``.../name.parquet`` into a glob that matches only that
    path (``name.parque[t]``), which works whether the table is one file or a folder of files."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_deliveries(spark: SparkSession, source: str, feed: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Stream of delivery rows from the Parquet files at ``source`` with the declared schema of ``feed``."""
    reader = spark.readStream.schema(schemas.TABLES[feed][0])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(as_stream_source(source))


def _start(df: DataFrame, paths: StreamPaths, name: str, partition_by: str | None, once: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", paths.checkpoint(name)
    )
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.queryName(f"{name}_{abs(hash(paths.base)) % 10**8}").start(paths.table(name))


def start_signal_ingest(
    spark: SparkSession, source: str, paths: StreamPaths, once: bool = True, files_per_trigger: int = FILES_PER_TRIGGER
) -> list[StreamingQuery]:
    """Start the two ingest queries: accepted rows into ``staging`` by target table, rejects into ``rejects``.

    ``ingested_at`` is the processing time of each micro-batch. With ``once`` the queries process what is
    there now and stop (``availableNow``); otherwise they keep running every 30 seconds.
    """
    deliveries = read_deliveries(spark, source, "signal_batches", files_per_trigger)
    # The handler's "accepted" count, reported per micro-batch in the query progress.
    accepted = signals.normalize_signals(deliveries).observe("ingest", F.count(F.lit(1)).alias("accepted"))
    rejected = signals.signal_rejects(read_deliveries(spark, source, "signal_batches", files_per_trigger))
    return [
        _start(accepted, paths, "staging", "target_table", once),
        _start(rejected, paths, "rejects", None, once),
    ]


def start_alert_outbox(
    spark: SparkSession, source: str, paths: StreamPaths, once: bool = True, files_per_trigger: int = FILES_PER_TRIGGER
) -> StreamingQuery:
    """Start the alert router query: notifications appended to the ``outbox`` table."""
    deliveries = read_deliveries(spark, source, "alert_batches", files_per_trigger)
    # The router's notification count, reported per micro-batch in the query progress.
    routed = alerts.route_alerts(deliveries).observe("outbox", F.count(F.lit(1)).alias("notifications"))
    return _start(routed, paths, "outbox", None, once)


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries to finish, raising the first failure."""
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def read_output(spark: SparkSession, paths: StreamPaths, name: str, schema) -> DataFrame:
    """Committed rows of a stream's output table (the sink's log hides files of uncommitted batches)."""
    return spark.read.schema(schema).parquet(paths.table(name))


def signal_ingest_stream(spark: SparkSession, source: str, base: str) -> DataFrame:
    """Run the ingest stream over everything at ``source`` and return the staged rows."""
    paths = StreamPaths(base)
    run_to_end(start_signal_ingest(spark, source, paths))
    schema = signals.normalize_signals(spark.createDataFrame([], schemas.SIGNAL_BATCHES)).schema
    staged = read_output(spark, paths, "staging", schema)
    return staged.select(*schema.fieldNames())


def alert_outbox_stream(spark: SparkSession, source: str, base: str) -> DataFrame:
    """Run the alert router stream over everything at ``source`` and return the outbox rows."""
    paths = StreamPaths(base)
    run_to_end([start_alert_outbox(spark, source, paths)])
    schema = alerts.route_alerts(spark.createDataFrame([], schemas.ALERT_BATCHES)).schema
    return read_output(spark, paths, "outbox", schema)


# Signal roll-ups maintained by the stream ------------------------------------------------------------------
#
# Each micro-batch of accepted signals is reduced to partial totals (see ``rollups``). Counts and sums add up,
# distinct accounts come from the totals per account, and the newest signal is the greatest of the newest ones.

_ORDER = ("received_at", "batch_id", "record_index")
_VOLUME = StructType(
    [
        StructField("target_table", StringType()), StructField("received_date", DateType()), StructField("account_id", StringType()),
        StructField("records", LongType()), StructField("finite_value", DoubleType()),
    ]
)
_LATEST = StructType(
    [
        StructField("target_table", StringType()), StructField("account_id", StringType()),
        StructField(
            "latest",
            StructType(
                [
                    StructField("event_date", StringType()), StructField("value", DoubleType()), StructField("received_at", TimestampType()),
                    StructField("batch_id", LongType()), StructField("record_index", IntegerType()),
                ]
            ),
        ),
    ]
)


def _volume_totals(accepted: DataFrame) -> DataFrame:
    value = F.col("value")
    finite = F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)
    return accepted.groupBy(
        "target_table", utc_date(F.col("received_at")).alias("received_date"), "account_id"
    ).agg(F.count(F.lit(1)).alias("records"), F.sum(finite).alias("finite_value"))


def _merge_volume(totals: DataFrame) -> DataFrame:
    return totals.groupBy("target_table", "received_date", "account_id").agg(
        F.sum("records").alias("records"), F.sum("finite_value").alias("finite_value")
    )


def _latest_totals(accepted: DataFrame) -> DataFrame:
    return accepted.groupBy("target_table", "account_id").agg(
        F.max_by(F.struct("event_date", "value", *_ORDER), F.struct(*_ORDER)).alias("latest")
    )


def _merge_latest(totals: DataFrame) -> DataFrame:
    order = F.struct(*[F.col(f"latest.{c}") for c in _ORDER])
    return totals.groupBy("target_table", "account_id").agg(F.max_by("latest", order).alias("latest"))


def signal_rollups(paths: StreamPaths) -> tuple[Rollup, Rollup]:
    """The stored totals of (daily volume, newest signal per account) under ``paths``."""
    return (
        Rollup(paths.table("signal_volume"), _VOLUME, _merge_volume),
        Rollup(paths.table("latest_signals"), _LATEST, _merge_latest),
    )


def start_signal_rollups(
    spark: SparkSession, source: str, paths: StreamPaths, once: bool = True, files_per_trigger: int = FILES_PER_TRIGGER
) -> StreamingQuery:
    """Start the stream that keeps both signal roll-ups under ``paths`` current."""
    accepted = signals.accepted_signals(read_deliveries(spark, source, "signal_batches", files_per_trigger))
    volume, latest = signal_rollups(paths)

    def add_totals(rows: DataFrame, batch: int) -> None:
        # Both totals read the micro-batch; keep it once instead of exploding the envelopes twice.
        rows.persist()
        try:
            volume.add(_volume_totals(rows), batch)
            latest.add(_latest_totals(rows), batch)
        finally:
            rows.unpersist()

    writer = accepted.writeStream.foreachBatch(add_totals).option("checkpointLocation", paths.checkpoint("rollups"))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.queryName(f"rollups_{abs(hash(paths.base)) % 10**8}").start()


def stored_signal_volume(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """``signal_volume_by_day`` from the stored totals."""
    return signal_rollups(paths)[0].read(spark).groupBy("target_table", "received_date").agg(
        F.sum("records").alias("accepted_records"),
        F.count_distinct("account_id").alias("accounts"),
        F.coalesce(F.sum("finite_value"), F.lit(0.0)).alias("value_total"),
    )


def stored_latest_signals(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """``latest_signal_per_account`` from the stored totals."""
    newest = signal_rollups(paths)[1].read(spark)
    return newest.select(
        "target_table", "account_id", "latest.event_date", "latest.value", "latest.received_at", "latest.batch_id"
    )
