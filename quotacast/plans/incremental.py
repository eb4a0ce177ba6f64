"""Stored warehouse views and KPIs, kept current by computing again only the dates that a load changed.

The facts of each date are reduced to totals once, and every date has a fingerprint of its rows. A refresh compares
fingerprints, reads the facts of the dates that differ, and adds up the stored totals of all others. Totals and
results are written beside the old ones; one last small row makes them the current ones, so readers see the old
results or the new, never a mix, and a refresh that stops halfway leaves no trace in them.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from quotacast.operators import warehouse

# Folders of totals after which a refresh writes them all into one.
MAX_PARTS = 30

FACT_DATES = {"bookings": "booking_date", "pipeline_snapshots": "snapshot_date", "product_usage": "usage_date"}
RESULTS = ("regional_quarterly", "account_opportunity_history", "exec_kpis")

_VERSION = StructType([StructField("number", LongType()), StructField("name", StringType())])
_DAYS = StructType(
    [StructField(c, t) for c, t in (("table_name", StringType()), ("day", DateType()), ("rows", LongType()), ("print", StringType()), ("part", StringType()))]
)


def _day_totals(name: str, facts: DataFrame) -> DataFrame:
    """The facts of a table as totals per ``day``, from which all results follow."""
    rows = facts.withColumn("day", F.col(FACT_DATES[name]))
    if name == "bookings":
        sums = [F.sum(c).alias(c) for c in ("booking_amount_usd", "target_amount_usd")]
        return rows.groupBy("day", "region_code", "booking_date").agg(*sums)
    return (warehouse.opportunity_totals if name == "pipeline_snapshots" else warehouse.usage_totals)(rows, "day")


def _fingerprints(name: str, facts: DataFrame) -> DataFrame:
    """Per date: the number of rows and a sum of their hashes, equal whatever the order of the rows."""
    # Hashing skips nulls, so which fields are null is hashed as well.
    whole = F.xxhash64(*facts.columns, *[F.col(c).isNull() for c in facts.columns]).cast("decimal(20,0)")
    return facts.groupBy(F.col(FACT_DATES[name]).alias("day")).agg(F.count(F.lit(1)).alias("rows"), F.sum(whole).cast("string").alias("print")).select(
        F.lit(name).alias("table_name"), "day", "rows", "print"
    )


def _current(spark: SparkSession, base: str) -> tuple[int, str | None]:
    """Number and name of the newest finished version; 0 and None before the first."""
    versions = os.path.join(base, "versions")
    spark.createDataFrame([], _VERSION).write.mode("ignore").parquet(os.path.join(versions, "start"))
    newest = spark.read.schema(_VERSION).option("recursiveFileLookup", "true").parquet(versions).orderBy(F.desc("number"), "name").first()
    return (newest.number, newest.name) if newest else (0, None)


def stored_results(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The current results by name, all of one version; empty before the first refresh."""
    version = _current(spark, base)[1]
    return {name: spark.read.parquet(os.path.join(base, "results", version, name)) for name in RESULTS} if version else {}


def _dated(date: str, days: list) -> Column:
    """Whether a row's date is one of ``days``, written so that a table partitioned by date reads only those."""
    known = F.col(date).isin([d for d in days if d is not None])
    return known | F.col(date).isNull() if None in days else known


def _totals(spark: SparkSession, path: str, days: list[tuple], schema: StructType) -> DataFrame:
    """The current totals of one table: of each day those in the part that its entry names."""
    if not days:
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(schema).parquet(*[os.path.join(path, part) for part in sorted({d[4] for d in days})])
    # One row per date of the calendar.
    current = F.broadcast(spark.createDataFrame(days, _DAYS).select("day", "part").alias("c"))
    return stored.alias("t").join(current, F.expr("t.day <=> c.day AND t.part = c.part")).select("t.*")


def refresh_changed(facts: dict[str, DataFrame], accounts: DataFrame, base: str, as_of: dt.date | str | None = None) -> int:
    """Bring the results under ``base`` up to the given tables; returns how many dates of fact tables were new, gone
    or different. Only one refresh may run at a time.

    The results equal those of computing them from all facts, whatever came late, twice or not any more.
    """
    spark = accounts.sparkSession
    number, before = _current(spark, base)
    version = f"{number + 1}-{uuid.uuid4().hex[:12]}"
    old = spark.read.schema(_DAYS).parquet(os.path.join(base, "days", before)) if before else spark.createDataFrame([], _DAYS)
    prints = reduce(DataFrame.unionByName, [_fingerprints(name, facts[name]) for name in FACT_DATES])
    same = F.expr("n.rows <=> o.rows AND n.print <=> o.print")
    # One row per table and date of the calendar, so the lists below stay short however many facts there are.
    met = (
        prints.alias("n").join(old.alias("o"), F.expr("n.table_name = o.table_name AND n.day <=> o.day"), "full")
        .select("n.*", F.when(same, F.col("o.part")).otherwise(version).alias("part")).collect()
    )
    changed = sum(d.part == version for d in met)
    days = [tuple(d) for d in met if d.rows is not None]

    totals = {}
    for name, date in FACT_DATES.items():
        path = os.path.join(base, "totals", name)
        schema = _day_totals(name, facts[name]).withColumn("part", F.lit(version)).schema
        own = [d for d in days if d[0] == name]
        if stale := [d[1] for d in own if d[4] == version]:
            fresh = _day_totals(name, facts[name].where(_dated(date, stale))).withColumn("part", F.lit(version))
            fresh.write.parquet(os.path.join(path, version))
        totals[name] = _totals(spark, path, own, schema)
        if len({d[4] for d in own}) > MAX_PARTS:
            merged = f"{version}-all"
            totals[name].withColumn("part", F.lit(merged)).write.parquet(os.path.join(path, merged))
            own = [(*d[:4], merged) for d in own]
            days = [d for d in days if d[0] != name] + own
            totals[name] = _totals(spark, path, own, schema)
    spark.createDataFrame(days, _DAYS).coalesce(1).write.parquet(os.path.join(base, "days", version))

    history = warehouse.history_from_totals(totals["pipeline_snapshots"])
    used = totals["product_usage"].groupBy("account_id").agg(*[F.sum(c).alias(c) for c in ("usage_rows", "score_sum", "score_rows")])
    results = {
        # Sums of sums: the report takes a day's totals as it takes single bookings.
        "regional_quarterly": warehouse.regional_quarterly(totals["bookings"]),
        "account_opportunity_history": history,
        "exec_kpis": warehouse.kpis_from_totals(accounts, used, history, as_of),
    }
    for name, result in results.items():
        result.write.parquet(os.path.join(base, "results", version, name))
    spark.createDataFrame([(number + 1, version)], _VERSION).coalesce(1).write.parquet(os.path.join(base, "versions", version))
    return changed
