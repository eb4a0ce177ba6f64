"""Reading the warehouse tables and event feeds with their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from quotacast import schemas
from quotacast.sources.store import CSV_OPTIONS


def table_path(root: str, name: str, fmt: str = "parquet", suffix: str | None = None) -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name><suffix>``, the suffix defaulting to ``.<fmt>``.

    Extracts are ``<name>.parquet``; tables stored by the load jobs are folders named ``<name>`` (suffix "").
    """
    return os.path.join(root, f"{name}{'.' + fmt if suffix is None else suffix}")


def read_table(
    spark: SparkSession, root: str, name: str, fmt: str = "parquet", suffix: str | None = None
) -> DataFrame:
    """Read one table with its declared schema; CSV is read as ``store.write_csv`` writes it (header row,
    NULL as ``\\N``). The text ``NA`` is never read as null.

    A date-partitioned Parquet table keeps its declared column order.
    """
    schema = schemas.TABLES[name][0]
    path = table_path(root, name, fmt, suffix)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    if fmt == "csv":
        return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
    if fmt == "json":
        return spark.read.schema(schema).json(path)
    raise ValueError(f"unsupported table format: {fmt}")


@dataclass
class Tables:
    """The tables under one root, read lazily with explicit schemas and shared by every report of a job."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"
    suffix: str | None = None
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name, self.fmt, self.suffix)
        return self._cache[name]

    @property
    def regions(self) -> DataFrame:
        return self.get("regions")

    @property
    def accounts(self) -> DataFrame:
        return self.get("accounts")

    @property
    def bookings(self) -> DataFrame:
        return self.get("bookings")

    @property
    def pipeline(self) -> DataFrame:
        return self.get("pipeline_snapshots")

    @property
    def usage(self) -> DataFrame:
        return self.get("product_usage")

    @property
    def signal_batches(self) -> DataFrame:
        return self.get("signal_batches")

    @property
    def alert_batches(self) -> DataFrame:
        return self.get("alert_batches")


def open_tables(spark: SparkSession, root: str, fmt: str = "parquet", suffix: str | None = None) -> Tables:
    """Bundle of the tables stored under ``root``."""
    return Tables(spark, root, fmt, suffix)


def open_store(spark: SparkSession, base: str) -> Tables:
    """Bundle of the tables written by ``load_source_tables`` under ``base`` (facts partitioned by date)."""
    return Tables(spark, base, "parquet", "")
