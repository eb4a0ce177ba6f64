"""Stored tables: create-if-absent, insert-only merges, whole-table replacement and file round trips.

Tables are Parquet folders, fact tables partitioned by their date column. An insert-only merge appends the
rows whose key is absent, so stored rows never change and only new rows are written. A replacement writes a
complete new version folder and then points a catalog table at it, so readers of the table see the old or the
new contents, never a mix.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Options for a CSV round trip: quotes as RFC 4180 does, line breaks inside quoted text, NULL written as \N
# so that it stays apart from empty text (written as ""), and blanks at either end of a value kept (the
# writer would otherwise trim them). ``NA`` has no special meaning, and a text that begins with a backslash gets
# one more, so the text \\N is not taken for NULL.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A CSV file with line breaks inside quotes is read by one task, so no file gets more rows than this.
CSV_FILE_ROWS = 250_000


def ensure_table(spark: SparkSession, path: str, schema: StructType, partition_by: str | None = None) -> None:
    """Create an empty table at ``path`` if nothing is stored there yet (write mode ``ignore``)."""
    writer = spark.createDataFrame([], schema).write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored table with its declared schema and column order (partition columns come from folder
    names, which Spark would otherwise put last)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_table(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    mode: str = "overwrite",
    sort_by: Sequence[str] = (),
) -> None:
    """Write ``df`` as Parquet. A partitioned write is rebalanced on the partition column first, so each
    partition folder gets few files, while adaptive execution still splits an oversized date. ``sort_by``
    orders rows inside each file, which keeps Parquet min/max statistics tight for filters on those columns."""
    if partition_by:
        df = df.hint("rebalance", partition_by)
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def insert_absent(
    spark: SparkSession,
    extract: DataFrame,
    path: str,
    schema: StructType,
    key: Sequence[str],
    partition_by: str | None = None,
) -> None:
    """Append to the table at ``path`` one extract row for each key not stored yet.

    Extract rows sharing a key collapse to one (which one is left open). When the table is partitioned by a
    key column, the stored side is read only over the extract's range of that column, so the anti join
    prunes to the partitions the extract can touch.
    """
    ensure_table(spark, path, schema, partition_by)
    stored = read_stored(spark, path, schema).select(*key)
    if partition_by and partition_by in key:
        low = extract.select(F.min(partition_by)).scalar()
        high = extract.select(F.max(partition_by)).scalar()
        stored = stored.where(F.col(partition_by).between(low, high))
    fresh = extract.dropDuplicates(list(key)).join(stored, list(key), "left_anti").select(*schema.fieldNames())
    write_table(fresh, path, partition_by, mode="append")


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling run wrote itself, on whatever file system it lies."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def replace_table(spark: SparkSession, df: DataFrame, table: str, base: str) -> DataFrame:
    """Write ``df`` as a new complete version under ``base`` and point catalog table ``table`` at it."""
    version = os.path.join(base, f"v-{uuid.uuid4().hex[:12]}")
    df.write.mode("errorifexists").parquet(version)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{version}'")
    return spark.table(table)


def _texts(df: DataFrame, change) -> DataFrame:
    """``df`` with ``change`` applied to texts that begin with a backslash."""
    texts = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    cells = [F.col(f"`{c}`") for c in df.columns]
    return df.select(
        *[F.when(x.startswith("\\"), change(x)).otherwise(x).alias(c) if c in texts else x for c, x in zip(df.columns, cells)]
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header; NULL is written as ``\\N`` and empty text as ``""``. Large tables become many files."""
    df = _texts(df, lambda x: F.concat(F.lit("\\"), x))
    df.write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=CSV_FILE_ROWS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` with an explicit schema; ``NA`` stays text."""
    return _texts(spark.read.schema(schema).options(**CSV_OPTIONS).csv(path), lambda x: F.substring(x, 2, F.length(x)))
