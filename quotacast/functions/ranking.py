"""Row positions after a sort, without funnelling all rows through one task.

``row_number().over(Window.orderBy(...))`` with no partition moves every row into a single partition. For
results that grow with the data, ``with_position`` instead range-partitions on the full sort key (so even a hot
value of the first key is spread over many tasks), sorts each partition, counts the rows per partition and
adds the running count of the partitions before it. The counts table holds one row per partition, so
broadcasting it is bounded by the partition count, not by the data.

The range boundaries come from sampling, and a sample can differ between two evaluations of the same plan.
The sorted, tagged rows are therefore checkpointed (to the session's reliable checkpoint folder) before they
are counted and numbered, so both steps read the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotacast.session import checkpoint_root

# monotonically_increasing_id puts the partition index in the upper 31 bits and the row index in the lower 33.
_ROW_BITS = 33


def _in_order(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """``df`` in sorted partitions that follow one another, tagged with partition and row and checkpointed."""
    spark = df.sparkSession
    checkpoint_root(spark)
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    n = partitions or (int(setting) if setting.isdigit() else spark.sparkContext.defaultParallelism)
    return (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based, gap-free ``name`` column following ``order``, which must be a total order.

    The sort runs distributed; the tagged rows are checkpointed once (eagerly), so counting and numbering
    read identical partitions. Needs a checkpoint folder (``spark.checkpoint.dir``).
    """
    tagged = _in_order(df, order, partitions)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local + F.lit(1)).cast("int"))
        .drop("_part", "_row", "_offset")
    )


def with_running_total(df: DataFrame, group: str, order: Sequence[Column], value: str, partitions: int | None = None) -> DataFrame:
    """Add ``position`` (from 1) and ``running_total`` (of ``value``) within each ``group``, following ``order``.

    A window over the group would put a whole group into one task. Here a group runs on over as many partitions as
    it fills: each partition adds up its own rows, starting from what the group had in the partitions before.
    ``order`` must be total within a group, and ``group`` is never null.
    """
    tagged = _in_order(df, [F.col(group), *order], partitions)
    key = ["_part", group]
    inside = Window.partitionBy(*key).orderBy("_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = tagged.groupBy(*key).agg(F.sum(value).alias("_sum"), F.count(F.lit(1)).alias("_rows"))
    starts = parts.select(*key, *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("_sum", "_rows")])
    return (
        tagged.withColumn("_nth", F.count(F.lit(1)).over(inside)).withColumn("_total", F.sum(value).over(inside)).join(starts, key)
        .withColumn("position", F.col("_rows") + F.col("_nth"))
        .withColumn("running_total", F.col("_sum") + F.coalesce("_total", F.lit(0)))
        .select(*df.columns, "position", "running_total")
    )


def with_small_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position to a result whose size is bounded by a small domain (regions, quarters, top-k).

    Only for results like one row per region or the first k rows of a ranking, where a single-task window
    is cheaper than the distributed numbering of ``with_position``.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with their position; Spark plans this as a distributed top-k."""
    return with_small_position(df.orderBy(*order).limit(k), order, name)
