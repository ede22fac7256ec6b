"""Global row positions and running sums, without moving a whole table through one task.

Rows are numbered in a global order with a range shuffle and per-partition
offsets, instead of a window with no partitioning, which Spark would run in a
single task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_position(
    df: DataFrame, order: list[Column], name: str = "pos", partitions: int | None = None
) -> DataFrame:
    """Add a 1-based position column following ``order`` across the whole DataFrame.

    Rows are range-partitioned and sorted on ``order``; each partition's row
    count gives the offset of its first row.  Only one count per partition
    reaches the driver.  Ties in ``order`` get distinct, arbitrary positions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    counts = dict(tagged.groupBy("_pid").count().collect())
    offsets, running = [], 0
    for pid in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(pid, 0)
    if not offsets:
        offsets = [0]
    first_row = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_pid") + 1)
    local_row = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return tagged.withColumn(name, first_row + local_row + 1).drop("_pid", "_mid")


def with_running_sum(
    df: DataFrame, order: list[Column], value: str, name: str, partitions: int | None = None
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over every row strictly before this one in ``order``.

    Like ``with_position``, rows are range-partitioned on ``order`` and only
    one total per partition reaches the driver; each partition then adds its
    offset to a running sum over its own rows.  ``order`` should be unique
    per row, or tied rows are summed in an arbitrary order.
    """
    from pyspark.sql import Window

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .withColumn("_pid", F.spark_partition_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    totals = dict(tagged.groupBy("_pid").agg(F.sum(value)).collect())
    offsets, running = [], 0
    for pid in range(max(totals, default=-1) + 1):
        offsets.append(running)
        running += totals.get(pid) or 0
    if not offsets:
        offsets = [0]
    first = F.element_at(F.array(*[F.lit(o) for o in offsets]), F.col("_pid") + 1)
    before = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = F.coalesce(F.sum(value).over(before), F.lit(0))
    return tagged.withColumn(name, first + local).drop("_pid")
