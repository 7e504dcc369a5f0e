"""Dense surrogate keys (1, 2, 3, ... in a given order) without a one-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hrstar.sources.sinks import stage

BIN_ROWS = 65_536


def assign_keys(df: DataFrame, order: Sequence[str | Column], key: str, start: int | Column = 1,
                num_partitions: int | None = None) -> DataFrame:
    """Number the rows of ``df`` ``start, start+1, ...`` in ``order``.

    The rows are range-partitioned and sorted on ``order``; each row takes
    its position inside its partition, and a running total over the
    per-partition counts (one row per partition, so a bounded broadcast)
    gives each partition its offset.  The sorted rows are written to a scratch
    table first, so positions and counts come from the same rows even if a
    task is retried.  Rows that tie on ``order`` are numbered in an
    arbitrary but fixed order.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked, _ = stage(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id()
                    - F.shiftleft(F.spark_partition_id().cast("long"), 33)),
        spark, "numbered")
    counts = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    base = start if isinstance(start, Column) else F.lit(start)
    return (
        ranked.join(F.broadcast(offsets), "_part")
        .withColumn(key, (base + F.col("_offset") + F.col("_pos")).cast("long"))
        .drop("_part", "_pos", "_offset")
    )


def total_before(df: DataFrame, rank: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows whose ``rank`` is lower.

    ``rank`` numbers the rows densely.  Rows are summed in bins of consecutive
    ranks, so the window over the bins has one row for every 65,536 rows.
    """
    binned = df.withColumn("_bin", F.floor(F.col(rank) / BIN_ROWS))
    earlier = Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = binned.groupBy("_bin").agg(F.sum(value).alias("_sum")).select(
        "_bin", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bin").orderBy(rank).rowsBetween(Window.unboundedPreceding, -1)
    return (
        binned.join(bins, "_bin")
        .withColumn(name, F.col("_offset") + F.coalesce(F.sum(value).over(within), F.lit(0)))
        .drop("_bin", "_offset")
    )
