"""Joins that stay balanced when a few keys hold much of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARE = 200
ROWS_TOGETHER = 100_000


def join_frequent(rows: DataFrame, lookup: DataFrame, key: str, spread: Column) -> DataFrame:
    """Inner join of ``rows`` with the rows of ``lookup`` that have the same ``key``.

    A key with more than one in ``SHARE`` of all rows is frequent: its rows
    are dealt by ``spread``, a hash of what tells them apart, over copies of
    its lookup row, so that no task receives more than about that share.
    There are fewer than ``SHARE`` frequent keys, which bounds their broadcast,
    and fewer than twice as many copies.
    """
    most = max(rows.count() // SHARE, 1)
    frequent = (
        rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most)
        .select(key, F.ceil(F.col("_n") / most).cast("int").alias("_copies"))
    )
    part = F.coalesce(F.pmod(spread, F.col("_copies")), F.lit(0)).cast("int")
    last = F.coalesce(F.col("_copies"), F.lit(1)) - 1
    dealt = rows.join(F.broadcast(frequent), key, "left").withColumn("_part", part).drop("_copies")
    copied = lookup.join(F.broadcast(frequent), key, "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0), last))).drop("_copies")
    return dealt.join(copied, [key, "_part"]).drop("_part")


def join_frequent_rows(rows: DataFrame, lookup: DataFrame, key: str, apart: Sequence[str], how: str = "inner") -> DataFrame:
    """Join many ``rows`` with the few of ``lookup`` that have the same ``key``, whatever share of the rows one key has.

    The rows of a key with more than ``ROWS_TOGETHER`` of them are dealt by the
    columns ``apart`` into parts of about that size, and its lookup rows are
    copied to every part, so no task receives much more.  Only the lookup side
    is held in memory.  NULL is dealt like a key, since a left join keeps its rows.
    """
    frequent = F.broadcast(
        rows.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > ROWS_TOGETHER)
        .select("_key", F.ceil(F.col("_n") / ROWS_TOGETHER).cast("int").alias("_parts")))
    same = F.col(key).eqNullSafe(F.col("_key"))
    part = F.coalesce(F.pmod(F.xxhash64(*apart), F.col("_parts")), F.lit(0)).cast("int")
    dealt = rows.join(frequent, same, "left").withColumn("_part", part).drop("_key", "_parts")
    every = F.sequence(F.lit(0), F.coalesce(F.col("_parts"), F.lit(1)) - 1)
    copied = lookup.join(frequent, same, "left").withColumn("_part", F.explode(every)).drop("_key", "_parts")
    return dealt.join(copied.hint("shuffle_hash"), [key, "_part"], how).drop("_part")
