"""Joins in which one key holds most of the rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from hrstar.operators import skew


def test_rows_of_a_frequent_key_are_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_TOGETHER", 100)
    rows = spark.range(6000).select(
        "id", F.when(F.col("id") % 4 == 0, F.lit(None)).when(F.col("id") % 4 < 3, 1).otherwise(F.col("id")).cast("long").alias("key"))
    lookup = spark.createDataFrame([(1, "one"), (3, "three"), (3, "third"), (None, "none")], "key long, name string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else Spark puts small parts together
    try:
        joined = skew.join_frequent_rows(rows, lookup, "key", ["id"], "left")
        largest = joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert largest < 1500
    plain = rows.join(lookup, "key", "left").select("id", "key", "name")
    found = joined.select("id", "key", "name")
    assert found.count() == 6001 and found.exceptAll(plain).count() == plain.exceptAll(found).count() == 0
