"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrstar.session import scratch_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest member, from links ``a`` and ``b``.

    Large-star and small-star steps alternate: each hangs the neighbours of a
    node on the least of them, until every component is one star.  Only least
    neighbours are gathered, so a node with very many links is no burden.
    Each round is written to the shared folder, which cuts the lineage.
    """
    spark = links.sparkSession
    edges, last = links.select("a", "b").where("a != b"), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = (
            both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        )
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = small.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        path = scratch_dir(spark, "components")
        small.union(least.select("a", F.col("m").alias("b"))).distinct().write.parquet(path)
        edges = spark.read.parquet(path)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            break
        last = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
