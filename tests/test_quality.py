"""Key checks, orphan references and dense keys on small built tables."""

from __future__ import annotations

from collections import Counter

from hrstar.operators import keys, quality


def test_duplicate_keys(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (1, 1), (None, 3), (2, None)], "a long, b long")
    got = sorted(tuple(r) for r in quality.duplicate_keys([("t", df, ["a", "b"])]).collect())
    assert got == [("t", "1|1", 2), ("t", "2|", 1), ("t", "|3", 1)]


def test_foreign_key_orphans(spark):
    child = spark.createDataFrame([(1,), (5,), (5,), (None,), (7,)], "ref long")
    parent = spark.createDataFrame([(1,), (2,)], "id long")
    got = sorted(tuple(r) for r in quality.foreign_key_orphans([("c.ref", child, "ref", parent, "id")]).collect())
    assert got == [("c.ref", 5, 2), ("c.ref", 7, 1)]


def test_assign_keys_dense_and_ordered(spark):
    # Many repeated values, so ties and uneven range partitions both occur.
    values = [(i % 37, f"x{i}") for i in range(2000)] + [(5, "hot")] * 700
    df = spark.createDataFrame(values, "k long, s string")
    out = keys.assign_keys(df, ["k"], "id", start=11, num_partitions=6).collect()
    ids = sorted(r["id"] for r in out)
    assert ids == list(range(11, 11 + len(values)))
    by_id = sorted(out, key=lambda r: r["id"])
    assert [r["k"] for r in by_id] == sorted(v[0] for v in values)
    assert Counter((r["k"], r["s"]) for r in out) == Counter(values)
