"""Top-k search against scores of all pairs."""

from __future__ import annotations

import numpy as np

from hrstar.llm.topk_search import ImpactIndex, top_k_search

SCHEMA = "vec_id long, embedding array<float>, score string, i int"


def expected(rows, every, k=10):
    good = {}
    for vec_id, vector, *_ in rows:
        if vec_id is not None and vector and all(x is not None and np.isfinite(x) for x in vector):
            good[vec_id] = np.floor(1024 * np.array(vector, np.float32).astype(float)).astype(int)
    found = []
    for query in (i for i in good if i % every == 0):
        scores = [(-int(good[i] @ good[query]), i) for i in good if i != query and len(good[i]) == len(good[query])]
        found += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def search(vectors, every, **options):
    found = top_k_search(vectors, vectors.where(f"vec_id % {every} = 0"), **options)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    return sorted(map(tuple, found.collect()))


def test_odd_vectors_and_ties(spark):
    draw = np.random.default_rng(1)
    rows = [(i, draw.normal(size=6).round(1).tolist(), "x", i) for i in range(300)]
    rows += [(300 + i, rows[7][1], None, None) for i in range(15)]  # equal scores
    rows += [(400, None, "", 0), (410, [], "", 0), (420, [None] + [1.0] * 5, "", 0), (430, [float("nan")] * 6, "", 0),
             (440, [float("inf")] * 6, "", 0), (450, [1.0, 2.0], "", 0), (451, [3.0, -2.0], "", 0), (460, [0.0] * 6, "", 0)]
    assert search(spark.createDataFrame(rows, SCHEMA), 10) == expected(rows, 10)


def test_fewer_vectors_than_asked(spark):
    rows = [(0, [1.0, 0.5], "", 0), (1, [0.25, -1.0], "", 0), (2, [0.5, 0.5], "", 0)]
    assert search(spark.createDataFrame(rows, SCHEMA), 2) == expected(rows, 2)
    assert search(spark.createDataFrame([], SCHEMA), 2) == []


def test_repeated_rows_and_ids(spark):
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(size=6).round(1).tolist(), "x", i) for i in range(200)]
    repeated = spark.createDataFrame(rows + rows[:60] + rows[:20], SCHEMA)
    assert search(repeated, 10) == expected(rows, 10)

    rows += [(i, draw.normal(size=6).round(1).tolist(), "x", i) for i in range(0, 200, 5)]  # other vectors of these ids
    whole = [(i, np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int)) for i, v, *_ in rows]
    wanted = []
    for query in range(0, 200, 10):
        scores = {}
        for i, vector in whole:
            for asked in (v for q, v in whole if q == query != i):
                scores[i] = max(int(asked @ vector), scores.get(i, -(10**18)))
        best = sorted((-s, i) for i, s in scores.items())[:10]
        wanted += [(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert search(spark.createDataFrame(rows, SCHEMA), 10) == wanted


def test_real_vectors(spark, small_dir):
    vectors = spark.read.parquet(f"{small_dir}/embeddings.parquet")
    assert search(vectors, 10) == expected([(r.vec_id, r.embedding) for r in vectors.collect()], 10)


def test_search_stops_early_without_losing_members():
    draw = np.random.default_rng(2)
    vectors = np.floor(1024 * draw.normal(size=(4000, 8)) * [8, 4, 2, 1, 0.5, 0.2, 0.1, 0.1]).astype(np.int64)
    index = ImpactIndex(np.arange(4000), vectors)
    left = []
    for query in range(20):
        possible = index._possible(vectors[query], 10)
        left.append(4000 if isinstance(possible, slice) else len(possible))
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(4000), -scores)) if i != query][:10]
        assert index.search(query, vectors[query], 10)[0].tolist() == best
    assert np.median(left) < 1000
