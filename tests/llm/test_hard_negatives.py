"""Mined negatives against a plain scan of every row, on vectors made up for the test."""

import math

import numpy as np
import pytest

from hrstar.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, id string, dims int"


def plain(rows, anchors, scale=256, positives=5, negatives=10):
    kept = {}
    for vec_id, vector, label, *_ in rows:
        if vec_id is not None and label is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(scale * float(np.float32(x))) for x in vector])
            kept[vec_id] = min(row, kept.get(vec_id, row))
    found = []
    for anchor in anchors & kept.keys():
        label, own = kept[anchor]
        scored = sorted(
            (-sum(a * b for a, b in zip(own, v)), i, l) for i, (l, v) in kept.items() if i != anchor and len(v) == len(own))
        for p_score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            reach = [s for s in scored if s[2] != label and 30 * -p_score <= 100 * -s[0] <= 90 * -p_score]
            found += [(anchor, positive, n, i, -p_score, -s) for n, (s, i, _) in enumerate(reach[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("block_rows", [65_536, 150])
def test_equals_a_plain_scan(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hn, "BLOCK_ROWS", block_rows)
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(4, 6))
    rows = []
    for i in range(400):
        label = int(draw.integers(4))
        rows.append((i, (0.3 * centres[(label + i % 3) % 4] + 0.1 * draw.normal(size=6)).tolist(), label, "x", 1))
    rows += [(1000 + i, rows[5][1], 2, "x", 1) for i in range(40)]  # many ties
    rows += [rows[7], (8, rows[9][1], 1, "x", 1)]  # a repeated row, and an id with two vectors
    rows += [
        (2000, None, 1, "x", 1), (2001, [], 1, "x", 1), (2002, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1, "x", 1),
        (2003, [math.nan] * 6, 1, "x", 1), (2004, [math.inf] * 6, 1, "x", 1), (2005, [1.0] * 6, None, "x", 1),
        (None, [1.0] * 6, 1, "x", 1), (2006, [1.0, 1.0], 1, "x", 1), (2007, [-1.0, -1.0], 1, "x", 1), (2008, [0.5, 0.1], 2, "x", 1),
    ]
    vectors = spark.createDataFrame(rows, SCHEMA)
    asked = {r[0] for r in rows if r[0] is not None and r[0] % 4 == 0}
    found = hn.mine_hard_negatives(vectors, vectors.where("vec_id % 4 = 0")).collect()
    want = plain(rows, asked)
    assert len(want) > 1000
    assert sorted(map(tuple, found)) == want


def test_large_components_are_scored_exactly():
    ids = np.arange(3)
    vectors = np.array([[2**30, 1], [2**30, 2], [2**30, 0]])
    lists = hn.CandidateLists(ids, vectors)
    (best, scores), = lists.search(np.array([2**29, 1]), ids >= 0, [(-np.inf, np.inf)], 2)
    assert best.tolist() == [1, 0] and scores.tolist() == [2**59 + 2, 2**59 + 1]


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hn.mine_hard_negatives(empty, empty).count() == 0
