"""The manifest against a tree that is hashed level by level in plain Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from hrstar.llm import merkle_manifest as mm

SCHEMA = "doc_id long, source string, text string, received string, tree int, key string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def digest(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(nodes, fanout):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([sha(*found[-1][at : at + fanout]) for at in range(0, len(found[-1]), fanout)])
    return found


def plain(rows, fanout):
    sources = {}
    for doc_id, source, text, received, *_ in rows:
        entry = (doc_id is not None, doc_id or 0, digest(doc_id, source, text), digest(doc_id, source, received))
        sources.setdefault(source, []).append((entry, doc_id))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels([leaf for (*_, leaf, _), _ in sorted(sources[s], key=lambda e: e[0])], fanout) for s in names}
    top = levels([trees[s][-1][0] for s in names], fanout)
    found = []
    for nth, source in enumerate(names):
        for at, ((*_, leaf, check), doc_id) in enumerate(sorted(sources[source], key=lambda e: e[0])):
            siblings, folded = [], check
            for tree, place in ((trees[source], at), (top, nth)):
                for level in tree[:-1]:
                    start = place // fanout * fanout
                    before, after = level[start:place], level[place + 1 : start + fanout]
                    siblings += before + after
                    folded = sha(*before, folded, *after)
                    place //= fanout
            root = top[-1][0]
            found.append((doc_id, source, leaf, trees[source][-1][0], root, sha(*siblings), folded, folded == root, siblings))
    return found


def key(row):
    return [(v is not None, v) for v in row[:-1]]


@pytest.mark.parametrize("fanout, block_levels", [(2, 1), (3, 1), (16, 2)])
def test_equals_a_plain_tree(spark, fanout, block_levels):
    draw = random.Random(6)
    rows = []
    # Sizes around full subtrees, and one source with most rows.
    for source, size in {"a": 1, "b": 2, "ș": 3, "c": 4, "d": 9, "hot": 83, None: 8, "": 5, "Z": 27}.items():
        for _ in range(size):
            text = draw.choice([None, "", "Text", "text", f"Țext {draw.random()}"])
            rows.append((draw.randrange(10**6), source, text, text and text.lower(), 1, "x"))
    rows += [rows[50], rows[50], (None, "a", "x", "x", 1, "x"), (None, "a", "x", "y", 1, "x"), (1, "long", "W" * 10**6, "W" * 10**6, 1, "x")]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    manifest = mm.merkle_manifest(
        table, mm.record_digest(["doc_id", "source", "text"]), mm.record_digest(["doc_id", "source", "received"]),
        fanout=fanout, levels=block_levels)
    found = mm.verify_rows(manifest, fanout, block_levels, siblings=True).collect()
    want = plain(rows, fanout)
    assert sorted(map(tuple, found), key=key) == sorted(want, key=key)
    assert 0 < sum(r.verified for r in found) < len(found)


def test_one_row_is_its_own_root(spark):
    one = spark.createDataFrame([(1, "a", "text", None, 1, "x")], SCHEMA)
    row = mm.verify_rows(mm.merkle_manifest(one, mm.record_digest(["text", F.lit(7)]))).first()
    assert row.root == row.subroot == row.leaf == row.folded_root == digest("text", 7) and row.verified
    assert row.proof_sha256 == sha()


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mm.verify_rows(mm.merkle_manifest(empty, mm.record_digest(["text"]))).count() == 0
