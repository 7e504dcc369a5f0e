"""Near duplicates against the similarity of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from hrstar.llm.components import connected_components
from hrstar.llm.near_duplicates import bands_for, drop_near_duplicates, linked_texts, near_duplicates

SCHEMA = "doc_id long, text string, key string, n int, component int"


def plain_classes(rows):
    """The class of each document and the links of its text to different texts."""
    grams = {}
    for doc_id, text, *_ in rows:
        words = (text or "").lower().split()
        grams[doc_id] = frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()
    parent = {i: i for i in grams}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    linked = {i: set() for i in grams}
    for a, b in combinations(sorted(grams), 2):
        x, y = grams[a], grams[b]
        if x == y or min(len(x), len(y)) >= 0.8 * max(len(x), len(y)) and len(x & y) >= 0.8 * len(x | y):
            first, second = sorted((root(a), root(b)))
            parent[second] = first
            if x != y:
                linked[a].add(y)
                linked[b].add(x)
    return {i: (root(i), len(linked[i])) for i in grams}


def text_of(draw, size):
    return " ".join("".join(draw.choices("abcdefghij", k=4)) for _ in range(size))


def edited(draw, text, changes):
    words = text.split()
    for _ in range(changes):
        words[draw.randrange(len(words))] = "other"
    return " ".join(words)


def test_odd_texts(spark):
    draw = random.Random(7)
    base, long = text_of(draw, 200), text_of(draw, 20_000)
    texts = [None, "", "  ", "one", "One", "two words", base, base.upper(), long, edited(draw, long, 100)]
    texts += [edited(draw, base, 2) for _ in range(60)]
    texts += [text_of(draw, draw.randrange(1, 80)) for _ in range(60)]
    rows = [(3 * i % 401, text, "k", 1, i) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = near_duplicates(docs)
    assert found.columns == ["doc_id", "class_id", "n_links", "n_copies"]
    wanted = plain_classes(rows)
    assert {r.doc_id: (r.class_id, r.n_links) for r in found.collect()} == wanted
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {class_id for class_id, _ in wanted.values()}


def test_classes_that_single_links_hold_together_in_large_buckets(spark, monkeypatch):
    """Each text differs a little from the one before, so far ones share buckets but no link."""
    monkeypatch.setattr("hrstar.llm.near_duplicates.PART_WEIGHT", 20_000)  # several parts a class
    draw = random.Random(3)
    words, texts = text_of(draw, 300).split(), []
    for at in range(0, 150, 3):
        words[at] = f"new{at}"
        texts.append(" ".join(words))
    for _ in range(3):
        family = text_of(draw, 240)
        texts += [f"{family} {text_of(draw, 50)}" for _ in range(25)]
    rows = [(i, text, "k", 1, i) for i, text in enumerate(texts)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == plain_classes(rows)


@settings(deadline=None)
@given(st.lists(st.sets(st.integers(0, 12), min_size=1), max_size=12), st.sampled_from([0.3, 0.5, 0.8]))
def test_links_from_differences_are_those_of_the_full_sets(sets, similarity):
    sets = sorted(sets, key=len)
    n = np.array([len(s) for s in sets], np.int32)
    grams = np.array([g for s in sets for g in sorted(s)], np.int32)
    found = {(at, int(other)) for at, others in linked_texts(n, grams, similarity) for other in others}
    assert found == {
        (a, b) for a, b in combinations(range(len(sets)), 2)
        if len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b])
    }


def test_rows_without_an_id(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(None, text, "k", 1, 1), (5, text, "k", 1, 1), (7, f"{text} end", "k", 1, 1), (None, "alone", "k", 1, 1)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert set(map(tuple, found)) == {(None, 5, 1, 2), (5, 5, 1, 2), (7, 5, 1, 1), (None, None, 0, 1)}


def test_real_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(docs).collect()}
    assert found == plain_classes([(r.doc_id, r.text) for r in docs.collect()])


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 30)] + [(40, 41), (41, 40), (50, 50)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    wanted = dict.fromkeys(range(100, 161), 100) | dict.fromkeys(range(7, 30), 7) | {40: 40, 41: 40}
    assert found == wanted


def test_bands_reach_the_recall():
    bands = bands_for(0.8, 5, 0.9995)
    assert (1 - 0.8**5) ** bands <= 0.0005 < (1 - 0.8**5) ** (bands - 1)
