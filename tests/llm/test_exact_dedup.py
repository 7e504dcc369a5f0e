"""Exact duplicates against a plain Python grouping."""

from __future__ import annotations

import hashlib
import re

from hrstar.llm.exact_dedup import drop_exact_duplicates, exact_duplicates

SCHEMA = "doc_id long, text string, _hash string, keep_id int"


def expected(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    return sorted(
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    )


def test_groups_texts_by_their_words(spark):
    rows = [
        (5, "one  two", "x", 1), (3, "one\ttwo", "x", 2), (9, "one two", None, None), (4, " one two", "y", 3),
        (1, None, "", 0), (2, "", "", 0), (6, " ", "", 0), (7, "\n\r", "", 0), (8, "one two", "", 0),
        (10, "é" * 50_000 + " end", "", 0), (11, "é" * 50_000 + "\x0b\x0cend", "", 0), (12, "One two", "", 0),
    ]
    found = exact_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_keeps_one_document_with_all_columns(spark):
    docs = spark.createDataFrame([(2, "a b", "h", 7), (1, "a  b", "i", 8), (3, "c", "j", 9)], SCHEMA)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(1, "a  b", "i", 8), (3, "c", "j", 9)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(docs).count() == 0
    assert drop_exact_duplicates(docs).count() == 0


def test_real_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted(map(tuple, exact_duplicates(docs).collect())) == expected(rows)
