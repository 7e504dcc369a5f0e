"""Packed sequences against the tokenizer library's own ids."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from hrstar.llm.encoders import vocabulary_path
from hrstar.llm.packing import pack_documents, solve_counts, window_patterns

PATH = vocabulary_path("byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, start string, length int"


def check_packing(docs, rows, window):
    """Every id lies in one piece, and sequences are gapless and need little padding."""
    tokenizer = Tokenizer.from_file(PATH)
    pieces = pack_documents(docs, PATH, end_token=1, window=window).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length * 4 == len(p.token_bytes) and p.length > 0
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert set(by_doc) == {r[0] for r in rows}
    for doc_id, text, *_ in rows:
        own = sorted(by_doc[doc_id], key=lambda p: p.start)
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own[:-1])]).tolist()
        assert np.frombuffer(b"".join(p.token_bytes for p in own), "<u4").tolist() == ids
        assert {p.doc_tokens for p in own} == {len(ids)}
    used = padded = 0
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *(p.length for p in own[:-1])]).tolist()
        total = sum(p.length for p in own)
        assert total <= window
        used += total
        padded += total if total & (total - 1) == 0 else window
    return used / max(padded, 1)


def test_odd_texts(spark):
    rows = [
        (1, None, "", 0), (2, "", "", 0), (3, "a", None, None), (4, "word " * 3000, "", 0), (5, " \n\t  x", "", 0),
        (6, "<|endoftext|> stays one token<|endoftext|>", "", 0), (7, "naïve 日本語 🙂‍'s 12345", "", 0),
        (8, "word " * 3000, "", 0), (9, "　" * 70 + "9", "", 0), *((i, "some text " * (i % 37), "", 0) for i in range(10, 200)),
    ]
    assert check_packing(spark.createDataFrame(rows, SCHEMA), rows, 256) == 1.0


def test_real_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert check_packing(docs, rows, 2048) == 1.0


def test_repeated_rows_are_told_apart(spark):
    """Rows mixed in several times keep all their tokens, each under a number of its own."""
    rows = [(i % 3, "some text " * (40 + i % 3), "", 0) for i in range(12)]
    pieces = pack_documents(spark.createDataFrame(rows, SCHEMA), PATH, end_token=1, window=64).collect()
    by_row = defaultdict(list)
    for p in pieces:
        by_row[p.row_id].append(p)
    assert sorted(own[0].doc_id for own in by_row.values()) == sorted(r[0] for r in rows)
    tokenizer = Tokenizer.from_file(PATH)
    for own in by_row.values():
        own.sort(key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.token_bytes for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode("some text " * (40 + own[0].doc_id)).ids, 1]


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), PATH, end_token=1).count() == 0


def test_pattern_counts_explain_a_histogram_of_full_windows():
    patterns = window_patterns(16)
    assert (patterns.T @ np.arange(17) == 16).all()
    truth = np.zeros(patterns.shape[1])
    truth[[1, 5, 12]] = 40, 7, 3
    counts = solve_counts(patterns, patterns @ truth)
    assert (counts >= 0).all()
    assert patterns @ counts == pytest.approx(patterns @ truth, abs=1e-3)
