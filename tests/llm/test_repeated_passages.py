"""Repeated passages against a set of every 100-byte string seen so far."""

from __future__ import annotations

import random

from hrstar.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, part int, kind string"


def expected(rows):
    seen, found = set(), []
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        drop = bytearray(len(data))
        for at in range(len(data) - 99):
            window = data[at : at + 100]
            if window in seen:
                drop[at : at + 100] = b"\x01" * 100
            seen.add(window)
        kept = bytes(b for b, d in zip(data, drop) if not d)
        spans = sum(d and not (i and drop[i - 1]) for i, d in enumerate(drop))
        found.append((doc_id, len(data), sum(drop), spans, kept))
    return found


def removed(docs):
    return sorted((*r[:4], bytes(r[4])) for r in remove_repeated_passages(docs).collect())


def test_odd_texts(spark):
    draw = random.Random(3)

    def noise(size):
        return "".join(draw.choice("abcdefgh é\n") for _ in range(size))

    shared, other = noise(400), noise(101)
    texts = [
        None, "", shared[:99], shared[:100], shared, noise(50) + shared + noise(60) + shared[100:250], shared[1:],
        "a" * 99, "a" * 100, "a" * 101, "a" * 5000, "ab" * 800, other, noise(3) + other + noise(3), other[:100] + "x" + other[1:],
        noise(250_000), noise(40) + shared[150:330] + "é" * 300,
    ]
    texts += [noise(draw.randrange(200)) + shared[draw.randrange(200):] + noise(90) for _ in range(60)]
    rows = [(7 * i % 101 - 20, text, i, "k") for i, text in enumerate(texts)]
    assert removed(spark.createDataFrame(rows, SCHEMA)) == expected(rows)


def test_one_anchor_in_very_many_passages(spark):
    draw = random.Random(4)
    core = "the same forty letters stand in each text"
    rows = [(i, "".join(draw.choices("xyz", k=80)) + core + "".join(draw.choices("xyz", k=80)), 0, "") for i in range(1500)]
    rows += [(2000 + i, rows[i][1][20:170], 0, "") for i in range(30)]
    assert removed(spark.createDataFrame(rows, SCHEMA)) == expected(rows)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_real_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert removed(docs) == expected([(r.doc_id, r.text) for r in docs.collect()])
