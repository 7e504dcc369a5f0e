"""Languages of held-out documents and of odd texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from hrstar.llm.language_id import fit_language_model, identify_languages

SCHEMA = "doc_id long, text string, lang string, lang_pred string, score int"


def test_held_out_languages(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_language_model(docs.where(~held_out))
    rows = identify_languages(docs.where(held_out), model).join(docs.select("doc_id", "lang"), "doc_id").collect()
    known = [r for r in rows if r.lang]
    assert sum(r.lang == r.lang_pred for r in known) >= 0.95 * len(known)
    assert all(0 <= r.score <= 1 for r in rows)

    texts = [None, "", "12 34 !?", "🙂", "a", "x" * 300_000, "日本語"]
    odd = spark.createDataFrame([(i, t, "de", "x", 1) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.lang_pred for r in identify_languages(odd, model).collect()}
    assert [found[i] for i in range(4)] == ["und"] * 4
    assert all(found[i] in {r.lang for r in known} for i in (4, 5, 6))
    assert identify_languages(odd.limit(0), model).count() == 0


def test_one_language_or_none(spark):
    rows = [(i, "some words of text", "en", "", 0) for i in range(5)] + [(9, "ohne Sprache", None, "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {r.lang_pred for r in identify_languages(docs, fit_language_model(docs)).collect()} == {"en"}
    nothing = fit_language_model(docs.where("lang is null"))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}
