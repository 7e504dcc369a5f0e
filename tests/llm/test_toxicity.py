"""Toxicity scores on made-up words, and on held-out labels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hrstar.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity_model, folded_words, score_toxicity

SCHEMA = "doc_id long, text string, toxic int, score string, words string"
PLAIN = ["the river runs past the old mill", "we read the report in the morning", "bread and cheese on the table"]


@pytest.fixture(scope="module")
def made_up(spark):
    """Texts made up for the test; the rude word is invented."""
    rows = [(i, f"{PLAIN[i % 3]} {i}" + (" you grobnik" if i % 4 == 0 else ""), int(i % 4 == 0), "", "") for i in range(400)]
    return spark.createDataFrame(rows, SCHEMA)


def test_disguised_words_count_and_exceptions_do_not(spark, made_up):
    model = fit_toxicity_model(made_up, exceptions=("grobnik bay",))
    texts = {
        1: "what a grobnik", 2: "what a GR0BN1K", 3: "what a grоbnіk", 4: "the town of Grobnik Bay",
        5: PLAIN[0], 6: None, 7: "", 8: "the river " * 50_000, 9: "💥" * 10, 10: "grobnik bay, " * 50_000,
    }
    docs = spark.createDataFrame([(i, t, None, "x", "y") for i, t in texts.items()], SCHEMA)
    score = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert all(0 <= s <= 1 for s in score.values())
    assert {i for i, s in score.items() if s >= 0.5} == {1, 2, 3}
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [4, 5, 6, 7, 8, 9, 10]


def test_phrases_of_clean_texts_are_passed_over(spark, made_up):
    """The bay is made up too: clean texts name it with the word that is rude elsewhere."""
    bay = [(1000 + i, f"{PLAIN[i % 3]} near grobnik bay", 0, "", "") for i in range(20)]
    model = fit_toxicity_model(made_up.union(spark.createDataFrame(bay, SCHEMA)), exceptions=())
    assert "grobnik bay" in model.exceptions and "you grobnik" not in model.exceptions
    texts = [(1, "what a grobnik", None, "", ""), (2, "the town of Gr0bnik Bay", None, "", "")]
    score = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(texts, SCHEMA), model).collect()}
    assert score[1] >= 0.5 > score[2]


def test_folding():
    assert folded_words("St0p, Ｔｈｉｓ 7ime!") == ["stop", "this", "time"]
    assert folded_words(None) == []


def test_nothing_to_learn_from(spark):
    model = fit_toxicity_model(spark.createDataFrame([], SCHEMA))
    docs = spark.createDataFrame([(1, "any text", None, "", "")], SCHEMA)
    assert score_toxicity(docs, model).first().score < 0.5
    assert score_toxicity(docs.limit(0), model).count() == 0
    assert not len(ToxicityModel({}, ()).matcher())


def test_held_out_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    rows = docs.join(labels, "doc_id")
    model = fit_toxicity_model(rows.where(~held_out))
    scored = score_toxicity(docs.where(held_out), model).join(labels, "doc_id").where("toxic is not null").collect()
    toxic, clean = ([r.score for r in scored if r.toxic == t] for t in (1, 0))
    order = sum((t > c) + 0.5 * (t == c) for t in toxic for c in clean) / (len(toxic) * len(clean))
    assert order >= 0.9
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in scored) >= 0.9 * len(scored)
