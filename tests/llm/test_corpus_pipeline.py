"""The corpus pipeline from documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _copies int, key string"


def write_tables(spark, folder, docs, labels):
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_stages_keep_the_columns_and_drop_what_they_should(spark, tmp_path):
    """The texts and the rude word are made up for the test."""
    clean = [f"story {i} " + " ".join(f"w{i * 37 + j}" for j in range(60)) for i in range(40)]
    texts = [*clean, *(f"you grobnik number {i}" for i in range(20)), clean[0].replace(" ", "  "), clean[1] + " end", None, ""]
    docs = [(i, t, "en", f"s{i % 2}" if i % 5 else None, None, 1, "k") for i, t in enumerate(texts)]
    folder = write_tables(spark, tmp_path / "in", docs, [(i, 1, int(40 <= i < 60)) for i in range(60)])
    kept = spark.read.parquet(f"{folder}/documents.parquet")
    ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept_now = stage(spark, kept, folder)
        assert kept_now.schema.simpleString() == kept.schema.simpleString()
        ids.append({r.doc_id for r in kept_now.select("doc_id").collect()})
        kept = kept_now
    assert ids[0] == {*range(40), 60, 61, 62, 63}
    assert ids[1] == {*range(40), 61, 62}
    assert ids[2] == {*range(40), 62}
    assert ids[3] <= ids[2]
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, folder)
    assert {r.doc_id for r in packed.collect()} == ids[3]


def test_empty_tables(spark, tmp_path):
    folder = write_tables(spark, tmp_path / "in", [], [])
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_real_documents(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert packed.select("doc_id").distinct().join(docs, "doc_id", "left_anti").count() == 0
    assert packed.count() > 0
