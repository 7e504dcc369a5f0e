"""Corpus jobs over a folder of input tables.

Each takes ``(spark, data_dir)`` and returns one DataFrame over the whole of
its table.  Vocabulary files are looked up in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hrstar.llm import (
    exact_dedup,
    language_id,
    mixing,
    near_duplicates,
    packing,
    personal_data,
    repeated_passages as passages,
    token_counts,
    topk_search,
    toxicity,
)
from hrstar.llm.encoders import vocabulary_path
from hrstar.session import output_dir
from hrstar.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
WINDOW = 2048
CONTEXT_LIMIT = 1024


def _fold(parts: int) -> Column:
    """Which of ``parts`` folds a document belongs to, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stands for each text, white space aside."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048 tokens."""
    pieces = packing.pack_documents(
        read_table(spark, data_dir, "documents"), vocabulary_path(VOCABULARY), END_OF_DOCUMENT, WINDOW
    )
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_bytes").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products for every hundredth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return topk_search.top_k_search(vectors, vectors.where("vec_id % 100 = 0"), k=10, scale=1024)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from each document when sources weigh 5, 2, 1 in turn and repeat at most 3 times."""
    mix = mixing.mix_sources(read_table(spark, data_dir, "documents"), weights=(5, 2, 1), max_repeats=3)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; every fifth one by hash is held out of learning."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(_fold(5) != 0).select("doc_id", "toxic")
    model = toxicity.fit_toxicity_model(docs.select("doc_id", "text").join(labels, "doc_id"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that also start earlier."""
    kept = passages.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1024 tokens.

    The cache of counts is kept for each folder of tables, so a later call
    encodes only texts that are new since.
    """
    counts = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), vocabulary_path(VOCABULARY), output_dir(spark, data_dir, "token-counts")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_LIMIT)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents whose five-word shingles are alike to 0.8 or more."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; every third one by hash is held out of learning."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.fit_language_model(docs.where(_fold(3) != 1))
    return language_id.identify_languages(docs, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the certain spans, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit_span_model(docs))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def certain(kind: str) -> Column:
        return F.filter("spans", lambda s: s["certain"] & (s["kind"] == kind))

    return found.select(
        "doc_id",
        *(F.size(certain(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(listed(F.filter("spans", lambda s: s["certain"])), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
