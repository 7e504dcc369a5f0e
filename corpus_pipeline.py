"""Turns the raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.  All stages
but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hrstar.llm import exact_dedup, mixing, near_duplicates, packing, toxicity
from hrstar.llm.encoders import vocabulary_path
from hrstar.llm.jobs import END_OF_DOCUMENT, VOCABULARY, WINDOW
from hrstar.session import scratch_dir
from hrstar.sources.tables import read_table


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a lexicon learned from the labels finds clean."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = toxicity.fit_toxicity_model(docs.select("doc_id", "text").join(labels, "doc_id"))
    return toxicity.drop_toxic(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each text, white space aside."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, up to three times."""
    return mixing.repeat_documents(docs, mixing.mix_sources(docs, weights=(5, 2, 1), max_repeats=3))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 2048 tokens."""
    return packing.pack_documents(docs, vocabulary_path(VOCABULARY), END_OF_DOCUMENT, WINDOW)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
