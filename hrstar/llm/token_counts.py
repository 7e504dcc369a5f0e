"""Token counts kept in a cache by the digest of the text."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrstar.llm.encoders import load_encoder

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


def _encode_misses(path: str, version: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = load_encoder(path)
        for batch in batches:
            counts = [len(count(text.as_py())) for text in batch.column("body")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([version] * len(counts), pa.string()), batch.column("digest"), pa.array(counts, pa.int64())],
                ["tokenizer", "digest", "n_tokens"],
            )

    return encode


def count_tokens(
    docs: DataFrame, tokenizer_path: str, cache_dir: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Bytes and tokens of each document's whole text.

    The cache table in ``cache_dir`` holds counts by the digest of the text
    and the digest of the vocabulary file.  Texts it lacks are encoded once
    each, however often they repeat, and their counts are appended; Spark
    makes appended files visible only when the write succeeds.  Concurrent
    runs may append the same count twice, which reading evens out.

    NULL texts count as empty, with 0 tokens.  No other change is made before
    the digest, since any could alter the count.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        version = hashlib.file_digest(file, "sha256").hexdigest()
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_dir)

    def cached() -> DataFrame:
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("tokenizer") == version)
        return rows.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    body = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(body.alias("body"), F.unhex(F.sha2(body, 256)).alias("digest"))
    misses = texts.groupBy("digest").agg(F.first("body").alias("body")).join(cached(), "digest", "left_anti")
    misses.mapInArrow(_encode_misses(tokenizer_path, version), CACHE_SCHEMA).write.mode("append").parquet(cache_dir)

    return (
        docs.select(
            F.col(id_col), F.octet_length(body).cast("long").alias("n_bytes"),
            F.unhex(F.sha2(body, 256)).alias("digest"),
        )
        .join(cached(), "digest")
        .select(id_col, "n_bytes", "n_tokens")
    )
