"""Exact duplicates: documents whose texts are the same but for white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normal_text(text: str = "text") -> Column:
    """The text with each run of white space as one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the document that stands for its text.

    Columns: the id, ``keep_id`` (the smallest id with the same text),
    ``group_size``, ``kept`` and ``text_sha256``.  Texts are grouped by a
    128-bit hash together with the text itself, so Spark compares the bytes
    within each hash group and a collision cannot merge two texts.  Copies
    collapse before the shuffle, and only ids and digests travel to the join
    that hands each document its group.

    NULL texts count as empty.  NULL ids are passed over when the smallest id
    is chosen; a group of NULL ids only keeps NULL.  Rows that repeat both id
    and text are one document and are kept or dropped together.
    """
    body = normal_text(text_col)
    keys = {"_hash": F.unhex(F.md5("_body")), "_sha": F.unhex(F.sha2("_body", 256))}
    groups = (
        docs.select(F.col(id_col).alias("_id"), body.alias("_body"))
        .groupBy(F.unhex(F.md5("_body")).alias("_hash"), "_body")
        .agg(F.min("_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("_hash", keys["_sha"].alias("_sha"), "keep_id", "group_size")
    )
    rows = (
        docs.select(F.col(id_col).alias("_id"), body.alias("_body"))
        .withColumns(keys)
        .drop("_body")
    )
    return rows.join(groups, ["_hash", "_sha"]).select(
        F.col("_id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("_sha")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents without later copies of a text; their columns stay as they are."""
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(F.col(id_col).alias("_keep"))
    return docs.join(kept.distinct(), docs[id_col].eqNullSafe(kept["_keep"]), "left_semi")
