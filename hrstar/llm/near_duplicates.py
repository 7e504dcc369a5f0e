"""Near duplicates: documents whose word n-grams overlap, found by MinHash banding."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrstar.llm.components import connected_components
from hrstar.session import scratch_dir

WORDS = 5
SIMILARITY = 0.8
ROWS = 5  # minimum hashes in a band
RECALL = 0.9995  # chance that two texts at the least similarity share a band
PART_WEIGHT = 4_000_000  # n-grams of a group's texts that one part of it holds
TEXT_WEIGHT = 1_000  # added to each text's n-grams, so that parts of short texts stay small too


def bands_for(similarity: float, rows: int, recall: float) -> int:
    """Bands needed for two texts of this similarity to share one with this chance."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def word_ngrams(text: str | None, words: int = WORDS) -> np.ndarray:
    """The sorted distinct hashes of the text's word n-grams; a shorter text is one n-gram.

    Words are what white space separates, in lower case.
    """
    found = (text or "").lower().split()
    if not found:
        return np.zeros(0, np.uint32)
    hashes = pd.util.hash_array(np.array(found, object), categorize=False)
    size = min(words, len(hashes))
    grams = np.zeros(len(hashes) - size + 1, np.uint64)
    for at in range(size):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[at : len(hashes) - size + at + 1]
    grams ^= grams >> np.uint64(29)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    return np.unique((grams >> np.uint64(32)).astype(np.uint32))


class MinHasher:
    """Band values of n-gram sets."""

    def __init__(self, bands: int, rows: int):
        numbers = np.random.default_rng(11).integers(0, 2**32, (2, bands * rows, 1), np.uint32)
        self.factors, self.terms = numbers[0] | np.uint32(1), numbers[1]
        self.bands, self.rows = bands, rows

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        if not len(grams):
            return np.zeros(0, np.int64)
        least = np.full(self.bands * self.rows, np.uint32(0xFFFFFFFF))
        for at in range(0, len(grams), 8192):
            mixed = self.factors * grams[at : at + 8192] + self.terms
            least = np.minimum(least, mixed.min(axis=1))
        values = np.arange(self.bands, dtype=np.uint64)
        for row in least.reshape(self.bands, self.rows).T:
            values = (values ^ row) * np.uint64(0x9E3779B97F4A7C15)
            values ^= values >> np.uint64(31)
        return values.view(np.int64)


def _sketches(docs: DataFrame, id_col: str, text_col: str, hasher: MinHasher, words: int) -> DataFrame:
    """Each document's n-grams, a key of the whole set, and its band values."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                grams = [word_ngrams(text.as_py(), words) for text in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([hashlib.blake2b(g.tobytes(), digest_size=16).digest() for g in grams], pa.binary()),
                        pa.array([len(g) for g in grams], pa.int32()),
                        pa.array([hasher(g) for g in grams], pa.list_(pa.int64())),
                        pa.array([g.view(np.int32) for g in grams], pa.list_(pa.int32())),
                    ],
                    ["id", "key", "n", "bands", "grams"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        sketch, f"id {kind}, key binary, n int, bands array<long>, grams array<int>"
    )


def _buckets(texts: DataFrame) -> DataFrame:
    """Texts (``key``, ``n``) by the band values (``grp``) they share, with the bucket's size and leader.

    The leader is the least of the members in one order for all buckets, so a
    text has few leaders.  Of buckets with the same members one is enough.
    """
    rows = texts.select("key", "n", F.explode("bands").alias("grp"))
    place = F.xxhash64("key")
    buckets = (
        rows.groupBy("grp")
        .agg(
            F.count("*").alias("size"), F.bit_xor(place).alias("members"),
            F.min(F.struct(place.alias("place"), "key", "n")).alias("leader"),
        )
        .where("size > 1").dropDuplicates(["size", "members"])
    )
    return rows.join(buckets.select("grp", "size", "leader"), "grp")


def _differences(n: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """What sets each text apart from the common n-grams, those that more than half of the texts hold.

    Returns text places and n-gram codes, one entry for each common n-gram that
    a text lacks and each other one that it has; how many common ones each text
    holds; and how many there are.  N-grams of a single text are left out.
    """
    _, codes, holders = np.unique(grams, return_inverse=True, return_counts=True)
    common = np.flatnonzero(2 * holders > len(n))
    rank = np.full(len(holders), -1)
    rank[common] = np.arange(len(common))
    texts, ranks = np.repeat(np.arange(len(n)), n), rank[codes]
    own = np.bincount(texts[ranks >= 0], minlength=len(n))
    others = (ranks < 0) & (holders[codes] > 1)
    places, found = [texts[others]], [codes[others]]
    ends = np.cumsum(n, dtype=np.int64)
    for at in np.flatnonzero(own < len(common)):
        mine = ranks[ends[at] - n[at] : ends[at]]
        lacks = np.ones(len(common), bool)
        lacks[mine[mine >= 0]] = False
        found.append(common[lacks])
        places.append(np.full(len(found[-1]), at))
    return np.concatenate(places), np.concatenate(found), own, len(common)


def linked_texts(n: np.ndarray, grams: np.ndarray, similarity: float) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's place and the places after it of the texts that it is linked to.

    Texts come in ascending order of ``n``, their numbers of n-grams, and
    ``grams`` holds their n-grams one text after the other.  What two texts
    share follows from an inverted list of their differences from the common
    n-grams, so texts that are nearly alike are compared on little.
    """
    if len(n) < 2:
        return
    places, codes, own, common = _differences(n, grams)
    order = np.lexsort((places, codes))
    places, codes = places[order], codes[order]
    list_ends = np.searchsorted(codes, codes, side="right")
    by_text = np.argsort(places, kind="stable")
    bounds = np.searchsorted(places[by_text], np.arange(len(n) + 1))
    last = np.searchsorted(similarity * n, n, side="right")
    for at in range(len(n) - 1):
        others = slice(at + 1, last[at])
        if others.start >= others.stop:
            continue
        entries = by_text[bounds[at] : bounds[at + 1]]
        later = list_ends[entries] - entries - 1  # entries of later texts in the same lists
        steps = np.arange(later.sum()) - np.repeat(np.cumsum(later) - later, later)
        both = np.bincount(places[np.repeat(entries + 1, later) + steps], minlength=len(n))[others]
        shared = own[at] + own[others] - common + both
        yield at, at + 1 + np.flatnonzero(shared >= similarity * (n[at] + n[others] - shared))


def _linked_within(groups: DataFrame, sets: DataFrame, similarity: float, result, schema: str) -> DataFrame:
    """Compares every two texts of each group (``grp``, ``key``, ``n``, ``label``) on their full sets.

    A large group is dealt into parts, and every two parts meet in a task of
    their own, so no task holds more than two parts.  ``result`` turns the keys,
    labels and links of one such meeting into an Arrow table.
    """
    parts = groups.groupBy("grp").agg(F.ceil(F.sum(F.col("n") + TEXT_WEIGHT) / PART_WEIGHT).cast("int").alias("parts"))
    dealt = (
        groups.join(parts, "grp")
        .withColumn("part", F.pmod(F.xxhash64("key", F.lit(3)), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("grp", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "key", "label")
    )

    def compare(meeting: pa.Table) -> pa.Table:
        meeting = meeting.sort_by("n").combine_chunks()
        part, split = meeting["part"].to_numpy(), meeting["low"][0] != meeting["high"][0]
        links = linked_texts(
            meeting["n"].to_numpy(), meeting["grams"].combine_chunks().flatten().to_numpy(), similarity
        )
        if split:
            links = ((at, found[part[found] != part[at]]) for at, found in links)
        return result(meeting["key"].to_pylist(), meeting["label"].to_pylist(), links)

    return dealt.join(sets, "key").groupBy("grp", "low", "high").applyInArrow(compare, schema)


def _links_between_labels(keys: list, labels: list, links: Iterator) -> pa.Table:
    """One link for every two labels that links connect."""
    found = {}
    for at, others in links:
        for other in others:
            if labels[at] != labels[other]:
                found.setdefault((labels[at], labels[other]), (keys[at], keys[other]))
    a, b = zip(*found.values()) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary())})


def _link_counts(keys: list, labels: list, links: Iterator) -> pa.Table:
    """The links of each text."""
    counts = np.zeros(len(keys), np.int64)
    for at, others in links:
        counts[at] += len(others)
        counts[others] += 1
    return pa.table({"key": pa.array(keys, pa.binary()), "links": counts})


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    similarity: float = SIMILARITY, words: int = WORDS, recall: float = RECALL,
) -> DataFrame:
    """Each document with its class of near duplicates.

    Two texts are linked if the Jaccard similarity of their word n-gram sets
    is at least ``similarity``; a class is what links connect.  Texts with the
    same set are collapsed first.  The number of bands follows from ``recall``.

    Texts that share a band value are first verified against one leader of the
    bucket.  Where that leaves a bucket in several classes, every two members
    from different classes are verified too, so no link between classes is
    missed.  Links are then counted over all pairs of texts in a class, inside
    tasks that put out one count per text.

    Returns the id, ``class_id`` (the smallest id in the class), ``n_links``
    (links of the document's text to other texts) and ``n_copies`` (documents
    with the same set, itself included).  Texts without words are copies of
    each other and link to nothing.  A row with a NULL id belongs to a class
    like any other, but gives the class its id only if no row there has one.
    """
    spark = docs.sparkSession

    def written(rows: DataFrame, label: str) -> DataFrame:
        path = scratch_dir(spark, label)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    hasher = MinHasher(bands_for(similarity, ROWS, recall), ROWS)
    sketches = written(_sketches(docs, id_col, text_col, hasher, words), "sketches")
    texts = sketches.groupBy("key").agg(
        F.min("id").alias("id"), F.count("*").alias("n_copies"), F.first("n").alias("n"), F.first("bands").alias("bands")
    )
    buckets = written(_buckets(texts.where("n > 0")), "buckets")
    sets = written(
        sketches.select("key", "n", "grams").join(buckets.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"]),
        "sets",
    )

    near = F.least("n", "leader.n") >= similarity * F.greatest("n", "leader.n")
    pairs = buckets.where(near & (F.col("key") != F.col("leader.key"))).select(
        F.col("key").alias("a"), F.col("leader.key").alias("b")
    )
    left, right = (sets.select(F.col("key").alias(x), F.col("n").alias(f"n_{x}"), F.col("grams").alias(f"grams_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    links = written(
        pairs.distinct().join(left, "a").join(right, "b")
        .where(shared >= similarity * (F.col("n_a") + F.col("n_b") - shared)).select("a", "b"),
        "links",
    )

    label = F.coalesce("component", "key").alias("label")
    members = buckets.where("size > 2").join(connected_components(links), F.col("key") == F.col("node"), "left").select(
        "grp", "key", "n", label
    )
    mixed = members.groupBy("grp").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least != most")
    more = _linked_within(
        members.join(mixed, "grp", "left_semi"), sets, similarity, _links_between_labels, "a binary, b binary"
    )
    classes = connected_components(written(links.union(more), "all-links"))

    sizes = classes.groupBy("component").agg(F.count("*").alias("size"))
    large = (
        classes.join(sizes.where("size > 2"), "component").join(sets.select("key", "n"), F.col("node") == F.col("key"))
        .select(F.col("component").alias("grp"), "key", "n", F.col("component").alias("label"))
    )
    counts = _linked_within(large, sets, similarity, _link_counts, "key binary, links long")
    counts = counts.groupBy("key").agg(F.sum("links").alias("links"))

    found = (
        texts.select("key", "id", "n_copies")
        .join(classes, F.col("key") == F.col("node"), "left")
        .join(counts, "key", "left")
        .select(
            "key", "id", "n_copies", label,
            F.coalesce("links", F.when(F.col("component").isNull(), 0).otherwise(1)).alias("n_links"),
        )
    )
    ids = found.groupBy("label").agg(F.min("id").alias("class_id"))
    found = found.join(ids, "label").select("key", "class_id", "n_links", "n_copies")
    return sketches.select("id", "key").join(found, "key").select(F.col("id").alias(id_col), "class_id", "n_links", "n_copies")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents with the smallest id of their class; their columns stay as they are."""
    classes = near_duplicates(docs, id_col, text_col, **options)
    kept = classes.where(F.col(id_col).eqNullSafe(F.col("class_id"))).select(F.col(id_col).alias("_keep")).distinct()
    return docs.join(kept, docs[id_col].eqNullSafe(kept["_keep"]), "left_semi")
