"""Exact top-k inner-product search with an impact-ordered index."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS = 8  # posting segments per dimension in each block
# Rows per block of vectors and of queries: alike, so both sides are copied as often.
INDEX_ROWS = QUERY_ROWS = 65_536

FOUND_SCHEMA = "query_id long, vec_id long, score long"


class ImpactIndex:
    """One block of integer vectors as posting segments by dimension.

    Each dimension lists the block's vectors by their component, cut into
    segments.  For a query, a segment's impact is the most that its dimension
    can add to a score over the dimension's least, so all impacts are at
    least 0, and what a vector gains in dimensions where it has not turned up
    yet is bounded by the impact of the segment whose turn it is.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.most = int(np.unique(ids, return_counts=True)[1].max())  # vectors of one id
        rows = len(ids)
        self.order = np.argsort(vectors, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(vectors.T, self.order, axis=1)
        self.cuts = np.unique(np.linspace(0, rows, min(SEGMENTS, rows) + 1).astype(int))

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the ``k`` best ids but the query's own, each by its best vector."""
        rows = k * self.most  # these and one more hold k + 1 ids
        possible = self._possible(query, rows) if len(self.ids) > 4 * rows + 1 else slice(None)
        ids, scores = self.ids[possible], self.vectors[possible] @ query
        others = ids != query_id
        ids, scores = ids[others], scores[others]
        best = np.lexsort((ids, -scores))
        if self.most > 1:
            best = best[np.sort(np.unique(ids[best], return_index=True)[1])]
        best = best[:k]
        return ids[best], scores[best]

    def _possible(self, query: np.ndarray, k: int) -> np.ndarray | slice:
        """The rows that can still be among the ``k + 1`` best when the search stops."""
        q, rows, dims = query[:, None], len(self.ids), len(query)
        ends = q * self.values[:, [0, -1]]
        base = ends.min(axis=1)
        bits = 62 - dims.bit_length()  # above these, each sum counts its dimensions
        if float((ends.max(axis=1) - base).astype(float).sum()) >= 2.0**bits:
            return slice(None)
        firsts, lasts = self.values[:, self.cuts[:-1]], self.values[:, self.cuts[1:] - 1]
        impacts = np.maximum(q * firsts, q * lasts) - base[:, None]
        turn = np.argsort(-impacts, axis=None, kind="stable")
        sums = np.zeros(rows, np.int64)
        checks = set((len(turn) * np.arange(3, 8) // 8).tolist())
        for step, (d, p) in enumerate(zip(*(x.tolist() for x in np.unravel_index(turn, impacts.shape)))):
            if step in checks:
                known, seen = sums & ((1 << bits) - 1), sums >> bits
                floor = np.partition(known, rows - k - 1)[rows - k - 1]
                left = np.flatnonzero(known + (dims - seen) * impacts[d, p] >= floor)
                if len(left) <= rows // 8:
                    return left
            part = slice(self.cuts[p], self.cuts[p + 1])
            sums[self.order[d, part]] += self.values[d, part] * query[d] + ((1 << bits) - base[d])
        known = sums & ((1 << bits) - 1)
        return np.flatnonzero(known >= np.partition(known, rows - k - 1)[rows - k - 1])


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table.column("vec_id").to_numpy()
    values = table.column("vector").combine_chunks().flatten().to_numpy()
    return ids, values.reshape(len(ids), -1)


def top_k_search(
    vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` vectors with the greatest integer inner product for each query.

    Components become ``floor(scale * x)``.  Vectors are dealt into blocks of
    bounded size, and every block of queries meets every block of the index.
    A search adds up posting segments by descending impact, stops only when
    few vectors can still be among the best, and scores those exactly, so the
    result equals that of a full scan.  Ties go to the smaller id; a query's
    own id is no match.

    Repeated rows count once, among the queries and among the vectors.  An id
    with several different vectors scores by the best pair of them, so every
    query id has one list, and no id is in it twice.

    Vectors that are NULL, empty, or hold NULL or non-finite components take
    no part, nor do NULL ids; vectors of another length than the query's
    cannot match.  Returns ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.
    """
    def whole(table: DataFrame) -> DataFrame:
        x = F.col(vector_col)
        good = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
        return table.where(F.col(id_col).isNotNull() & (F.size(x) > 0) & good).select(
            F.col(id_col).cast("long").alias("vec_id"),
            F.transform(x, lambda v: F.floor(scale * v.cast("double"))).alias("vector"),
            F.size(x).alias("dims"),
        ).distinct()

    index, asked = whole(vectors), whole(queries)
    index_blocks = -(-vectors.count() // INDEX_ROWS) or 1
    query_blocks = -(-queries.count() // QUERY_ROWS) or 1

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row in one of its side's blocks, once for every block of the other side."""
        block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
        return table.withColumn(own, block).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    index = dealt(index, "i", index_blocks, "j", query_blocks)
    asked = dealt(asked, "j", query_blocks, "i", index_blocks)

    def search(block: pa.Table, questions: pa.Table) -> pa.Table:
        found = []
        if len(block) and len(questions):
            searcher = ImpactIndex(*_matrix(block))
            for query_id, query in zip(*_matrix(questions)):
                ids, scores = searcher.search(query_id, query, k)
                found.append((np.full(len(ids), query_id), ids, scores))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    keys = ["dims", "i", "j"]
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        index.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, FOUND_SCHEMA)
        .groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
