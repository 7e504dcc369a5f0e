"""Hard negatives: rows of other labels that score close to an anchor's positives.

Scores are inner products of integer vectors, found by the threshold algorithm:
candidates are listed by each of their components, the lists are read in the
direction that the anchor's sign favours, and every candidate that turns up is
scored exactly.  What no list has shown yet cannot score above the threshold,
the sum of what the lists have come down to.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hrstar.sources.sinks import stage

BLOCK_ROWS = 65_536  # rows of a block of candidates or of anchors
FIRST_DEPTH = 32  # entries of each list that the first step reads


class CandidateLists:
    """Candidates listed by each component in ascending order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable").T.astype(np.int32)
        self.values = np.take_along_axis(vectors.T, self.order, axis=1)

    def search(
        self, anchor: np.ndarray, allowed: np.ndarray, windows: Sequence[tuple[float, float]], k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the ``k`` best allowed candidates in each window of scores.

        Higher scores come first, then smaller ids.  The search ends once the
        threshold lies strictly below each window's kth score, or below all
        of the window where it has fewer, so ties at the end are complete.
        """
        total = len(self.ids)
        rising = anchor >= 0
        places, scores = np.zeros(0, np.int64), np.zeros(0, self.vectors.dtype)
        unseen, depth = allowed.copy(), 0
        while depth < total and unseen.any():
            start, depth = depth, min(total, max(FIRST_DEPTH, 2 * depth))
            turned_up = np.zeros(total, bool)
            turned_up[self.order[rising, total - depth : total - start]] = True
            turned_up[self.order[~rising, start:depth]] = True
            new = np.flatnonzero(turned_up & unseen)
            unseen[new] = False
            places = np.concatenate([places, new])
            scores = np.concatenate([scores, self.vectors[new] @ anchor])
            reached = np.where(rising, self.values[:, total - depth], self.values[:, depth - 1])
            threshold = reached @ anchor
            if all(threshold < self._floor(scores, window, k) for window in windows):
                break
        found = []
        for low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            ids, best = self.ids[places[inside]], scores[inside]
            first = np.lexsort((ids, -best))[:k]
            found.append((ids[first], best[first]))
        return found

    @staticmethod
    def _floor(scores: np.ndarray, window: tuple[float, float], k: int) -> float:
        """The kth best score in the window, or its lower end if it has fewer; an empty window wants none."""
        if window[0] > window[1]:
            return np.inf
        inside = scores[(scores >= window[0]) & (scores <= window[1])]
        return np.partition(inside, len(inside) - k)[len(inside) - k] if len(inside) >= k else window[0]


def _numbers(vectors: pa.ChunkedArray, others: pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Both lists of vectors as matrices, as floats if these hold every score exactly."""
    found = [v.combine_chunks().flatten().to_numpy().reshape(len(v), -1) for v in (vectors, others)]
    most = max(float(np.abs(m.astype(float)).max()) for m in found)
    return (m.astype(float) if most**2 * m.shape[1] < 2**53 else m for m in found)


def _positives(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(block: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if len(block) and len(anchors):
            vectors, questions = _numbers(block["vector"], anchors["vector"])
            ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
            own_labels, own_ids = anchors["label"].to_numpy(), anchors["id"].to_numpy()
            for label in np.unique(own_labels):
                alike = labels == label
                if not alike.any():
                    continue
                lists = CandidateLists(ids[alike], vectors[alike])
                for at in np.flatnonzero(own_labels == label):
                    (best, scores), = lists.search(questions[at], lists.ids != own_ids[at], [(-np.inf, np.inf)], k)
                    found.append((np.full(len(best), own_ids[at]), best, scores))
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    return search


def _negatives(k: int, least: int, most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(block: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if len(block) and len(anchors):
            vectors, questions = _numbers(block["vector"], anchors["vector"])
            lists, labels = CandidateLists(block["id"].to_numpy(), vectors), block["label"].to_numpy()
            rows = zip(questions, *(anchors[c].to_pylist() for c in ("id", "label", "positives")))
            for question, anchor, label, positives in rows:
                scores = [p["positive_score"] for p in positives]
                windows = [(-(-least * s // 100), most * s // 100) for s in scores]
                for positive, (best, reached) in zip(positives, lists.search(question, labels != label, windows, k)):
                    same = (np.full(len(best), v) for v in (anchor, positive["positive_id"], positive["positive_score"]))
                    found.append((*same, best, reached))
        return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return search


def _table(found: list[tuple], names: list[str]) -> pa.Table:
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * len(names)
    return pa.table(columns, names)


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
    scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """The best-scoring rows of other labels within reach of each anchor's positives.

    Components become ``floor(scale * x)``.  An anchor's positives are its
    ``positives`` best-scoring other rows of the same label.  For each of them,
    the negatives are the ``negatives`` best rows of other labels with a score
    from ``least`` to ``most`` percent of the positive's; a positive below 0
    has none.  Ties go to the smaller id, and there are fewer rows where the
    data has no more.

    Rows are dealt into blocks, and every block of anchors meets every block of
    candidates in a task of its own, once for the positives and once for the
    negatives; each task returns its best rows only, so the result is exact.

    Rows take no part if their id, label or vector is NULL, if the vector is
    empty or holds NULL or non-finite components, or if its length differs
    from the anchor's.  An id counts once, by the least of its rows.  Returns
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    spark = vectors.sparkSession

    def whole(table: DataFrame) -> DataFrame:
        x = F.col(vector_col)
        good = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
        kept = table.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(x) > 0) & good)
        row = F.struct(
            F.col(label_col).cast("long").alias("label"),
            F.transform(x, lambda v: F.floor(scale * v.cast("double"))).alias("vector"))
        return kept.groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(row).alias("row")).select(
            "id", "row.*", F.size("row.vector").alias("dims"))

    candidates, _ = stage(whole(vectors), spark, "negative-candidates")
    asked, _ = stage(whole(anchors), spark, "negative-anchors")
    blocks, asked_blocks = (-(-t.count() // BLOCK_ROWS) or 1 for t in (candidates, asked))

    def dealt(table: DataFrame, own: str, number: int, other: str, others: int) -> DataFrame:
        """Each row in one of its side's blocks, once for every block of the other side."""
        block = F.pmod(F.xxhash64("id"), F.lit(number)).cast("int")
        return table.withColumn(own, block).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def meet(questions: DataFrame, search: Callable, schema: str) -> DataFrame:
        keys = ["dims", "i", "j"]
        left = dealt(candidates, "i", blocks, "j", asked_blocks).groupBy(*keys)
        right = dealt(questions, "j", asked_blocks, "i", blocks).groupBy(*keys)
        return left.cogroup(right).applyInArrow(search, schema)

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    pairs = (
        meet(asked, _positives(positives), "anchor_id long, positive_id long, positive_score long")
        .withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= positives)
        .groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    )
    questions, _ = stage(asked.join(pairs, asked["id"] == pairs["anchor_id"]).drop("anchor_id"), spark, "negative-positives")

    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = meet(
        questions, _negatives(negatives, least, most),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
