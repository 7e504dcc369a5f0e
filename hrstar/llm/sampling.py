"""Bounded samples of rows for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, most: int, id_col: str, by: str | None = None) -> DataFrame:
    """About ``most`` rows, of each value of ``by`` if given; all of them if there are fewer.

    Rows are chosen by a hash of their id, so reruns agree.
    """
    share = (F.xxhash64(F.col(id_col), F.lit(5)).bitwiseAND(F.lit(2**31 - 1))) / float(2**31)
    if by is None:
        return rows.where(share < most / max(rows.count(), 1))
    counts = {r[0]: r[1] for r in rows.groupBy(by).count().collect() if r[0] is not None}
    keep = F.lit(False)
    for value, count in counts.items():
        keep = keep | ((F.col(by) == F.lit(value)) & (share < most / count))
    return rows.where(keep)
