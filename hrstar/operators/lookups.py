"""Existence flags against lookup tables, as joins Spark can plan freely."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flag_exists(df: DataFrame, keys: Sequence[str], ref: DataFrame,
                ref_keys: Sequence[str], flag: str) -> DataFrame:
    """Add boolean ``flag``: do the row's ``keys`` occur in ``ref``'s ``ref_keys``?

    A NULL key never matches.  The lookup side is reduced to its distinct
    keys first, so a repeated lookup row never multiplies ``df``; Spark
    broadcasts it when its statistics prove it small and shuffles otherwise.
    """
    renamed = [f"__ref_{i}" for i in range(len(keys))]
    distinct_ref = (ref.select(*[F.col(r).alias(n) for r, n in zip(ref_keys, renamed)])
                    .distinct().withColumn(flag, F.lit(True)))
    cond = [df[k] == distinct_ref[n] for k, n in zip(keys, renamed)]
    out = df.join(distinct_ref, cond, "left")
    return out.drop(*renamed).withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
