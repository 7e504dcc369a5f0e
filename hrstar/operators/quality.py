"""Table-rule checks over the raw tables: orphan references and duplicate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def foreign_key_orphans(relations: Sequence[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Non-NULL child values missing from the parent column, per relation.

    ``relations`` holds ``(name, child, column, parent, parent_column)``.  Each
    child is counted per value first (map-side combined), so the anti join
    carries one row per distinct value.
    """
    parts = []
    for name, child, column, parent, parent_column in relations:
        counts = child.where(F.col(column).isNotNull()).groupBy(
            F.col(column).cast("long").alias("orphan_value")).agg(F.count(F.lit(1)).alias("row_count"))
        keys = parent.select(F.col(parent_column).cast("long").alias("orphan_value"))
        parts.append(counts.join(keys, "orphan_value", "left_anti").select(
            F.lit(name).alias("relation"), "orphan_value", "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(keyed: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """Key values that are NULL (in any part) or occur in more than one row.

    ``key_value`` joins the parts as decimal text with ``|``, NULL as empty.
    """
    parts = []
    for name, df, keys in keyed:
        counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
        any_null = F.lit(False)
        for k in keys:
            any_null = any_null | F.col(k).isNull()
        text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
        parts.append(counts.where(any_null | (F.col("copies") > 1)).select(
            F.lit(name).alias("table_name"), text.alias("key_value"), "copies"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
