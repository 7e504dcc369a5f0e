"""Absence reason classification from a calendar summary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hrstar.functions.text import col_of

# Absence reasons and the summary substrings that select them, in priority
# order: the first reason with a substring of the lower-cased summary wins.
DEFAULT_REASON_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("PROJECT", ("project", "presentation", "master")),
    ("EXAM", ("exam", "test", "school", "university", "examen", "colocviu")),
    ("ANNUAL LEAVE", ("annual leave", "vacanta", "concediu", "vacation", "leave")),
    ("GRADUATION", ("graduation",)),
)
# Reason of a summary that no rule matches, and of a missing summary.
DEFAULT_REASON = "FACULTY"

# The reasons the reports know about.
REASONS = ("EXAM", "FACULTY", "PROJECT", "GRADUATION", "ANNUAL LEAVE")


def classify_reason(
    summary: Column | str,
    rules: Sequence[tuple[str, Sequence[str]]] = DEFAULT_REASON_RULES,
    default: str = DEFAULT_REASON,
) -> Column:
    """Ordered substring rules as one CASE expression over ``lower(summary)``."""
    text = F.lower(col_of(summary))
    expr = None
    for reason, needles in rules:
        hit = None
        for needle in needles:
            test = text.contains(needle)
            hit = test if hit is None else (hit | test)
        expr = F.when(hit, F.lit(reason)) if expr is None else expr.when(hit, F.lit(reason))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))
