"""Text helpers built from Spark's JVM string functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (the White_Space property), as a
# Python ``str.strip()`` removes it.
_EDGE_WHITE_SPACE = r"(?U)^\s+|\s+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Remove Unicode white space at both ends (tabs and no-break spaces too)."""
    return F.regexp_replace(col_of(c), _EDGE_WHITE_SPACE, "")


def blank_to_null(c: Column | str) -> Column:
    """An empty string becomes NULL, as the tables store blanks."""
    return F.nullif(col_of(c), F.lit(""))


def name_key(c: Column | str) -> Column:
    """Join key for names: spaces trimmed at both ends, Unicode lower case.

    ``trim`` removes the space character only, so tabs, hyphens, doubled
    inner spaces and accents must match exactly.
    """
    return F.lower(F.trim(col_of(c)))


def too_wide(c: Column | str, max_bytes: int) -> Column:
    """True when the UTF-8 encoding of a non-NULL value exceeds ``max_bytes``."""
    return F.coalesce(F.octet_length(col_of(c)) > F.lit(max_bytes), F.lit(False))
