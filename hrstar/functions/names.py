"""A loose key for names that are written with and without accents, hyphens and extra spaces."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from hrstar.functions.text import col_of


@cache
def _plain_letters() -> tuple[str, str]:
    """Letters that Unicode takes apart into one letter and marks, and those letters, in the same order."""
    accented, plain = [], []
    for code in range(0xC0, sys.maxunicode + 1):
        parts = unicodedata.normalize("NFD", chr(code))
        if len(parts) > 1 and all(unicodedata.category(mark)[0] == "M" for mark in parts[1:]):
            accented.append(chr(code))
            plain.append(parts[0])
    return "".join(accented), "".join(plain)


def loose_name_key(c: Column | str) -> Column:
    """The name without case, accents and other marks, with one space for hyphens and white space."""
    letters = F.regexp_replace(F.translate(F.lower(col_of(c)), *_plain_letters()), r"\p{M}+", "")
    return F.trim(F.regexp_replace(letters, r"(?U)[\s-]+", " "))
