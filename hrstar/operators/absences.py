"""Calendar absences: clean the city exports, merge them and stage the load."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrstar.functions.reasons import DEFAULT_REASON, DEFAULT_REASON_RULES, classify_reason
from hrstar.functions.text import blank_to_null, strip_unicode, too_wide
from hrstar.functions.times import (
    normalize_clock,
    parse_month_first_date,
    split_clock_part,
    split_date_part,
)

CLEAN_ABSENCE_COLUMNS = ["name", "reason", "sdate", "shour", "edate", "ehour", "city"]


@dataclass(frozen=True)
class CityProfile:
    """How one city's calendar export is read."""

    city: str
    start_column: str
    end_column: str
    normalize_clocks: bool


# Export profiles: which columns hold the start and end, and whether the
# 12-hour clocks are normalised to 24-hour HH:mm.
DEFAULT_PROFILES: tuple[CityProfile, ...] = (
    CityProfile("Bucuresti", "dtstart", "dtend", True),
    CityProfile("Cluj", "sdate", "edtate", False),
    CityProfile("Pitesti", "dtstart", "dtend", False),
)


def _by_city(profiles: Sequence[CityProfile], attr: str):
    expr = None
    for p in profiles:
        value = F.col(getattr(p, attr))
        cond = F.col("city") == F.lit(p.city)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    problem = F.concat(F.lit("no export profile for city "), F.coalesce("city", F.lit("NULL")))
    return expr.otherwise(F.raise_error(problem))


def clean_calendar_exports(
    calendar_rows: DataFrame,
    profiles: Sequence[CityProfile] = DEFAULT_PROFILES,
    rules=DEFAULT_REASON_RULES,
    default_reason: str = DEFAULT_REASON,
) -> DataFrame:
    """One clean absence row per exported event and listed attendee.

    Events with no attendee are dropped; the summary picks the reason; the
    start and end texts split into date and clock parts; the profiled cities
    normalise their clocks; and the attendee list explodes on ``;`` into
    stripped names, empty tokens and repeats included.  All profiles are read
    in a single scan with per-city CASE expressions, so no shuffle happens.
    A city without a profile is an error that names it.
    """
    normalizing = [p.city for p in profiles if p.normalize_clocks]
    start = _by_city(profiles, "start_column")
    end = _by_city(profiles, "end_column")

    rows = calendar_rows.where(F.col("attendee").isNotNull())
    texts = rows.select(
        "attendee", "city",
        classify_reason("summary", rules, default_reason).alias("reason"),
        start.alias("_start"), end.alias("_end"),
    )
    parts = texts.select(
        "attendee", "city", "reason",
        split_date_part("_start").alias("sdate"), split_clock_part("_start").alias("_shour"),
        split_date_part("_end").alias("edate"), split_clock_part("_end").alias("_ehour"),
    )
    norm = F.col("city").isin(normalizing) if normalizing else F.lit(False)
    clocks = parts.select(
        "attendee", "city", "reason", "sdate", "edate",
        F.when(norm, normalize_clock("_shour")).otherwise(F.col("_shour")).alias("shour"),
        F.when(norm, normalize_clock("_ehour")).otherwise(F.col("_ehour")).alias("ehour"),
    )
    return clocks.select(
        F.explode(F.split(F.col("attendee"), ";", -1)).alias("_token"),
        "reason", "sdate", "shour", "edate", "ehour", "city",
    ).select(strip_unicode("_token").alias("name"), *CLEAN_ABSENCE_COLUMNS[1:])


def merge_absences(*cleaned: DataFrame) -> DataFrame:
    """Bag union of per-city clean outputs (no de-duplication)."""
    out = cleaned[0]
    for df in cleaned[1:]:
        out = out.unionByName(df)
    return out


# Column widths of the absence table, in UTF-8 bytes, in checking order.
ABSENCE_WIDTHS = (("name", 100), ("reason", 30), ("shour", 10), ("ehour", 10), ("city", 50))


def classify_absence_load(merged: DataFrame) -> DataFrame:
    """Stage merged clean absences for the absence table.

    Adds the typed, staged values (``_name`` ... ``_city``), a ``status`` of
    NULL (loaded), ``skipped`` (a date does not parse) or ``failed`` (a value
    is wider than its column), and the first ``reject_reason``.
    """
    staged = {
        "_name": blank_to_null("name"),
        "_reason": blank_to_null("reason"),
        "_sdate": parse_month_first_date("sdate"),
        "_shour": blank_to_null(strip_unicode("shour")),
        "_edate": parse_month_first_date("edate"),
        "_ehour": blank_to_null(strip_unicode("ehour")),
        "_city": blank_to_null("city"),
    }
    # Unfolding a list of one gives each value once a row; tests on plain columns would repeat the parsing.
    values = F.struct(*[v.alias(k) for k, v in staged.items()])
    df = merged.select(*CLEAN_ABSENCE_COLUMNS, F.inline_outer(F.array(values)))
    reason = (F.when(F.col("_sdate").isNull(), F.lit("sdate is not a M/d/yyyy date"))
              .when(F.col("_edate").isNull(), F.lit("edate is not a M/d/yyyy date")))
    for column, width in ABSENCE_WIDTHS:
        reason = reason.when(too_wide(f"_{column}", width), F.lit(f"{column} over {width} bytes"))
    skipped = F.col("_sdate").isNull() | F.col("_edate").isNull()
    return df.withColumn("reject_reason", reason).withColumn(
        "status",
        F.when(skipped, F.lit("skipped")).when(F.col("reject_reason").isNotNull(), F.lit("failed")),
    )


def loaded_absences(classified: DataFrame) -> DataFrame:
    """Rows of the absence table: ``name, reason, sdate, shour, edate, ehour, city``."""
    return classified.where(F.col("status").isNull()).select(
        *[F.col(f"_{c}").alias(c) for c in CLEAN_ABSENCE_COLUMNS]
    )


def absence_rejects(classified: DataFrame) -> DataFrame:
    """Merged clean rows that were not loaded, as text, with status and reason."""
    return classified.where(F.col("status").isNotNull()).select(
        *CLEAN_ABSENCE_COLUMNS, "status", "reject_reason"
    )


def status_counts() -> list[Column]:
    """Aggregates over classified rows: how many there are, and what became of them."""
    return [
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(F.col("status").isNull()).alias("loaded"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
    ]


def load_counts(classified: DataFrame, load: str) -> DataFrame:
    """One row: input rows and how many were loaded, failed and skipped."""
    return classified.agg(*status_counts()).select(F.lit(load).alias("load"), "*")
