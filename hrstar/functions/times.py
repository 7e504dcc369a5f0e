"""Parsing of the feeds' date and clock texts, and duration arithmetic.

Every parser matches the text with a regular expression and builds the value
with ``try_make_timestamp_ntz``.  That is strict (a wrong field count or an
impossible date gives NULL), does not depend on the session time zone, and
stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from hrstar.functions.text import col_of

# Timesheet stamps, day first with a 12-hour clock: 23/12/2024 10:00 AM.
DAY_FIRST_12H = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}) ([AaPp][Mm])\z"
# Calendar dates after the date/clock split, month first: 6/2/2025.
MONTH_FIRST_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"
# Calendar start or end text: a run of digits and slashes, white space, the rest.
DATE_AND_CLOCK = r"(?U)^\s*([0-9/]+)\s+(.+)$"
# Clocks the absence reports accept: H:mm, HH:mm, H:mm:ss or HH:mm:ss.
CLOCK_24H = r"^([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?\z"
CLOCK_12H = r"^([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))? ([AaPp][Mm])\z"


def wall_clock(moment: _dt.datetime) -> Column:
    """A wall-clock literal; going through text keeps it whatever the session time zone is."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def _group(t: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(t, pattern, idx).try_cast("int")


def _parts(t: Column, pattern: str, separator: str) -> Column:
    """Fields of ``t`` split on the regular expression ``separator`` when ``t`` matches ``pattern``."""
    return F.when(t.rlike(pattern), F.split(t, separator, -1))


def _int(parts: Column, i: int) -> Column:
    return F.get(parts, i).try_cast("int")


def _hour_of_12h(hour: Column, meridiem: Column) -> Column:
    """12-hour clock to 0-23, NULL when the hour is outside 1-12."""
    pm = F.upper(meridiem) == F.lit("PM")
    return F.when((hour >= 1) & (hour <= 12), (hour % 12) + F.when(pm, 12).otherwise(0))


def parse_day_first_12h(text: Column | str) -> Column:
    """``dd/MM/yyyy hh:mm AM`` to ``timestamp_ntz``; NULL when it does not parse.

    One match and one split per value: the fields of a matching text are
    exactly the six pieces between ``/``, space and ``:``.
    """
    p = _parts(col_of(text), DAY_FIRST_12H, "[/ :]")
    hour = _hour_of_12h(_int(p, 3), F.get(p, 5))
    return F.try_make_timestamp_ntz(_int(p, 2), _int(p, 1), _int(p, 0), hour, _int(p, 4), F.lit(0))


def parse_month_first_date(text: Column | str) -> Column:
    """``M/d/yyyy`` (one or two digits for month and day) to ``date``; NULL otherwise."""
    p = _parts(col_of(text), MONTH_FIRST_DATE, "/")
    ts = F.try_make_timestamp_ntz(_int(p, 2), _int(p, 0), _int(p, 1), F.lit(0), F.lit(0), F.lit(0))
    return F.to_date(ts)


def split_date_part(text: Column | str) -> Column:
    """Leading digits-and-slashes part of a calendar stamp, NULL when it does not match."""
    t = col_of(text)
    return F.when(t.rlike(DATE_AND_CLOCK), F.regexp_extract(t, DATE_AND_CLOCK, 1))


def split_clock_part(text: Column | str) -> Column:
    """Whatever follows the white space after the date part, unchanged."""
    t = col_of(text)
    return F.when(t.rlike(DATE_AND_CLOCK), F.regexp_extract(t, DATE_AND_CLOCK, 2))


def _pad2(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def normalize_clock(text: Column | str) -> Column:
    """Zero-padded 24-hour ``HH:mm`` for clocks written as h:mm a, h:mm:ss a,
    H:mm or H:mm:ss; seconds are dropped and any other text stays as it is."""
    t = col_of(text)
    h12 = _hour_of_12h(_group(t, CLOCK_12H, 1), F.regexp_extract(t, CLOCK_12H, 4))
    m12 = F.regexp_extract(t, CLOCK_12H, 2)
    s12 = F.coalesce(F.nullif(F.regexp_extract(t, CLOCK_12H, 3), F.lit("")).try_cast("int"), F.lit(0))
    ok12 = t.rlike(CLOCK_12H) & h12.isNotNull() & (m12.try_cast("int") <= 59) & (s12 <= 59)
    p24 = _parts(t, CLOCK_24H, ":")
    h24 = _int(p24, 0)
    s24 = F.coalesce(_int(p24, 2), F.lit(0))
    ok24 = (h24 <= 23) & (_int(p24, 1) <= 59) & (s24 <= 59)
    return (
        F.when(ok12, F.concat(_pad2(h12), F.lit(":"), m12))
        .when(ok24, F.concat(_pad2(h24), F.lit(":"), F.get(p24, 1)))
        .otherwise(t)
    )


def clock_seconds(text: Column | str) -> Column:
    """Seconds after midnight of an ``H:mm[:ss]`` clock; NULL when malformed or out of range."""
    p = _parts(col_of(text), CLOCK_24H, ":")
    h, m, s = _int(p, 0), _int(p, 1), F.coalesce(_int(p, 2), F.lit(0))
    return F.when((h <= 23) & (m <= 59) & (s <= 59), h * 3600 + m * 60 + s)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end comes first)."""
    return F.timestamp_diff("SECOND", col_of(start), col_of(end))


def round_half_even_div(num: Column, den: int) -> Column:
    """``num / den`` for integers, rounded half to even to an integer, exactly."""
    q = F.floor(num / F.lit(den)).cast("long")
    r = num - q * F.lit(den)
    twice = r * 2
    up = (twice > den) | ((twice == den) & (q % 2 != 0))
    return q + F.when(up, 1).otherwise(0)


def round_half_away_div(num: Column, den: int) -> Column:
    """``num / den`` for integers, rounded half away from zero to an integer, exactly."""
    mag = (F.abs(num) * 2 + F.lit(den)) / F.lit(2 * den)
    return F.signum(num).cast("long") * F.floor(mag).cast("long")


def timedelta_text(seconds: Column) -> Column:
    """Render whole seconds as ``H:MM:SS`` after whole days.

    Days are floored, so -17 seconds reads ``-1 day, 23:59:43`` and 90,000
    reads ``1 day, 1:00:00``.
    """
    days = F.floor(seconds / F.lit(86400)).cast("long")
    rest = seconds - days * F.lit(86400)
    clock = F.format_string(
        "%d:%02d:%02d", (rest / 3600).cast("long"), ((rest % 3600) / 60).cast("long"), rest % 60
    )
    day_part = F.format_string(
        "%d %s, ", days, F.when(F.abs(days) == 1, F.lit("day")).otherwise(F.lit("days"))
    )
    return F.when(seconds.isNull(), F.lit(None).cast("string")).when(
        days == 0, clock
    ).otherwise(F.concat(day_part, clock))
