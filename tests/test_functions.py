"""Column functions against plain Python versions of the same rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hrstar.functions import reasons, text, times
from hrstar.sources.participants import parse_participants


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("value,expected", [
    ("23/12/2024 10:00 AM", dt.datetime(2024, 12, 23, 10, 0)),
    ("23/12/2024 12:05 AM", dt.datetime(2024, 12, 23, 0, 5)),
    ("23/12/2024 12:05 pm", dt.datetime(2024, 12, 23, 12, 5)),
    ("01/02/2025 01:30 PM", dt.datetime(2025, 2, 1, 13, 30)),
    ("30/02/2025 10:00 AM", None),     # no such day
    ("23/12/2024 13:00 PM", None),     # hour outside 1-12
    ("23/12/2024 00:00 AM", None),
    ("3/12/2024 10:00 AM", None),      # day must have two digits
    ("23/12/2024 10:00", None),
    ("", None),
    (None, None),
])
def test_parse_day_first_12h(spark, value, expected):
    assert one(spark, times.parse_day_first_12h("v"), value) == expected


@pytest.mark.parametrize("value,expected", [
    ("6/4/25, 10:46:06 AM", dt.datetime(2025, 6, 4, 10, 46, 6)),
    ("12/31/24, 11:59:59 PM", dt.datetime(2024, 12, 31, 23, 59, 59)),
    ("6/4/25, 12:00:00 AM", dt.datetime(2025, 6, 4, 0, 0, 0)),
    ("6/4/25, 10:46:60 AM", None),
    ("13/4/25, 10:46:06 AM", None),
    ("6/4/2025, 10:46:06 AM", None),
    ("6/4/25 10:46:06 AM", None),
    ("6/4/25, 10:46:06 AM\n", None),
    (None, None),
])
def test_meeting_times(spark, value, expected):
    files = spark.createDataFrame([("a.csv", b"")], "path string, content binary")
    rows = [["First Join"], [value]]
    found = parse_participants(files, ".csv", lambda raw: (rows, None), empty_times=True).first()
    assert (found.participants[0].first_join if found.participants else None) == expected
    assert (found.failure == "bad_time") == (value is not None and expected is None)


@pytest.mark.parametrize("value,expected", [
    ("6/2/2025", dt.date(2025, 6, 2)),
    ("12/31/2024", dt.date(2024, 12, 31)),
    ("2/30/2025", None),
    ("06/02/25", None),
    ("x", None),
])
def test_parse_month_first_date(spark, value, expected):
    assert one(spark, times.parse_month_first_date("v"), value) == expected


@pytest.mark.parametrize("value,expected", [
    ("9:05 AM", "09:05"),
    ("12:30 AM", "00:30"),
    ("12:30 PM", "12:30"),
    ("1:15:40 pm", "13:15"),
    ("7:05", "07:05"),
    ("17:45:10", "17:45"),
    ("24:00", "24:00"),          # out of range stays as written
    ("13:00 PM", "13:00 PM"),
    ("noon", "noon"),
])
def test_normalize_clock(spark, value, expected):
    assert one(spark, times.normalize_clock("v"), value) == expected


@pytest.mark.parametrize("value,expected", [
    ("7:05", 7 * 3600 + 5 * 60),
    ("23:59:59", 86399),
    ("24:00", None),
    ("7:60", None),
    ("7.05", None),
])
def test_clock_seconds(spark, value, expected):
    assert one(spark, times.clock_seconds("v"), value) == expected


def _py_timedelta_text(seconds: int) -> str:
    return str(dt.timedelta(seconds=seconds))


@pytest.mark.parametrize("seconds", [0, 59, 3600, 86399, 86400, 90000, 172800 + 5, -1, -17, -86400, -90061])
def test_timedelta_text_matches_python(spark, seconds):
    assert one(spark, times.timedelta_text(F.col("v")), seconds, "v long") == _py_timedelta_text(seconds)


@pytest.mark.parametrize("num,den", [(15, 10), (25, 10), (-15, 10), (-25, 10), (7, 3), (-7, 3), (0, 6), (9, 6), (3, 6)])
def test_rounding_helpers(spark, num, den):
    from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
    even = int((Decimal(num) / Decimal(den)).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))
    away = int((Decimal(num) / Decimal(den)).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    assert one(spark, times.round_half_even_div(F.col("v"), den), num, "v long") == even
    assert one(spark, times.round_half_away_div(F.col("v"), den), num, "v long") == away


def _py_reason(summary):
    low = (summary or "").lower()
    for reason, needles in reasons.DEFAULT_REASON_RULES:
        if any(n in low for n in needles):
            return reason
    return reasons.DEFAULT_REASON


@pytest.mark.parametrize("summary", [
    "Exam session", "Project presentation", "CONCEDIU", "annual leave", "Graduation day",
    "test of project", "Leave for exam", "faculty", "", None, "Școală", "master thesis",
])
def test_classify_reason_matches_rules(spark, summary):
    assert one(spark, reasons.classify_reason("v"), summary) == _py_reason(summary)


def test_text_helpers(spark):
    rows = [("  Ana Pop\t",), ("  ",), (None,), ("ĂȘ",)]
    df = spark.createDataFrame(rows, "v string").select(
        text.strip_unicode("v").alias("s"), text.blank_to_null(text.strip_unicode("v")).alias("b"),
        text.name_key("v").alias("k"), text.too_wide("v", 3).alias("w"))
    got = [tuple(r) for r in df.collect()]
    assert got == [
        ("Ana Pop", "Ana Pop", "  ana pop\t", True),
        ("", None, "", False),
        (None, None, None, False),
        ("ĂȘ", "ĂȘ", "ăș", True),
    ]
