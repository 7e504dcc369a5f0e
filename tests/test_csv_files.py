"""Clean outputs and CSV deliveries: every value comes back, and no output is missing.

The names, notes and times in them are made up for the test.
"""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os
import tempfile

import pytest
from hrstar.plans.context import Loaded
from hrstar.plans.timesheet_jobs import add_timesheets

TEXTS = ['Ana "Ani" Pop, jr', " lead", "trail ", "two\nlines", "two\r\nlines", '"', '""', "\\", '\\"', "#x", "ș;ț\t", "", None]
COLUMNS = {"n": "long", "text": "string", "at": "timestamp_ntz"}


def python_rows(path):
    for file in glob.glob(f"{path}/**/part-*", recursive=True):
        with open(file, newline="", encoding="utf-8") as lines:
            yield file, list(csv.reader(lines))


def test_a_second_delivery_adds_only_new_lines(spark, small_dir):
    table = tempfile.mkdtemp(prefix="sheets-") + "/table"
    half = Loaded(spark, small_dir)
    half.t.timesheet_rows = half.t.timesheet_rows.where("line_no % 2 = 0")
    columns = "id_timesheet long, sheet_file string, line_no int"
    spark.createDataFrame([(500, "kept.csv", 1)], columns).write.parquet(f"{table}/load=0")
    first = add_timesheets(half, table)
    both = add_timesheets(Loaded(spark, small_dir), table)
    again = add_timesheets(Loaded(spark, small_dir), table)
    assert again["added"].count() == 0
    for run in (first, both, again):
        c = run["counts"].first()
        assert c.loaded == run["added"].count() and c.loaded + c.failed + c.skipped == c.input_rows
        assert run["rejects"].count() == c.failed + c.skipped
    rows = spark.read.parquet(table).select("id_timesheet", "sheet_file", "line_no").collect()
    want = Loaded(spark, small_dir).timesheet_unnumbered.select("sheet_file", "line_no").distinct().count()
    assert len({r.id_timesheet for r in rows}) == len({r[1:] for r in rows}) == len(rows) == want + 1
    assert min(r.id_timesheet for r in rows) == 500
