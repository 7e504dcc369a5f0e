"""Absences, sessions and timesheets side by side: built rows, and plain Python over the loaded tables.

The names in the built rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hrstar.functions.names import loose_name_key
from hrstar.operators import history as hi
from hrstar.operators import reports as rp
from hrstar.plans import history_jobs, star_jobs
from hrstar.plans.context import Loaded

ABSENCE = "employee_id long, sdate date, shour string, edate date, ehour string"
WORK = "id_timesheet long, employee_id long, start_date timestamp_ntz, end_date timestamp_ntz"
DAY = dt.date(2025, 3, 10)  # a Monday


def at(clock, days=0):
    return dt.datetime.combine(DAY + dt.timedelta(days), dt.time.fromisoformat(clock))


def absent(start, end, employee=1, days=(0, 0)):
    return employee, DAY + dt.timedelta(days[0]), start, DAY + dt.timedelta(days[1]), end


def test_loose_names(spark):
    names = ["mara ilona tulea", "Mara-Ilona Țulea", " MARA  ILONA Ţulea ", "Mara Ilona Țulea", "Mara Tulea Ilona", "-", None]
    rows = spark.createDataFrame([(n,) for n in names], "name string").select(loose_name_key("name")).collect()
    assert [r[0] for r in rows] == ["mara ilona tulea"] * 4 + ["mara tulea ilona", "", None]
    unmatched = spark.createDataFrame([("absence", n, 3) for n in (names[0], "-", None)], "feed string, name_key string, unmatched_rows long")
    employees = spark.createDataFrame([(4, names[1]), (5, "-"), (6, names[2])], "employee_id long, name string")
    found = sorted(tuple(r) for r in rp.suggest_name_matches(unmatched, employees).collect())
    assert found == [("absence", names[0], 3, 4, names[1]), ("absence", names[0], 3, 6, names[2])]


def test_history_rules_in_order(spark):
    schema = ("hist_id long, employee_id long, name string, location string, dev_id long, data_id long, coord_id long, "
              "start_date timestamp_ntz, end_date timestamp_ntz, current_flag string")
    cases = [
        (None, "A", "X", 1, None, None, "Y"), ("name", "ș" * 51, "X" * 51, 1, 1, 1, "Y"), ("location", "A", "X" * 51, 9, 1, 1, "y"),
        ("current_flag", "A", "X", 9, 1, 1, "y"), ("current_flag", "A", "X", 1, 1, 1, "Y "), ("dev_id", None, None, 9, 9, 1, None),
        ("data_id", "A", "X", 1, 9, 9, "N"), ("coord_id", "A", "X", 1, 1, 9, "N"),
    ]
    rows = [(i, 1, *c[1:6], at("09:00"), None, c[6]) for i, c in enumerate(cases)]
    mentors = [spark.createDataFrame([(1,)], f"{key} long") for key in ("dev_id", "data_id", "coord_id")]
    found = hi.classify_history(spark.createDataFrame(rows, schema), *mentors).orderBy("hist_id").collect()
    assert [r.broken_rule for r in found] == [c[0] for c in cases]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def loaded(spark, data_root, request):
    lo = Loaded(spark, os.path.join(data_root, request.param))
    return lo, lo.fact_absence.collect(), lo.timesheet_unnumbered.collect(), lo.employees.collect()


def spans(fact_absence):
    """Valid absences per employee as pairs of moments."""
    found = defaultdict(set)
    for r in fact_absence:
        ends = []
        for day, clock in ((r.sdate, r.shour), (r.edate, r.ehour)):
            parts = (clock or "").split(":")
            good = len(parts) in (2, 3) and len(parts[0]) in (1, 2) and all(p.isdigit() for p in parts) and all(len(p) == 2 for p in parts[1:])
            if good and int(parts[0]) < 24 and all(int(p) < 60 for p in parts[1:]):
                ends.append(dt.datetime(day.year, day.month, day.day, *map(int, parts)))
        if len(ends) == 2 and ends[0] < ends[1]:
            found[r.employee_id].add(tuple(ends))
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_missed_and_attended_sessions_add_up(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    missed = defaultdict(list)
    for r in star_jobs.missed_sessions(spark, tables).collect():
        missed[r.employee_id].append(r)
    lo = Loaded(spark, tables)
    away, sessions = spans(lo.fact_absence.collect()), {r.session_id: r for r in lo.dim_session.collect()}
    for r in rp.sessions_attended_vs_available(lo.attendance, lo.dim_employee, lo.sessions).collect():
        assert len({m.session_id for m in missed[r.employee_id]}) + r.total_sessions_attended == r.total_sessions_available
        for m in missed.pop(r.employee_id, []):
            held = sessions[m.session_id]
            excuse = any(max(a, held.start_time) < min(b, held.end_time) for a, b in away[m.employee_id])
            assert m.excused == ("YES" if excuse else "NO")
    assert not any(missed.values())


def test_hours_by_coordinator_keep_all_hours(spark, small_dir):
    lo = Loaded(spark, small_dir)
    total = lo.timesheet_unnumbered.select(F.sum(F.timestamp_diff("SECOND", F.col("start_date"), F.col("end_date")))).scalar()
    by_month = history_jobs.hours_by_coordinator_when_worked(spark, small_dir).select(F.sum("total_hours_worked"))
    assert by_month.first()[0] == pytest.approx(spark.range(1).select(total / 3600.0).first()[0])
