"""Overlapping timesheets, partial attendance, months of absence and repeated lines, on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from hrstar.operators import reports as rp
from hrstar.operators import star
from hrstar.operators import timesheets as ts

EMPLOYEES = [(1, "Ana Pop", "B1", "Coord", None, None), (2, "Bob Ion", "B2", None, None, None)]


@pytest.fixture(scope="module")
def dim_emp(spark):
    return spark.createDataFrame(EMPLOYEES, "employee_id long, name string, location string, coordinator_name string, "
                                            "dev_mentor_name string, data_mentor_name string")


def at(hour, minute=0, second=0, day=2):
    return dt.datetime(2025, 6, day, hour, minute, second)


def test_timesheet_overlaps(spark):
    rows = [
        (1, 1, at(9), at(17)), (2, 1, at(16), at(18)), (3, 1, at(18), at(19)), (4, 1, at(10), at(11)),
        (5, 1, at(12), at(12)), (6, 2, at(9), at(17)), (7, 1, at(9, day=3), at(10, day=3)), (8, 1, at(9, day=3), at(10, day=3)),
    ]
    table = spark.createDataFrame([(i, e, 1, 1, s, t) for i, e, s, t in rows],
                                  "id_timesheet long, employee_id long, project_id long, task_id long, "
                                  "start_date timestamp_ntz, end_date timestamp_ntz")
    found = {r.id_timesheet: (r.hours_worked, r.double_booked_hours) for r in rp.timesheet_overlaps(table).collect()}
    assert found == {1: (8.0, 0.0), 2: (2.0, 1.0), 4: (1.0, 1.0), 7: (1.0, 0.0), 8: (1.0, 1.0)}


def test_attendance_minutes(spark, dim_emp):
    stays = [
        ("ana pop ", at(9), at(9, 30), "ETL_Session1"), ("Ana Pop", at(9, 20), at(10, 0, 30), "ETL_Session1"),
        ("Ana Pop", at(11), at(10), "ETL_Session1"), ("Bob Ion", at(9, 30), at(9), "ETL_Session1"),
        ("Bob Ion", at(9, day=3), at(10, day=3), "ETL_Session2"), ("Bob Ion", at(9, day=3), at(10, day=3), "ETL_Session9"),
        ("Guest", at(8), at(12), "ETL_Session1"),
    ]
    attendance = spark.createDataFrame(stays, "name string, first_join timestamp_ntz, last_leave timestamp_ntz, source_file string")
    rows = rp.attendance_minutes_by_session(attendance, dim_emp, star.dim_session(attendance)).collect()
    assert [(r.employee_id, r.session_id, r.session_name, r.minutes_attended, r.session_minutes) for r in rows] == [
        (1, 1, "Session1", 60.5, 240.0), (2, 1, "Session1", 0.0, 240.0), (2, 2, "Session2", 60.0, 60.0)]


def test_sessions_are_numbered_over_disciplines(spark):
    stays = [("x", at(9, day=d), at(10, day=d), f) for d, f in
             ((5, "SQL_Session1"), (4, "SQL_Session2"), (9, "ETL_Session1"), (3, "ETL_Session1"), (3, "notes"))]
    attendance = spark.createDataFrame(stays, "name string, first_join timestamp_ntz, last_leave timestamp_ntz, source_file string")
    found = sorted((r.session_id, r.discipline, r.session_date.day, r.session_name) for r in star.dim_session(attendance).collect())
    assert found == [(1, "ETL", 3, "Session1"), (2, "ETL", 9, "Session2"), (3, "SQL", 4, "Session1"),
                     (4, "SQL", 5, "Session2"), (5, None, 3, "Session1")]


def test_absence_months(spark, dim_emp):
    def day(month, number, year=2025):
        return dt.date(year, month, number)

    rows = [
        ("Ana Pop", "ANNUAL LEAVE", day(6, 29), "0:00", day(7, 3), "0:00"),
        ("Ana Pop", "EXAM", day(12, 31), "12:00", day(3, 1, 2026), "00:00"),
        ("Bob Ion", "EXAM", day(7, 1), "06:00", day(6, 30), "18:00"),
        ("Bob Ion", "EXAM", day(8, 1), None, day(8, 2), "18:00"), ("Bob Ion", "EXAM", day(8, 1), "25:00", day(8, 2), "18:00"),
    ]
    absence = spark.createDataFrame(rows, "name string, reason string, sdate date, shour string, edate date, ehour string")
    found = [(r.employee_id, r.reason, r.month, r.total_hours_absent) for r in rp.absence_hours_by_month(absence, dim_emp).collect()]
    assert found == [
        (1, "ANNUAL LEAVE", day(6, 1), 16.0), (1, "ANNUAL LEAVE", day(7, 1), 16.0),
        (1, "EXAM", day(12, 1), 12.0), (1, "EXAM", day(1, 1, 2026), 744.0), (1, "EXAM", day(2, 1, 2026), 672.0),
        (2, "EXAM", day(6, 1), -6.0), (2, "EXAM", day(7, 1), -6.0),
    ]


def test_repeated_lines(spark):
    line = ("a.csv", 2, 1, at(9), at(11), at(20))
    lines = ts.lines_by_source(spark.createDataFrame(
        [line, line, line, ("a.csv", 3, 1, at(9), at(11), at(20))],
        "sheet_file string, line_no int, employee_id long, start_date timestamp_ntz, end_date timestamp_ntz, created_at timestamp_ntz"))
    assert lines.count() == 2
    assert [tuple(r) for r in ts.resubmissions(lines).collect()] == [("a.csv", 2, 1, 2, 4.0)]
    assert ts.repeated_lines(lines).count() == 2
