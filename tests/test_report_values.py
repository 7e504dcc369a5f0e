"""Values and order of the absence and timesheet reports on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from hrstar.operators import reports as rp

EMPLOYEES = [
    (2, "Bob Ion ", "ELM", "Cora", None, None), (1, "Ana Pop", "OAK", "Cora", None, None),
    (3, "ana pop", "ELM", None, None, None), (None, "Dan", None, None, None, None),
]


@pytest.fixture(scope="module")
def dim_emp(spark):
    return spark.createDataFrame(
        EMPLOYEES, "employee_id long, name string, location string, coordinator_name string, dev_mentor_name string, data_mentor_name string")


@pytest.fixture(scope="module")
def absence(spark):
    june = [dt.date(2025, 6, day) for day in range(1, 31)]
    rows = [
        ("ANA POP", "EXAM", june[22], "9:00", june[22], "13:20"), ("ana pop", "EXAM", june[23], "09:00:00", june[23], "09:00:30"),
        (" Ana Pop", "ANNUAL LEAVE", june[29], "00:00", dt.date(2025, 7, 3), "12:00"),
        ("Bob Ion", "PROJECT", june[24], "10:00", june[24], "08:30"), ("Bob Ion", "PROJECT", june[24], None, june[25], None),
        ("Dan", "FACULTY", june[0], "noon", june[1], "10:00"), ("Nobody", "EXAM", june[25], "09:00", june[25], "10:00"),
    ]
    return spark.createDataFrame(rows, "name string, reason string, sdate date, shour string, edate date, ehour string")


def found(report):
    return [tuple(r) for r in report.collect()]


def test_hours_by_reason(absence, dim_emp):
    # 3.5 days of leave at 8 hours; 4 h 20 min and 30 s of exams; an end before its start counts negative.
    assert found(rp.absence_hours_by_reason(absence, dim_emp)) == [
        (1, "Ana Pop", "Cora", "ANNUAL LEAVE", 28.0), (1, "Ana Pop", "Cora", "EXAM", 4.34), (2, "Bob Ion ", "Cora", "PROJECT", -1.5),
        (3, "ana pop", None, "ANNUAL LEAVE", 28.0), (3, "ana pop", None, "EXAM", 4.34),
    ]


def test_hours_total(absence, dim_emp):
    assert found(rp.absence_hours_total(absence, dim_emp)) == [
        (1, "Ana Pop", "Cora", 88.34), (2, "Bob Ion ", "Cora", 22.5), (3, "ana pop", None, 88.34), (None, "Dan", None, None)]


def test_hours_by_month(absence, dim_emp):
    months = [r for r in found(rp.absence_hours_by_month(absence, dim_emp)) if r[0] == 1]
    june, july = dt.date(2025, 6, 1), dt.date(2025, 7, 1)
    assert months == [(1, "Ana Pop", "Cora", "ANNUAL LEAVE", june, 8.0), (1, "Ana Pop", "Cora", "ANNUAL LEAVE", july, 20.0),
                      (1, "Ana Pop", "Cora", "EXAM", june, 4.34)]


def test_reason_flags(absence, dim_emp):
    # Only absences that start from 24 to 30 June count.
    ana = ("YES", "NO", "NO", "NO", "YES")
    assert found(rp.absence_reason_flags(absence, dim_emp)) == [
        ("Ana Pop", *ana), ("Bob Ion ", "NO", "NO", "YES", "NO", "NO"), ("ana pop", *ana)]


@pytest.mark.parametrize("by, want", [
    ("employee", [(1, "Ana Pop", 14.0), (2, "Bob Ion ", 0.5)]),
    ("project", [(1, "Ana Pop", 10, "First", 12.0), (1, "Ana Pop", 20, None, 2.0), (2, "Bob Ion ", 10, "First", 0.5)]),
    ("task", [(1, "Ana Pop", 1, "Plan", 6.0), (1, "Ana Pop", 2, "Build", 8.0), (2, "Bob Ion ", 1, "Plan", 0.5)]),
    ("work_type", [(1, "Ana Pop", "home", 2.0), (1, "Ana Pop", "office", 4.0), (1, "Ana Pop", None, 8.0), (2, "Bob Ion ", "home", 0.5)]),
    ("location", [(1, "Ana Pop", "ELM", 8.0), (1, "Ana Pop", "OAK", 4.0), (1, "Ana Pop", None, 2.0), (2, "Bob Ion ", "ELM", 0.5)]),
    ("week", [(1, "Ana Pop", 2, 12.0), (1, "Ana Pop", 10, 2.0), (2, "Bob Ion ", 2, 0.5)]),
])
def test_worked_hours_and_days(spark, dim_emp, by, want):
    def row(employee, project, task, work_type, location, week, minutes):
        start = dt.datetime(2025, 1, 7, 9)
        return employee, project, task, work_type, location, week, start, start + dt.timedelta(minutes=minutes)

    rows = [row(2, 10, 1, "home", "ELM", 2, 30), row(1, 10, 1, "office", "OAK", 2, 240), row(1, 20, 1, "home", None, 10, 120),
            row(1, 10, 2, None, "ELM", 2, 240), row(1, 10, 2, None, "ELM", 2, 240)]
    timesheet = spark.createDataFrame(
        rows, "employee_id long, project_id long, task_id long, work_type string, location string, week_number int, "
              "start_date timestamp_ntz, end_date timestamp_ntz")
    projects = spark.createDataFrame([(10, "First"), (20, None)], "project_id long, description string")
    tasks = spark.createDataFrame([(1, "Plan"), (2, "Build")], "task_id long, description string")
    worked = rp.worked_seconds(timesheet)
    assert found(rp.timesheet_totals(worked, dim_emp, projects, tasks, by, "hours")) == want
    assert found(rp.timesheet_totals(rp.summed_seconds(worked), dim_emp, projects, tasks, by, "days")) == [
        (*r[:-1], r[-1] / 8) for r in want]
