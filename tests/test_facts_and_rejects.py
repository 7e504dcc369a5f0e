"""Facts, attendance lists, the overview and rejected rows, on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from hrstar.operators import absences as ab
from hrstar.operators import reports as rp
from hrstar.operators import roster as ro
from hrstar.operators import star
from hrstar.operators import timesheets as ts

EMPLOYEES = [(3, "Cat Dinu", "B1", None), (2, "Bob Ion", "B2", None), (1, "Ana Pop", "B1", "Coord")]


def at(hour, minute=0, second=0, day=2):
    return dt.datetime(2025, 6, day, hour, minute, second)


@pytest.fixture(scope="module")
def dim_emp(spark):
    return spark.createDataFrame(EMPLOYEES, "employee_id long, name string, location string, coordinator_name string")


@pytest.fixture(scope="module")
def attendance(spark):
    stays = [
        ("ana pop ", at(9), at(9, 30, 59), "ETL_Session1"), ("Bob Ion", at(9, day=3), at(10, day=3), "ETL_Session2"),
        ("Guest", at(8), at(12), "ETL_Session1"), (" GUEST", at(8), at(9), "ETL_Session1"),
        ("Ana Pop", at(9, day=3), at(10, day=3), "ETL_Session9"), ("Bob Ion", at(9), at(10), "notes"),
        (None, at(9), at(10), "ETL_Session1"),
    ]
    return spark.createDataFrame(stays, "name string, first_join timestamp_ntz, last_leave timestamp_ntz, source_file string")


def test_fact_attendance(attendance, dim_emp):
    rows = star.fact_attendance(attendance, dim_emp, star.dim_session(attendance)).collect()
    assert sorted(tuple(r) for r in rows) == [
        (1, 1, at(9), at(9, 30, 59), 30), (2, 2, at(9, day=3), at(10, day=3), 60)]


def test_attendance_without_session_or_employee(attendance, dim_emp):
    rows = star.attendance_rows_without_session(attendance, star.dim_session(attendance)).collect()
    assert sorted(tuple(r) for r in rows) == [
        ("Ana Pop", at(9, day=3), "ETL_Session9", "Session9"), ("Bob Ion", at(9), "notes", None)]
    names = {r.name_key: r.attendance_rows for r in rp.unmatched_names(attendance, dim_emp, "attendance_rows").collect()}
    assert names == {"guest": 2, None: 1}


def test_session_matrix_is_in_order_of_employees(attendance, dim_emp):
    rows = rp.session_attendance_matrix(attendance, dim_emp, star.dim_session(attendance), (("ETL", 2), ("SQL", 1)))
    assert rows.columns == ["employee_name", "etl_session1", "etl_session2", "sql_session1"]
    assert [tuple(r) for r in rows.collect()] == [("Ana Pop", "YES", "NO", "NO"), ("Bob Ion", "NO", "YES", "NO")]


def test_overview_keeps_employees_without_facts(spark, attendance, dim_emp):
    attended = rp.sessions_attended(attendance, dim_emp, star.dim_session(attendance))
    absent = spark.createDataFrame([(1, 8.0)], "employee_id long, total_hours_absent double")
    worked = spark.createDataFrame([(2, 40.0)], "employee_id long, total_hours_worked double")
    rows = rp.employee_overview(dim_emp, attended, absent, worked).collect()
    assert sorted(tuple(r) for r in rows) == [
        (1, "Ana Pop", "B1", "Coord", 1, 8.0, None), (2, "Bob Ion", "B2", None, 1, None, 40.0),
        (3, "Cat Dinu", "B1", None, None, None, None)]


def test_absence_load_counts_add_up(spark):
    day, other = "6/2/2025", "6/3/2025"
    rows = [
        ("Ana Pop", "EXAM", day, "09:00", other, "10:00", "Cluj"),
        ("Ana Pop", "EXAM", "2025-06-02", "09:00", other, "10:00", "Cluj"),
        ("Bob Ion", "EXAM", day, "09:00", None, "10:00", "Cluj"),
        ("Cat Dinu", "EXAM", day, "09:00", other, "10:00:00.000", "Cluj"),
    ]
    classified = ab.classify_absence_load(spark.createDataFrame(rows, ab.CLEAN_ABSENCE_COLUMNS))
    assert [tuple(r) for r in ab.loaded_absences(classified).collect()] == [
        ("Ana Pop", "EXAM", dt.date(2025, 6, 2), "09:00", dt.date(2025, 6, 3), "10:00", "Cluj")]
    rejects = sorted((r.name, r.status, r.reject_reason) for r in ab.absence_rejects(classified).collect())
    assert rejects == [
        ("Ana Pop", "skipped", "sdate is not a M/d/yyyy date"), ("Bob Ion", "skipped", "edate is not a M/d/yyyy date"),
        ("Cat Dinu", "failed", "ehour over 10 bytes")]
    assert tuple(ab.load_counts(classified, "absence").first()) == ("absence", 4, 1, 1, 2)


def test_roster_rejects(spark):
    staff = spark.createDataFrame(
        [(1, "Ana Pop", "B1", 1, 1, 1), (2, "Bob Ion", None, None, None, None), (3, None, "B1", 9, 1, 1),
         (4, "é" * 51, "B1", 1, 1, 1), (5, "Cat Dinu", "x" * 51, 1, 1, 1), (6, "Dan Rus", "B1", 9, 9, 9),
         (7, "Eva Lup", "B1", 1, 9, 9), (8, "Fim Rad", "B1", 1, 1, 9)],
        "employee_id long, name string, location string, dev_id long, data_id long, coord_id long")
    lookups = [spark.createDataFrame([(1, "x")], f"{key} long, name string") for key in ("dev_id", "data_id", "coord_id")]
    classified = ro.classify_roster(staff, *lookups)
    assert sorted(r.employee_id for r in ro.accepted_employees(classified).collect()) == [1, 2]
    assert {r.employee_id: r.reject_reason for r in ro.roster_rejects(classified).collect()} == {
        3: "name is NULL", 4: "name over 100 bytes", 5: "location over 50 bytes", 6: "dev_id not in dev_mentors",
        7: "data_id not in data_mentors", 8: "coord_id not in coordinators"}
    assert tuple(ro.roster_counts(classified).first()) == ("roster", 8, 2, 6, 0)


def test_timesheet_rejects_name_the_first_broken_rule(spark):
    ten, noon = "23/12/2024 10:00 AM", "23/12/2024 12:00 PM"
    lines = [
        (1, 1, 1, 1, "B1", ten, noon), (2, 1, 1, 1, "B1", noon, ten), (3, 1, 1, 1, "B1", ten, "24/12/2024 12:00 PM"),
        (4, 1, 1, 1, "B1", "21/12/2024 10:00 AM", "21/12/2024 12:00 PM"), (5, 1, 1, 2, "B1", ten, noon),
        (6, 9, 1, 1, "B1", ten, noon), (7, 1, 9, 1, "B1", ten, noon), (8, 1, 1, 9, "B1", ten, noon),
        (9, 1, 1, 1, "B1 floor two", ten, noon), (10, 1, 1, 1, "B1", None, noon), (11, 9, 9, 9, "B1", ten, "noon"),
    ]
    rows = spark.createDataFrame(
        [("a.csv", n, e, p, t, place, "DEV", start, end, None) for n, e, p, t, place, start, end in lines],
        "sheet_file string, line_no int, employee_id long, project_id long, task_id long, location string, "
        "work_type string, start_text string, end_text string, created_at timestamp_ntz")
    employees, projects, tasks = (spark.createDataFrame([(1,), (2,)], f"{key} long") for key in ("employee_id", "project_id", "task_id"))
    pairs = spark.createDataFrame([(1, 1), (9, 1), (1, 9)], "project_id long, task_id long")
    classified = ts.classify_timesheets(rows, employees, projects, tasks, pairs, at(12))
    loaded = ts.loaded_lines(classified).collect()
    assert [(r.line_no, r.created_at, r.start_date, r.week_number) for r in loaded] == [
        (1, at(12), dt.datetime(2024, 12, 23, 10), 52)]
    assert {r.line_no: r.reject_reason for r in ts.timesheet_rejects(classified).collect()} == {
        2: "start after end", 3: "start and end on different dates", 4: "start on a weekend",
        5: "project and task not an allowed pair", 6: "employee_id NULL or not in employees",
        7: "project_id NULL or not in projects", 8: "task_id NULL or not in tasks", 9: "location over 10 bytes",
        10: "start or end missing", 11: "start or end does not parse"}
    assert tuple(ts.timesheet_counts(classified).first()) == ("timesheet", 11, 1, 8, 2)
