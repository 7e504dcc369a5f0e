"""Whole-run jobs: build the star schema, refresh every report, audit the loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrstar.operators import absences as ab
from hrstar.operators import attendance as at
from hrstar.operators import presence
from hrstar.operators import reports as rp
from hrstar.operators import roster as ro
from hrstar.operators import star
from hrstar.operators import timesheets as ts
from hrstar.plans import absence_jobs, attendance_jobs, roster_jobs, timesheet_jobs
from hrstar.plans.context import Loaded
from hrstar.session import output_dir
from hrstar.sources.sinks import full_refresh, remove_own_folder, run_together, stage


def _row_counts(tables: dict[str, DataFrame], label: str) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias(label), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_star_schema(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> dict:
    """Run every load, then write the eight star tables from the loaded tables.

    The four loads are independent and run together; so do the tables that
    need only loaded tables, and then the two facts that also need the
    written employee and session dimensions.
    """
    target_dir = target_dir or output_dir(spark, data_dir, "star")
    loads = run_together({
        "roster": lambda: roster_jobs.run_roster_import(spark, data_dir),
        "absence": lambda: absence_jobs.run_absence_load(spark, data_dir)["absence"],
        "attendance": lambda: attendance_jobs.run_attendance_load(spark, data_dir)["attendance"],
        "timesheet": lambda: timesheet_jobs.run_timesheet_import(spark, data_dir)["timesheet"],
    })
    roster, absence = loads["roster"], loads["absence"]
    attendance, timesheet = loads["attendance"], loads["timesheet"]
    t = Loaded(spark, data_dir).t
    employees = roster["employees"]

    def write(name, df):
        return full_refresh(df, f"{target_dir}/{name}", spark)

    first = run_together({
        "dim_employee": lambda: write("dim_employee", star.dim_employee(
            employees, roster["coordinators"], roster["dev_mentors"], roster["data_mentors"])),
        "dim_session": lambda: write("dim_session", star.dim_session(attendance)),
        "fact_absence": lambda: write("fact_absence", star.fact_absence(absence, employees)),
        "dim_project": lambda: write("dim_project", star.dim_project(t.projects)),
        "dim_task": lambda: write("dim_task", star.dim_task(t.tasks)),
        "dim_date": lambda: write("dim_date", star.dim_date(timesheet)),
    })
    dim_emp, dim_ses = first["dim_employee"], first["dim_session"]
    facts = run_together({
        "fact_attendance": lambda: write("fact_attendance",
                                         star.fact_attendance(attendance, dim_emp, dim_ses)),
        "fact_timesheet": lambda: write("fact_timesheet",
                                        star.fact_timesheet(timesheet, dim_emp, t.projects, t.tasks)),
    })
    order = ["dim_employee", "dim_session", "fact_attendance", "fact_absence", "dim_project",
             "dim_task", "dim_date", "fact_timesheet"]
    merged = {**first, **facts}
    tables = {name: merged[name] for name in order}
    return {"tables": tables, "absence": absence, "attendance": attendance,
            "timesheet": timesheet, "employees": employees, "projects": t.projects, "tasks": t.tasks}


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the eight written star tables."""
    return _row_counts(run_star_schema(spark, data_dir)["tables"], "table_name")


def run_reports(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> dict:
    """Build the star schema once, then write all nineteen reports from it."""
    target_dir = target_dir or output_dir(spark, data_dir, "reports")
    built = run_star_schema(spark, data_dir)
    tb = built["tables"]
    dim_emp, sessions = tb["dim_employee"], tb["dim_session"]
    absence, attendance, timesheet = built["absence"], built["attendance"], built["timesheet"]
    projects, tasks = built["projects"], built["tasks"]
    # One pass over the timesheets serves all twelve totals.
    worked, worked_path = stage(rp.summed_seconds(rp.worked_seconds(timesheet)), spark, "worked-seconds")
    reports = {
        "sessions_attended": rp.sessions_attended(attendance, dim_emp, sessions),
        "sessions_attended_vs_available": rp.sessions_attended_vs_available(attendance, dim_emp, sessions),
        "absence_hours_by_reason": rp.absence_hours_by_reason(absence, dim_emp),
        "absence_hours_total": rp.absence_hours_total(absence, dim_emp),
        "absence_reason_flags": rp.absence_reason_flags(absence, dim_emp),
        "session_attendance_matrix": rp.session_attendance_matrix(attendance, dim_emp, sessions),
        "attendance_by_discipline": rp.attendance_by_discipline(attendance, dim_emp, sessions),
    }
    for measure in ("days", "hours"):
        for by in ("employee", "project", "task", "work_type", "location", "week"):
            reports[f"{measure}_by_{by}"] = rp.timesheet_totals(
                worked, dim_emp, projects, tasks, by, measure)
    written = run_together({
        name: (lambda name=name, df=df: full_refresh(df, f"{target_dir}/{name}", spark))
        for name, df in reports.items()})
    remove_own_folder(spark, worked_path)
    return {name: written[name] for name in reports}


def refresh_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the nineteen written reports."""
    return _row_counts(run_reports(spark, data_dir), "report_name")


def employee_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee: sessions attended, hours absent and hours worked."""
    lo = Loaded(spark, data_dir)
    attended = rp.sessions_attended(lo.attendance, lo.dim_employee, lo.sessions)
    absent = rp.absence_hours_total(lo.absence, lo.dim_employee)
    worked = rp.timesheet_totals(rp.worked_seconds(lo.timesheet_unnumbered), lo.dim_employee, lo.t.projects,
                                 lo.t.tasks, "employee", "hours")
    return rp.employee_overview(lo.dim_employee, attended, absent, worked)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded, failed and skipped rows of each load, from the classified inputs."""
    lo = Loaded(spark, data_dir)
    return (
        ab.load_counts(lo.absence_classified, "absence")
        .unionByName(at.attendance_counts(lo.attendance_classified))
        .unionByName(ts.timesheet_counts(lo.timesheet_classified))
        .unionByName(ro.roster_counts(lo.roster_classified))
    )


def _absences(lo: Loaded) -> DataFrame:
    """The absences of employees, written once: tests on their times would else repeat the cleaning."""
    return stage(lo.fact_absence, lo.spark, "fact-absence")[0]


def work_during_absence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timesheet rows that claim work while the calendar has the employee absent."""
    lo = Loaded(spark, data_dir)
    return presence.work_during_absence(ts.number_timesheets(lo.timesheet_unnumbered), _absences(lo))


def missed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that participating employees missed, and whether an absence excuses it."""
    lo = Loaded(spark, data_dir)
    attendance, _ = stage(lo.attendance, spark, "attendance")
    sessions, _ = stage(star.dim_session(attendance), spark, "sessions")
    return presence.missed_sessions(attendance, lo.dim_employee, sessions, _absences(lo))


def missing_timesheet_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken runs of weeks for which an employee has no loaded timesheet row."""
    lo = Loaded(spark, data_dir)
    return presence.missing_timesheet_weeks(lo.timesheet_unnumbered, lo.employees)


def daily_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many employees of each location worked, were absent, or left no record, by weekday."""
    lo = Loaded(spark, data_dir)
    return presence.daily_staffing(lo.timesheet_unnumbered, _absences(lo), lo.employees)


def suggest_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whom the unmatched names of absences and attendance may mean."""
    lo = Loaded(spark, data_dir)
    feeds = [rp.unmatched_names(rows, lo.employees, "unmatched_rows").select(F.lit(feed).alias("feed"), "*")
             for feed, rows in (("absence", lo.absence), ("attendance", lo.attendance))]
    return rp.suggest_name_matches(feeds[0].unionByName(feeds[1]), lo.employees)
