"""Attendance jobs: clean meeting reports, load them, and report sessions attended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrstar.operators import attendance as at
from hrstar.operators import reports as rp
from hrstar.operators import star
from hrstar.plans.context import Loaded
from hrstar.session import output_dir
from hrstar.sources.csv_files import write_clean_csv
from hrstar.sources.sinks import full_refresh, remove_own_folder, stage
from hrstar.sources.workbooks import workbook_rows


def write_clean_reports(spark: SparkSession, data_dir: str, files: DataFrame, name: str) -> tuple[DataFrame, str]:
    """The clean rows of parsed reports, and the folder of their CSV outputs.

    Each valid report has one output, ``Processed_<stem>``, kept apart by the
    report's folder and format, even if no participant is left in it.  The
    failed reports are listed beside the outputs.
    """
    files, _ = stage(files, spark, f"parsed-{name}")
    target = output_dir(spark, data_dir, "clean", name)
    full_refresh(at.meeting_report_failures(files), target + "_failed", spark)
    path = F.col("path")
    outputs = {"folder": at.report_folder(path), "format": F.regexp_extract(path, r"[^.]*$", 0),
               "output": at.clean_output_name(path)}
    valid = files.where(F.col("failure").isNull()).select(*[v.alias(k) for k, v in outputs.items()])
    clean = at.clean_meeting_reports(files)
    return clean, write_clean_csv(clean, target, outputs, valid)


def clean_meeting_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participant rows of every valid ``.csv`` report, organizers dropped, also written as clean outputs."""
    return write_clean_reports(spark, data_dir, Loaded(spark, data_dir).meeting_files, "meeting-reports")[0]


def clean_meeting_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same for reports delivered as workbooks."""
    return write_clean_reports(spark, data_dir, Loaded(spark, data_dir).meeting_workbooks, "meeting-workbooks")[0]


def read_meeting_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every participant row of the meeting workbooks as text, with its place in its sheet."""
    return workbook_rows(Loaded(spark, data_dir).t.meeting_workbooks)


def meeting_report_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return at.meeting_report_failures(Loaded(spark, data_dir).meeting_files)


def meeting_workbook_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return at.meeting_report_failures(Loaded(spark, data_dir).meeting_workbooks)


def write_attendance_load(spark: SparkSession, classified: DataFrame, target: str) -> dict:
    """Write what a load accepts as the new attendance table, and the rejected rows and counts beside it."""
    staged, path = stage(classified, spark, "attendance-load")
    out = {
        "attendance": full_refresh(at.loaded_attendance(staged), target, spark),
        "rejects": full_refresh(at.attendance_rejects(staged), target + "_rejects", spark),
        "counts": full_refresh(at.attendance_counts(staged), target + "_counts", spark),
    }
    remove_own_folder(spark, path)
    return out


def run_attendance_load(spark: SparkSession, data_dir: str, target: str | None = None) -> dict:
    """Full refresh of the attendance staging table, rejects kept apart, counts."""
    target = target or output_dir(spark, data_dir, "tables", "attendance")
    return write_attendance_load(spark, Loaded(spark, data_dir).attendance_classified, target)


def load_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_attendance_load(spark, data_dir)["attendance"]


def load_all_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """One attendance table from the reports of both formats, as a full refresh.

    Also writes one clean output per report, the failed reports, the
    rejected rows and the counts.
    """
    lo = Loaded(spark, data_dir)
    clean, _ = write_clean_reports(spark, data_dir, lo.meeting_files.unionByName(lo.meeting_workbooks), "all-meetings")
    target = output_dir(spark, data_dir, "tables", "all_attendance")
    return write_attendance_load(spark, at.classify_attendance_load(clean, lo.as_of), target)["attendance"]


def dim_session(spark: SparkSession, data_dir: str) -> DataFrame:
    return Loaded(spark, data_dir).dim_session


def fact_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    lo = Loaded(spark, data_dir)
    return star.fact_attendance(lo.attendance, lo.dim_employee, lo.dim_session)


def sessions_attended(spark: SparkSession, data_dir: str) -> DataFrame:
    lo = Loaded(spark, data_dir)
    return rp.sessions_attended(lo.attendance, lo.dim_employee, lo.sessions)


def sessions_attended_vs_available(spark: SparkSession, data_dir: str) -> DataFrame:
    lo = Loaded(spark, data_dir)
    return rp.sessions_attended_vs_available(lo.attendance, lo.dim_employee, lo.sessions)


def session_attendance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    lo = Loaded(spark, data_dir)
    return rp.session_attendance_matrix(lo.attendance, lo.dim_employee, lo.sessions)


def attendance_by_discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    lo = Loaded(spark, data_dir)
    return rp.attendance_by_discipline(lo.attendance, lo.dim_employee, lo.sessions)


def unmatched_attendance_names(spark: SparkSession, data_dir: str) -> DataFrame:
    lo = Loaded(spark, data_dir)
    return rp.unmatched_names(lo.attendance, lo.employees, "attendance_rows")


def attendance_rows_without_session(spark: SparkSession, data_dir: str) -> DataFrame:
    lo = Loaded(spark, data_dir)
    return star.attendance_rows_without_session(lo.attendance, lo.sessions)


def attendance_minutes_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes each employee spent in each session beside the session's length."""
    lo = Loaded(spark, data_dir)
    return rp.attendance_minutes_by_session(lo.attendance, lo.dim_employee, lo.dim_session)
