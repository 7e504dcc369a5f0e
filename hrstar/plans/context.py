"""The loaded tables of one data folder, built lazily and shared by the jobs."""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hrstar.operators import absences as ab
from hrstar.operators import attendance as at
from hrstar.operators import roster as ro
from hrstar.operators import star
from hrstar.operators import timesheets as ts
from hrstar.sources.tables import Tables
from hrstar.sources.workbooks import parse_meeting_workbooks

# Load time stamped on rows a run loads, and given to timesheet lines that
# carry no submission time.  Jobs take it as an argument so reruns agree.
DEFAULT_AS_OF = _dt.datetime(2026, 1, 1, 0, 0, 0)


class Loaded:
    """Lazy plans for the loaded tables, dimensions and facts of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF):
        self.spark = spark
        self.t = Tables(spark, data_dir)
        self.as_of = as_of

    # roster
    @cached_property
    def roster_classified(self) -> DataFrame:
        t = self.t
        return ro.classify_roster(t.staff, t.dev_mentors, t.data_mentors, t.coordinators)

    @cached_property
    def employees(self) -> DataFrame:
        return ro.accepted_employees(self.roster_classified)

    @cached_property
    def dim_employee(self) -> DataFrame:
        t = self.t
        return star.dim_employee(self.employees, t.coordinators, t.dev_mentors, t.data_mentors)

    # absences
    @cached_property
    def clean_absences(self) -> DataFrame:
        return ab.clean_calendar_exports(self.t.calendar_rows)

    @cached_property
    def absence_classified(self) -> DataFrame:
        return ab.classify_absence_load(ab.merge_absences(self.clean_absences))

    @cached_property
    def absence(self) -> DataFrame:
        return ab.loaded_absences(self.absence_classified)

    @cached_property
    def fact_absence(self) -> DataFrame:
        return star.fact_absence(self.absence, self.employees)

    # attendance
    @cached_property
    def meeting_files(self) -> DataFrame:
        return at.parse_meeting_reports(self.t.meeting_reports)

    @cached_property
    def meeting_workbooks(self) -> DataFrame:
        return parse_meeting_workbooks(self.t.meeting_workbooks)

    @cached_property
    def clean_attendance(self) -> DataFrame:
        return at.clean_meeting_reports(self.meeting_files)

    @cached_property
    def attendance_classified(self) -> DataFrame:
        return at.classify_attendance_load(self.clean_attendance, self.as_of)

    @cached_property
    def attendance(self) -> DataFrame:
        return at.loaded_attendance(self.attendance_classified)

    @cached_property
    def sessions(self) -> DataFrame:
        """Sessions by discipline and name, which is all that most reports need."""
        return star.named_sessions(self.attendance)

    @cached_property
    def dim_session(self) -> DataFrame:
        return star.dim_session(self.attendance)

    # timesheets
    @cached_property
    def timesheet_classified(self) -> DataFrame:
        t = self.t
        return ts.classify_timesheets(t.timesheet_rows, self.employees, t.projects, t.tasks,
                                      t.project_tasks, self.as_of)

    @cached_property
    def timesheet_unnumbered(self) -> DataFrame:
        """Loaded timesheet lines without ``id_timesheet``: enough for every report."""
        return ts.loaded_lines(self.timesheet_classified)
