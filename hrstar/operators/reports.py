"""The absence, attendance and time-worked reports.

Every report aggregates its fact rows by the fact's own key (a name key or
an employee id) before it attaches employee names.  Partial aggregation then
collapses hot keys on the map side, and the joins that follow carry one row
per group instead of one per fact row.  Because each dimension has one row
per key, attaching it after the aggregation gives the same rows as joining
first.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hrstar.functions.names import loose_name_key
from hrstar.functions.text import name_key
from hrstar.functions.times import clock_seconds, round_half_away_div, seconds_between
from hrstar.operators.star import attendance_session_keys, employee_keys


def covered_earlier(start: str, end: str, keys: Sequence[str], order: Sequence[str]) -> Column:
    """Seconds of a row's time that rows before it cover, among rows alike in ``keys``.

    ``order`` begins with the start, so what earlier rows cover of a row
    reaches from its start to the latest of their ends.
    """
    before = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    covered = seconds_between(F.col(start), F.least(F.max(end).over(before), F.col(end)))
    return F.when(F.max(end).over(before) > F.col(start), covered).otherwise(0)


# ---------------------------------------------------------------- absences

# Clocks the reason report accepts: 1-2 hour digits, optional seconds.
LENIENT_CLOCK = r"^[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?$"
# The stricter HH:MM:SS form, kept as an option.
STRICT_CLOCK = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Hours per elapsed day of absence: annual leave counts a working day.
ANNUAL_LEAVE_HOURS_PER_DAY = 8
OTHER_HOURS_PER_DAY = 24


def _with_absence_seconds(absence: DataFrame, null_clock_is_midnight: bool,
                          keep: Sequence[str] = ()) -> DataFrame:
    """Add ``_k`` (name key) and ``_secs``: (edate at ehour) - (sdate at shour)."""
    def clock(c):
        secs = clock_seconds(c)
        return F.when(F.col(c).isNull(), F.lit(0)).otherwise(secs) if null_clock_is_midnight else secs

    clocks = absence.select(
        name_key("name").alias("_k"), "reason", *keep,
        F.datediff("edate", "sdate").cast("long").alias("_days"),
        clock("shour").alias("_s"), clock("ehour").alias("_e"),
    )
    return clocks.select("_k", "reason", *keep, (F.col("_days") * 86400 + F.col("_e") - F.col("_s")).alias("_secs"))


def _hundredths_to_hours(hundredths: F.Column) -> F.Column:
    return (hundredths / F.lit(100.0)).cast("double")


def absence_hours_by_reason(absence: DataFrame, dim_emp: DataFrame,
                            strict_clock: bool = False) -> DataFrame:
    """Hours absent per employee and reason: annual leave 8 hours per elapsed
    day, every other reason 24, rounded half away from zero to 2 places."""
    pattern = STRICT_CLOCK if strict_clock else LENIENT_CLOCK
    # The clock test is a conditional aggregate, not a filter: Spark would
    # push a filter down into the calendar scan and recompute the cleaning.
    kept = F.coalesce(F.col("shour").rlike(pattern) & F.col("ehour").rlike(pattern), F.lit(False))
    weight = F.when(F.col("reason") == "ANNUAL LEAVE", ANNUAL_LEAVE_HOURS_PER_DAY).otherwise(
        OTHER_HOURS_PER_DAY)
    rows = _with_absence_seconds(absence.withColumn("_kept", kept), False, ["_kept"]).select(
        "_k", "reason", "_kept", F.when(F.col("_kept"), F.col("_secs") * weight).alias("_w"))
    per_key = (rows.groupBy("_k", "reason")
               .agg(F.sum("_w").alias("_w"), F.count_if("_kept").alias("_n"))
               .where(F.col("_n") > 0))
    hours = _hundredths_to_hours(round_half_away_div(F.col("_w") * 100, 86400))
    return (
        per_key.join(employee_keys(dim_emp), "_k")
        .select("employee_id", "employee_name", "coordinator_name", "reason",
                hours.alias("total_hours_absent"))
        .orderBy(F.col("employee_id").asc_nulls_last(), F.col("reason").asc_nulls_last())
    )


def absence_hours_total(absence: DataFrame, dim_emp: DataFrame) -> DataFrame:
    """Hours absent per employee over every reason at 24 hours per elapsed day.

    A NULL clock counts as midnight; a malformed one makes its row NULL.
    """
    per_key = _with_absence_seconds(absence, True).groupBy("_k").agg(F.sum("_secs").alias("_s"))
    hours = _hundredths_to_hours(round_half_away_div(F.col("_s") * 100, 3600))
    return (
        per_key.join(employee_keys(dim_emp), "_k")
        .select("employee_id", "employee_name", "coordinator_name",
                hours.alias("total_hours_absent"))
        .orderBy(F.col("employee_id").asc_nulls_last())
    )


def absence_hours_by_month(absence: DataFrame, dim_emp: DataFrame) -> DataFrame:
    """Hours absent per employee, reason and month, absences cut where a month begins.

    Clocks and weights are those of ``absence_hours_by_reason``.  An absence
    that ends before it starts counts as negative; months that an absence
    only touches have no row.
    """
    def seconds(date):
        return F.datediff(date, F.lit(_dt.date(1970, 1, 1))).cast("long") * 86400

    weight = F.when(F.col("reason") == "ANNUAL LEAVE", ANNUAL_LEAVE_HOURS_PER_DAY).otherwise(OTHER_HOURS_PER_DAY)
    times = absence.select(
        name_key("name").alias("_k"), "reason", "sdate", "edate",
        (seconds("sdate") + clock_seconds("shour")).alias("_begins"), (seconds("edate") + clock_seconds("ehour")).alias("_ends"),
    )
    spans = times.select(
        "_k", "reason", F.least("_begins", "_ends").alias("_from"), F.greatest("_begins", "_ends").alias("_to"),
        F.when(F.col("_ends") < F.col("_begins"), -weight).otherwise(weight).alias("_weight"),
        F.when((F.col("_begins") + F.col("_ends")).isNotNull(), F.sequence(
            F.trunc(F.least("sdate", "edate"), "MM"), F.trunc(F.greatest("sdate", "edate"), "MM"),
            F.expr("INTERVAL 1 MONTH"))).alias("_months"),
    )
    # The month and its piece are tested in an aggregate, not a filter: Spark
    # would push a filter below the cleaning and repeat it.
    piece = F.least("_to", seconds(F.add_months("month", 1))) - F.greatest("_from", seconds(F.col("month")))
    per_key = (
        spans.select("*", F.explode_outer("_months").alias("month"))
        .groupBy("_k", "reason", "month")
        .agg(F.sum(F.when(piece > 0, piece * F.col("_weight"))).alias("_w")).where(F.col("_w").isNotNull())
    )
    return (
        per_key.join(employee_keys(dim_emp), "_k")
        .select("employee_id", "employee_name", "coordinator_name", "reason", "month",
                _hundredths_to_hours(round_half_away_div(F.col("_w") * 100, 86400)).alias("total_hours_absent"))
        .orderBy(F.col("employee_id").asc_nulls_last(), F.col("reason").asc_nulls_last(), "month")
    )


# Reason flags, in output order.
REASON_FLAGS = (
    ("had_exam", "EXAM"), ("had_faculty", "FACULTY"), ("had_project", "PROJECT"),
    ("had_graduation", "GRADUATION"), ("had_annual_leave", "ANNUAL LEAVE"),
)
# Default window of absence start dates for the flags report.
FLAGS_START = _dt.date(2025, 6, 24)
FLAGS_END = _dt.date(2025, 6, 30)


def absence_reason_flags(absence: DataFrame, dim_emp: DataFrame,
                         start: _dt.date = FLAGS_START, end: _dt.date = FLAGS_END) -> DataFrame:
    """YES/NO per reason for employees with an absence starting in [start, end]."""
    # A conditional aggregate rather than a filter, for the reason given above.
    in_range = F.coalesce(F.col("sdate").between(F.lit(start), F.lit(end)), F.lit(False))
    per_key = (absence.groupBy(name_key("name").alias("_k"))
               .agg(F.count_if(in_range).alias("_n"),
                    *[F.max(in_range & (F.col("reason") == F.lit(r))).alias(f) for f, r in REASON_FLAGS])
               .where(F.col("_n") > 0))
    yes_no = [F.when(F.col(f), F.lit("YES")).otherwise(F.lit("NO")).alias(f) for f, _ in REASON_FLAGS]
    return (
        per_key.join(employee_keys(dim_emp), "_k")
        .orderBy(F.col("employee_id").asc_nulls_last())
        .select("employee_name", *yes_no)
    )


def unmatched_names(rows: DataFrame, employees: DataFrame, count_name: str) -> DataFrame:
    """Name keys of ``rows`` that match no employee, with how many rows carry each."""
    per_key = rows.groupBy(name_key("name").alias("name_key")).agg(
        F.count(F.lit(1)).alias(count_name))
    known = employees.select(name_key("name").alias("name_key"))
    return per_key.join(known, "name_key", "left_anti")


def suggest_name_matches(unmatched: DataFrame, employees: DataFrame) -> DataFrame:
    """Employees whose names differ from an unmatched one only in accents, hyphens or spacing.

    ``unmatched`` has ``feed``, ``name_key`` and ``unmatched_rows``.  Names of
    which nothing is left match no one.
    """
    loose = unmatched.withColumn("_loose", loose_name_key("name_key")).where("_loose != ''")
    known = employees.select("employee_id", F.col("name").alias("employee_name"), loose_name_key("name").alias("_loose"))
    return loose.join(known, "_loose").select("feed", "name_key", "unmatched_rows", "employee_id", "employee_name")


# ---------------------------------------------------------------- attendance


def _rows_by_session(attendance: DataFrame, sessions: DataFrame) -> DataFrame:
    """Attendance rows (``_rows``) for each name key and session that exists.

    Rows are counted by what their file names say before they meet the sessions.
    """
    per_key = attendance_session_keys(attendance).groupBy("_k", "_discipline", "_file_session").agg(
        F.count(F.lit(1)).alias("_rows"))
    known = sessions.select(F.col("discipline").alias("_discipline"), F.col("session_name").alias("_file_session"))
    return per_key.join(known, ["_discipline", "_file_session"])


def _per_employee(per_key: DataFrame, dim_emp: DataFrame) -> DataFrame:
    return per_key.join(employee_keys(dim_emp), "_k")


def sessions_attended(attendance: DataFrame, dim_emp: DataFrame, sessions: DataFrame) -> DataFrame:
    """Distinct sessions attended per employee, with location and coordinator."""
    per_key = _rows_by_session(attendance, sessions).groupBy("_k").agg(
        F.count(F.lit(1)).alias("total_sessions_attended"))
    return (
        _per_employee(per_key, dim_emp)
        .select("employee_id", "employee_name", "location", "coordinator_name",
                "total_sessions_attended")
        .orderBy(F.col("employee_id").asc_nulls_last())
    )


def sessions_attended_vs_available(attendance: DataFrame, dim_emp: DataFrame,
                                   sessions: DataFrame) -> DataFrame:
    """``sessions_attended`` beside the number of sessions that exist."""
    available = sessions.select(F.count(F.lit(1))).scalar()
    return sessions_attended(attendance, dim_emp, sessions).withColumn(
        "total_sessions_available", available.cast("long"))


# The fifteen named sessions of the programme: discipline and session count.
PROGRAMME_SESSIONS = (
    ("ETL", 3), ("PLSQL", 7), ("RDBMS", 2), ("SDLC", 1), ("DataModeling", 1),
    ("SoftwareArchitecture", 1),
)
# The six disciplines of the per-discipline counts.
DISCIPLINES = tuple(d for d, _ in PROGRAMME_SESSIONS)


def session_attendance_matrix(attendance: DataFrame, dim_emp: DataFrame, sessions: DataFrame,
                              programme: Sequence[tuple[str, int]] = PROGRAMME_SESSIONS) -> DataFrame:
    """YES/NO per employee for each named session of the programme."""
    cols = [(d, n, f"{d.lower()}_session{n}") for d, count in programme for n in range(1, count + 1)]
    per_key = _rows_by_session(attendance, sessions).groupBy("_k").agg(*[
        F.max((F.col("_discipline") == F.lit(d)) & (F.col("_file_session") == F.lit(f"Session{n}")))
        .alias(name) for d, n, name in cols])
    yes_no = [F.when(F.col(name), F.lit("YES")).otherwise(F.lit("NO")).alias(name)
              for _, _, name in cols]
    return (
        _per_employee(per_key, dim_emp)
        .orderBy(F.col("employee_id").asc_nulls_last())
        .select("employee_name", *yes_no)
    )


def attendance_by_discipline(attendance: DataFrame, dim_emp: DataFrame, sessions: DataFrame,
                             disciplines: Sequence[str] = DISCIPLINES) -> DataFrame:
    """Matched attendance rows per employee name and discipline (namesakes merge)."""
    per_key = _rows_by_session(attendance, sessions).groupBy("_k").agg(*[
        F.sum(F.when(F.col("_discipline") == F.lit(d), F.col("_rows")).otherwise(0)).alias(d.lower())
        for d in disciplines])
    return (
        _per_employee(per_key, dim_emp)
        .groupBy("employee_name")
        .agg(*[F.sum(d.lower()).cast("long").alias(d.lower()) for d in disciplines])
    )


def attendance_minutes_by_session(attendance: DataFrame, dim_emp: DataFrame, sessions: DataFrame) -> DataFrame:
    """Minutes each employee spent in each session, beside the session's length.

    Stays that overlap count once, gaps do not count, and a stay that ends
    before it starts counts nothing.
    """
    keys = ["_k", "_discipline", "_file_session"]
    stays = attendance_session_keys(attendance).select(
        *keys, "first_join", F.greatest("first_join", "last_leave").alias("left"))
    secs = seconds_between("first_join", "left") - covered_earlier("first_join", "left", keys, ["first_join", "left"])
    per_key = stays.withColumn("_secs", secs).groupBy(*keys).agg(F.sum("_secs").alias("_secs"))
    known = sessions.withColumns({"_discipline": F.col("discipline"), "_file_session": F.col("session_name")})
    return (
        _per_employee(per_key.join(known, keys[1:]), dim_emp)
        .select("employee_id", "employee_name", "session_id", "discipline", "session_name", "session_date",
                (F.col("_secs") / F.lit(60.0)).alias("minutes_attended"),
                (seconds_between("start_time", "end_time") / F.lit(60.0)).alias("session_minutes"))
        .orderBy(F.col("employee_id").asc_nulls_last(), "session_id")
    )


# ---------------------------------------------------------------- timesheets

# Report grouping: extra key columns and the dimension that names them.
TIMESHEET_GROUPINGS = {
    "employee": (),
    "project": ("project_id", "description"),
    "task": ("task_id", "task_description"),
    "work_type": ("work_type",),
    "location": ("location",),
    "week": ("week_number",),
}
HOURS_PER_DAY = 8
TOTAL_KEYS = ["employee_id", "project_id", "task_id", "work_type", "location", "week_number"]


def worked_seconds(timesheet: DataFrame) -> DataFrame:
    """Loaded timesheet rows as what the totals need: their keys and ``worked_seconds``."""
    return timesheet.select(*TOTAL_KEYS, seconds_between("start_date", "end_date").alias("worked_seconds"))


def summed_seconds(worked: DataFrame) -> DataFrame:
    """``worked_seconds`` added up over rows that are alike in every key, for use by several totals."""
    return worked.groupBy(*TOTAL_KEYS).agg(F.sum("worked_seconds").alias("worked_seconds"))


def timesheet_totals(worked: DataFrame, dim_emp: DataFrame, projects: DataFrame,
                     tasks: DataFrame, by: str, measure: str) -> DataFrame:
    """Hours or 8-hour days worked per employee and one grouping, unrounded.

    Seconds are summed as integers, per (employee_id, key), and divided once,
    so totals do not depend on the order of addition; names and descriptions
    are attached to the aggregated rows.  Loaded rows have a known project and
    task, so neither is checked again.
    """
    p = projects.select("project_id", "description")
    t = tasks.select("task_id", F.col("description").alias("task_description"))
    key = {"employee": [], "project": ["project_id"], "task": ["task_id"],
           "work_type": ["work_type"], "location": ["location"], "week": ["week_number"]}[by]
    per_key = worked.groupBy("employee_id", *key).agg(F.sum("worked_seconds").alias("_secs"))
    e = dim_emp.select("employee_id", F.col("name").alias("employee_name"))
    out = per_key.join(e, "employee_id")
    if by == "project":
        out = out.join(p, "project_id")
    elif by == "task":
        out = out.join(t, "task_id")
    divisor = 3600.0 if measure == "hours" else 3600.0 * HOURS_PER_DAY
    name = "total_hours_worked" if measure == "hours" else "total_days_worked"
    cols = ["employee_id", "employee_name", *TIMESHEET_GROUPINGS[by]]
    order = [F.col("employee_id").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in key]
    return out.select(*cols, (F.col("_secs") / F.lit(divisor)).alias(name)).orderBy(*order)


def timesheet_overlaps(timesheet: DataFrame) -> DataFrame:
    """Numbered timesheet rows that overlap another row of their employee.

    ``double_booked_hours`` is the part of a row that the employee's rows
    before it, by start and number, already cover.  Loaded rows start and end
    on one day, so an employee's days are compared apart from each other.
    """
    keys, order = ["employee_id", "_day"], ["start_date", "id_timesheet"]
    rows = timesheet.where("end_date > start_date").withColumn("_day", F.to_date("start_date"))
    following = F.lead("start_date").over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_double", covered_earlier("start_date", "end_date", keys, order))
        .withColumn("_next", following)
        .where("_double > 0 or _next < end_date")
        .select("id_timesheet", "employee_id", "project_id", "task_id", "start_date", "end_date",
                (seconds_between("start_date", "end_date") / F.lit(3600.0)).alias("hours_worked"),
                (F.col("_double") / F.lit(3600.0)).alias("double_booked_hours"))
    )


# ---------------------------------------------------------------- overview


def employee_overview(dim_emp: DataFrame, attended: DataFrame, absent: DataFrame,
                      worked: DataFrame) -> DataFrame:
    """One row per employee: sessions attended, hours absent, hours worked (NULL if none)."""
    return (
        dim_emp.select("employee_id", "name", "location", "coordinator_name")
        .join(attended.select("employee_id", "total_sessions_attended"), "employee_id", "left")
        .join(absent.select("employee_id", "total_hours_absent"), "employee_id", "left")
        .join(worked.select("employee_id", "total_hours_worked"), "employee_id", "left")
    )
