"""Star schema: dimensions and facts built from the loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hrstar.functions.text import name_key
from hrstar.functions.times import seconds_between


def dim_employee(employees: DataFrame, coordinators: DataFrame, dev_mentors: DataFrame,
                 data_mentors: DataFrame) -> DataFrame:
    """Employees with the names of their coordinator, dev mentor and data mentor.

    Three left lookups on fixed-size tables, which Spark broadcasts.
    """
    e = employees.select("employee_id", "name", "location", "dev_id", "data_id", "coord_id")
    c = coordinators.select(F.col("coord_id").alias("_c"), F.col("name").alias("coordinator_name"))
    d = dev_mentors.select(F.col("dev_id").alias("_d"), F.col("name").alias("dev_mentor_name"))
    m = data_mentors.select(F.col("data_id").alias("_m"), F.col("name").alias("data_mentor_name"))
    return (
        e.join(c, e.coord_id == c._c, "left")
        .join(d, e.dev_id == d._d, "left")
        .join(m, e.data_id == m._m, "left")
        .select("employee_id", "name", "location", "coordinator_name", "dev_mentor_name",
                "data_mentor_name")
    )


def employee_keys(dim_emp: DataFrame) -> DataFrame:
    """dim_employee with the normalised name used by the name joins (``_k``)."""
    return dim_emp.select(
        "employee_id", F.col("name").alias("employee_name"), "location", "coordinator_name",
        name_key("name").alias("_k"),
    )


def fact_absence(absence: DataFrame, employees: DataFrame) -> DataFrame:
    """Loaded absences attached to roster employees by normalised name.

    Unmatched absences vanish and a name shared by k employees yields k rows.
    """
    emp = employees.select("employee_id", F.col("location").alias("employee_location"),
                           name_key("name").alias("_k"))
    return (
        absence.withColumn("_k", name_key("name"))
        .join(emp, "_k")
        .select("employee_id", "employee_location", "reason", "shour", "ehour", "sdate", "edate")
    )


def discipline_of(source_file) -> F.Column:
    """The part of a session file name before its first ``_Session``; NULL if none or empty."""
    pos = F.instr(source_file, "_Session")
    return F.nullif(F.when(pos > 0, F.substring(source_file, F.lit(1), pos - 1)), F.lit(""))


def file_session_of(source_file) -> F.Column:
    """The first ``Session<digits>`` in a file name, taken literally; NULL if none."""
    return F.nullif(F.regexp_extract(source_file, r"Session[0-9]+", 0), F.lit(""))


def named_sessions(attendance: DataFrame) -> DataFrame:
    """One session per (join date, discipline), named by its number within the discipline.

    The numbering runs over the aggregated sessions, which number
    disciplines times training days, not over attendance rows.
    """
    within = Window.partitionBy("discipline").orderBy(F.col("session_date").asc_nulls_last())
    return (
        attendance.groupBy(
            F.to_date("first_join").alias("session_date"),
            discipline_of(F.col("source_file")).alias("discipline"),
        )
        .agg(F.min("first_join").alias("start_time"), F.max("last_leave").alias("end_time"))
        .withColumn("session_no", F.row_number().over(within))
        .withColumn("session_name", F.concat(F.lit("Session"), F.col("session_no").cast("string")))
    )


def dim_session(attendance: DataFrame) -> DataFrame:
    """The sessions, also numbered over all disciplines in order of discipline and date.

    A session's number is its place in its discipline after all sessions of
    the disciplines before, so only one row per discipline meets in one task.
    """
    sessions = named_sessions(attendance)
    before = Window.orderBy(F.col("discipline").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sessions.groupBy("discipline").agg(F.count(F.lit(1)).alias("_n")).select(
        F.col("discipline").alias("_of"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return sessions.join(offsets, F.col("discipline").eqNullSafe(F.col("_of"))).select(
        (F.col("_offset") + F.col("session_no")).alias("session_id"),
        "discipline", "session_date", "session_name", "start_time", "end_time",
    )


def attendance_session_keys(attendance: DataFrame) -> DataFrame:
    """Attendance rows with their name key, discipline and file session number."""
    return attendance.select(
        "*",
        name_key("name").alias("_k"),
        discipline_of(F.col("source_file")).alias("_discipline"),
        file_session_of(F.col("source_file")).alias("_file_session"),
    )


def matched_sessions(attendance: DataFrame, sessions: DataFrame) -> DataFrame:
    """Attendance rows joined to the session their file names (discipline and number)."""
    a = attendance_session_keys(attendance)
    s = sessions.select("session_id", F.col("discipline").alias("_sd"),
                        F.col("session_name").alias("_sn"))
    return a.join(s, (a._discipline == s._sd) & (a._file_session == s._sn)).drop("_sd", "_sn")


def fact_attendance(attendance: DataFrame, dim_emp: DataFrame, sessions: DataFrame) -> DataFrame:
    """Attendance matched to employees by name and to sessions by file name."""
    m = matched_sessions(attendance, sessions)
    emp = dim_emp.select("employee_id", name_key("name").alias("_k"))
    secs = seconds_between("first_join", "last_leave")
    return m.join(emp, "_k").select(
        "employee_id", "session_id", "first_join", "last_leave",
        (secs / 60).cast("long").alias("duration_minutes"),
    )


def attendance_rows_without_session(attendance: DataFrame, sessions: DataFrame) -> DataFrame:
    """Attendance rows that no session matches by discipline and file session number."""
    a = attendance_session_keys(attendance)
    s = sessions.select(F.col("discipline").alias("_sd"), F.col("session_name").alias("_sn"))
    return a.join(s, (a._discipline == s._sd) & (a._file_session == s._sn), "left_anti").select(
        "name", "first_join", "source_file", F.col("_file_session").alias("file_session")
    )


def dim_project(projects: DataFrame) -> DataFrame:
    return projects.select("project_id", "description")


def dim_task(tasks: DataFrame) -> DataFrame:
    return tasks.select("task_id", "description")


def dim_date(timesheet: DataFrame, column: str = "created_at") -> DataFrame:
    """Calendar attributes of each distinct date seen in ``column`` (no gap filling)."""
    d = timesheet.select(F.to_date(column).alias("date_value")).where(
        F.col("date_value").isNotNull()).distinct()
    return d.select(
        "date_value",
        F.year("date_value").alias("year"),
        F.month("date_value").alias("month"),
        F.dayofmonth("date_value").alias("day"),
        F.rpad(F.upper(F.date_format("date_value", "EEEE")), 9, " ").alias("day_name"),
        F.lpad(F.weekofyear("date_value").cast("string"), 2, "0").alias("week_number"),
    )


def fact_timesheet(timesheet: DataFrame, dim_emp: DataFrame, projects: DataFrame,
                   tasks: DataFrame) -> DataFrame:
    """Loaded timesheet rows with names, hours and days (8-hour days) worked."""
    e = dim_emp.select("employee_id", F.col("name").alias("employee_name"))
    p = projects.select("project_id", "description")
    t = tasks.select("task_id", F.col("description").alias("task_description"))
    secs = seconds_between("start_date", "end_date")
    # One employee may hold much of the rows: Spark splits those between tasks, and none of them has to sort its part.
    return (
        timesheet.join(e.hint("shuffle_hash"), "employee_id").join(p, "project_id").join(t, "task_id")
        .select("employee_id", "employee_name", "project_id", "description", "task_id",
                "task_description", "location", "work_type", "created_at", "start_date",
                "end_date", "week_number",
                (secs / F.lit(3600.0)).alias("hours_worked"),
                (secs / F.lit(28800.0)).alias("days_worked"))
    )
