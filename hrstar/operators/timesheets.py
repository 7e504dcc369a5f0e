"""Timesheet import: parse weekly lines, check the table rules, number loaded rows."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrstar.functions.text import too_wide
from hrstar.functions.times import parse_day_first_12h, seconds_between, wall_clock
from hrstar.operators.keys import assign_keys
from hrstar.operators.lookups import flag_exists
from hrstar.operators.skew import join_frequent_rows

TIMESHEET_COLUMNS = ["id_timesheet", "employee_id", "project_id", "task_id", "location",
                     "work_type", "created_at", "start_date", "end_date", "week_number"]
SOURCE_COLUMNS = ["sheet_file", "line_no", "employee_id", "project_id", "task_id", "location",
                  "work_type", "start_text", "end_text"]

def timesheet_rules():
    """Rule checks of a parsed line in order; the first that holds rejects it."""
    return (
        ("start after end", F.col("start_date") > F.col("end_date")),
        ("start and end on different dates", F.to_date("start_date") != F.to_date("end_date")),
        ("start on a weekend", F.dayofweek("start_date").isin(1, 7)),
        ("end on a weekend", F.dayofweek("end_date").isin(1, 7)),
        ("project and task not an allowed pair", ~F.col("_pair_ok")),
        ("employee_id NULL or not in employees", F.col("_emp_ok").isNull()),
        ("project_id NULL or not in projects", ~F.col("_project_ok")),
        ("task_id NULL or not in tasks", ~F.col("_task_ok")),
        ("location over 10 bytes", too_wide("location", 10)),
        ("work_type over 100 bytes", too_wide("work_type", 100)),
    )


def classify_timesheets(rows: DataFrame, employees: DataFrame, projects: DataFrame,
                        tasks: DataFrame, project_tasks: DataFrame,
                        as_of: _dt.datetime) -> DataFrame:
    """Every timesheet line, parsed, with ``status`` and the first ``reject_reason``.

    ``status`` is NULL for a loaded line, ``skipped`` when the start or end
    text is missing or does not parse, else ``failed`` at the first broken
    rule.  Existence checks are left joins to distinct keys; one employee may
    have so many lines that they are dealt over several tasks.
    """
    df = rows.select(
        *SOURCE_COLUMNS, "created_at",
        parse_day_first_12h("start_text").alias("start_date"),
        parse_day_first_12h("end_text").alias("end_date"),
    )
    known = employees.select("employee_id").distinct().withColumn("_emp_ok", F.lit(True))
    df = join_frequent_rows(df, known, "employee_id", ["start_date", "project_id", "task_id"], "left")
    df = flag_exists(df, ["project_id", "task_id"], project_tasks, ["project_id", "task_id"], "_pair_ok")
    df = flag_exists(df, ["project_id"], projects, ["project_id"], "_project_ok")
    df = flag_exists(df, ["task_id"], tasks, ["task_id"], "_task_ok")
    skipped = F.col("start_date").isNull() | F.col("end_date").isNull()
    reason = F.when(F.col("start_text").isNull() | F.col("end_text").isNull(),
                    F.lit("start or end missing")).when(skipped, F.lit("start or end does not parse"))
    for text, cond in timesheet_rules():
        reason = reason.when(cond, F.lit(text))
    return df.select(
        *SOURCE_COLUMNS,
        F.coalesce(F.col("created_at"), wall_clock(as_of)).alias("created_at"),
        "start_date", "end_date",
        F.weekofyear("start_date").alias("week_number"),
        reason.alias("reject_reason"),
        F.when(skipped, F.lit("skipped")).when(reason.isNotNull(), F.lit("failed")).alias("status"),
    )


def loaded_lines(classified: DataFrame) -> DataFrame:
    """Loaded lines with their source position, not yet numbered."""
    return classified.where(F.col("status").isNull()).select(
        "sheet_file", "line_no", *TIMESHEET_COLUMNS[1:])


def number_timesheets(loaded: DataFrame, start=1) -> DataFrame:
    """``id_timesheet`` 1, 2, ... in (sheet_file, line_no) order."""
    return assign_keys(loaded, ["sheet_file", "line_no"], "id_timesheet", start).select(
        *TIMESHEET_COLUMNS)


def lines_by_source(loaded: DataFrame) -> DataFrame:
    """Each loaded (sheet_file, line_no) once, with how many further rows repeat it (``rejected_rows``).

    The row that stays is the earliest by submission time.
    """
    rest = [c for c in loaded.columns if c not in ("created_at", "sheet_file", "line_no")]
    return (
        loaded.groupBy("sheet_file", "line_no")
        .agg(F.min(F.struct("created_at", *rest)).alias("_line"), (F.count(F.lit(1)) - 1).alias("rejected_rows"))
        .select("sheet_file", "line_no", "_line.*", "rejected_rows")
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """One row for each rejected repeat of a file line, with the reason."""
    return lines.where("rejected_rows > 0").select(
        "sheet_file", "line_no", F.explode(F.sequence(F.lit(1), F.col("rejected_rows").cast("int"))).alias("repeat_no"),
        F.lit("file and line already loaded").alias("reject_reason"))


def resubmissions(lines: DataFrame) -> DataFrame:
    """File lines with repeats: how many, and the hours that counting them adds."""
    hours = seconds_between("start_date", "end_date") / F.lit(3600.0)
    return lines.where("rejected_rows > 0").select(
        "sheet_file", "line_no", "employee_id", "rejected_rows",
        (F.col("rejected_rows") * hours).alias("overcounted_hours"))


def timesheet_rejects(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status").isNotNull()).select(
        *SOURCE_COLUMNS, "status", "reject_reason")


def timesheet_counts(classified: DataFrame) -> DataFrame:
    return classified.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(F.col("status").isNull()).alias("loaded"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
    ).select(F.lit("timesheet").alias("load"), "input_rows", "loaded", "failed", "skipped")
