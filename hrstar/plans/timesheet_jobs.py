"""Timesheet jobs: import weekly lines and report hours and days worked."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrstar.operators import reports as rp
from hrstar.operators import star
from hrstar.operators import timesheets as ts
from hrstar.operators.keys import assign_keys
from hrstar.plans.context import Loaded
from hrstar.session import output_dir
from hrstar.sources.sinks import full_refresh, remove_own_folder, stage


def write_timesheet_import(lo: Loaded, target: str) -> dict:
    """Write the timesheet table anew, its accepted lines numbered, and the rejected lines and counts beside it."""
    spark = lo.spark
    staged, path = stage(lo.timesheet_classified, spark, "timesheet-import")
    out = {
        "timesheet": full_refresh(ts.number_timesheets(ts.loaded_lines(staged)), target, spark),
        "rejects": full_refresh(ts.timesheet_rejects(staged), target + "_rejects", spark),
        "counts": full_refresh(ts.timesheet_counts(staged), target + "_counts", spark),
    }
    remove_own_folder(spark, path)
    return out


def run_timesheet_import(spark: SparkSession, data_dir: str, target: str | None = None) -> dict:
    """Full refresh of the timesheet table: classify once, number loaded lines."""
    return write_timesheet_import(Loaded(spark, data_dir), target or output_dir(spark, data_dir, "tables", "timesheet"))


def add_timesheets(lo: Loaded, table: str) -> dict:
    """Add the delivered lines to a timesheet table that other loads have filled.

    A line whose file and number the table holds already, or that comes again
    in the delivery, is rejected; rows that are there keep their ids, and new
    ones continue after the greatest.  Each load adds a folder of its own, so
    the rows before are not written again, and a load that is repeated, or
    that broke off and is started again, adds what is missing and no more.

    Returns the ``added`` rows, the ``rejects`` with their reasons and the ``counts``.
    """
    spark = lo.spark
    there = spark.read.parquet(table)
    classified, _ = stage(lo.timesheet_classified, spark, "timesheet-delivery")
    lines = ts.lines_by_source(ts.loaded_lines(classified))
    keys = there.select("sheet_file", "line_no").distinct().withColumn("_there", F.lit(True))
    lines, _ = stage(
        lines.join(keys, ["sheet_file", "line_no"], "left")
        .withColumn("repeats", F.col("rejected_rows") + F.when(F.col("_there"), 1).otherwise(0)),
        spark, "timesheet-new")
    start = there.select(F.coalesce(F.max("id_timesheet"), F.lit(0)) + 1).scalar()
    new = assign_keys(lines.where("_there IS NULL"), ["sheet_file", "line_no"], "id_timesheet", start)
    path = f"{table}/load={time.time_ns()}"
    new.select("sheet_file", "line_no", *ts.TIMESHEET_COLUMNS).write.parquet(path)

    rejects = ts.timesheet_rejects(classified).select("sheet_file", "line_no", "status", "reject_reason")
    repeated = ts.repeated_lines(lines.drop("rejected_rows").withColumnRenamed("repeats", "rejected_rows"))
    rejects = rejects.unionByName(repeated.withColumn("status", F.lit("failed")).drop("repeat_no"))
    again = F.coalesce(lines.agg(F.sum("repeats")).scalar(), F.lit(0))
    counts = ts.timesheet_counts(classified).withColumns(
        {"loaded": F.col("loaded") - again, "failed": F.col("failed") + again})
    return {
        "added": spark.read.parquet(path),
        "rejects": full_refresh(rejects, table + "_rejects", spark),
        "counts": full_refresh(counts, table + "_counts", spark),
    }


def import_timesheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_timesheet_import(spark, data_dir)["timesheet"]


def timesheet_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.timesheet_rejects(Loaded(spark, data_dir).timesheet_classified)


def timesheet_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded timesheet rows that overlap another of their employee, with the hours counted twice."""
    return rp.timesheet_overlaps(ts.number_timesheets(Loaded(spark, data_dir).timesheet_unnumbered))


def timesheet_resubmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """File lines that were loaded more than once, and the hours that the repeats add.

    Also writes the timesheet lines with each file line once, and the
    repeats apart with their reason.
    """
    lines, path = stage(ts.lines_by_source(Loaded(spark, data_dir).timesheet_unnumbered), spark, "timesheet-lines")
    target = output_dir(spark, data_dir, "tables", "timesheet_lines")
    full_refresh(lines.drop("rejected_rows"), target, spark)
    full_refresh(ts.repeated_lines(lines), target + "_rejects", spark)
    found = full_refresh(ts.resubmissions(lines), target + "_resubmitted", spark)
    remove_own_folder(spark, path)
    return found


def dim_project(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_project(Loaded(spark, data_dir).t.projects)


def dim_task(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_task(Loaded(spark, data_dir).t.tasks)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_date(Loaded(spark, data_dir).timesheet_unnumbered)


def fact_timesheet(spark: SparkSession, data_dir: str) -> DataFrame:
    lo = Loaded(spark, data_dir)
    return star.fact_timesheet(lo.timesheet_unnumbered, lo.dim_employee, lo.t.projects, lo.t.tasks)


def _totals(spark: SparkSession, data_dir: str, by: str, measure: str) -> DataFrame:
    lo = Loaded(spark, data_dir)
    return rp.timesheet_totals(rp.worked_seconds(lo.timesheet_unnumbered), lo.dim_employee, lo.t.projects,
                               lo.t.tasks, by, measure)


def days_by_employee(spark, data_dir):
    return _totals(spark, data_dir, "employee", "days")


def days_by_project(spark, data_dir):
    return _totals(spark, data_dir, "project", "days")


def days_by_task(spark, data_dir):
    return _totals(spark, data_dir, "task", "days")


def days_by_work_type(spark, data_dir):
    return _totals(spark, data_dir, "work_type", "days")


def days_by_location(spark, data_dir):
    return _totals(spark, data_dir, "location", "days")


def days_by_week(spark, data_dir):
    return _totals(spark, data_dir, "week", "days")


def hours_by_employee(spark, data_dir):
    return _totals(spark, data_dir, "employee", "hours")


def hours_by_project(spark, data_dir):
    return _totals(spark, data_dir, "project", "hours")


def hours_by_task(spark, data_dir):
    return _totals(spark, data_dir, "task", "hours")


def hours_by_work_type(spark, data_dir):
    return _totals(spark, data_dir, "work_type", "hours")


def hours_by_location(spark, data_dir):
    return _totals(spark, data_dir, "location", "hours")


def hours_by_week(spark, data_dir):
    return _totals(spark, data_dir, "week", "hours")
