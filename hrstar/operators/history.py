"""Type 2 history of employee changes, applied as a batch job.

Updates are full row images with an arrival number ``seq`` and a time
``changed_at``.  Per employee they apply in ``(changed_at, seq)`` order, each
compared with the state before it: the employee's row for the first, then
the previous applied update.  Each detected change closes the employee's
open versions and opens a new one.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hrstar.functions.text import too_wide
from hrstar.functions.times import wall_clock
from hrstar.operators.lookups import flag_exists

STATE_COLUMNS = ["name", "location", "dev_id", "data_id", "coord_id"]
HISTORY_COLUMNS = ["hist_id", "employee_id", *STATE_COLUMNS, "start_date", "end_date",
                   "current_flag"]


def classify_updates(updates: DataFrame, employees: DataFrame, dev_mentors: DataFrame,
                     data_mentors: DataFrame, coordinators: DataFrame) -> DataFrame:
    """Updates with the first reason they are ignored (``reason``, NULL if applied).

    Reasons in order: unknown_employee, null_name, unknown_dev, unknown_data,
    unknown_coord (a non-NULL id missing from its lookup).
    """
    df = updates.select("seq", "employee_id", *STATE_COLUMNS, "changed_at")
    df = flag_exists(df, ["employee_id"], employees, ["employee_id"], "_emp_ok")
    df = flag_exists(df, ["dev_id"], dev_mentors, ["dev_id"], "_dev_ok")
    df = flag_exists(df, ["data_id"], data_mentors, ["data_id"], "_data_ok")
    df = flag_exists(df, ["coord_id"], coordinators, ["coord_id"], "_coord_ok")
    reason = (
        F.when(~F.col("_emp_ok"), F.lit("unknown_employee"))
        .when(F.col("name").isNull(), F.lit("null_name"))
        .when(F.col("dev_id").isNotNull() & ~F.col("_dev_ok"), F.lit("unknown_dev"))
        .when(F.col("data_id").isNotNull() & ~F.col("_data_ok"), F.lit("unknown_data"))
        .when(F.col("coord_id").isNotNull() & ~F.col("_coord_ok"), F.lit("unknown_coord"))
    )
    return df.select("seq", "employee_id", *STATE_COLUMNS, "changed_at", reason.alias("reason"))


def applied_updates(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).drop("reason")


def ignored_updates(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "seq", "employee_id", "changed_at", "reason")


def classify_history(history: DataFrame, dev_mentors: DataFrame, data_mentors: DataFrame,
                     coordinators: DataFrame) -> DataFrame:
    """Recorded versions with the column whose table rule they break first (``broken_rule``, NULL if none)."""
    df = history.select(*HISTORY_COLUMNS)
    df = flag_exists(df, ["dev_id"], dev_mentors, ["dev_id"], "_dev_ok")
    df = flag_exists(df, ["data_id"], data_mentors, ["data_id"], "_data_ok")
    df = flag_exists(df, ["coord_id"], coordinators, ["coord_id"], "_coord_ok")
    rule = (
        F.when(too_wide("name", 100), F.lit("name"))
        .when(too_wide("location", 50), F.lit("location"))
        .when(~F.col("current_flag").isin("Y", "N"), F.lit("current_flag"))
        .when(F.col("dev_id").isNotNull() & ~F.col("_dev_ok"), F.lit("dev_id"))
        .when(F.col("data_id").isNotNull() & ~F.col("_data_ok"), F.lit("data_id"))
        .when(F.col("coord_id").isNotNull() & ~F.col("_coord_ok"), F.lit("coord_id"))
    )
    return df.select(*HISTORY_COLUMNS, rule.alias("broken_rule"))


def _differs(new: Column, old: Column) -> Column:
    """Plain inequality: a change to or from NULL is not seen."""
    return F.coalesce(new != old, F.lit(False))


def _id_differs(new: Column, old: Column) -> Column:
    """Inequality with NULL read as -1."""
    return F.coalesce(new, F.lit(-1)) != F.coalesce(old, F.lit(-1))


def detect_employee_changes(employees: DataFrame, applied: DataFrame) -> DataFrame:
    """Each applied update with ``is_change``, against the state before it.

    The previous state is the previous update of the same employee in
    ``(changed_at, seq)`` order, taken with ``lag`` over all applied
    updates, or the employee's row for the first update.
    """
    order = Window.partitionBy("employee_id").orderBy("changed_at", "seq")
    lagged = applied.select(
        "*",
        F.row_number().over(order).alias("_rn"),
        *[F.lag(c).over(order).alias(f"_prev_{c}") for c in STATE_COLUMNS],
    )
    base = employees.select("employee_id", *[F.col(c).alias(f"_base_{c}") for c in STATE_COLUMNS])
    joined = lagged.join(base, "employee_id", "left")
    prev = {c: F.when(F.col("_rn") == 1, F.col(f"_base_{c}")).otherwise(F.col(f"_prev_{c}"))
            for c in STATE_COLUMNS}
    change = (
        _differs(F.col("name"), prev["name"])
        | _differs(F.col("location"), prev["location"])
        | _id_differs(F.col("dev_id"), prev["dev_id"])
        | _id_differs(F.col("data_id"), prev["data_id"])
        | _id_differs(F.col("coord_id"), prev["coord_id"])
    )
    return joined.select("seq", "employee_id", *STATE_COLUMNS, "changed_at",
                         change.alias("is_change"))


def employee_changes(detected: DataFrame) -> DataFrame:
    return detected.select("seq", "employee_id", "changed_at", "is_change")


def largest_hist_id(history: DataFrame) -> Column:
    return history.select(F.coalesce(F.max("hist_id"), F.lit(0)).alias("m")).scalar()


def apply_scd2(history: DataFrame, detected: DataFrame, top: Column | None = None) -> DataFrame:
    """All history rows after applying the detected changes.

    The first change of an employee closes every open version (flag ``N``,
    end at the change time); each change opens a version that the next
    change closes, and the last stays open.  New rows take ``hist_id`` =
    largest existing id + ``seq``: unused, unique and the same on a rerun.
    ``top`` is that largest id where ``history`` is a part of the table.
    """
    changes = detected.where(F.col("is_change"))
    order = Window.partitionBy("employee_id").orderBy("changed_at", "seq")
    top = largest_hist_id(history) if top is None else top
    next_seq = F.lead("seq").over(order)
    new_versions = changes.select(
        (top + F.col("seq")).cast("long").alias("hist_id"),
        "employee_id", *STATE_COLUMNS,
        F.col("changed_at").alias("start_date"),
        F.lead("changed_at").over(order).alias("end_date"),
        F.when(next_seq.isNull(), F.lit("Y")).otherwise(F.lit("N")).alias("current_flag"),
    )
    first_change = changes.groupBy("employee_id").agg(F.min("changed_at").alias("_first"))
    closing = F.col("_first").isNotNull() & (F.col("current_flag") == "Y")
    kept = history.join(first_change, "employee_id", "left").select(
        "hist_id", "employee_id", *STATE_COLUMNS, "start_date",
        F.when(closing, F.col("_first")).otherwise(F.col("end_date")).alias("end_date"),
        F.when(closing, F.lit("N")).otherwise(F.col("current_flag")).alias("current_flag"),
    )
    return kept.unionByName(new_versions)


def current_employees(employees: DataFrame, applied: DataFrame) -> DataFrame:
    """The employees table after every applied update replaced its row.

    The last update in ``(changed_at, seq)`` order wins; ``max_by`` is an
    aggregate, so a very active employee is reduced on the map side.
    """
    last = applied.groupBy("employee_id").agg(
        F.max_by(F.struct(*STATE_COLUMNS), F.struct("changed_at", "seq")).alias("_last"))
    joined = employees.join(last, "employee_id", "left")
    return joined.select(
        "employee_id",
        *[F.when(F.col("_last").isNotNull(), F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c)
          for c in STATE_COLUMNS],
    )


def state_as_of(history: DataFrame, moment: _dt.datetime) -> DataFrame:
    """History versions valid at ``moment``: started at or before it, not yet ended."""
    m = wall_clock(moment)
    valid = (F.col("start_date") <= m) & (F.col("end_date").isNull() | (F.col("end_date") > m))
    return history.where(valid).select(*HISTORY_COLUMNS[:-1])


def open_version_conflicts(history: DataFrame, stage: str) -> DataFrame:
    """Employees with two or more open versions (flag ``Y``)."""
    return (
        history.where(F.col("current_flag") == "Y")
        .groupBy("employee_id")
        .agg(F.count(F.lit(1)).alias("open_versions"), F.min("start_date").alias("first_start"))
        .where(F.col("open_versions") >= 2)
        .select(F.lit(stage).alias("stage"), "employee_id", "open_versions", "first_start")
    )
