"""History jobs: apply employee changes to the type 2 history."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrstar.operators import history as hi
from hrstar.operators import presence
from hrstar.plans.context import Loaded
from hrstar.session import output_dir
from hrstar.sources.sinks import full_refresh, remove_own_folder, stage

# Default moment of the point-in-time view of the history.
DEFAULT_MOMENT = _dt.datetime(2025, 7, 1, 0, 0, 0)


def _classified(lo: Loaded) -> DataFrame:
    t = lo.t
    return hi.classify_updates(t.staff_updates, lo.employees, t.dev_mentors, t.data_mentors,
                               t.coordinators)


def _detected(lo: Loaded) -> DataFrame:
    return hi.detect_employee_changes(lo.employees, hi.applied_updates(_classified(lo)))


def history_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history with every detected change applied (lazy)."""
    lo = Loaded(spark, data_dir)
    return hi.apply_scd2(lo.t.staff_history, _detected(lo))


def run_history_update(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> dict:
    """Write the new history snapshot, the current employees and the ignored updates.

    The detected changes are staged once so the three outputs agree; each
    output is a new snapshot, never written over the table the plan reads.
    """
    target_dir = target_dir or output_dir(spark, data_dir, "tables")
    lo = Loaded(spark, data_dir)
    classified, cpath = stage(_classified(lo), spark, "updates")
    applied = hi.applied_updates(classified)
    detected, dpath = stage(hi.detect_employee_changes(lo.employees, applied), spark, "changes")
    out = {
        "history": full_refresh(hi.apply_scd2(lo.t.staff_history, detected),
                                f"{target_dir}/employee_history", spark),
        "employees": full_refresh(hi.current_employees(lo.employees, applied),
                                  f"{target_dir}/employees_current", spark),
        "ignored": full_refresh(hi.ignored_updates(classified),
                                f"{target_dir}/employee_updates_ignored", spark),
    }
    remove_own_folder(spark, cpath)
    remove_own_folder(spark, dpath)
    return out


def apply_employee_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_history_update(spark, data_dir)["history"]


def current_employees_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    lo = Loaded(spark, data_dir)
    return hi.current_employees(lo.employees, hi.applied_updates(_classified(lo)))


def employee_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return hi.employee_changes(_detected(Loaded(spark, data_dir)))


def ignored_employee_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return hi.ignored_updates(_classified(Loaded(spark, data_dir)))


def employee_state_as_of(spark: SparkSession, data_dir: str,
                         moment: _dt.datetime = DEFAULT_MOMENT) -> DataFrame:
    return hi.state_as_of(history_after_updates(spark, data_dir), moment)


def history_open_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    lo = Loaded(spark, data_dir)
    before = hi.open_version_conflicts(lo.t.staff_history, "before")
    after = hi.open_version_conflicts(history_after_updates(spark, data_dir), "after")
    return before.unionByName(after)


def import_employee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recorded history under its table's rules; every version with the first rule that it breaks.

    Accepted versions, with the ids they came with, become the history table;
    rejected ones and the counts are kept beside it.
    """
    t, target = Loaded(spark, data_dir).t, output_dir(spark, data_dir, "tables", "recorded_history")
    checked = hi.classify_history(t.staff_history, t.dev_mentors, t.data_mentors, t.coordinators)
    checked, _ = stage(checked, spark, "recorded-history")
    full_refresh(checked.where("broken_rule IS NULL").drop("broken_rule"), target, spark)
    full_refresh(checked.where("broken_rule IS NOT NULL"), target + "_rejects", spark)
    counts = checked.agg(F.count(F.lit(1)).alias("input_rows"), F.count_if(F.col("broken_rule").isNull()).alias("loaded"),
                         F.count_if(F.col("broken_rule").isNotNull()).alias("failed"))
    full_refresh(counts, target + "_counts", spark)
    return checked


def hours_by_coordinator_when_worked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours worked per month, credited to the coordinator each employee had at the time."""
    lo = Loaded(spark, data_dir)
    applied = hi.applied_updates(_classified(lo))
    return presence.hours_by_coordinator(lo.timesheet_unnumbered, lo.employees, applied, lo.t.coordinators)
