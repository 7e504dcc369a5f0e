"""Incremental loads equal the full loads of everything they have seen.

Each test splits one input table into several Parquet files (rows dealt out
round-robin, so one export file or sheet spans several batches), streams
them one file per batch, and compares the accumulated result with the batch
job over the whole table.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from hrstar.functions.times import parse_day_first_12h, wall_clock
from hrstar.operators import absences as ab
from hrstar.operators import history as hi
from hrstar.operators import timesheets as ts
from hrstar.plans.context import Loaded
from hrstar.session import output_dir
from hrstar.sources.sinks import full_refresh, latest_version
from hrstar.streaming import incremental as inc


def split_table(src_dir: str, table: str, parts: int) -> str:
    folder = tempfile.mkdtemp(prefix=f"stream-{table}-")
    os.mkdir(os.path.join(folder, f"{table}.parquet"))
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    for i in range(parts):
        idx = list(range(i, data.num_rows, parts))
        pq.write_table(data.take(idx), os.path.join(folder, f"{table}.parquet", f"part-{i:03d}.parquet"))
    return folder


def bag(rows, drop=()):
    return Counter(tuple(v for k, v in r.asDict().items() if k not in drop) for r in rows)


@pytest.fixture(scope="module")
def loaded(spark, small_dir):
    return Loaded(spark, small_dir)


def test_absences_stream_equals_full_load(spark, small_dir, loaded):
    folder = split_table(small_dir, "calendar_rows", 3)
    out = tempfile.mkdtemp(prefix="stream-out-")
    stream = inc.table_stream(spark, folder, "calendar_rows", max_files=1)
    inc.load_absences_incrementally(stream, out, os.path.join(out, "_checkpoint"))
    got = inc.read_result(spark, f"{out}/absence", inc.ABSENCE_TABLE).collect()
    assert bag(got) == bag(loaded.absence.collect())
    # A restart with nothing new adds nothing.
    inc.load_absences_incrementally(inc.table_stream(spark, folder, "calendar_rows", max_files=1),
                                    out, os.path.join(out, "_checkpoint"))
    assert bag(inc.read_result(spark, f"{out}/absence", inc.ABSENCE_TABLE).collect()) == bag(got)
    counts = spark.read.parquet(f"{out}/absence_counts").groupBy().sum(
        "loaded", "failed", "skipped").first()
    full = ab.load_counts(loaded.absence_classified, "absence").first()
    assert tuple(counts) == (full["loaded"], full["failed"], full["skipped"])


def test_timesheets_stream_equals_full_import(spark, small_dir, loaded):
    folder = split_table(small_dir, "timesheet_rows", 3)
    out = tempfile.mkdtemp(prefix="stream-out-")
    t = loaded.t
    inc.import_timesheets_incrementally(
        inc.table_stream(spark, folder, "timesheet_rows", max_files=1), out,
        os.path.join(out, "_checkpoint"), loaded.employees, t.projects, t.tasks, t.project_tasks,
        loaded.as_of)
    got = spark.read.parquet(f"{out}/timesheet").drop("batch_id").collect()
    want = ts.loaded_lines(loaded.timesheet_classified).collect()
    ids = sorted(r["id_timesheet"] for r in got)
    assert ids == list(range(1, len(got) + 1))
    assert bag(got, drop=("id_timesheet",)) == bag(
        [r for r in want], drop=("id_timesheet", "sheet_file", "line_no"))


def test_history_stream_equals_batch(spark, small_dir, loaded):
    folder = split_table(small_dir, "staff_updates", 3)
    out = tempfile.mkdtemp(prefix="stream-out-")
    t = loaded.t
    got = inc.apply_updates_incrementally(
        inc.table_stream(spark, folder, "staff_updates", max_files=1), out,
        os.path.join(out, "_checkpoint"), loaded.employees, t.dev_mentors, t.data_mentors,
        t.coordinators, t.staff_history).collect()
    classified = hi.classify_updates(t.staff_updates, loaded.employees, t.dev_mentors,
                                     t.data_mentors, t.coordinators)
    applied = hi.applied_updates(classified)
    want = hi.apply_scd2(t.staff_history, hi.detect_employee_changes(loaded.employees, applied))
    assert bag(got) == bag(want.collect())
    current = inc.newest_by_employee(spark, f"{out}/employees", loaded.employees)
    assert bag(current.collect()) == bag(hi.current_employees(loaded.employees, applied).collect())


def test_a_late_update_rebuilds_its_employee_only(spark):
    start, employees = dt.datetime(2025, 1, 1), "employee_id long, name string, location string, dev_id long, data_id long, coord_id long"
    staff = spark.createDataFrame([(1, "A", "X", None, None, None), (2, "B", "X", None, None, None)], employees)
    history = spark.createDataFrame(
        [(1, 1, "A", "X", None, None, None, start, None, "Y"), (9, 2, "B", "X", None, None, None, start, None, "Y")],
        "hist_id long, " + employees + ", start_date timestamp_ntz, end_date timestamp_ntz, current_flag string")
    none = [spark.createDataFrame([], f"{key} long") for key in ("dev_id", "data_id", "coord_id")]
    folder, out = tempfile.mkdtemp(prefix="updates-"), tempfile.mkdtemp(prefix="stream-out-")
    batches = [[(1, 1, "A", "Y", 10), (2, 2, "B", "Y", 10)], [(3, 1, "A", "Z", 5)], [(4, 7, "?", "Z", 5)]]
    for rows in batches:
        rows = [(seq, e, name, place, None, None, None, start + dt.timedelta(day)) for seq, e, name, place, day in rows]
        updates = spark.createDataFrame(rows, "seq long, " + employees + ", changed_at timestamp_ntz")
        updates.coalesce(1).write.mode("append").parquet(f"{folder}/staff_updates.parquet")
        found = inc.apply_updates_incrementally(
            inc.table_stream(spark, folder, "staff_updates"), out, f"{out}/_checkpoint", staff, *none, history)
    rows = sorted((r.employee_id, r.start_date.day, r.location, r.end_date and r.end_date.day, r.current_flag) for r in found.collect())
    assert rows == [(1, 1, "X", 6, "N"), (1, 6, "Z", 11, "N"), (1, 11, "Y", None, "Y"), (2, 1, "X", 11, "N"), (2, 11, "Y", None, "Y")]
    written = spark.read.parquet(f"{out}/employee_history").groupBy("batch_id").agg(F.collect_set("employee_id")).collect()
    assert {r[0]: sorted(r[1]) for r in written} == {0: [1, 2], 1: [1]}


def test_single_file_tables_stream_too(spark, small_dir, loaded):
    assert bag(inc.absence_incremental_load(spark, small_dir).collect()) == bag(loaded.absence.collect())


@pytest.mark.parametrize("table, load", [
    ("calendar_rows", inc.absence_incremental_load), ("meeting_reports", inc.attendance_incremental_load),
    ("timesheet_rows", inc.timesheet_incremental_load), ("staff_updates", inc.employee_history_incremental)])
def test_rewritten_single_file_is_loaded_again(spark, small_dir, table, load):
    folder = tempfile.mkdtemp(prefix=f"stream-{table}-")
    for name in os.listdir(small_dir):
        if name != f"{table}.parquet":
            os.symlink(os.path.join(small_dir, name), os.path.join(folder, name))
    rows = pq.read_table(os.path.join(small_dir, f"{table}.parquet"))
    pq.write_table(rows.slice(0, rows.num_rows // 2), os.path.join(folder, f"{table}.parquet"))
    drop = ("etl_loaded_at", "id_timesheet", "hist_id")
    before = bag(load(spark, folder).collect(), drop)
    pq.write_table(rows, os.path.join(folder, f"{table}.parquet"))
    after = bag(load(spark, folder).collect(), drop)
    assert before != after == bag(load(spark, small_dir).collect(), drop)


def test_missing_table_is_an_error(spark):
    with pytest.raises(AnalysisException):
        inc.table_stream(spark, tempfile.mkdtemp(), "calendar_rows")


def test_first_timesheet_batch_may_load_nothing(spark, small_dir, loaded):
    t, folder = loaded.t, tempfile.mkdtemp(prefix="stream-rejects-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    table = os.path.join(folder, "timesheet_rows.parquet")
    unusable = F.lit("13/45/2025 10:00 AM")  # made up: no such date
    for rows in (t.timesheet_rows.limit(5).withColumn("start_text", unusable), t.timesheet_rows.limit(40)):
        rows.coalesce(1).write.mode("append").parquet(table)
        inc.import_timesheets_incrementally(
            inc.table_stream(spark, folder, "timesheet_rows"), out, os.path.join(out, "_checkpoint"),
            loaded.employees, t.projects, t.tasks, t.project_tasks, loaded.as_of)
    assert inc.read_result(spark, f"{out}/timesheet", inc.TIMESHEET_TABLE).count() > 0


def test_outputs_are_kept_apart_and_found_again(spark):
    first, second = output_dir(spark, "/a/tables", "x"), output_dir(spark, "/b/tables", "x")
    assert first != second and first == output_dir(spark, "/a/tables/", "x")
    assert first.startswith(spark.conf.get("spark.checkpoint.dir") + "/hrstar/")
    old = full_refresh(spark.range(3), first, spark)
    full_refresh(spark.range(5), first, spark)
    assert old.count() == 3 and latest_version(spark, first).count() == 5


def test_wall_clock_ignores_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert spark.range(1).select(wall_clock(dt.datetime(2026, 1, 1)).cast("string")).first()[0] == "2026-01-01 00:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_stamps_with_a_final_newline_do_not_parse(spark):
    row = spark.range(1).select(parse_day_first_12h(F.lit("23/12/2024 02:00 PM\n"))).first()
    assert tuple(row) == (None,)
