"""Incremental loads: records, report files, timesheet lines and employee
updates applied as they arrive, with Structured Streaming.

Every load is a ``foreachBatch`` sink.  Each micro-batch writes its rows into
its own ``batch_id=N`` partition with dynamic partition overwrite, so a batch
that is replayed after a failure replaces its own output instead of adding
to it; together with the stream checkpoint this gives each input row exactly
once in the result.  Rejected rows and running counts go to tables of their
own beside the result.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrstar.operators import absences as ab
from hrstar.operators import attendance as at
from hrstar.operators import history as hi
from hrstar.operators import timesheets as ts
from hrstar.session import hadoop_path, output_dir

# Columns of the loaded tables, stated because a table is still empty while no batch has loaded a row.
ABSENCE_TABLE = (
    "name string, reason string, sdate date, shour string, edate date, ehour string, city string"
)
ATTENDANCE_TABLE = (
    "name string, first_join timestamp_ntz, last_leave timestamp_ntz, in_meeting_duration string, "
    "email string, participant_id string, role string, calculated_duration string, "
    "duration_minutes double, source_file string, etl_loaded_at timestamp_ntz"
)
TIMESHEET_TABLE = (
    "id_timesheet bigint, employee_id bigint, project_id bigint, task_id bigint, location string, "
    "work_type string, created_at timestamp_ntz, start_date timestamp_ntz, end_date timestamp_ntz, "
    "week_number int"
)


def _exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return fs.exists(p)


def _is_file(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return fs.getFileStatus(p).isFile()


def write_batch(df: DataFrame, path: str, batch_id: int, *folders: str) -> None:
    """Replace this batch's partition of the table at ``path``, which may be cut further into ``folders``."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id", *folders).parquet(path))


def read_result(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The accumulated rows of a batch-partitioned table; empty if no batch has loaded any."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).drop("batch_id")


def table_stream(spark: SparkSession, folder: str, table: str, max_files: int = 1000) -> DataFrame:
    """Stream one table in ``folder``, a single Parquet file or a folder of part files.

    A batch takes up to ``max_files`` new files.  A missing table is an error.
    """
    path = f"{folder.rstrip('/')}/{table}.parquet"
    stream = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", max_files)
    if _is_file(spark, path):  # a stream reads folders only
        return stream.option("pathGlobFilter", f"{table}.parquet").parquet(folder)
    return stream.parquet(path)


def progress_dir(spark: SparkSession, data_dir: str, table: str, job: str) -> str:
    """The folder for the tables and the progress of one load of ``table``.

    A stream knows its files by path only and never reads one again.  So each
    state of a table that is a single file, told by its time and length, has
    a folder of its own, and a rewritten table is loaded from the start.
    """
    run = output_dir(spark, data_dir, "incremental", job)
    path, fs = hadoop_path(spark, f"{data_dir.rstrip('/')}/{table}.parquet")
    status = fs.getFileStatus(path)
    return f"{run}/file-{status.getModificationTime()}-{status.getLen()}" if status.isFile() else run


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               name: str) -> None:
    """Process everything available now, batch by batch, and stop."""
    query = (stream.writeStream.queryName(name).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


# ------------------------------------------------------------------ absences


def absence_stream_handler(out_dir: str) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = ab.classify_absence_load(
            ab.merge_absences(ab.clean_calendar_exports(batch))).persist(StorageLevel.MEMORY_AND_DISK)
        write_batch(ab.loaded_absences(classified), f"{out_dir}/absence", batch_id)
        write_batch(ab.absence_rejects(classified), f"{out_dir}/absence_rejects", batch_id)
        write_batch(ab.load_counts(classified, "absence"), f"{out_dir}/absence_counts", batch_id)
        classified.unpersist()
    return handle


def load_absences_incrementally(records: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Load streamed calendar records into ``out_dir/absence`` (plus rejects and counts)."""
    run_stream(records, absence_stream_handler(out_dir), checkpoint, "absence_load")


def absence_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    run = progress_dir(spark, data_dir, "calendar_rows", "absence")
    load_absences_incrementally(table_stream(spark, data_dir, "calendar_rows"), run, f"{run}/_checkpoint")
    return read_result(spark, f"{run}/absence",
                       ABSENCE_TABLE)


# ---------------------------------------------------------------- attendance


def attendance_stream_handler(out_dir: str) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        loaded_at = _dt.datetime.now().replace(microsecond=0)
        parsed = at.parse_meeting_reports(batch).persist(StorageLevel.MEMORY_AND_DISK)
        classified = at.classify_attendance_load(at.clean_meeting_reports(parsed), loaded_at)
        classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
        write_batch(at.loaded_attendance(classified), f"{out_dir}/attendance", batch_id)
        write_batch(at.attendance_rejects(classified), f"{out_dir}/attendance_rejects", batch_id)
        write_batch(at.meeting_report_failures(parsed), f"{out_dir}/failed_files", batch_id)
        write_batch(at.attendance_counts(classified), f"{out_dir}/attendance_counts", batch_id)
        classified.unpersist()
        parsed.unpersist()
    return handle


def load_attendance_incrementally(files: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Clean and load streamed report files (``path, content`` rows), each once."""
    run_stream(files, attendance_stream_handler(out_dir), checkpoint, "attendance_load")


def attendance_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    run = progress_dir(spark, data_dir, "meeting_reports", "attendance")
    load_attendance_incrementally(table_stream(spark, data_dir, "meeting_reports"), run,
                                  f"{run}/_checkpoint")
    return read_result(spark, f"{run}/attendance",
                       ATTENDANCE_TABLE)


# ---------------------------------------------------------------- timesheets


def timesheet_stream_handler(out_dir: str, employees: DataFrame, projects: DataFrame,
                             tasks: DataFrame, project_tasks: DataFrame,
                             as_of: _dt.datetime) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table = f"{out_dir}/timesheet"
        classified = ts.classify_timesheets(batch, employees, projects, tasks, project_tasks,
                                            as_of)
        classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
        start = F.lit(1).cast("long")
        if _exists(spark, table):
            ids = spark.read.schema("id_timesheet bigint, batch_id bigint").parquet(table)
            earlier = ids.where(F.col("batch_id") < batch_id)
            start = earlier.select(F.coalesce(F.max("id_timesheet"), F.lit(0)) + 1).scalar()
        write_batch(ts.number_timesheets(ts.loaded_lines(classified), start), table, batch_id)
        write_batch(ts.timesheet_rejects(classified), f"{out_dir}/timesheet_rejects", batch_id)
        write_batch(ts.timesheet_counts(classified), f"{out_dir}/timesheet_counts", batch_id)
        classified.unpersist()
    return handle


def import_timesheets_incrementally(lines: DataFrame, out_dir: str, checkpoint: str,
                                    employees: DataFrame, projects: DataFrame, tasks: DataFrame,
                                    project_tasks: DataFrame, as_of: _dt.datetime) -> None:
    """Import streamed timesheet lines against static lookups; ids continue across batches."""
    handler = timesheet_stream_handler(out_dir, employees, projects, tasks, project_tasks, as_of)
    run_stream(lines, handler, checkpoint, "timesheet_import")


def timesheet_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    from hrstar.plans.context import Loaded

    lo = Loaded(spark, data_dir)
    run = progress_dir(spark, data_dir, "timesheet_rows", "timesheet")
    import_timesheets_incrementally(table_stream(spark, data_dir, "timesheet_rows"), run,
                                    f"{run}/_checkpoint", lo.employees, lo.t.projects, lo.t.tasks,
                                    lo.t.project_tasks, lo.as_of)
    return read_result(spark, f"{run}/timesheet", TIMESHEET_TABLE)


# ------------------------------------------------------------------- history


# Updates are kept in this many folders by employee, of which a batch reads those it needs.
EMPLOYEE_FOLDERS = 64


def history_stream_handler(out_dir: str, employees: DataFrame, dev_mentors: DataFrame,
                           data_mentors: DataFrame, coordinators: DataFrame,
                           history: DataFrame) -> Callable[[DataFrame, int], None]:
    """Keep each batch of updates, then rebuild the history of the employees in it.

    An employee's versions follow from the starting history and all updates
    seen, so a late update is placed in ``(changed_at, seq)`` order and
    reopens or splits versions written before.  Other employees are left as
    they are: each batch writes its own employees only, and the newest batch
    that has an employee counts.
    """
    folder = F.pmod(F.xxhash64("employee_id"), F.lit(EMPLOYEE_FOLDERS)).cast("int").alias("folder")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        classified = hi.classify_updates(batch, employees, dev_mentors, data_mentors, coordinators)
        classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
        new = hi.applied_updates(classified)
        seen = f"{out_dir}/applied_updates"
        write_batch(new.select("*", folder), seen, batch_id, "folder")
        write_batch(hi.ignored_updates(classified), f"{out_dir}/ignored_updates", batch_id)
        touched = new.select("employee_id").distinct()
        folders = [r[0] for r in touched.select(folder).distinct().collect()]
        classified.unpersist()
        if not folders:
            return
        touched = (
            spark.read.schema(f"employee_id {dict(new.dtypes)['employee_id']}, batch_id long, folder int").parquet(seen)
            .where(F.col("batch_id") == batch_id).select("employee_id").distinct()
        )

        def of_touched(rows: DataFrame) -> DataFrame:
            return rows.join(touched, "employee_id", "left_semi")

        kept = spark.read.schema(new.select("*", F.lit(0).alias("folder"), F.lit(0).cast("long").alias("batch_id")).schema)
        updates = of_touched(kept.parquet(seen).where(F.col("folder").isin(folders))).drop("folder", "batch_id")
        before = of_touched(employees)
        versions = hi.apply_scd2(
            of_touched(history), hi.detect_employee_changes(before, updates), hi.largest_hist_id(history))
        write_batch(versions, f"{out_dir}/employee_history", batch_id)
        write_batch(hi.current_employees(before, updates), f"{out_dir}/employees", batch_id)
    return handle


def newest_by_employee(spark: SparkSession, path: str, start: DataFrame) -> DataFrame:
    """The rows of ``start`` with those of each changed employee as the last batch with that employee wrote them."""
    if not _exists(spark, path):
        return start
    rows = spark.read.schema(start.withColumn("batch_id", F.lit(0).cast("long")).schema).parquet(path)
    newest = rows.groupBy("employee_id").agg(F.max("batch_id").alias("batch_id"))
    return (
        rows.join(newest, ["employee_id", "batch_id"], "left_semi").select(*start.columns)
        .unionByName(start.join(newest, "employee_id", "left_anti"))
    )


def apply_updates_incrementally(updates: DataFrame, out_dir: str, checkpoint: str,
                                employees: DataFrame, dev_mentors: DataFrame,
                                data_mentors: DataFrame, coordinators: DataFrame,
                                history: DataFrame) -> DataFrame:
    """Apply streamed updates and return the whole history after them."""
    handler = history_stream_handler(out_dir, employees, dev_mentors, data_mentors,
                                     coordinators, history)
    run_stream(updates, handler, checkpoint, "history_update")
    return newest_by_employee(updates.sparkSession, f"{out_dir}/employee_history", history.select(*hi.HISTORY_COLUMNS))


def employee_history_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    from hrstar.plans.context import Loaded

    lo = Loaded(spark, data_dir)
    run = progress_dir(spark, data_dir, "staff_updates", "history")
    return apply_updates_incrementally(
        table_stream(spark, data_dir, "staff_updates"), run, f"{run}/_checkpoint", lo.employees, lo.t.dev_mentors,
        lo.t.data_mentors, lo.t.coordinators, lo.t.staff_history)
