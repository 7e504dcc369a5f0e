"""The raw input tables, read lazily from a folder of Parquet files."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# Input tables of the programme, one Parquet file each.
TABLE_NAMES = (
    "staff", "dev_mentors", "data_mentors", "coordinators", "projects", "tasks",
    "project_tasks", "timesheet_rows", "calendar_rows", "meeting_reports", "meeting_workbooks",
    "staff_updates", "staff_history",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy handles on every input table of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def _t(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def staff(self) -> DataFrame:
        return self._t("staff")

    @cached_property
    def dev_mentors(self) -> DataFrame:
        return self._t("dev_mentors")

    @cached_property
    def data_mentors(self) -> DataFrame:
        return self._t("data_mentors")

    @cached_property
    def coordinators(self) -> DataFrame:
        return self._t("coordinators")

    @cached_property
    def projects(self) -> DataFrame:
        return self._t("projects")

    @cached_property
    def tasks(self) -> DataFrame:
        return self._t("tasks")

    @cached_property
    def project_tasks(self) -> DataFrame:
        return self._t("project_tasks")

    @cached_property
    def timesheet_rows(self) -> DataFrame:
        return self._t("timesheet_rows")

    @cached_property
    def calendar_rows(self) -> DataFrame:
        return self._t("calendar_rows")

    @cached_property
    def meeting_reports(self) -> DataFrame:
        return self._t("meeting_reports")

    @cached_property
    def meeting_workbooks(self) -> DataFrame:
        return self._t("meeting_workbooks")

    @cached_property
    def staff_updates(self) -> DataFrame:
        return self._t("staff_updates")

    @cached_property
    def staff_history(self) -> DataFrame:
        return self._t("staff_history")
