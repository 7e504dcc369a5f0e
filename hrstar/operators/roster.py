"""Roster import: the employees table and its mentor and coordinator lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrstar.functions.text import name_key, too_wide
from hrstar.operators.lookups import flag_exists

EMPLOYEE_COLUMNS = ["employee_id", "name", "location", "dev_id", "data_id", "coord_id"]


def classify_roster(staff: DataFrame, dev_mentors: DataFrame, data_mentors: DataFrame,
                    coordinators: DataFrame) -> DataFrame:
    """Staff rows with the first table rule they break (``reject_reason``, NULL if none).

    Rules, in order: name NULL, name over 100 UTF-8 bytes, location over 50,
    then a non-NULL dev_id, data_id or coord_id missing from its lookup.
    """
    df = staff.select(*EMPLOYEE_COLUMNS)
    df = flag_exists(df, ["dev_id"], dev_mentors, ["dev_id"], "_dev_ok")
    df = flag_exists(df, ["data_id"], data_mentors, ["data_id"], "_data_ok")
    df = flag_exists(df, ["coord_id"], coordinators, ["coord_id"], "_coord_ok")
    reason = (
        F.when(F.col("name").isNull(), F.lit("name is NULL"))
        .when(too_wide("name", 100), F.lit("name over 100 bytes"))
        .when(too_wide("location", 50), F.lit("location over 50 bytes"))
        .when(F.col("dev_id").isNotNull() & ~F.col("_dev_ok"), F.lit("dev_id not in dev_mentors"))
        .when(F.col("data_id").isNotNull() & ~F.col("_data_ok"), F.lit("data_id not in data_mentors"))
        .when(F.col("coord_id").isNotNull() & ~F.col("_coord_ok"), F.lit("coord_id not in coordinators"))
    )
    return df.select(*EMPLOYEE_COLUMNS, reason.alias("reject_reason"))


def accepted_employees(classified: DataFrame) -> DataFrame:
    """The employees table: accepted staff rows with every value as given."""
    return classified.where(F.col("reject_reason").isNull()).select(*EMPLOYEE_COLUMNS)


def roster_rejects(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reject_reason").isNotNull())


def roster_counts(classified: DataFrame) -> DataFrame:
    return classified.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(F.col("reject_reason").isNull()).alias("loaded"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("failed"),
        F.lit(0).cast("long").alias("skipped"),
    ).select(F.lit("roster").alias("load"), "input_rows", "loaded", "failed", "skipped")


def ambiguous_roster_names(employees: DataFrame) -> DataFrame:
    """Name keys that two or more employees share, which multiply name-join rows."""
    return (
        employees.groupBy(name_key("name").alias("name_key"))
        .agg(F.count(F.lit(1)).alias("employees"),
             F.min("employee_id").alias("first_id"),
             F.max("employee_id").alias("last_id"))
        .where(F.col("employees") >= 2)
    )
