"""Meeting attendance: cut participants out of each report, parse, measure, stage.

A report file is one row, read and judged as a whole by the task that scans
it, so no step needs a shuffle.  Only the participants of valid files become
rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrstar.functions.text import blank_to_null, strip_unicode, too_wide
from hrstar.functions.times import (
    round_half_even_div,
    seconds_between,
    wall_clock,
    timedelta_text,
)
from hrstar.sources.participants import parse_participants

START_MARKER = "2. Participants"
END_MARKER = "3. In-Meeting Activities"
CLEAN_ATTENDANCE_COLUMNS = ["path", "name", "first_join", "last_leave", "in_meeting_duration",
                            "email", "participant_id", "role", "calculated_duration",
                            "duration_minutes"]
ATTENDANCE_COLUMNS = ["name", "first_join", "last_leave", "in_meeting_duration", "email",
                      "participant_id", "role", "calculated_duration", "duration_minutes",
                      "source_file", "etl_loaded_at"]


def _section_cutter():
    """Build the per-file function in a closure, so Spark ships its code to the
    Python workers by value and the workers need not import this package."""
    start_marker, end_marker = START_MARKER, END_MARKER

    def participants_section(raw):
        """Non-blank lines strictly between the two section markers, and any failure.

        The content must decode as UTF-16 (a byte-order mark is honoured);
        the section runs from the first line containing the participants
        marker to the first later line containing the activities marker.
        Lines end at CR, LF or CRLF.
        """
        if raw is None:
            return None, "bad_encoding"
        try:
            text = bytes(raw).decode("utf-16")
        except UnicodeDecodeError:
            return None, "bad_encoding"
        lines = text.replace("\r\n", "\n").replace("\r", "\n").split("\n")
        start = next((i for i, line in enumerate(lines) if start_marker in line), None)
        if start is None:
            return None, "no_participants_marker"
        end = next((i for i in range(start + 1, len(lines)) if end_marker in lines[i]), None)
        if end is None:
            return None, "no_end_marker"
        return [line for line in lines[start + 1:end] if line.strip()], None

    def report_rows(raw):
        lines, failure = participants_section(raw)
        return [line.split("\t") for line in lines or ()], failure

    return participants_section, report_rows


participants_section, _report_rows = _section_cutter()


def parse_meeting_reports(reports: DataFrame, extension: str = ".csv") -> DataFrame:
    """One row per report file: ``path``, ``failure`` and its ``participants``.

    ``failure`` is the first of ``bad_encoding``, ``no_participants_marker``,
    ``no_end_marker`` and ``bad_time`` that holds, NULL for a valid file.
    Files with another extension are left out.
    """
    return parse_participants(reports, extension, _report_rows, empty_times=False)


def meeting_report_failures(parsed: DataFrame) -> DataFrame:
    """Report files rejected as a whole, with the kind of failure."""
    return parsed.where(F.col("failure").isNotNull()).select("path", "failure")


def clean_meeting_reports(parsed: DataFrame) -> DataFrame:
    """Participant rows of the valid files, measured, organizers dropped.

    ``duration_minutes`` is the stay in minutes rounded half to even to one
    decimal and ``calculated_duration`` renders it as ``H:MM:SS`` after whole
    days; a NULL role stays.
    """
    rows = parsed.where(F.col("failure").isNull()).select("path", F.inline("participants"))
    secs = seconds_between("first_join", "last_leave")
    return (
        rows.withColumn("role", strip_unicode("role"))
        .where(~F.coalesce(F.lower("role") == F.lit("organizer"), F.lit(False)))
        .select(
            *CLEAN_ATTENDANCE_COLUMNS[:8],
            timedelta_text(secs).alias("calculated_duration"),
            (round_half_even_div(secs, 6) / F.lit(10.0)).alias("duration_minutes"),
        )
    )


def clean_output_name(path) -> F.Column:
    """``Processed_<file stem>``: the clean output's name for a report path."""
    file_name = F.regexp_extract(path, r"([^/]*)$", 1)
    stem = F.regexp_replace(file_name, r"(?<=.)\.[^.]*$", "")
    return F.concat(F.lit("Processed_"), stem)


def report_folder(path) -> F.Column:
    return F.regexp_replace(path, r"/[^/]*$", "")


# Column widths of the attendance staging table, in UTF-8 bytes, in checking order.
ATTENDANCE_WIDTHS = (("name", 100), ("email", 100), ("participant_id", 100),
                     ("in_meeting_duration", 20), ("calculated_duration", 20), ("role", 50),
                     ("source_file", 50))


def classify_attendance_load(clean: DataFrame, as_of: _dt.datetime,
                             first_join_text: str | None = None) -> DataFrame:
    """Stage clean attendance rows, labelled with their session file.

    ``source_file`` is the clean output's stem with every ``Processed_``
    removed.  Rows without both times are skipped (as are repeated header
    rows when the first-join text is given); values wider than their column
    fail.
    """
    label = F.regexp_replace(clean_output_name(F.col("path")), "Processed_", "")
    df = clean.select(
        *[blank_to_null(c).alias(c) if c in {"name", "in_meeting_duration", "email",
                                             "participant_id", "role", "calculated_duration"}
          else F.col(c) for c in CLEAN_ATTENDANCE_COLUMNS[1:]],
        (F.col(first_join_text) == F.lit("Join Time")).alias("_header_row")
        if first_join_text else F.lit(False).alias("_header_row"),
        label.alias("source_file"),
        wall_clock(as_of).alias("etl_loaded_at"),
    )
    df = df.withColumn("duration_minutes", F.coalesce(
        F.col("duration_minutes").try_cast("double"), F.lit(0.0)))
    skipped = F.col("_header_row") | F.col("first_join").isNull() | F.col("last_leave").isNull()
    reason = F.when(F.col("_header_row"), F.lit("repeated header row")).when(
        skipped, F.lit("first_join or last_leave missing"))
    for column, width in ATTENDANCE_WIDTHS:
        reason = reason.when(too_wide(column, width), F.lit(f"{column} over {width} bytes"))
    return df.withColumn("reject_reason", reason).withColumn(
        "status", F.when(skipped, F.lit("skipped")).when(reason.isNotNull(), F.lit("failed")))


def loaded_attendance(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status").isNull()).select(*ATTENDANCE_COLUMNS)


def attendance_rejects(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status").isNotNull()).select(
        *ATTENDANCE_COLUMNS, "status", "reject_reason")


def attendance_counts(classified: DataFrame) -> DataFrame:
    return classified.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(F.col("status").isNull()).alias("loaded"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
    ).select(F.lit("attendance").alias("load"), "input_rows", "loaded", "failed", "skipped")
