"""Participants of meeting report files, whatever the format of the file."""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Participant columns of a report, by header name, and their output names.
REPORT_COLUMNS = (
    ("Name", "name"),
    ("First Join", "first_join"),
    ("Last Leave", "last_leave"),
    ("In-Meeting Duration", "in_meeting_duration"),
    ("Email", "email"),
    ("Participant ID (UPN)", "participant_id"),
    ("Role", "role"),
)
TIMES = ("first_join", "last_leave")
# Parsed rows take many times the room of their file, so few files are held parsed at a time.
FILES_AT_ONCE = 32
# Meeting report stamps: 6/4/25, 10:46:06 AM (two-digit years are 20yy).
STAMP = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}), ([0-9]{1,2}):([0-9]{2}):([0-9]{2}) ([AaPp])[Mm]"


def parse_participants(
    files: DataFrame, extension: str, read_rows: Callable[[bytes], tuple[list[list[str]], str | None]],
    empty_times: bool,
) -> DataFrame:
    """``path``, ``failure`` and ``participants`` of each file with this extension.

    ``read_rows`` gives a file's header and data rows as cells, or a failure.
    Cells go by header name; a missing column or an empty cell is NULL.  A
    time that does not parse fails the file as ``bad_time``, and so does an
    empty one unless ``empty_times``.  Each file is read and parsed once, by
    the task that scans it, which hands on its rows after every few files.
    """
    columns, times, stamp, at_once = REPORT_COLUMNS, TIMES, re.compile(STAMP), FILES_AT_ONCE
    kinds = [(name, pa.timestamp("us") if name in times else pa.string()) for _, name in columns]
    kind = pa.list_(pa.struct(kinds))

    def moment(text: str) -> _dt.datetime | None:
        found = stamp.fullmatch(text)
        if not found:
            return None
        month, day, year, hour, minute, second = map(int, found.groups()[:6])
        if not 1 <= hour <= 12:
            return None
        try:
            return _dt.datetime(2000 + year, month, day, hour % 12 + 12 * (found[7] in "Pp"), minute, second)
        except ValueError:
            return None

    def participants(raw: bytes) -> tuple[list[dict], str | None]:
        rows, failure = read_rows(raw)
        if failure or not rows:
            return [], failure
        places = {name: rows[0].index(title) for title, name in columns if title in rows[0]}
        found = []
        for cells in rows[1:]:
            row = {name: cells[at] or None for name, at in places.items() if at < len(cells)}
            for name in times:
                text = row.get(name)
                row[name] = moment(text) if text else None
                if row[name] is None and (text or not empty_times):
                    return [], "bad_time"
            found.append(row)
        return found, None

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (some.slice(at, at_once) for some in batches for at in range(0, some.num_rows, at_once)):
            parsed = [participants(raw.as_py()) for raw in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([p[1] for p in parsed], pa.string()), pa.array([p[0] for p in parsed], kind)],
                ["path", "failure", "participants"],
            )

    fields = ", ".join(f"{name}: {'timestamp_ntz' if name in times else 'string'}" for _, name in columns)
    return files.where(F.col("path").endswith(extension)).select("path", "content").mapInArrow(
        parse, f"path string, failure string, participants array<struct<{fields}>>"
    )
