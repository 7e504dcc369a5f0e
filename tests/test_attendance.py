"""Meeting report cutting and cleaning on small report files built here.

The names, addresses and times in these reports are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa

from hrstar.operators import attendance as at
from hrstar.sources.participants import FILES_AT_ONCE

HEADER = "Name\tFirst Join\tLast Leave\tIn-Meeting Duration\tEmail\tParticipant ID (UPN)\tRole"


def report(lines, encoding="utf-16", newline="\n"):
    body = newline.join(["1. Summary", "Meeting title\tTest", "", *lines])
    return body.encode(encoding)


GOOD = report([
    "2. Participants", HEADER,
    "Ana Pop\t4/21/25, 9:00:00 AM\t4/21/25, 10:00:03 AM\t1h\ta@x.example\ta@x.example\tAttendee",
    "   ",
    "Bob Ion\t4/21/25, 9:00:00 AM\t4/21/25, 9:00:03 AM\t3s\tb@x.example\tb@x.example\t",
    "Org One\t4/21/25, 8:00:00 AM\t4/21/25, 11:00:00 AM\t3h\to@x.example\to@x.example\t ORGANIZER ",
    "Late Leaver\t4/21/25, 11:59:59 PM\t4/22/25, 12:00:14 AM\t15s\tl@x.example\tl@x.example\tAttendee",
    "",
    "3. In-Meeting Activities", "Name\tJoin Time",
    "Ana Pop\t4/21/25, 9:00:00 AM",
])
FILES = [
    ("/in/ETL_Session1.csv", GOOD),
    ("/in/ETL_Session2.csv", report(["2. Participants", HEADER, "x\t4/21/25, 9:00:00 AM\tlater\t\t\t\t",
                                     "3. In-Meeting Activities"])),
    ("/in/ETL_Session3.csv", report(["Participants missing", HEADER])),
    ("/in/ETL_Session4.csv", report(["2. Participants", HEADER])),
    ("/in/ETL_Session5.csv", b"\x00\xd8\x41"),                        # truncated UTF-16
    ("/in/ETL_Session6.csv", report(["2. Participants", HEADER,
                                     "Cid\t4/21/25, 9:00:00 AM\t4/21/25, 9:30:00 AM\t30m\tc@x\tc@x\tAttendee",
                                     "3. In-Meeting Activities"], newline="\r\n")),
    ("/in/notes.txt", GOOD),                                          # other extension: left out
]


def parsed(spark):
    df = spark.createDataFrame(FILES, "path string, content binary")
    return at.parse_meeting_reports(df)


def test_participants_section_python():
    lines, failure = at.participants_section(GOOD)
    assert failure is None
    assert lines[0] == HEADER and len(lines) == 5
    assert at.participants_section(None) == (None, "bad_encoding")
    assert at.participants_section(report(["x"]))[1] == "no_participants_marker"


def test_failures(spark):
    got = {r["path"]: r["failure"] for r in at.meeting_report_failures(parsed(spark)).collect()}
    assert got == {
        "/in/ETL_Session2.csv": "bad_time",
        "/in/ETL_Session3.csv": "no_participants_marker",
        "/in/ETL_Session4.csv": "no_end_marker",
        "/in/ETL_Session5.csv": "bad_encoding",
    }


def test_clean_rows(spark):
    rows = at.clean_meeting_reports(parsed(spark)).collect()
    got = {(r["path"], r["name"]): r for r in rows}
    assert set(got) == {("/in/ETL_Session1.csv", "Ana Pop"), ("/in/ETL_Session1.csv", "Bob Ion"),
                        ("/in/ETL_Session1.csv", "Late Leaver"), ("/in/ETL_Session6.csv", "Cid")}
    ana = got[("/in/ETL_Session1.csv", "Ana Pop")]
    assert ana["first_join"] == dt.datetime(2025, 4, 21, 9, 0, 0)
    assert ana["calculated_duration"] == "1:00:03"
    assert ana["duration_minutes"] == 60.0
    bob = got[("/in/ETL_Session1.csv", "Bob Ion")]
    assert bob["role"] is None
    assert bob["duration_minutes"] == 0.0           # 0.05 minutes rounds half to even
    late = got[("/in/ETL_Session1.csv", "Late Leaver")]
    assert late["calculated_duration"] == "0:00:15" and late["duration_minutes"] == 0.2
    assert got[("/in/ETL_Session6.csv", "Cid")]["duration_minutes"] == 30.0


def test_rows_are_handed_on_after_few_files(spark):
    """However many files Spark passes at once, few are held parsed."""
    class Files:
        def where(self, *_):
            return self

        select = where

        def mapInArrow(self, parse, schema):
            return parse

    batch = pa.RecordBatch.from_pydict({"path": [f"/in/{n}.csv" for n in range(1000)], "content": [GOOD] * 1000})
    sizes = [some.num_rows for some in at.parse_meeting_reports(Files())(iter([batch]))]
    assert sum(sizes) == 1000 and max(sizes) <= FILES_AT_ONCE
