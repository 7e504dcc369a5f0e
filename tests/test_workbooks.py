"""Workbook meeting reports, built here as minimal ``.xlsx`` files.

The names, addresses and times in them are made up for the test.
"""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

from hrstar.operators import attendance as at
from hrstar.sources import workbooks as wb

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def col_name(i):
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def xlsx(sheets):
    """``sheets`` is a list of ``(name, rows)``; cells are inline strings, None is no cell."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        entries = "".join(
            f'<sheet name="{escape(n)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{entries}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml"/>' for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">{rels}</Relationships>')
        for i, (_, rows) in enumerate(sheets):
            body = []
            for r, row in enumerate(rows):
                cells = "".join(
                    f'<c r="{col_name(c)}{r + 1}" t="inlineStr"><is><t>{escape(v)}</t></is></c>'
                    for c, v in enumerate(row) if v is not None)
                body.append(f'<row r="{r + 1}">{cells}</row>')
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml",
                       f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(body)}</sheetData></worksheet>')
    return buf.getvalue()


HEADER = ["Name", "First Join", "Last Leave", "In-Meeting Duration", "Email", "Participant ID (UPN)", "Role"]
ANA = ["Ana Pop", "4/21/25, 9:00:00 AM", "4/21/25, 10:00:00 AM", "1h", "a@x.example", "a@x.example", "Attendee"]
BOB = ["Bob Ion", "4/21/25, 9:05:00 AM", "4/21/25, 9:35:00 AM", "30m", "b@x.example", "b@x.example", None]

FILES = [
    # Participants sheet second; header on row 3; a blank row before the marker.
    ("/in/ETL_Session1.xlsx", xlsx([
        ("Summary", [["1. Summary"], ["Meeting title", "ETL 1"]]),
        ("Participants", [["2. Participants"], [], HEADER, ANA, BOB, ["  "], ["3. In-Meeting Activities"],
                          ["Name", "Join Time"], ["Ana Pop", "4/21/25, 9:00:00 AM"]]),
    ])),
    # No participants sheet: the first sheet; no end marker: to the end of the sheet.
    ("/in/ETL_Session2.xlsx", xlsx([
        ("Sheet1", [["Meeting title", "ETL 2"], HEADER, ANA]),
        ("Sheet2", [HEADER, BOB]),
    ])),
    # Missing Role column and columns in another order.
    ("/in/ETL_Session3.xlsx", xlsx([
        ("Participant list", [["Name", "Email", "First Join"], ["Cid", "c@x.example", "4/21/25, 9:00:00 AM"]]),
    ])),
    # A header whose first cell is not Name is no header: no rows.
    ("/in/ETL_Session4.xlsx", xlsx([("Participants", [["Email", "Name"], ["d@x.example", "Dan"]])])),
    ("/in/ETL_Session5.xlsx", b"not a zip"),
    ("/in/ETL_Session6.csv", b"ignored"),
]


def test_sheet_rows_python():
    (first, rows), (second, more) = wb.sheet_rows(FILES[1][1])
    assert (first, rows[0]) == ("Sheet1", (1, ["Meeting title", "ETL 2"]))
    assert (second, more[-1]) == ("Sheet2", (2, BOB[:6]))


def test_workbook_rows(spark):
    df = spark.createDataFrame(FILES, "path string, content binary")
    got = sorted((r["path"], r["sheet"], r["row_no"], r["name"], r["first_join"], r["role"],
                  r["email"]) for r in wb.workbook_rows(df).collect())
    assert got == [
        ("/in/ETL_Session1.xlsx", "Participants", 4, "Ana Pop", ANA[1], "Attendee", ANA[4]),
        ("/in/ETL_Session1.xlsx", "Participants", 5, "Bob Ion", BOB[1], None, BOB[4]),
        ("/in/ETL_Session2.xlsx", "Sheet1", 3, "Ana Pop", ANA[1], "Attendee", ANA[4]),
        ("/in/ETL_Session3.xlsx", "Participant list", 2, "Cid", "4/21/25, 9:00:00 AM", None, "c@x.example"),
    ]


def test_an_empty_participants_sheet_is_still_the_one_to_read(spark):
    files = [("/in/a.xlsx", xlsx([("Sheet1", [HEADER, ANA]), ("Participants", [])]))]
    assert wb.workbook_rows(spark.createDataFrame(files, "path string, content binary")).count() == 0


def test_clean_meeting_workbooks(spark):
    late = ["Late", "4/21/25, 9:00:00 AM", "", "", "", "", " organizer "]
    more = [
        ("/in/ETL_Session7.xlsx", xlsx([("Participants", [HEADER, ["Dan", "4/21/25, 9:00:00 AM", None], late])])),
        ("/in/ETL_Session8.xlsx", xlsx([("Participants", [HEADER, ["Dan", "13/45/25, 9:00:00 AM", None]])])),
        ("/in/ETL_Session9.xlsx", xlsx([("Participants", [["3. In-Meeting Activities"], HEADER, ANA])])),
        ("/in/ETL_Session10.xlsx", b""),
    ]
    parsed = wb.parse_meeting_workbooks(spark.createDataFrame(FILES + more, "path string, content binary"))
    failures = {r["path"][15:-5]: r["failure"] for r in at.meeting_report_failures(parsed).collect()}
    assert failures == {"4": "no_header", "5": "bad_workbook", "8": "bad_time", "9": "no_header", "10": "bad_workbook"}
    rows = sorted((r["path"][15:-5], r["name"], r["duration_minutes"], r["calculated_duration"], r["role"])
                  for r in at.clean_meeting_reports(parsed).collect())
    assert rows == [("1", "Ana Pop", 60.0, "1:00:00", "Attendee"), ("1", "Bob Ion", 30.0, "0:30:00", None),
                    ("2", "Ana Pop", 60.0, "1:00:00", "Attendee"), ("3", "Cid", None, None, None), ("7", "Dan", None, None, None)]
