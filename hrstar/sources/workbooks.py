"""Meeting reports delivered as workbooks (``.xlsx``) instead of UTF-16 text.

A workbook is a zip of XML parts.  The task that scans a file reads it once:

* the sheet is the first whose name contains ``Participant``, else the first;
* it ends before the first row whose first cell holds the activities marker;
* the header is the first row before that end whose first cell is ``Name``;
* the rows below it, wholly empty ones excepted, are the participants.
"""

from __future__ import annotations

import io
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrstar.sources.participants import FILES_AT_ONCE, REPORT_COLUMNS, parse_participants

# Participant sheets are picked by this part of the sheet name.
PARTICIPANT_SHEET = "Participant"
# The header row starts with this cell.
HEADER_FIRST_CELL = "Name"
# The row that ends the participants section contains this text.
END_MARKER = "3. In-Meeting Activities"


def _workbook_readers():
    """Build the per-file parser in a closure, so Spark ships it to the
    Python workers by value and they need not import this package."""
    sheet_part, first_cell, end_marker = PARTICIPANT_SHEET, HEADER_FIRST_CELL, END_MARKER
    main_ns = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
    rel_ns = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
    pkg_ns = "{http://schemas.openxmlformats.org/package/2006/relationships}"
    cell_ref = re.compile(r"^([A-Z]+)")

    def column_index(ref):
        m = cell_ref.match(ref or "")
        if not m:
            return None
        n = 0
        for ch in m.group(1):
            n = n * 26 + (ord(ch) - 64)
        return n - 1

    def text_of(node):
        return "".join(t.text or "" for t in node.iter(f"{main_ns}t"))

    def sheet_rows(raw):
        """The name of every sheet in workbook order, with its rows as ``(row_no, cells)``.

        Raises on anything that is not a readable workbook.
        """
        with zipfile.ZipFile(io.BytesIO(bytes(raw))) as z:
            names = set(z.namelist())
            shared = []
            if "xl/sharedStrings.xml" in names:
                root = ET.fromstring(z.read("xl/sharedStrings.xml"))
                shared = [text_of(si) for si in root.iter(f"{main_ns}si")]
            rels = {}
            if "xl/_rels/workbook.xml.rels" in names:
                for r in ET.fromstring(z.read("xl/_rels/workbook.xml.rels")).iter(f"{pkg_ns}Relationship"):
                    target = r.get("Target", "")
                    target = target.lstrip("/") if target.startswith("/") else "xl/" + target
                    rels[r.get("Id")] = target
            book = ET.fromstring(z.read("xl/workbook.xml"))
            out = []
            for sheet in book.iter(f"{main_ns}sheet"):
                part = rels.get(sheet.get(f"{rel_ns}id"))
                if part is None or part not in names:
                    continue
                rows = []
                out.append((sheet.get("name") or "", rows))
                data = ET.fromstring(z.read(part))
                for row_pos, row in enumerate(data.iter(f"{main_ns}row")):
                    row_no = int(row.get("r") or row_pos + 1)
                    cells = {}
                    for pos, c in enumerate(row.iter(f"{main_ns}c")):
                        idx = column_index(c.get("r"))
                        idx = pos if idx is None else idx
                        kind = c.get("t")
                        v = c.find(f"{main_ns}v")
                        if kind == "inlineStr":
                            value = text_of(c)
                        elif kind == "s" and v is not None and v.text is not None:
                            value = shared[int(v.text)]
                        else:
                            value = v.text if v is not None else None
                        cells[idx] = value
                    width = max(cells) + 1 if cells else 0
                    rows.append((row_no, [cells.get(i) for i in range(width)]))
            return out

    def participant_rows(raw):
        """The sheet's name, its header, its participants as ``(row_no, cells)``, and any failure."""
        try:
            sheets = sheet_rows(raw)
        except Exception:  # whatever is wrong with a damaged file, it is no workbook
            return None, [], [], "bad_workbook"
        name, rows = next((s for s in sheets if sheet_part in s[0]), sheets[0] if sheets else (None, []))
        end = next((i for i, (_, c) in enumerate(rows) if c and end_marker in (c[0] or "")), len(rows))
        start = next((i for i in range(end) if rows[i][1] and rows[i][1][0] == first_cell), None)
        if start is None:
            return name, [], [], "no_header"
        found = [(no, c) for no, c in rows[start + 1:end] if any((v or "").strip() for v in c)]
        return name, rows[start][1], found, None

    return sheet_rows, participant_rows


sheet_rows, _participant_rows = _workbook_readers()


def workbook_rows(files: DataFrame, extension: str = ".xlsx") -> DataFrame:
    """Participant rows of the workbooks among ``path, content`` rows, as text and unchanged.

    Columns: ``path``, ``sheet``, ``row_no`` (from 1, empty rows counting) and the
    participant columns by header name; a missing column or an empty cell is
    NULL.  Files that are no workbook or have no header give no rows.
    """
    read, titles, at_once = _participant_rows, REPORT_COLUMNS, FILES_AT_ONCE
    columns = ["path", "sheet", "row_no", *(name for _, name in titles)]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int32() if name == "row_no" else pa.string() for name in columns]
        for batch in (some.slice(at, at_once) for some in batches for at in range(0, some.num_rows, at_once)):
            found = []
            for path, raw in zip(batch.column(0).to_pylist(), batch.column(1)):
                sheet, header, rows, _ = read(raw.as_py())
                places = [header.index(title) if title in header else None for title, _ in titles]
                for row_no, cells in rows:
                    values = (cells[at] or None if at is not None and at < len(cells) else None for at in places)
                    found.append((path, sheet, row_no, *values))
            data = zip(*found) if found else [()] * len(columns)
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(data, kinds)], columns)

    schema = ", ".join(f"{name} {'int' if name == 'row_no' else 'string'}" for name in columns)
    return files.where(F.col("path").endswith(extension)).select("path", "content").mapInArrow(parse, schema)


def parse_meeting_workbooks(files: DataFrame, extension: str = ".xlsx") -> DataFrame:
    """One row per workbook: ``path``, ``failure`` and its ``participants``.

    ``failure`` is the first of ``bad_workbook``, ``no_header`` and
    ``bad_time`` that holds, NULL for a valid file.  The rows have the form of
    parsed text reports and are cleaned alike; a time may be empty.
    """
    read = _participant_rows

    def cells(raw):
        _, header, rows, failure = read(raw)
        return [header, *(c for _, c in rows)], failure

    return parse_participants(files, extension, cells, empty_times=True)
