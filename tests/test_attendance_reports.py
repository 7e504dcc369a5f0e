"""Session numbering and sessions attended against plain Python over the loaded rows."""

from __future__ import annotations

import re

import pytest

from hrstar.operators import reports as rp
from hrstar.operators import star
from hrstar.plans.context import Loaded


def discipline(source_file):
    if source_file is None:
        return None
    pos = source_file.find("_Session")
    return (source_file[:pos] or None) if pos >= 0 else None


def python_sessions(attendance):
    groups = {}
    for r in attendance:
        key = (discipline(r["source_file"]), r["first_join"].date() if r["first_join"] else None)
        groups.setdefault(key, []).append(r)
    order = sorted(groups, key=lambda k: (k[0] is None, k[0] or "", k[1] is None, k[1]))
    sessions, within = {}, {}
    for i, key in enumerate(order, start=1):
        within[key[0]] = within.get(key[0], 0) + 1
        sessions[key] = (i, f"Session{within[key[0]]}")
    return sessions


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sessions_attended_matches_python(spark, data_root, folder):
    import os
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"{folder} tables not present")
    lo = Loaded(spark, path)
    attendance_df = lo.attendance
    attendance = attendance_df.collect()
    dim_emp = lo.dim_employee.collect()
    sessions = python_sessions(attendance)

    got_sessions = {(r["discipline"], r["session_date"]): (r["session_id"], r["session_name"])
                    for r in star.dim_session(attendance_df).collect()}
    assert got_sessions == sessions

    by_name = {(d, n): sid for (d, _), (sid, n) in sessions.items()}
    attended = {}
    for r in attendance:
        m = re.search(r"Session[0-9]+", r["source_file"] or "")
        sid = by_name.get((discipline(r["source_file"]), m.group(0) if m else None))
        if sid is not None and r["name"] is not None:
            attended.setdefault(r["name"].strip(" ").lower(), set()).add(sid)
    want = sorted(
        (e["employee_id"], e["name"], e["location"], e["coordinator_name"],
         len(attended[e["name"].strip(" ").lower()]))
        for e in dim_emp if e["name"].strip(" ").lower() in attended)
    got = sorted(tuple(r) for r in rp.sessions_attended(
        attendance_df, lo.dim_employee, star.dim_session(attendance_df)).collect())
    assert got == want
    assert len(want) > 0
    beside = rp.sessions_attended_vs_available(
        attendance_df, lo.dim_employee, star.dim_session(attendance_df)).collect()
    assert {r["total_sessions_available"] for r in beside} == {len(sessions)}
    assert sorted((r["employee_id"], r["total_sessions_attended"]) for r in beside) == [
        (w[0], w[4]) for w in want]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_attendance_by_discipline_matches_python(spark, data_root, folder):
    import os
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"{folder} tables not present")
    lo = Loaded(spark, path)
    attendance_df = lo.attendance
    attendance = attendance_df.collect()
    sessions = python_sessions(attendance)
    names = {(d, n) for (d, _), (_, n) in sessions.items()}
    wanted = ("ETL", "PLSQL", "RDBMS", "SDLC", "DataModeling", "SoftwareArchitecture")
    per_key = {}
    for r in attendance:
        m = re.search(r"Session[0-9]+", r["source_file"] or "")
        d = discipline(r["source_file"])
        if (d, m.group(0) if m else None) in names and r["name"] is not None:
            counts = per_key.setdefault(r["name"].strip(" ").lower(), dict.fromkeys(wanted, 0))
            if d in counts:
                counts[d] += 1
    want = {}
    for e in lo.dim_employee.collect():
        counts = per_key.get(e["name"].strip(" ").lower())
        if counts is None:
            continue
        row = want.setdefault(e["name"], dict.fromkeys(wanted, 0))
        for d in wanted:
            row[d] += counts[d]
    got = {r["employee_name"]: {d: r[d.lower()] for d in wanted}
           for r in rp.attendance_by_discipline(attendance_df, lo.dim_employee,
                                                star.dim_session(attendance_df)).collect()}
    assert got == want
    assert len(want) > 0
