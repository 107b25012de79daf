"""Parsing raw export lines, checked against a plain-Python reading of the same rules."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest

from rapport import schemas
from rapport.sources.csv_files import read_export_csv
from rapport.sources.export_lines import KINDS, accepted_rows, export_lines, line_report, parse_lines, rejected_lines
from tests.compare import assert_same

INT = re.compile(r"^[+-]?[0-9]+$")
FULL_TIME = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$")
DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def py_fields(text):
    reader = csv.reader([text], skipinitialspace=True)
    return next(reader, [])


def py_text(v):
    if v is None:
        return None
    v = v.strip(" ")
    return v or None


def py_int(v, bits=64):
    v = py_text(v)
    if v is None or not INT.match(v):
        return None
    n = int(v)
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None


def py_date(v):
    if v is None or not DATE.match(v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def py_time(v):
    v = py_text(v)
    if v is None:
        return None
    if FULL_TIME.match(v):
        try:
            day, clock = v.split(" ")
            hms, _, frac = clock.partition(".")
            h, m, s = (int(x) for x in hms.split(":"))
            return dt.datetime.combine(dt.date.fromisoformat(day), dt.time(h, m, s, int(frac.ljust(6, "0")) if frac else 0))
        except ValueError:
            pass
    d = py_date(v[:10])
    return dt.datetime.combine(d, dt.time()) if d else None


PARSE = {"long": py_int, "int": lambda v: py_int(v, 32), "date": lambda v: py_date(py_text(v)), "time": py_time, "text": py_text}


def py_classify(kind, line):
    spec = KINDS[kind]
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return "blank", None
    raw = py_fields(text)
    raw = [r.strip() for r in raw] + [None] * (len(spec.fields) - len(raw))
    if (raw[0] or "").strip() == spec.header:
        return "header", None
    values = tuple(PARSE[f.parse](raw[i]) for i, f in enumerate(spec.fields))
    for i, f in enumerate(spec.fields):
        if f.required and values[i] is None:
            return "rejected", None
    return "accepted", values


def py_accepted(kind, lines):
    out = []
    for file, line_no, line in lines:
        if not file.startswith(f"exports/{kind}/"):
            continue
        cls, values = py_classify(kind, line)
        if cls == "accepted":
            out.append((file, line_no) + values)
    return out


def table_lines(root):
    t = pq.read_table(os.path.join(root, "csv_lines.parquet")).to_pylist()
    return [(r["file"], r["line_no"], r["line"]) for r in t]


@pytest.mark.parametrize("kind", sorted(KINDS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_accepted_rows_match_plain_python(spark, kind, folder, tables_root):
    root = tables_root.replace("sf0.001", folder)
    lines = spark.read.schema(schemas.CSV_LINES).parquet(f"{root}/csv_lines.parquet")
    got = accepted_rows(parse_lines(export_lines(lines, kind), kind), kind)
    assert_same(got, py_accepted(kind, table_lines(root)))


# Made-up export lines covering the dirty cases.
ACCESS_LINES = [
    "AccessID,ByWho,WhatPage,TypeOfAccess,AccessTime",
    "0,1,2,Liked Post,2024-03-01 00:00:00",
    "1, 1 , 3 ,Liked Post,2024-03-02 00:00:00",
    "2,2,1",
    "3,2",
    "",
    "4,x,1,Liked Post,2024-03-03 00:00:00",
    "5,3,1,Liked Post,not-a-date",
    "AccessID,ByWho,WhatPage,TypeOfAccess,AccessTime",
    "6,4,1,Liked Post,2024-03-04 00:00:00,extra",
    "7,05,1,Liked Post,2024-03-05",
    "8,6,1,Liked Post,2024-03-06 25:61:00",
    "9,6,1,Post Like,2024-03-06 10:11:12.123456\r",
    "x,7,1,,",
]


def test_dirty_visit_lines(spark):
    lines = spark.createDataFrame(
        [("exports/access_logs/dt=2024-03-01/a.csv", i + 1, line) for i, line in enumerate(ACCESS_LINES)],
        schemas.CSV_LINES,
    )
    parsed = parse_lines(lines, "access_logs").persist()
    got = {r.line_no: r for r in accepted_rows(parsed, "access_logs").collect()}
    assert sorted(got) == [2, 3, 4, 8, 10, 11, 12, 13, 14]
    assert (got[3].by_who, got[3].what_page) == (1, 3)
    assert got[4].access_type is None and got[4].access_time is None
    assert got[8].access_time is None
    assert got[11].by_who == 5 and got[11].access_time == dt.datetime(2024, 3, 5)
    assert got[12].access_time == dt.datetime(2024, 3, 6)
    assert got[13].access_time == dt.datetime(2024, 3, 6, 10, 11, 12, 123456)
    assert got[14].access_id is None and got[14].access_type is None
    reasons = {r.line_no: r.reason for r in rejected_lines(parsed).collect()}
    assert reasons == {5: "missing what_page", 7: "by_who is not an integer"}
    report = line_report(lines).collect()[0]
    assert (report.total_lines, report.header_lines, report.blank_lines, report.rejected_lines, report.accepted_rows) == (14, 2, 1, 2, 9)


def test_quoted_names_and_leading_zeros(spark):
    # Made-up profile lines.
    lines = spark.createDataFrame(
        [
            ("exports/profiles/dt=1/a.csv", 1, 'PersonID,Name,Nationality,Country Code,Hobby'),
            ("exports/profiles/dt=1/a.csv", 2, '10,"Fox, Jr.",Peru,051,Golf'),
            ("exports/profiles/dt=1/a.csv", 3, ' 011 , Ann ,  , x1 ,'),
        ],
        schemas.CSV_LINES,
    )
    got = sorted(tuple(r)[2:] for r in accepted_rows(parse_lines(lines, "profiles"), "profiles").collect())
    assert got == [(10, "Fox, Jr.", "Peru", 51, "Golf"), (11, "Ann", None, None, None)]


def test_report_laws(spark, tables_root):
    root = tables_root.replace("sf0.001", "odd")
    lines = spark.read.schema(schemas.CSV_LINES).parquet(f"{root}/csv_lines.parquet")
    report = line_report(lines).collect()
    for r in report:
        assert r.total_lines == r.header_lines + r.blank_lines + r.rejected_lines + r.accepted_rows
    assert sum(r.total_lines for r in report) == lines.count()


def test_reading_export_files(spark, scratch):
    path = os.path.join(scratch, "visits")
    os.makedirs(path)
    with open(os.path.join(path, "part-1.csv"), "w") as f:
        f.write("\n".join(ACCESS_LINES[:7]) + "\n")
    with open(os.path.join(path, "part-2.csv"), "w") as f:
        f.write("\r\n".join(ACCESS_LINES[7:]) + "\r\n")
    df = read_export_csv(spark, path, "access_logs")
    assert df.columns == ["access_id", "by_who", "what_page", "access_type", "access_time"]
    assert sorted(r.access_id for r in df.collect() if r.access_id is not None) == [0, 1, 2, 5, 6, 7, 8, 9]
    assert df.count() == 9
