"""Comparing exported visits with stored ones, and erasing deleted people."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pyarrow.parquet as pq

from rapport import schemas
from rapport.jobs import ingest, maintenance
from rapport.plans.erasure import PERSON_COLUMNS
from tests.compare import bag

NOON = dt.datetime(2026, 6, 2, 12)


def store(spark, root, name, rows):
    spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")


def test_statuses_of_exported_visits(spark, scratch):
    # Visits and export lines made up for the test.
    def visit(access_id, kind="post_like", time=NOON, received=NOON):
        return (access_id, 1, 2, kind, time, received)

    late = NOON + dt.timedelta(days=9)
    visits = [visit(1), visit(1), visit(2), visit(3), visit(4, None), visit(5), visit(6, received=late), visit(7), visit(8, None, None)]
    store(spark, scratch, "access_logs", visits)
    first, last = "exports/access_logs/dt=2026-06-01/a.csv", "exports/access_logs/dt=2026-06-03/b.csv"
    lines = [
        "AccessID,ByWho,WhatPage,TypeOfAccess,AccessTime",
        "1,1,2,Post Like,2026-06-02 12:00:00",
        " 01,1,2, post like ,2026-06-02 12:00:00.000000",
        "2,1,2,Post Like,2026-06-02 13:00:00",
        "4,1,2,,2026-06-02 12:00:00",
        "7,1,2,Post Like,2026-06-02 12:00:00",
        "7,1,3,Post Like,2026-06-02 12:00:00",
        "8,1,2,,",
        "9,1,2,Post Like,2026-06-02 12:00:00",
        "x,1,2,Post Like,2026-06-02 12:00:00",
        "10,1",
    ]
    rows = [(first, i, line) for i, line in enumerate(lines)] + [(last, 1, "")]
    store(spark, scratch, "visit_exports", rows)
    out = os.path.join(scratch, "out")
    got = {r.access_id: r.status for r in ingest.reconcile_visit_exports(spark, scratch, out=out).collect()}
    assert got == {2: "different", 3: "missing", 5: "missing", 7: "different", 9: "extra"}
    rejected = spark.read.parquet(f"{out}/rejected").collect()
    assert {(r.line_no, r.reason) for r in rejected} == {(9, "no visit id"), (10, "missing what_page")}


def test_exports_of_the_sample_tables(spark, tables_root):
    stored = {r["access_id"]: r for r in pq.read_table(f"{tables_root}/access_logs.parquet").to_pylist()}
    found = ingest.reconcile_visit_exports(spark, tables_root).collect()
    by_status = Counter(r.status for r in found)
    assert set(by_status) == {"missing", "extra", "different"} and len({r.access_id for r in found}) == len(found)
    assert all((r.access_id in stored) == (r.status != "extra") for r in found)


def test_erased_people_are_gone_and_other_rows_stay(spark, tables_root, scratch):
    first, second = os.path.join(scratch, "first"), os.path.join(scratch, "second")
    erased = {r.person_id for r in maintenance.erase_deleted_people(spark, tables_root, out=first).collect()}
    assert erased
    for name, columns in PERSON_COLUMNS.items():
        before = pq.read_table(f"{tables_root}/{name}.parquet").to_pylist()
        expected = bag(tuple(r.values()) for r in before if not any(r[c] in erased for c in columns))
        assert bag(spark.read.parquet(f"{first}/{name}.parquet").collect()) == expected
    os.symlink(f"{tables_root}/profile_changes.parquet", f"{first}/profile_changes.parquet")
    again = maintenance.erase_deleted_people(spark, first, out=second).collect()
    assert {r.person_id for r in again} == erased
    assert all(r.profile_rows == r.friendship_rows == r.visit_rows == 0 for r in again)
