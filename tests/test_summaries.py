"""Page visitors for any period: within the stated error, and renewed only where late visits arrive."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rapport.jobs import maintenance
from rapport.plans import summaries
from rapport.sources import tables

FIRST, LAST = dt.date(2026, 2, 10), dt.date(2026, 5, 20)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_period(spark, tables_root, folder):
    root = tables_root.replace("sf0.001", folder)
    visits, visitors = {}, {}
    for row in pq.read_table(f"{root}/access_logs.parquet").to_pylist():
        if row["access_time"] and FIRST <= row["access_time"].date() <= LAST:
            visits.setdefault(row["what_page"], set()).add(row["access_id"])
            visitors.setdefault(row["what_page"], set()).add(row["by_who"])
    got = {r.what_page: r for r in maintenance.page_visitors_for_any_period(spark, root, FIRST, LAST).collect()}
    assert {page: r.visits for page, r in got.items()} == {page: len(ids) for page, ids in visits.items()}
    close = sum(abs(got[p].visitors - len(s)) <= max(0.05 * len(s), 1) for p, s in visitors.items())
    assert close >= 0.99 * len(visitors)
    assert all(abs(got[p].visitors - len(s)) <= max(0.15 * len(s), 3) for p, s in visitors.items())


def test_late_visits_renew_only_their_days(spark, tables_root, scratch):
    table = f"{scratch}/summaries"
    visits = tables.access_logs(spark, tables_root)
    cut = dt.datetime(2026, 5, 1)
    early = visits.where(F.col("received_at") < F.lit(cut))
    assert summaries.renew_summaries(spark, early, table)
    before = {day: set(os.listdir(f"{table}/{day}")) for day in os.listdir(table) if day.startswith("visit_date=")}
    renewed = summaries.renew_summaries(spark, visits, table)
    last = early.agg(F.max("received_at")).first()[0]
    expected = visits.where(F.col("received_at") >= F.lit(last)).select(F.to_date("access_time")).distinct().collect()
    assert renewed == sorted(row[0] for row in expected if row[0])
    same = {day for day, files in before.items() if set(os.listdir(f"{table}/{day}")) == files}
    assert same == set(before) - {f"visit_date={day}" for day in renewed} and same
    stored = summaries.read_summaries(spark, table).select("visit_date", "what_page", "visits", F.hll_sketch_estimate("visitors")).collect()
    whole = summaries.summarise_days(visits).select("visit_date", "what_page", "visits", F.hll_sketch_estimate("visitors")).collect()
    assert sorted(stored) == sorted(whole)
    assert len(summaries.renew_summaries(spark, visits, table)) <= 1
