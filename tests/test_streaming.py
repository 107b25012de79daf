"""Streaming jobs: a run stopped half-way and restarted ends where one uninterrupted run ends."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rapport.streaming import jobs as sj
from tests.compare import bag

JOBS = [
    "stream_dedupe_access_logs",
    "stream_page_visit_counts",
    "stream_hourly_page_visits",
    "stream_hourly_page_visits_watermarked",
    "stream_late_arrivals",
    "stream_sliding_top_pages",
    "stream_visitor_sessions",
    "stream_visit_gap_alerts",
]


def split_into_landing(src_root: str, dest_root: str, table: str, parts: int) -> list[str]:
    """Copy a table into ``<dest>/<table>.parquet/`` as ``parts`` files in stored order, returning their names."""
    data = pq.read_table(f"{src_root}/{table}.parquet")
    folder = os.path.join(dest_root, f"{table}.parquet")
    os.makedirs(folder)
    size = -(-data.num_rows // parts)
    chunks = []
    for i in range(parts):
        piece = data.slice(i * size, size)
        chunks.append((f"part-{i:03d}.parquet", piece))
    return folder, chunks


def land(folder, chunk):
    name, piece = chunk
    pq.write_table(pa.Table.from_batches(piece.to_batches(), schema=piece.schema), os.path.join(folder, name))


@pytest.mark.parametrize("name", JOBS)
def test_stop_and_restart_gives_one_run_result(spark, tables_root, scratch, name):
    job = getattr(sj, name)
    whole = bag(job(spark, tables_root, out=os.path.join(scratch, "whole")).collect())
    landing = os.path.join(scratch, "landing")
    folder, chunks = split_into_landing(tables_root, landing, "access_logs", 3)
    out = os.path.join(scratch, "parts")
    land(folder, chunks[0])
    job(spark, landing, out=out)
    land(folder, chunks[1])
    land(folder, chunks[2])
    assert bag(job(spark, landing, out=out).collect()) == whole


def test_hours_close_a_day_after_their_end(spark, tables_root, scratch):
    visits = {}
    for row in pq.read_table(f"{tables_root}/access_logs.parquet").to_pylist():
        visits[row["access_id"]] = row
    expected = Counter()
    for row in visits.values():
        time, received = row["access_time"], row["received_at"]
        if time is None or time > received + dt.timedelta(minutes=5):
            continue
        hour = time.replace(minute=0, second=0, microsecond=0)
        if received <= hour + dt.timedelta(hours=25):
            expected[row["what_page"], hour] += 1
    late = len(visits) - sum(expected.values())
    assert late > 0
    got = sj.stream_hourly_page_visits_watermarked(spark, tables_root, out=scratch).collect()
    assert {(r.what_page, r.window_start): r.visits for r in got} == expected
    aside = spark.read.parquet(f"{scratch}/impossible_times")
    assert aside.count() > 0 and aside.where("access_time <= received_at").count() == 0


def test_friend_degree_and_profile_upsert_restart(spark, tables_root, scratch):
    for table, name in [("friendships", "stream_friend_degree"), ("profile_changes", "stream_profile_changes_upsert")]:
        job = getattr(sj, name)
        whole = bag(job(spark, tables_root, out=os.path.join(scratch, f"{name}-whole")).collect())
        landing = os.path.join(scratch, f"{name}-landing")
        folder, chunks = split_into_landing(tables_root, landing, table, 2)
        for other in ("profiles",):
            os.symlink(f"{tables_root}/{other}.parquet", os.path.join(landing, f"{other}.parquet"))
        out = os.path.join(scratch, f"{name}-parts")
        land(folder, chunks[0])
        job(spark, landing, out=out)
        land(folder, chunks[1])
        assert bag(job(spark, landing, out=out).collect()) == whole


def test_empty_stream_gives_empty_results(spark, scratch):
    root = os.path.join(scratch, "empty")
    # Empty tables written for the test.
    from rapport import schemas

    spark.createDataFrame([], schemas.ACCESS_LOGS).write.parquet(os.path.join(root, "access_logs.parquet"))
    for name in ("stream_page_visit_counts", "stream_late_arrivals", "stream_dedupe_access_logs", "stream_visitor_sessions"):
        assert getattr(sj, name)(spark, root, out=os.path.join(scratch, name)).count() == 0
