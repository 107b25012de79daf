"""Approximate reports stay within their stated error against exact counts."""

from __future__ import annotations

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from rapport.jobs import approx
from rapport.plans import approx as plans

FOLDERS = ["sf0.01", "odd"]


def visits(root):
    return pq.read_table(f"{root}/access_logs.parquet", columns=["by_who", "what_page", "access_type"]).to_pylist()


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_visitors(spark, tables_root, folder):
    root = tables_root.replace("sf0.001", folder)
    exact = {}
    for r in visits(root):
        exact.setdefault(r["what_page"], set()).add(r["by_who"])
    got = {r.what_page: r.distinct_visitors for r in approx.approx_distinct_visitors_per_page(spark, root).collect()}
    assert got.keys() == exact.keys()
    close = sum(abs(got[p] - len(s)) <= max(0.05 * len(s), 1) for p, s in exact.items())
    assert close >= 0.99 * len(exact)
    assert all(abs(got[p] - len(s)) <= max(0.15 * len(s), 3) for p, s in exact.items())


@pytest.mark.parametrize("lg_entries", [12, 7])
def test_shared_audience(spark, tables_root, lg_entries):
    root = tables_root.replace("sf0.001", "odd")
    seen = {}
    for r in visits(root):
        if r["by_who"] is not None and r["what_page"] is not None:
            seen.setdefault(r["what_page"], set()).add(r["by_who"])
    page = max(seen, key=lambda p: len(seen[p]))
    own = seen.pop(page)
    exact = {p: (len(people), len(people & own)) for p, people in seen.items() if people & own}
    table = spark.read.parquet(f"{root}/access_logs.parquet")
    got = {r.what_page: (r.visitors, r.shared_visitors) for r in plans.shared_page_audience(table, page, lg_entries).collect()}
    if lg_entries == 12:  # holds every visitor of these pages
        assert got == exact
    else:
        large = [p for p in exact if exact[p][1] >= 200]
        assert large and all(abs(got[p][1] - exact[p][1]) <= 0.6 * exact[p][1] for p in large)
    assert plans.shared_page_audience(table, -1).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters(spark, tables_root, folder):
    root = tables_root.replace("sf0.001", folder)
    rows = visits(root)
    n = len(rows)
    exact = Counter(r["what_page"] for r in rows)
    got = {r.what_page: r.est_visits for r in approx.approx_heavy_hitter_pages(spark, root).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= got.keys()
    assert all(exact[p] >= 0.009 * n and abs(got[p] - exact[p]) <= 0.001 * n for p in got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_percentiles(spark, tables_root, folder):
    root = tables_root.replace("sf0.001", folder)
    totals = sorted(Counter(r["by_who"] for r in visits(root)).values())
    n = len(totals)
    got = approx.approx_visit_count_percentiles(spark, root).collect()[0]
    assert got.visitors == n and got.max_visits == totals[-1]
    for q, value in [(0.5, got.p50_visits), (0.9, got.p90_visits), (0.99, got.p99_visits)]:
        target = math.ceil(q * n)
        positions = [i + 1 for i, t in enumerate(totals) if t == value]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_sample_is_repeatable_and_close(spark, tables_root, folder):
    root = tables_root.replace("sf0.001", folder)
    exact = Counter()
    for r in visits(root):
        t = r["access_type"]
        exact[None if t is None else t.strip(" ").lower().replace(" ", "_")] += 1
    first = {r.access_type: (r.sampled, r.est_visits) for r in approx.sampled_visits_by_type(spark, root, seed=11).collect()}
    second = {r.access_type: (r.sampled, r.est_visits) for r in approx.sampled_visits_by_type(spark, root, seed=11).collect()}
    assert first == second
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        split_more = {r.access_type: (r.sampled, r.est_visits) for r in approx.sampled_visits_by_type(spark, root, seed=11).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert split_more == first
    for t, (sampled, est) in first.items():
        assert est == 100 * sampled
        assert abs(est - exact[t]) <= 4 * math.sqrt(100 * exact[t]) + 100


def test_folders_of_a_partitioned_table_are_sampled_apart(spark, scratch):
    # One task writes files of the same name into both folders.
    rows = spark.range(400).selectExpr("id % 2 AS folder", "concat('type', id % 2, '_', id div 2) AS access_type").coalesce(1)
    rows.write.partitionBy("folder").parquet(f"{scratch}/visits")
    found = plans.sampled_visits_by_type(spark.read.parquet(f"{scratch}/visits"), seed=3, fraction=0.5).collect()
    kept = [{r.access_type.split("_")[1] for r in found if r.access_type.startswith(f"type{folder}")} for folder in (0, 1)]
    assert kept[0] != kept[1] and all(60 < len(side) < 140 for side in kept)
