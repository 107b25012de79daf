"""Stored-table jobs: reruns, stops and restarts leave the same content."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rapport import schemas
from rapport.jobs import maintenance
from rapport.plans import history as hp
from rapport.plans import loading
from rapport.sources import tables
from tests.compare import bag


def content(df):
    return bag(df.collect())


def test_incremental_load_survives_stop_restart_and_rerun(spark, tables_root, scratch):
    visits = tables.access_logs(spark, tables_root)
    days = loading.arrival_days(visits)
    once = os.path.join(scratch, "once")
    loading.load_arrival_days(spark, visits, once)
    full = content(loading.read_loaded(spark, once))

    stepwise = os.path.join(scratch, "stepwise")
    # A run stopped after the first few days, then restarted.
    loading.load_arrival_days(spark, visits, stepwise, days=days[:5], days_per_job=2)
    assert loading.loaded_days(spark, stepwise) == set(days[:5])
    resumed = loading.load_arrival_days(spark, visits, stepwise, days_per_job=7)
    assert resumed[0] == days[5]
    assert content(loading.read_loaded(spark, stepwise)) == full

    # Rerunning loaded days changes nothing.
    loading.load_arrival_days(spark, visits, stepwise, days=[days[0], days[len(days) // 2]])
    assert content(loading.read_loaded(spark, stepwise)) == full

    ids = [r.access_id for r in loading.read_loaded(spark, stepwise).select("access_id").collect()]
    assert len(ids) == len(set(ids)) == visits.select("access_id").distinct().count()


def test_late_copy_is_not_added_again(spark, scratch):
    # Made-up visit 1 arrives on two days; visit 2 only on the second day.
    t = dt.datetime(2026, 1, 1, 10)
    rows = [
        (1, 5, 6, "follow", t, dt.datetime(2026, 1, 1, 11)),
        (1, 5, 6, "follow", t, dt.datetime(2026, 1, 3, 9)),
        (2, 5, 7, "follow", t, dt.datetime(2026, 1, 3, 9)),
    ]
    visits = spark.createDataFrame(rows, schemas.ACCESS_LOGS)
    path = os.path.join(scratch, "t")
    loading.load_arrival_days(spark, visits, path, days=[dt.date(2026, 1, 3)])
    loading.load_arrival_days(spark, visits, path, days=[dt.date(2026, 1, 1)])
    # Day 3 was loaded before day 1 turned up, so visit 1 stays there; reruns of either day change nothing.
    for again in ([], [dt.date(2026, 1, 3)], [dt.date(2026, 1, 1)]):
        loading.load_arrival_days(spark, visits, path, days=again)
        got = spark.read.parquet(path).select("access_id", "arrival_date").collect()
        assert sorted((r.access_id, r.arrival_date) for r in got) == [(1, dt.date(2026, 1, 3)), (2, dt.date(2026, 1, 3))]


def test_daily_partitions_rewrite_is_stable(spark, tables_root, scratch):
    path = os.path.join(scratch, "by_date")
    first = content(maintenance.access_log_daily_partitions(spark, tables_root, table=path))
    again = content(maintenance.access_log_daily_partitions(spark, tables_root, table=path))
    assert first == again
    total = sum(n for (_, n), c in first.items() for _ in range(c))
    assert total == tables.access_logs(spark, tables_root).select("access_id").distinct().count()
    assert any(d is None for d, _ in first)


def test_apply_changes_rules(spark):
    snap = spark.createDataFrame(
        [(1, "Ann", "Peru", 51, "golf"), (2, "Bob", "Peru", 51, "chess"), (3, "Cid", None, None, None)], schemas.PROFILES
    )
    # Made-up change feed, arriving out of order.
    t = dt.datetime(2026, 2, 1)
    changes = spark.createDataFrame(
        [
            (12, 1, "delete", t + dt.timedelta(hours=2), None, None, None, None),
            (11, 1, "update", t + dt.timedelta(hours=1), "Ann B", "Peru", 51, "golf"),
            (13, 2, "update", t, "Bob", None, None, None),
            (14, 4, "insert", t, "Dee", "Chile", 56, "run"),
            (15, 5, "delete", t, None, None, None, None),
            (16, 3, "delete", t, None, None, None, None),
            (17, 3, "insert", t, "Cid 2", "Chile", 56, None),
        ],
        schemas.PROFILE_CHANGES,
    )
    got = sorted(tuple(r) for r in hp.apply_changes(snap, changes).collect())
    assert got == [(2, "Bob", None, None, None), (3, "Cid 2", "Chile", 56, None), (4, "Dee", "Chile", 56, "run")]
    twice = sorted(tuple(r) for r in hp.apply_changes(hp.apply_changes(snap, changes), changes).collect())
    assert twice == got


def test_profile_history_merge_of_new_changes(spark, tables_root, scratch):
    path = os.path.join(scratch, "hist")
    full = content(maintenance.profile_history(spark, tables_root, table=path))
    again = content(maintenance.profile_history(spark, tables_root, table=path))
    assert again == full
    rows = maintenance.profile_history(spark, tables_root, table=path).collect()
    current = [r for r in rows if r.is_current]
    assert len({r.person_id for r in current}) == len(current)
    for r in rows:
        assert r.valid_to is None or r.valid_to >= r.valid_from


def test_stored_profiles_rerun_unchanged(spark, tables_root, scratch):
    path = os.path.join(scratch, "profiles")
    first = content(maintenance.apply_profile_changes(spark, tables_root, table=path))
    second = content(maintenance.apply_profile_changes(spark, tables_root, table=path))
    assert first == second
    assert len({k[0] for k in first}) == sum(first.values())


def test_daily_partitions_report_only_written_dates(spark, tables_root, scratch):
    path = os.path.join(scratch, "by_date")
    visits = tables.access_logs(spark, tables_root)
    maintenance.access_log_daily_partitions(spark, tables_root, table=path)
    # A second input holding a single made-up day replaces that day only and reports only it.
    t = dt.datetime(2030, 1, 2, 3, 4, 5)
    one = spark.createDataFrame([(1, 1, 2, "follow", t, t)], schemas.ACCESS_LOGS)
    loading.store_by_visit_date(one, path)
    stored = spark.read.parquet(path)
    assert stored.where(F.col("visit_date") == F.lit(dt.date(2030, 1, 2))).count() == 1
    assert stored.count() == visits.select("access_id").distinct().count() + 1


def test_visit_loads_on_empty_tables(spark, scratch):
    root = os.path.join(scratch, "empty")
    # Empty tables written for the test.
    spark.createDataFrame([], schemas.ACCESS_LOGS).write.parquet(os.path.join(root, "access_logs.parquet"))
    assert maintenance.append_access_logs_incremental(spark, root, table=os.path.join(scratch, "a")).count() == 0
    assert maintenance.access_log_daily_partitions(spark, root, table=os.path.join(scratch, "b")).count() == 0
