"""The memory of a task stays the same when tables grow: more rows are dealt out to more tasks."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from rapport.plans import visits
from rapport.streaming.io import read_latest


@pytest.fixture()
def log(spark):
    """250,000 visits of 5,000 visitors, made up for the tests."""
    return spark.range(250_000).select(
        F.col("id").alias("access_id"),
        (F.col("id") % 5000).alias("by_who"),
        (F.col("id") % 77).alias("what_page"),
        F.lit("follow").alias("access_type"),
        F.timestamp_add("MINUTE", F.col("id") % 200_000, F.lit("2026-01-01").cast("timestamp_ntz")).alias("access_time"),
    )


def tasks_by_visitor(rows, capsys) -> set[str]:
    """Numbers of tasks that the plan deals visitors out to."""
    rows.explain()
    return set(re.findall(r"hashpartitioning\(by_who#\d+L?, (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out))


def test_distinct_visits_use_more_tasks_for_more_rows(log):
    assert visits.distinct_visits(log).rdd.getNumPartitions() == 3


def test_monthly_report_deals_visitors_out(spark, log, capsys):
    profiles = spark.createDataFrame([(1, "A", "Ezora", 7, None)], "person_id long, name string, nationality string, country_code int, hobby string")
    countries = spark.createDataFrame([("Ezora", 7)], "country string, dialling_code int")
    report = visits.monthly_visit_report(log, profiles, countries)
    assert tasks_by_visitor(report, capsys) == {"3"}
    total = report.where("level = 0").first()
    assert (total["visits"], total["visitors"]) == (250_000, 5000)


def test_latest_rows_of_a_key_share_one_of_many_tasks(spark, scratch):
    rows = spark.range(400).selectExpr("id % 40 AS page", "id AS hour", "1 AS visits")
    rows.write.parquet(f"{scratch}/batch_id=0")
    latest = read_latest(spark, scratch, ["page", "hour"], rows_per_task=100)
    parts = latest.select("page", F.spark_partition_id().alias("part")).distinct()
    assert parts.count() == 40
    assert latest.rdd.getNumPartitions() == 4
