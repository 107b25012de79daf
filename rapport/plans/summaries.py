"""Visits and visitors of every page for any period, from a stored summary per page and day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rapport.session import list_names, write_text
from rapport.sinks.tables import overwrite_partitions

SUMMARIES = "what_page long, visits long, visitors binary, visit_date date"
# Sketches of 4,096 registers: a relative standard error of about 1.6%, also after merging.
LG_REGISTERS = 12
MOMENT = "%Y-%m-%dT%H-%M-%S.%f"


def summarise_days(visits: DataFrame) -> DataFrame:
    """Per visit day and page the exact number of different visits and a sketch of the visitors.

    Visits without a time are left out.
    """
    dated = visits.where("access_time IS NOT NULL").withColumn("visit_date", F.to_date("access_time"))
    visitors = F.hll_sketch_agg("by_who", LG_REGISTERS).alias("visitors")
    return dated.groupBy("visit_date", "what_page").agg(F.count_distinct("access_id").alias("visits"), visitors)


def _seen_until(spark: SparkSession, path: str) -> dt.datetime | None:
    """The latest arrival that the summaries include."""
    names = [name[2:] for name in list_names(spark, f"{path}/_arrivals") if name.startswith("t=")]
    return dt.datetime.strptime(max(names), MOMENT) if names else None


def renew_summaries(spark: SparkSession, visits: DataFrame, path: str) -> list[dt.date]:
    """Bring the summaries at ``path`` up to date; returns the visit days that were renewed.

    Only days with visits that arrived since the last time are computed again,
    from all their visits.  What has been included is noted after the new
    summaries are stored, so a stop in between only means doing it again.
    """
    until = _seen_until(spark, path)
    # The last moment again, as more may have arrived within it.
    fresh = visits if until is None else visits.where(F.col("received_at") >= F.lit(until).cast("timestamp_ntz"))
    found = fresh.groupBy(F.to_date("access_time").alias("day")).agg(F.max("received_at").alias("last")).collect()
    days = sorted(row.day for row in found if row.day)
    if days:
        first, end = (F.lit(day).cast("timestamp_ntz") for day in (days[0], days[-1] + dt.timedelta(days=1)))
        # The bounds reach the scan; the list then picks the days between them.
        touched = visits.where((F.col("access_time") >= first) & (F.col("access_time") < end) & F.to_date("access_time").isin(days))
        rows = summarise_days(touched).select("what_page", "visits", "visitors", "visit_date")
        overwrite_partitions(rows.hint("rebalance", "visit_date"), path, "visit_date")
    if found:
        write_text(spark, f"{path}/_arrivals/t={max(row.last for row in found).strftime(MOMENT)}", "")
    return days


def page_visitors(summaries: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Visits and estimated distinct visitors per page from ``first_day`` to ``last_day``, both included."""
    period = summaries.where(F.col("visit_date").between(F.lit(first_day), F.lit(last_day)))
    visitors = F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("visitors")
    return period.groupBy("what_page").agg(F.sum("visits").alias("visits"), visitors)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARIES).parquet(path)
