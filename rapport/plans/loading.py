"""Loading visits into stored tables: by visit date, and incrementally by arrival day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from rapport.session import exists, list_names, write_text
from rapport.sinks.tables import overwrite_partitions
from rapport.schemas import ACCESS_LOGS

VISIT_COLUMNS = [f.name for f in ACCESS_LOGS.fields]


def store_by_visit_date(visits: DataFrame, path: str) -> None:
    """Store distinct visits partitioned by the date of ``access_time`` (NULL times in a NULL partition).

    Only the dates present in ``visits`` are replaced, so rewriting the same
    input leaves the table as it was.  A rebalance on the date lets adaptive
    execution size the writers from the data: a quiet date becomes one file,
    a busy date is split into several by size.
    """
    dated = visits.dropDuplicates(["access_id"]).withColumn("visit_date", F.to_date("access_time"))
    overwrite_partitions(dated.hint("rebalance", "visit_date"), path, "visit_date")


def _ledger(path: str) -> str:
    return f"{path}/_loaded_days"


def loaded_days(spark: SparkSession, path: str) -> set[dt.date]:
    """Arrival days recorded as loaded in a table's ledger."""
    return {dt.date.fromisoformat(n[2:]) for n in list_names(spark, _ledger(path)) if n.startswith("d=")}


def arrival_days(visits: DataFrame) -> list[dt.date]:
    """The distinct arrival days of ``visits`` in date order (one row per calendar day)."""
    rows = visits.select(F.to_date("received_at").alias("d")).distinct().collect()
    return sorted(r["d"] for r in rows if r["d"] is not None)


def load_arrival_days(
    spark: SparkSession,
    visits: DataFrame,
    path: str,
    days: list[dt.date] | None = None,
    days_per_job: int = 92,
) -> list[dt.date]:
    """Load visits into the table at ``path`` by arrival day, in date order; returns the days loaded.

    With ``days`` None, every arrival day not yet in the ledger is loaded,
    starting with the first unloaded one; otherwise exactly ``days`` (which
    may be days loaded before: a rerun).  A visit id that is already stored
    is never added again, whatever order the days are loaded in.  A day is recorded in the
    ledger only after its rows are committed, and its partition is replaced
    as a whole, so a stop at any point followed by a restart, or a rerun of
    any day, neither loses nor doubles a visit.  Consecutive pending days are
    loaded ``days_per_job`` at a time; the result is the same as loading
    them one by one in date order.
    """
    if days is None:
        done = loaded_days(spark, path)
        pending = [d for d in arrival_days(visits) if d not in done]
    else:
        pending = sorted(set(days))
    loaded: list[dt.date] = []
    for start in range(0, len(pending), days_per_job):
        chunk = pending[start : start + days_per_job]
        _load_chunk(spark, visits, path, chunk)
        for d in chunk:
            write_text(spark, f"{_ledger(path)}/d={d.isoformat()}", "")
        loaded.extend(chunk)
    return loaded


def _load_chunk(spark: SparkSession, visits: DataFrame, path: str, chunk: list[dt.date]) -> None:
    day = F.to_date("received_at")
    # The bounds reach the scan; the list then picks the days between them.
    begin, end = min(chunk), max(chunk) + dt.timedelta(days=1)
    arrived = F.col("received_at")
    batch = (
        visits.where((arrived >= F.lit(begin).cast("timestamp_ntz")) & (arrived < F.lit(end).cast("timestamp_ntz")) & day.isin(chunk))
        .withColumn("arrival_date", day)
        .dropDuplicates(["access_id", "arrival_date"])
    )
    seen = batch.select("access_id", "arrival_date", F.lit(False).alias("stored"))
    if exists(spark, f"{path}/_SUCCESS") or any(n.startswith("arrival_date=") for n in list_names(spark, path)):
        schema = StructType(ACCESS_LOGS.fields + [StructField("arrival_date", DateType())])
        stored = spark.read.schema(schema).parquet(path).select("access_id", "arrival_date", F.lit(True).alias("stored"))
        seen = seen.unionByName(stored)
    # A visit keeps the day it is stored under; a new one goes to the first day it arrived on.
    own_day = F.coalesce(F.min(F.when(F.col("stored"), F.col("arrival_date"))), F.min("arrival_date"))
    owners = seen.groupBy("access_id").agg(own_day.alias("own_day"))
    kept = batch.join(owners, "access_id").where(F.col("arrival_date") == F.col("own_day"))
    # Rebalanced on the day: adaptive execution picks one writer per quiet day and several for a busy one.
    overwrite_partitions(kept.select(*VISIT_COLUMNS, "arrival_date").hint("rebalance", "arrival_date"), path, "arrival_date")


def read_loaded(spark: SparkSession, path: str) -> DataFrame:
    """The stored visits (without the arrival partition column); empty if nothing was loaded yet."""
    if not exists(spark, path):
        return spark.createDataFrame([], ACCESS_LOGS)
    schema = StructType(ACCESS_LOGS.fields + [StructField("arrival_date", DateType())])
    return spark.read.schema(schema).parquet(path).select(*VISIT_COLUMNS)


def read_by_visit_date(spark: SparkSession, path: str) -> DataFrame:
    """The table written by :func:`store_by_visit_date`, read with its declared schema."""
    schema = StructType(ACCESS_LOGS.fields + [StructField("visit_date", DateType())])
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
