"""Jobs that keep stored tables up to date: profiles, profile history and visit loads.

Each job takes the folder of its stored table (``table=``); by default a new
one under the session's checkpoint folder.  Rerunning a job on the same
table with the same input leaves the table's content unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rapport.jobs import output_dir
from rapport.plans import erasure
from rapport.plans import history as hp
from rapport.plans import loading, summaries
from rapport.sinks.tables import read_current, write_next
from rapport.sources import tables


def apply_profile_changes(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Upsert the change feed into the stored profile table (created from the snapshot if empty)."""
    path = output_dir(spark, "profiles_current", table)
    current = read_current(spark, path)
    if current is None:
        current = hp.snapshot(tables.profiles(spark, root))
    result = hp.apply_changes(current, tables.profile_changes(spark, root))
    write_next(result, path)
    return read_current(spark, path)


def profile_history(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge the change feed into the stored validity history of every profile.

    The table keeps the applied changes (``<table>/changes``) beside the
    history (``<table>/history``).  Only people named by changes not seen
    before get their history rebuilt; everybody else's rows are carried over.
    """
    base = output_dir(spark, "profile_history", table)
    profiles = tables.profiles(spark, root)
    incoming = tables.profile_changes(spark, root)
    stored_log = read_current(spark, f"{base}/changes")
    stored_history = read_current(spark, f"{base}/history")
    if stored_log is None or stored_history is None:
        log = incoming.dropDuplicates(["change_id"])
        history = hp.profile_history(profiles, log)
    else:
        fresh = incoming.join(stored_log.select("change_id"), "change_id", "left_anti")
        log = stored_log.unionByName(fresh).dropDuplicates(["change_id"])
        affected = fresh.select("person_id").distinct()
        rebuilt = hp.profile_history(
            profiles.join(affected, "person_id", "left_semi"), log.join(affected, "person_id", "left_semi")
        )
        history = stored_history.join(affected, "person_id", "left_anti").unionByName(rebuilt)
    write_next(history, f"{base}/history")
    write_next(log, f"{base}/changes")
    return read_current(spark, f"{base}/history")


def access_log_daily_partitions(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Store distinct visits partitioned by visit date; report rows per written partition."""
    path = output_dir(spark, "access_logs_by_date", table)
    visits = tables.access_logs(spark, root)
    loading.store_by_visit_date(visits, path)
    written = visits.select(F.to_date("access_time").alias("written_date")).distinct()
    stored = loading.read_by_visit_date(spark, path)
    # Only the partitions this input wrote; the NULL-date partition matches null-safely.
    mine = stored.join(written, stored["visit_date"].eqNullSafe(written["written_date"]), "left_semi")
    return mine.groupBy("visit_date").agg(F.count(F.lit(1)).alias("visits"))


def append_access_logs_incremental(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Load every not yet loaded arrival day into the stored visit table and return its content."""
    path = output_dir(spark, "access_logs_loaded", table)
    loading.load_arrival_days(spark, tables.access_logs(spark, root), path)
    return loading.read_loaded(spark, path)


def erase_deleted_people(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write profiles, friendships and visits without people whose account was deleted; report what was removed.

    The cleaned tables lie in the output folder under their usual names, the
    report beside them in ``erased``.
    """
    base = output_dir(spark, "erase_deleted_people", out)
    rows = {name: tables.read_table(spark, root, name) for name in erasure.PERSON_COLUMNS}
    report = erasure.erasure_report(erasure.deleted_people(tables.profile_changes(spark, root)), rows)
    report.write.parquet(f"{base}/erased")
    report = spark.read.schema(report.schema).parquet(f"{base}/erased")
    for name, columns in erasure.PERSON_COLUMNS.items():
        kept = erasure.without_people(rows[name], report.select("person_id"), columns)
        kept.write.parquet(tables.table_path(base, name))
    return report


def page_visitors_for_any_period(
    spark: SparkSession, root: str, first_day: dt.date, last_day: dt.date, table: str | None = None
) -> DataFrame:
    """Renew the stored daily summaries of visits, then report a period from them alone."""
    path = output_dir(spark, "page_summaries", table)
    summaries.renew_summaries(spark, tables.access_logs(spark, root), path)
    return summaries.page_visitors(summaries.read_summaries(spark, path), first_day, last_day)
