"""Streaming jobs.

Every job reads its table as a stream, keeps progress and state in a
checkpoint folder (``<out>/_checkpoint``) and writes to a sink under
``<out>``.  Run a job again with the same ``out`` and it resumes: files
already consumed are not read again and state carries over, so a stop and
restart gives the same final result as one uninterrupted run.  The job
returns the sink's current content.

Repeated deliveries of a visit share its ``access_id``; deduplication keeps
every id seen in state (the RocksDB state store provider suits large state).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rapport.functions import ntz_literal
from rapport.jobs import output_dir
from rapport.operators.ranking import top_k_per_group
from rapport.operators.tasks import ROWS_PER_TASK
from rapport.plans import history as hp
from rapport.plans import sequences as sq
from rapport.sinks.tables import read_current, write_next
from rapport.sources import tables
from rapport.streaming.io import read_latest, run_to_end, stream_table, write_updates


def _wall_clock(instant):
    """Decode an instant made by ``timestamp_micros(micros(t))`` back to the zoneless ``t``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), ntz_literal("1970-01-01 00:00:00"))


def _checkpoint(base: str) -> str:
    return f"{base}/_checkpoint"


def land_distinct_visits(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Append each visit id once to ``<out>/visits``; returns the landed visits.

    The file sink commits each micro-batch exactly once through its own log,
    and the seen ids are in the checkpointed state, so no id is ever written
    twice, across restarts included.
    """
    visits = stream_table(spark, root, "access_logs").dropDuplicates(["access_id"])
    writer = visits.writeStream.format("parquet").option("path", f"{out}/visits").outputMode("append")
    run_to_end(writer, _checkpoint(f"{out}/visits"))
    return spark.read.schema(tables.TABLES["access_logs"]).parquet(f"{out}/visits")


def stream_dedupe_access_logs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The visit stream with repeated deliveries dropped, each visit id passed on once."""
    base = output_dir(spark, "stream_dedupe", out)
    return land_distinct_visits(spark, root, base)


def _upsert_aggregate(
    spark: SparkSession, agg: DataFrame, base: str, keys: list[str], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    path = f"{base}/table"
    writer = agg.writeStream.outputMode("update").foreachBatch(lambda df, bid: write_updates(df, bid, path))
    run_to_end(writer, _checkpoint(base))
    return read_latest(spark, path, keys, agg.schema, rows_per_task)


def stream_page_visit_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Running count of distinct visits per page, updated in a table after every micro-batch."""
    base = output_dir(spark, "stream_page_counts", out)
    visits = stream_table(spark, root, "access_logs").dropDuplicates(["access_id"])
    counts = visits.groupBy("what_page").agg(F.count(F.lit(1)).alias("visits"))
    return _upsert_aggregate(spark, counts, base, ["what_page"]).select("what_page", "visits")


def _hourly(visits: DataFrame) -> DataFrame:
    return visits.groupBy("what_page", F.window("access_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("visits")
    ).select(
        "what_page",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "visits",
    )


def stream_hourly_page_visits(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct visits per page and event-time hour; late rows of any age update their hour."""
    base = output_dir(spark, "stream_hourly", out)
    visits = stream_table(spark, root, "access_logs").where(F.col("access_time").isNotNull()).dropDuplicates(["access_id"])
    result = _upsert_aggregate(spark, _hourly(visits), base, ["what_page", "window_start"])
    return result.select("what_page", "window_start", "window_end", "visits")


def stream_hourly_page_visits_watermarked(
    spark: SparkSession, root: str, out: str | None = None, delay: str = "24 hours", max_clock_skew: str = "5 minutes"
) -> DataFrame:
    """Hourly visits per page; an hour closes ``delay`` after its end, and visits received later are dropped.

    Lateness is decided by each row's own arrival time, so the result does not
    depend on how the rows are spread over files.  The watermark only releases
    state: it stays an hour and the clock skew further behind, so that it
    never drops a visit that came in time.  Visits timed after their arrival
    (plus ``max_clock_skew``) would move it ahead; they are stored under
    ``impossible_times`` instead.
    """
    base = output_dir(spark, "stream_hourly_watermarked", out)
    log = stream_table(spark, root, "access_logs")
    latest = F.col("received_at") + F.expr(f"INTERVAL {max_clock_skew}")
    aside = log.where(F.col("access_time") > latest)
    store = aside.writeStream.foreachBatch(lambda rows, batch: write_updates(rows, batch, f"{base}/impossible_times"))
    run_to_end(store, _checkpoint(f"{base}/impossible"))
    hour = 3_600_000_000
    hour_end = sq.micros("access_time") - F.pmod(sq.micros("access_time"), F.lit(hour)) + hour
    in_time = F.unix_micros(F.timestamp_micros(sq.micros("received_at")) - F.expr(f"INTERVAL {delay}")) <= hour_end
    # Watermarks need a zoned timestamp: the wall-clock time is encoded as the
    # instant with the same epoch microseconds, and window bounds are decoded
    # the same way, so no time zone (or daylight-saving gap) is involved.
    visits = (
        log.where((F.col("access_time") <= latest) & in_time)
        .withColumn("event_time", F.timestamp_micros(sq.micros("access_time")))
        .withWatermark("event_time", f"{delay} 1 hour {max_clock_skew}")
        .dropDuplicatesWithinWatermark(["access_id"])
    )
    hourly = visits.groupBy("what_page", F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("visits")
    ).select(
        "what_page",
        _wall_clock(F.col("w.start")).alias("window_start"),
        _wall_clock(F.col("w.end")).alias("window_end"),
        "visits",
    )
    result = _upsert_aggregate(spark, hourly, base, ["what_page", "window_start"])
    return result.select("what_page", "window_start", "window_end", "visits")


def stream_friend_degree(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Friendship degree per person from the listings stream (each record id counted once)."""
    base = output_dir(spark, "stream_degree", out)
    listings = stream_table(spark, root, "friendships").dropDuplicates(["friend_rel"])
    ends = listings.select(F.explode(F.array("person_id", "my_friend")).alias("person_id"))
    degree = ends.groupBy("person_id").agg(F.count(F.lit(1)).alias("degree"))
    return _upsert_aggregate(spark, degree, base, ["person_id"]).select("person_id", "degree")


def stream_late_arrivals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per arrival day: records received, records over an hour late, and the largest delay."""
    base = output_dir(spark, "stream_late", out)
    delay = F.floor(F.timestamp_diff("MICROSECOND", F.col("access_time"), F.col("received_at")) / F.lit(1_000_000))
    late = F.col("received_at") > F.col("access_time") + F.expr("INTERVAL 1 HOUR")
    stats = (
        stream_table(spark, root, "access_logs")
        .groupBy(F.to_date("received_at").alias("arrival_date"))
        .agg(
            F.count(F.lit(1)).alias("arrivals"),
            F.count_if(late).alias("late_rows"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )
    result = _upsert_aggregate(spark, stats, base, ["arrival_date"])
    return result.select("arrival_date", "arrivals", "late_rows", F.col("max_delay_seconds").cast("bigint"))


def stream_sliding_top_pages(spark: SparkSession, root: str, out: str | None = None, k: int = 10) -> DataFrame:
    """Top ``k`` pages of every 24-hour window sliding by one hour.

    Every visit lies in exactly one hour, so the stream keeps only distinct
    visits per page and hour in state (a 24th of what per-window state would
    hold) and upserts them.  A window's count is the sum of its 24 hourly
    counts; ranking runs over those sums with a partial group limit before
    its shuffle.
    """
    base = output_dir(spark, "stream_sliding", out)
    visits = stream_table(spark, root, "access_logs").where(F.col("access_time").isNotNull()).dropDuplicates(["access_id"])
    # Each hour counts in 24 windows, so tasks take fewer of them.
    hourly = _upsert_aggregate(spark, _hourly(visits), base, ["what_page", "window_start"], ROWS_PER_TASK // 4)
    spread = hourly.select(
        "what_page",
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("back"),
        F.col("window_start").alias("hour"),
        "visits",
    ).select("what_page", F.timestamp_add("HOUR", -F.col("back"), F.col("hour")).alias("window_start"), "visits")
    counts = spread.groupBy("window_start", "what_page").agg(F.sum("visits").alias("visits"))
    top = top_k_per_group(counts, ["window_start"], [F.desc("visits"), F.asc("what_page")], k)
    return top.select("window_start", F.col("rank").cast("int").alias("rank"), "what_page", "visits")


def stream_visitor_sessions(spark: SparkSession, root: str, out: str | None = None, gap_seconds: int = 1800) -> DataFrame:
    """Sessions per visitor from the visit stream, split at gaps over 30 minutes of event time.

    A late visit can join two sessions into one, so sessions are derived from
    the landed distinct visits (the stream's checkpointed, exactly-once
    state) in the order of their times, never of their arrival.
    """
    base = output_dir(spark, "stream_sessions", out)
    landed = land_distinct_visits(spark, root, base).where(F.col("access_time").isNotNull())
    return sq.sessions(landed.select("by_who", "what_page", "access_id", "access_time"), gap_seconds)


def stream_visit_gap_alerts(spark: SparkSession, root: str, out: str | None = None, days: int = 14) -> DataFrame:
    """Visits ending a silence of ``days`` or more for their visitor, in event time, whatever the arrival order."""
    base = output_dir(spark, "stream_gap_alerts", out)
    landed = land_distinct_visits(spark, root, base).where(F.col("access_time").isNotNull())
    return sq.visit_gap_alerts(landed.select("by_who", "what_page", "access_id", "access_time"), days * 24 * 3600)


def stream_profile_changes_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keep the stored profile table current from the change feed stream.

    State holds each person's winning change so far (greatest changed_at,
    then change_id), so an older change arriving late never overwrites a
    newer one.  Every micro-batch merges its updated winners into the stored
    table as a new version; replaying a batch merges the same winners again
    and changes nothing.
    """
    base = output_dir(spark, "stream_profiles", out)
    table = f"{base}/profiles"
    if read_current(spark, table) is None:
        write_next(hp.snapshot(tables.profiles(spark, root)), table)
    changes = stream_table(spark, root, "profile_changes")
    winners = hp.last_change_per_person(changes)

    def merge(batch: DataFrame, batch_id: int) -> None:
        current = read_current(spark, table)
        write_next(hp.apply_changes(current, batch), table)

    writer = winners.writeStream.outputMode("update").foreachBatch(merge)
    run_to_end(writer, _checkpoint(base))
    return read_current(spark, table)
