"""Analyses of each visitor's visits in time order: gaps, bursts and sessions.

A visitor's visits are ordered hour by hour (see :mod:`rapport.operators.sequence`),
so one with an enormous number of them is spread over many tasks instead of
being one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rapport.operators.iterate import materialize
from rapport.operators.sequence import with_previous, with_running_sum
from rapport.plans.visits import distinct_visits

IN_TIME = ["access_time", "access_id"]


def micros(t: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zoneless timestamp (no time zone involved)."""
    col = F.col(t) if isinstance(t, str) else t
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, col)


def hour(time: str) -> Column:
    """Number of the hour that a zoneless timestamp lies in."""
    return F.floor(micros(time) / F.lit(3_600_000_000))


def timed_visits(access_logs: DataFrame) -> DataFrame:
    """Distinct visits with a known time: ``by_who, what_page, access_id, access_time``."""
    return (
        distinct_visits(access_logs)
        .where(F.col("access_time").isNotNull())
        .select("by_who", "what_page", "access_id", "access_time")
    )


def visit_gaps(access_logs: DataFrame) -> DataFrame:
    """Every visit after a visitor's first, with the time of the one before it.

    Columns ``by_who, access_id, access_time, previous_time, gap_micros``;
    visits are ordered by time, then visit id.
    """
    visits = with_previous(timed_visits(access_logs), "by_who", hour("access_time"), IN_TIME, "access_time", "previous_time")
    return visits.where(F.col("previous_time").isNotNull()).select(
        "by_who",
        "access_id",
        "access_time",
        "previous_time",
        (micros("access_time") - micros("previous_time")).alias("gap_micros"),
    )


def visitor_inter_visit_gaps(access_logs: DataFrame) -> DataFrame:
    """Per visitor with two or more timed visits: number, exact median and maximum of gaps in seconds.

    Equal gaps are counted first, then the counts add up from the shortest gap
    on, second by second, until they reach the middle.  So a visitor's gaps
    are never gathered.  An even number of gaps has two middle ones, and their
    mean is the median.
    """
    counts = visit_gaps(access_logs).groupBy("by_who", "gap_micros").agg(F.count(F.lit(1)).alias("n"))
    # Stored, as it is read three times.
    counts = materialize(counts)
    stats = counts.groupBy("by_who").agg(F.sum("n").alias("gaps"), F.max("gap_micros").alias("max_micros"))
    second = F.floor(F.col("gap_micros") / F.lit(1_000_000))
    ranked = with_running_sum(counts, "by_who", second, ["gap_micros"], "n", "end").join(stats, "by_who")

    def holds(place: Column) -> Column:
        return ((F.col("end") - F.col("n") <= place) & (place < F.col("end"))).cast("int")

    ranked = ranked.withColumn("middles", holds(F.floor((F.col("gaps") - 1) / 2)) + holds(F.floor(F.col("gaps") / 2)))
    median = F.sum(F.col("gap_micros") * F.col("middles")) / F.lit(2_000_000.0)
    return ranked.where("middles > 0").groupBy("by_who", "gaps", "max_micros").agg(median.alias("median_gap_seconds")).select(
        "by_who", "gaps", "median_gap_seconds", (F.col("max_micros") / F.lit(1_000_000.0)).alias("max_gap_seconds")
    )


def window_counts(visits: DataFrame, width_micros: int) -> DataFrame:
    """For every visit at t, how many visits of the same visitor fall in [t, t + width).

    Time is cut into stretches of ten widths.  A visit in the first width of
    its stretch is also seen from the stretch before, whose last visits look
    that far ahead; so each stretch is counted by itself.
    """
    stretch = F.floor(F.col("t") / F.lit(10 * width_micros))
    early = F.col("t") - stretch * F.lit(10 * width_micros) < width_micros
    seen_from = F.when(early, F.array(stretch, stretch - 1)).otherwise(F.array(stretch))
    seen = visits.select("by_who", "access_id", "access_time", micros("access_time").alias("t"))
    seen = seen.withColumn("_stretch", F.explode(seen_from))
    ahead = Window.partitionBy("by_who", "_stretch").orderBy("t").rangeBetween(0, width_micros - 1)
    counted = seen.withColumn("in_window", F.count(F.lit(1)).over(ahead))
    return counted.where(F.col("_stretch") == stretch).drop("_stretch")


def burst_visitors(access_logs: DataFrame, min_visits: int = 30, span_seconds: int = 60) -> DataFrame:
    """Visitors with at least ``min_visits`` visits inside some ``span_seconds`` span starting at one of their visits."""
    counts = window_counts(timed_visits(access_logs), span_seconds * 1_000_000)
    peak = counts.groupBy("by_who").agg(
        F.max(F.struct(F.col("in_window"), (-F.col("t")).alias("neg_t"), F.col("access_time"))).alias("p")
    )
    return peak.where(F.col("p.in_window") >= min_visits).select(
        "by_who", F.col("p.in_window").cast("bigint").alias("peak_visits"), F.col("p.access_time").alias("peak_start")
    )


def sessions(visits: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Split each visitor's visits into sessions at gaps longer than ``gap_seconds``.

    Returns ``by_who, session_start, session_end, visits, distinct_pages``.
    A gap of exactly ``gap_seconds`` stays in the session.
    """
    visits = with_previous(visits, "by_who", hour("access_time"), IN_TIME, "access_time", "previous_time")
    silence = micros("access_time") - micros("previous_time")
    starts = (F.col("previous_time").isNull() | (silence > F.lit(gap_seconds * 1_000_000))).cast("int")
    # Stored, as the running sum reads the visits twice.
    flagged = materialize(visits.withColumn("starts", starts).drop("previous_time"))
    numbered = with_running_sum(flagged, "by_who", hour("access_time"), IN_TIME, "starts", "session")
    return numbered.groupBy("by_who", "session").agg(
        F.min("access_time").alias("session_start"),
        F.max("access_time").alias("session_end"),
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("what_page").alias("distinct_pages"),
    ).drop("session")


def visit_gap_alerts(visits: DataFrame, min_gap_seconds: int = 14 * 24 * 3600) -> DataFrame:
    """Visits that end a silence of at least ``min_gap_seconds`` for their visitor."""
    visits = with_previous(visits, "by_who", hour("access_time"), IN_TIME, "access_time", "previous_time")
    gap = micros("access_time") - micros("previous_time")
    return visits.where(gap >= F.lit(min_gap_seconds * 1_000_000)).select(
        "access_id",
        "by_who",
        "access_time",
        "previous_time",
        F.floor(gap / F.lit(1_000_000)).cast("bigint").alias("gap_seconds"),
    )
