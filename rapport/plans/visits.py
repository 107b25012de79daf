"""Analyses of the visit log (``access_logs``).

Visits are skewed: one page can take a large share of all visits and a few
automated visitors make thousands of visits.  Most aggregations here are
keyed so that Spark's map-side partial aggregate collapses a hot key before
the shuffle, and joins happen only after aggregation, on unique keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rapport.functions import access_type_key, date_literal, ntz_literal
from rapport.operators.graph import pair_directions
from rapport.operators.profiles import one_profile_per_person, with_country
from rapport.operators.ranking import above_mean
from rapport.operators.tasks import tasks_for


def distinct_visits(access_logs: DataFrame) -> DataFrame:
    """One row per ``access_id``; repeated deliveries of a visit are identical copies."""
    return access_logs.repartition(tasks_for(access_logs), "access_id").dropDuplicates(["access_id"])


def page_visit_counts(access_logs: DataFrame) -> DataFrame:
    """``(what_page, visits)``: rows per page, repeated deliveries included."""
    return access_logs.groupBy("what_page").agg(F.count(F.lit(1)).alias("visits"))


def page_popularity(access_logs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Visits per page with its owner's name and nationality.

    A full outer match keeps unvisited pages (count 0) and pages without a
    profile (empty name and nationality).  Visits are counted before the join,
    so the join meets one row per page on each side however hot a page is.
    """
    counts = page_visit_counts(access_logs).select(F.col("what_page").alias("page_id"), F.col("visits"))
    owners = one_profile_per_person(profiles, ("name", "nationality")).withColumnRenamed("person_id", "page_id")
    return owners.join(counts, "page_id", "full").select(
        "page_id",
        F.coalesce("name", F.lit("")).alias("name"),
        F.coalesce("nationality", F.lit("")).alias("nationality"),
        F.coalesce("visits", F.lit(0)).cast("bigint").alias("access_count"),
    )


def visitor_stats(access_logs: DataFrame) -> DataFrame:
    """Per visitor: visits made and exact number of distinct pages visited.

    Two aggregation levels: first per (visitor, page), then per visitor.  A
    heavy visitor is spread over the first shuffle by page and reaches the
    second already reduced to one row per page it visited.
    """
    per_pair = access_logs.groupBy("by_who", "what_page").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy(F.col("by_who").alias("person_id")).agg(
        F.sum("n").alias("total_accesses"), F.count(F.lit(1)).alias("distinct_pages")
    )


def access_pairs(access_logs: DataFrame) -> DataFrame:
    """One (visitor, page) row per visit, duplicates kept; a map-only plan."""
    return access_logs.select("by_who", "what_page")


def _cutoff(as_of: dt.date | str | None, days: int) -> Column:
    base = F.current_date() if as_of is None else date_literal(as_of)
    return F.date_sub(base, days).cast("timestamp_ntz")


def inactive_people(access_logs: DataFrame, profiles: DataFrame, as_of: dt.date | str | None = None, days: int = 14) -> DataFrame:
    """People with a profile who made no visit on or after ``as_of - days``.

    ``as_of`` defaults to today.  A visit on the cutoff date or in the future
    is activity; visits received do not count.  The time filter compares the
    bare column with a constant, so it reaches the Parquet scan.
    """
    active = (
        access_logs.where(F.col("access_time") >= _cutoff(as_of, days))
        .select(F.col("by_who").alias("person_id"))
        .distinct()
    )
    people = one_profile_per_person(profiles, ("name", "nationality"))
    return people.join(active, "person_id", "left_anti").select("person_id", "name")


def above_average_pages(access_logs: DataFrame) -> DataFrame:
    """Pages whose visit count is strictly above the mean over visited pages."""
    return above_mean(page_visit_counts(access_logs), "visits")


def page_visits_by_type(access_logs: DataFrame) -> DataFrame:
    """Visits per page and normalised access type (NULL type is its own group)."""
    return access_logs.groupBy("what_page", access_type_key("access_type").alias("access_type")).agg(
        F.count(F.lit(1)).alias("visits")
    )


def visit_hour_histogram(access_logs: DataFrame) -> DataFrame:
    """Distinct visits by hour of day and normalised access type."""
    timed = access_logs.where(F.col("access_time").isNotNull())
    return timed.groupBy(
        F.hour("access_time").cast("int").alias("hour"), access_type_key("access_type").alias("access_type")
    ).agg(F.count_distinct("access_id").alias("visits"))


def daily_active_visitors(access_logs: DataFrame) -> DataFrame:
    """Per visit date: distinct visitors and distinct visits.

    Visits are first reduced to distinct (date, visitor, visit) keys, then to
    visits per (date, visitor), then per date: three partial aggregates and no
    row expansion for the two distinct counts.
    """
    timed = access_logs.where(F.col("access_time").isNotNull()).select(
        F.to_date("access_time").alias("visit_date"), "by_who", "access_id"
    )
    per_visitor = timed.distinct().groupBy("visit_date", "by_who").agg(F.count(F.lit(1)).alias("n"))
    return per_visitor.groupBy("visit_date").agg(
        F.count(F.lit(1)).alias("active_visitors"), F.sum("n").alias("visits")
    )


def visitor_first_last_visit(access_logs: DataFrame) -> DataFrame:
    """Per visitor: first and last visit time, distinct visits and distinct active days."""
    visits = distinct_visits(access_logs)
    return visits.groupBy("by_who").agg(
        F.min("access_time").alias("first_visit"),
        F.max("access_time").alias("last_visit"),
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct(F.to_date("access_time")).alias("active_days"),
    )


def self_visit_counts(access_logs: DataFrame) -> DataFrame:
    """How often each person visited their own page."""
    return (
        access_logs.where(F.col("by_who") == F.col("what_page"))
        .groupBy(F.col("by_who").alias("person_id"))
        .agg(F.count(F.lit(1)).alias("self_visits"))
    )


def mutual_visits(access_logs: DataFrame) -> DataFrame:
    """Pairs of people who visited each other's pages, with the visit count each way."""
    pairs = pair_directions(access_logs, "by_who", "what_page")
    return pairs.where((F.col("a_to_b") > 0) & (F.col("b_to_a") > 0)).select(
        "person_a", "person_b", F.col("a_to_b").alias("visits_a_to_b"), F.col("b_to_a").alias("visits_b_to_a")
    )


def lapsed_visitors(access_logs: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Visitors with a visit in the two weeks before the last two weeks and none in the last two.

    Windows are ``[as_of - 28d, as_of - 14d)`` and ``[as_of - 14d, as_of)``;
    one aggregation per visitor over the four weeks decides both.
    """
    end = ntz_literal(as_of)
    recent_start = end - F.expr("INTERVAL 14 DAYS")
    prior_start = end - F.expr("INTERVAL 28 DAYS")
    t = F.col("access_time")
    window = access_logs.where((t >= prior_start) & (t < end))
    per_visitor = window.groupBy("by_who").agg(
        F.count_if(t >= recent_start).alias("recent"),
        F.max("access_time").alias("last_visit"),
    )
    return per_visitor.where(F.col("recent") == 0).select("by_who", "last_visit")


def weekly_retention_cohorts(access_logs: DataFrame, start: str = "2026-01-01", end: str = "2026-07-01") -> DataFrame:
    """Visitors of each weekly first-visit cohort who visit again ``k`` weeks later.

    Weeks start on Monday.  After the distinct a visitor has at most one row per
    week, so joining each visitor's weeks to its cohort never fans out.
    """
    t = F.col("access_time")
    weeks = (
        access_logs.where((t >= ntz_literal(start)) & (t < ntz_literal(end)))
        .select("by_who", F.to_date(F.date_trunc("week", t)).alias("week"))
        .distinct()
    )
    cohorts = weeks.groupBy("by_who").agg(F.min("week").alias("cohort_week"))
    joined = weeks.join(cohorts, "by_who")
    return joined.groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    ).agg(F.count(F.lit(1)).alias("visitors"))


def weekly_page_digest(access_logs: DataFrame) -> DataFrame:
    """Per page and week (from Monday): visits, visitors, newcomers, the week before and the keenest visitor.

    Visits are counted per page, visitor and week first.  Everything later
    meets at most one row per visitor and week, and the window over a page
    only one row per week, however busy the page is.
    """
    visits = distinct_visits(access_logs.select("access_id", "by_who", "what_page", "access_time"))
    day = F.to_date("access_time")
    per_visitor = (
        visits.where(F.col("access_time").isNotNull())
        .groupBy("what_page", "by_who", F.date_sub(day, F.weekday(day)).alias("week"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("first_week", F.min("week").over(Window.partitionBy("what_page", "by_who")))
    )
    weeks = per_visitor.groupBy("what_page", "week").agg(
        F.sum("n").alias("visits"),
        F.count(F.lit(1)).alias("visitors"),
        F.count_if(F.col("week") == F.col("first_week")).alias("new_visitors"),
        F.min(F.struct((-F.col("n")).alias("fewer"), "by_who")).alias("top"),
    )
    before = F.lag(F.struct("week", "visits")).over(Window.partitionBy("what_page").orderBy("week"))
    follows = F.col("before.week") == F.date_sub("week", 7)
    return weeks.withColumn("before", before).select(
        "what_page",
        "week",
        "visits",
        "visitors",
        "new_visitors",
        F.when(follows, F.col("before.visits")).otherwise(F.lit(0)).cast("bigint").alias("previous_visits"),
        F.col("top.by_who").alias("top_visitor"),
        (-F.col("top.fewer")).alias("top_visits"),
    )


def monthly_visit_report(access_logs: DataFrame, profiles: DataFrame, countries: DataFrame) -> DataFrame:
    """Visits and distinct visitors by month, page owner's country and access type, with subtotals.

    ``level`` says how many of the three columns a row is split by; the others
    are NULL.  Visits are counted per cell and visitor before the subtotals are
    formed, so each level counts a visitor once without keeping sets of ids.
    All cells of a visitor lie in one task, where the levels are formed too.
    """
    owners = with_country(one_profile_per_person(profiles), countries)
    visits = distinct_visits(access_logs.select("access_id", "by_who", "what_page", "access_type", "access_time"))
    # Hashing the owners leaves the visits unsorted.
    owners = owners.select(F.col("person_id").alias("what_page"), "country").hint("shuffle_hash")
    split_by = ["month", "country", "access_type"]
    cells = (
        visits.join(owners, "what_page", "left")
        .select(F.trunc("access_time", "month").alias("month"), "country", access_type_key("access_type").alias("access_type"), "by_who")
        .repartition(tasks_for(access_logs), "by_who")
        .groupBy(*split_by, "by_who")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def row_of(level: int) -> Column:
        used = [F.when(F.lit(i < level), F.col(name)).alias(name) for i, name in enumerate(split_by)]
        return F.struct(F.lit(level).alias("level"), *used)

    levels = F.inline(F.array(*map(row_of, range(len(split_by) + 1))))
    per_visitor = cells.select("by_who", "n", levels).groupBy("level", *split_by, "by_who").agg(F.sum("n").alias("n"))
    return per_visitor.groupBy("level", *split_by).agg(F.sum("n").alias("visits"), F.count("by_who").alias("visitors"))
