"""Profile maintenance: applying the change feed and keeping validity history.

A change sets a person's whole profile (insert, update) or removes it
(delete).  Changes apply per person in order of ``changed_at``, then
``change_id``, whatever order they arrived in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rapport.functions import ntz_literal
from rapport.operators.profiles import PROFILE_FIELDS, one_profile_per_person
from rapport.operators.sequence import with_next, with_running_sum
from rapport.plans.visits import distinct_visits

SNAPSHOT_TIME = "2025-12-31 00:00:00"
OPENING_OPS = ("insert", "update")


def last_change_per_person(changes: DataFrame) -> DataFrame:
    """The winning change of each person: greatest (changed_at, change_id)."""
    last = F.max(F.struct("changed_at", "change_id", "op", *PROFILE_FIELDS)).alias("c")
    return changes.groupBy("person_id").agg(last).select("person_id", "c.*")


def apply_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Profiles after applying ``changes`` to ``current`` (one row per person).

    Only each person's last change matters, because every change replaces the
    whole profile or removes it; applying the same feed twice therefore gives
    the same table.  A person's many changes collapse in a partial aggregate
    before the merge, which is a join on unique keys.
    """
    last = last_change_per_person(changes).select(
        "person_id", "op", *[F.col(c).alias(f"new_{c}") for c in PROFILE_FIELDS]
    )
    merged = current.join(last, "person_id", "full")
    changed = F.col("op").isNotNull()
    return merged.where(~changed | F.col("op").isin(*OPENING_OPS)).select(
        "person_id", *[F.when(changed, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in PROFILE_FIELDS]
    )


def snapshot(profiles: DataFrame) -> DataFrame:
    """One profile per person: the greatest row by all four fields."""
    return one_profile_per_person(profiles)


def profile_history(profiles: DataFrame, changes: DataFrame, snapshot_time: str = SNAPSHOT_TIME) -> DataFrame:
    """Validity intervals of every profile version from the snapshot and the change feed.

    Events per person are the snapshot version (if any) followed by the
    changes in order.  Inserts and updates open a version; the next change
    closes it.  Versions are numbered by a running count of opening events.
    A person's changes are ordered day by day, so very many don't meet in one task.
    """
    snap = snapshot(profiles).select(
        "person_id",
        F.lit(0).alias("kind"),
        ntz_literal(snapshot_time).alias("at"),
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit(1).alias("opens"),
        *PROFILE_FIELDS,
    )
    feed = changes.select(
        "person_id",
        F.lit(1).alias("kind"),
        F.col("changed_at").alias("at"),
        "change_id",
        F.col("op").isin(*OPENING_OPS).cast("int").alias("opens"),
        *PROFILE_FIELDS,
    )
    events = snap.unionByName(feed)
    order = ["kind", "at", "change_id"]
    # The snapshot comes first, then changes without a time, then the days.
    day = F.when(F.col("kind") == 0, -(1 << 30)).otherwise(F.coalesce(F.unix_date(F.to_date("at")), F.lit(1 - (1 << 30))))
    events = with_next(events, "person_id", day, order, "at", "valid_to")
    versions = with_running_sum(events, "person_id", day, order, "opens", "version").where("opens = 1")
    return versions.select(
        "person_id",
        F.col("version").cast("int").alias("version"),
        F.col("at").alias("valid_from"),
        "valid_to",
        *PROFILE_FIELDS,
        F.col("valid_to").isNull().alias("is_current"),
    )


def profile_versions_by_day(visited: DataFrame, profiles: DataFrame, changes: DataFrame) -> DataFrame:
    """Names and nationalities of people on given days, each valid from ``since`` until before ``until``.

    ``visited`` has ``person_id`` and ``day``.  A day starts with what the
    last change before it left, or the snapshot; the day's own changes follow.
    NULL bounds are open.  Carrying values from day to day meets one row per
    person and day, whatever the number of visits or changes.
    """
    known = F.col("op").isin(*OPENING_OPS)
    feed = changes.select(
        "person_id",
        F.to_date("changed_at").alias("day"),
        "changed_at",
        "change_id",
        F.when(known, F.col("name")).alias("name"),
        F.when(known, F.col("nationality")).alias("nationality"),
    )
    within = feed.select(
        "person_id",
        "day",
        F.col("changed_at").alias("since"),
        F.lead("changed_at").over(Window.partitionBy("person_id", "day").orderBy("changed_at", "change_id")).alias("until"),
        "name",
        "nationality",
    )
    changed_days = feed.groupBy("person_id", "day").agg(
        F.min("changed_at").alias("until"),
        F.max(F.struct("changed_at", "change_id", "name", "nationality")).alias("last"),
    )
    earlier = Window.partitionBy("person_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    openings = visited.join(changed_days, ["person_id", "day"], "full").withColumn(
        "carried", F.last("last", ignorenulls=True).over(earlier)
    )
    stored = snapshot(profiles).select("person_id", F.struct("name", "nationality").alias("stored"))

    def value(name: str):
        return F.when(F.col("carried").isNull(), F.col(f"stored.{name}")).otherwise(F.col(f"carried.{name}")).alias(name)

    openings = openings.join(stored, "person_id", "left").select(
        "person_id", "day", F.lit(None).cast("timestamp_ntz").alias("since"), "until", value("name"), value("nationality")
    )
    return openings.unionByName(within)


def enrich_visits_with_profiles(access_logs: DataFrame, profiles: DataFrame, changes: DataFrame) -> DataFrame:
    """Every visit with the visitor's and the page owner's name and nationality at the time of the visit.

    Visits look people up by id and day, so that a busy page is spread over
    its days, and at most one version of a day holds at a time.
    """
    visits = distinct_visits(access_logs.select("access_id", "by_who", "what_page", "access_time"))
    visits = visits.withColumn("_day", F.to_date("access_time"))
    visited = visits.where("_day IS NOT NULL").select(F.explode(F.array("by_who", "what_page")).alias("person_id"), F.col("_day").alias("day"))
    versions = profile_versions_by_day(visited.distinct(), profiles, changes)
    for person, role in (("by_who", "visitor"), ("what_page", "owner")):
        found = versions.select(
            F.col("person_id").alias("_person"),
            F.col("day").alias("_on"),
            "since",
            "until",
            F.col("name").alias(f"{role}_name"),
            F.col("nationality").alias(f"{role}_nationality"),
        )
        at = F.col("access_time")
        holds = (F.col("since").isNull() | (F.col("since") <= at)) & (F.col("until").isNull() | (at < F.col("until")))
        same = (F.col(person) == F.col("_person")) & (F.col("_day") == F.col("_on"))
        visits = visits.join(found, same & holds, "left").drop("_person", "_on", "since", "until")
    return visits.drop("_day")
