"""Analyses that combine listings, visits and profiles.

Joins here are always between pre-aggregated sides keyed uniquely: distinct
(lister, listed) pairs meet distinct (visitor, page) pairs, and per-person
results meet one profile per person.  A hub's or a hot page's many raw rows
are collapsed by partial aggregates before any shuffle join sees them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rapport.functions import country_key
from rapport.operators import graph
from rapport.operators.profiles import one_profile_per_person, with_country
from rapport.operators.ranking import top_k_per_group


def _listed_pairs(friendships: DataFrame) -> DataFrame:
    return friendships.select("person_id", "my_friend").distinct()


def _visited_pairs(access_logs: DataFrame) -> DataFrame:
    return access_logs.select(F.col("by_who").alias("person_id"), F.col("what_page").alias("my_friend")).distinct()


def never_visited_friends(friendships: DataFrame, access_logs: DataFrame, profiles: DataFrame) -> DataFrame:
    """People with a profile who list a friend and visited none of the people they list.

    Three joins: listings that were visited (semi join on both ids), people who
    list someone (semi join), minus people with a visited listing (anti join).
    A self-loop is an ordinary listing.
    """
    visited_some = (
        _listed_pairs(friendships)
        .join(_visited_pairs(access_logs), ["person_id", "my_friend"], "left_semi")
        .select("person_id")
        .distinct()
    )
    listers = friendships.select("person_id").distinct()
    people = one_profile_per_person(profiles, ("name", "nationality"))
    return (
        people.join(listers, "person_id", "left_semi")
        .join(visited_some, "person_id", "left_anti")
        .select("person_id", "name")
    )


def people_with_unvisited_friend(friendships: DataFrame, access_logs: DataFrame, profiles: DataFrame) -> DataFrame:
    """People with a profile who list someone whose page they never visited, with how many such people."""
    unvisited = (
        _listed_pairs(friendships)
        .join(_visited_pairs(access_logs), ["person_id", "my_friend"], "left_anti")
        .groupBy("person_id")
        .agg(F.count(F.lit(1)).alias("unvisited"))
    )
    people = one_profile_per_person(profiles, ("name", "nationality"))
    return people.join(unvisited, "person_id").select("person_id", "name", "unvisited")


def friend_visit_coverage(friendships: DataFrame, access_logs: DataFrame) -> DataFrame:
    """Per lister: distinct people listed, how many of their pages it visited, and the share."""
    visited = _visited_pairs(access_logs).withColumn("visited", F.lit(True))
    flagged = _listed_pairs(friendships).join(visited, ["person_id", "my_friend"], "left")
    counts = flagged.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("friends"), F.count("visited").alias("visited_friends")
    )
    return counts.withColumn("coverage", F.col("visited_friends").cast("double") / F.col("friends"))


def visits_to_friends(access_logs: DataFrame, friendships: DataFrame) -> DataFrame:
    """Per visitor: visits to people it lists, to its own page, and to anyone else.

    Visits are counted per (visitor, page) before meeting the distinct
    listings, so a busy visitor's repeated visits cross the join as one row.
    """
    per_pair = access_logs.groupBy(F.col("by_who").alias("person_id"), F.col("what_page").alias("my_friend")).agg(
        F.count(F.lit(1)).alias("n")
    )
    listed = _listed_pairs(friendships).withColumn("listed", F.lit(True))
    joined = per_pair.join(listed, ["person_id", "my_friend"], "left")
    own = F.col("person_id") == F.col("my_friend")
    friend = ~own & F.col("listed").isNotNull()
    return joined.groupBy(F.col("person_id").alias("by_who")).agg(
        F.sum(F.when(friend, F.col("n")).otherwise(0)).alias("friend_visits"),
        F.sum(F.when(own, F.col("n")).otherwise(0)).alias("own_visits"),
        F.sum(F.when(~own & ~friend, F.col("n")).otherwise(0)).alias("other_visits"),
    )


def orphan_references(friendships: DataFrame, access_logs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Four rows: for each reference column, rows, rows naming no profile, and distinct such ids.

    Rows are counted per referenced id first; only those per-id counts meet the
    distinct profile ids, and one global aggregate per column sums them up.
    """
    known = profiles.select(F.col("person_id").alias("id")).distinct()

    def report(df: DataFrame, table: str, column: str) -> DataFrame:
        per_id = df.groupBy(F.col(column).alias("id")).agg(F.count(F.lit(1)).alias("n"))
        orphan = F.col("known").isNull()
        flagged = per_id.join(known.withColumn("known", F.lit(True)), "id", "left")
        return flagged.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("refs"),
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_refs"),
            F.count_if(orphan).alias("orphan_ids"),
        ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "refs", "orphan_refs", "orphan_ids")

    return (
        report(friendships, "friendships", "person_id")
        .unionByName(report(friendships, "friendships", "my_friend"))
        .unionByName(report(access_logs, "access_logs", "by_who"))
        .unionByName(report(access_logs, "access_logs", "what_page"))
    )


def _person_nationality(profiles: DataFrame) -> DataFrame:
    """``(person_id, nationality)`` trimmed and lower-cased, from one profile per person."""
    people = one_profile_per_person(profiles, ("name", "nationality"))
    return people.select("person_id", country_key("nationality").alias("nationality")).where(
        F.col("nationality").isNotNull()
    )


def top_pages_per_nationality(access_logs: DataFrame, profiles: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` pages most visited by the visitors of each nationality."""
    per_pair = access_logs.groupBy("by_who", "what_page").agg(F.count(F.lit(1)).alias("n"))
    nat = _person_nationality(profiles).withColumnRenamed("person_id", "by_who")
    per_page = per_pair.join(nat, "by_who").groupBy("nationality", "what_page").agg(F.sum("n").alias("visits"))
    top = top_k_per_group(per_page, ["nationality"], [F.desc("visits"), F.asc("what_page")], k)
    return top.select("nationality", F.col("rank").cast("int").alias("rank"), "what_page", "visits")


def nationality_visit_flows(access_logs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Visits from visitors of one nationality to pages of owners of another.

    Visits are reduced to (visitor nationality, page) before the page owner is
    looked up, so a page visited from everywhere meets that lookup once per
    nationality, not once per visitor.
    """
    nat = _person_nationality(profiles)
    per_pair = access_logs.groupBy("by_who", "what_page").agg(F.count(F.lit(1)).alias("n"))
    by_visitor_nat = (
        per_pair.join(nat.withColumnRenamed("person_id", "by_who"), "by_who")
        .groupBy(F.col("nationality").alias("visitor_nationality"), "what_page")
        .agg(F.sum("n").alias("n"))
    )
    owners = nat.select(F.col("person_id").alias("what_page"), F.col("nationality").alias("page_nationality"))
    return (
        by_visitor_nat.join(owners, "what_page")
        .groupBy("visitor_nationality", "page_nationality")
        .agg(F.sum("n").alias("visits"))
    )


def mean_degree_by_country(friendships: DataFrame, profiles: DataFrame, countries: DataFrame) -> DataFrame:
    """Mean degree of the people of each canonical country (NULL country is a group)."""
    deg = graph.friend_degree(friendships)
    people = with_country(one_profile_per_person(profiles, ("name", "nationality")), countries)
    return (
        deg.join(people.select("person_id", "country"), "person_id")
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("people"), F.avg("degree").alias("mean_degree"))
    )


def friendship_origin_visits(friendships: DataFrame, access_logs: DataFrame) -> DataFrame:
    """For every listing, the person's last visit to the friend's page before the friendship began.

    Visits are reduced to one row per pair and day before they meet the start
    dates, so a pair that is listed often and visited often stays small.
    """
    listings = friendships.select("friend_rel", "person_id", "my_friend", "friends_since").dropDuplicates(["friend_rel"])
    pair = ["person_id", "my_friend"]
    starts = listings.where("friends_since IS NOT NULL").select(*pair, "friends_since").distinct()
    visits = access_logs.where("access_time IS NOT NULL").select(
        F.col("by_who").alias("person_id"), F.col("what_page").alias("my_friend"), "access_id", "access_time"
    )
    visits = visits.join(starts, pair, "left_semi").dropDuplicates(["access_id"])
    days = visits.groupBy(*pair, F.to_date("access_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("access_time", "access_id")).alias("last")
    )
    preceding = (
        starts.join(days, pair)
        .where(F.col("day") < F.col("friends_since"))
        .groupBy(*pair, "friends_since")
        .agg(F.sum("n").alias("visits_before"), F.max("last").alias("last"))
    )
    return listings.join(preceding, [*pair, "friends_since"], "left").select(
        "friend_rel",
        *pair,
        "friends_since",
        "last.access_id",
        "last.access_time",
        F.coalesce("visits_before", F.lit(0)).cast("bigint").alias("visits_before"),
    )
