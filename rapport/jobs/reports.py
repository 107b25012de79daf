"""Jobs for the descriptive reports over profiles, listings and visits.

Each job reads only the tables its analysis needs; column pruning and
filters reach the Parquet scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rapport.plans import friendships as fp
from rapport.plans import history as hp
from rapport.plans import profiles as pp
from rapport.plans import social as sp
from rapport.plans import visits as vp
from rapport.sources import tables

# Visits


def above_average_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages visited more often than the mean visited page."""
    return vp.above_average_pages(tables.access_logs(spark, root))


def page_visits_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Visits per page and normalised access type."""
    return vp.page_visits_by_type(tables.access_logs(spark, root))


def visit_hour_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visits by hour of day and normalised access type."""
    return vp.visit_hour_histogram(tables.access_logs(spark, root))


def daily_active_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitors and visits per calendar day."""
    return vp.daily_active_visitors(tables.access_logs(spark, root))


def visitor_first_last_visit(spark: SparkSession, root: str) -> DataFrame:
    """First and last visit, visits and active days per visitor."""
    return vp.visitor_first_last_visit(tables.access_logs(spark, root))


def self_visit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Visits people paid to their own page."""
    return vp.self_visit_counts(tables.access_logs(spark, root))


def mutual_visits(spark: SparkSession, root: str) -> DataFrame:
    """Pairs who visited each other's pages."""
    return vp.mutual_visits(tables.access_logs(spark, root))


def lapsed_visitors(spark: SparkSession, root: str, as_of: dt.datetime | str) -> DataFrame:
    """Visitors active two to four weeks before ``as_of`` and silent since."""
    return vp.lapsed_visitors(tables.access_logs(spark, root), as_of)


def weekly_retention_cohorts(spark: SparkSession, root: str, start: str = "2026-01-01", end: str = "2026-07-01") -> DataFrame:
    """Weekly first-visit cohorts and how many return in later weeks."""
    return vp.weekly_retention_cohorts(tables.access_logs(spark, root), start, end)


def dedupe_access_logs(spark: SparkSession, root: str) -> DataFrame:
    """The visit log with repeated deliveries removed."""
    return vp.distinct_visits(tables.access_logs(spark, root))


# Listings


def degree_distribution(spark: SparkSession, root: str) -> DataFrame:
    """People per friendship degree."""
    return fp.degree_distribution(tables.friendships(spark, root))


def friend_lists(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct friend list per lister."""
    return fp.friend_lists(tables.friendships(spark, root))


def in_out_degree(spark: SparkSession, root: str) -> DataFrame:
    """Distinct out-, in- and two-way ties per person."""
    return fp.in_out_degree(tables.friendships(spark, root))


def reciprocal_friendships(spark: SparkSession, root: str) -> DataFrame:
    """Pairs who list each other."""
    return fp.reciprocal_friendships(tables.friendships(spark, root))


def relation_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Listings and distinct pairs per relation label."""
    return fp.relation_label_counts(tables.friendships(spark, root))


def new_friendships_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Listings started per month and relation label."""
    return fp.new_friendships_per_month(tables.friendships(spark, root))


# Profiles


def latest_profile_per_person(spark: SparkSession, root: str) -> DataFrame:
    """One deterministic profile per person."""
    return pp.latest_profile_per_person(tables.profiles(spark, root))


def namesake_groups(spark: SparkSession, root: str) -> DataFrame:
    """Names shared by several people."""
    return pp.namesake_groups(tables.profiles(spark, root))


def nationality_normalization_report(spark: SparkSession, root: str) -> DataFrame:
    """Stored nationality spellings and the canonical country each maps to."""
    return pp.nationality_normalization_report(tables.profiles(spark, root), tables.countries(spark, root))


def country_code_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Profile rows whose dialling code disagrees with their country."""
    return pp.country_code_mismatches(tables.profiles(spark, root), tables.countries(spark, root))


def hobby_popularity_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Top three hobbies per country."""
    return pp.hobby_popularity_by_country(tables.profiles(spark, root), tables.countries(spark, root))


# Across tables


def people_with_unvisited_friend(spark: SparkSession, root: str) -> DataFrame:
    """People who never visited some person they list, with how many."""
    return sp.people_with_unvisited_friend(
        tables.friendships(spark, root), tables.access_logs(spark, root), tables.profiles(spark, root)
    )


def friend_visit_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of listed people whose page each lister visited."""
    return sp.friend_visit_coverage(tables.friendships(spark, root), tables.access_logs(spark, root))


def visits_to_friends(spark: SparkSession, root: str) -> DataFrame:
    """Visits to friends, to one's own page and to others, per visitor."""
    return sp.visits_to_friends(tables.access_logs(spark, root), tables.friendships(spark, root))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """References to people without a profile, per reference column."""
    return sp.orphan_references(tables.friendships(spark, root), tables.access_logs(spark, root), tables.profiles(spark, root))


def top_pages_per_nationality(spark: SparkSession, root: str) -> DataFrame:
    """Five most visited pages per visitor nationality."""
    return sp.top_pages_per_nationality(tables.access_logs(spark, root), tables.profiles(spark, root))


def nationality_visit_flows(spark: SparkSession, root: str) -> DataFrame:
    """Visits between visitor and owner nationalities."""
    return sp.nationality_visit_flows(tables.access_logs(spark, root), tables.profiles(spark, root))


def mean_degree_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Mean friendship degree per canonical country."""
    return sp.mean_degree_by_country(
        tables.friendships(spark, root), tables.profiles(spark, root), tables.countries(spark, root)
    )


# Digests and enriched visits


def weekly_page_digest(spark: SparkSession, root: str) -> DataFrame:
    """Weekly digest for page owners: visits, visitors, newcomers, the week before, the keenest visitor."""
    return vp.weekly_page_digest(tables.access_logs(spark, root))


def monthly_visit_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly visits and visitors by the page owner's country and access type, with subtotals."""
    return vp.monthly_visit_report(
        tables.access_logs(spark, root), tables.profiles(spark, root), tables.countries(spark, root)
    )


def friendship_origin_visits(spark: SparkSession, root: str) -> DataFrame:
    """The last visit to the friend's page before each friendship began."""
    return sp.friendship_origin_visits(tables.friendships(spark, root), tables.access_logs(spark, root))


def enrich_visits_with_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Visits with both people's profiles as they stood at the time."""
    return hp.enrich_visits_with_profiles(
        tables.access_logs(spark, root), tables.profiles(spark, root), tables.profile_changes(spark, root)
    )
