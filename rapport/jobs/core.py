"""Jobs for the network's core reports: nationality lists, page popularity,
connectedness, visitor activity, friendship degrees and inactivity.

Each result is published as a headerless TSV folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rapport.jobs import output_dir, publish_tsv
from rapport.plans import friendships as fp
from rapport.plans import profiles as pp
from rapport.plans import social as sp
from rapport.plans import visits as vp
from rapport.sinks.tsv import read_tsv
from rapport.sources import tables


def people_by_nationality(spark: SparkSession, root: str, nationality: str, out: str | None = None) -> DataFrame:
    """Name and hobby of the profiles of one nationality (case ignored)."""
    df = pp.people_by_nationality(tables.profiles(spark, root), nationality)
    return publish_tsv(spark, df, output_dir(spark, "people_by_nationality", out))


def page_popularity(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Visits per page with the owner's name and nationality."""
    df = vp.page_popularity(tables.access_logs(spark, root), tables.profiles(spark, root))
    return publish_tsv(spark, df, output_dir(spark, "page_popularity", out))


def citizens_per_country(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Profile rows per stored nationality."""
    df = pp.citizens_per_country(tables.profiles(spark, root))
    return publish_tsv(spark, df, output_dir(spark, "citizens_per_country", out))


def connectedness(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """How often each person is listed as a friend by someone else."""
    df = fp.connectedness(tables.friendships(spark, root))
    return publish_tsv(spark, df, output_dir(spark, "connectedness", out))


def visitor_stats(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Visits made and distinct pages visited per visitor."""
    df = vp.visitor_stats(tables.access_logs(spark, root))
    return publish_tsv(spark, df, output_dir(spark, "visitor_stats", out))


def access_pairs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One visitor and page pair per visit."""
    df = vp.access_pairs(tables.access_logs(spark, root))
    return publish_tsv(spark, df, output_dir(spark, "access_pairs", out))


def never_visited_friends(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """People who list friends and never visited any of their pages."""
    df = sp.never_visited_friends(
        tables.friendships(spark, root), tables.access_logs(spark, root), tables.profiles(spark, root)
    )
    return publish_tsv(spark, df, output_dir(spark, "never_visited_friends", out))


def inactive_people(
    spark: SparkSession, root: str, as_of: dt.date | str | None = None, days: int = 14, out: str | None = None
) -> DataFrame:
    """People with no visit on or after ``as_of - days`` (``as_of`` defaults to today)."""
    df = vp.inactive_people(tables.access_logs(spark, root), tables.profiles(spark, root), as_of=as_of, days=days)
    return publish_tsv(spark, df, output_dir(spark, "inactive_people", out))


def friend_degree(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Listing ends touching each person."""
    df = fp.friend_degree(tables.friendships(spark, root))
    return publish_tsv(spark, df, output_dir(spark, "friend_degree", out))


def degree_summary(spark: SparkSession, root: str) -> DataFrame:
    """Total degree, people touched and mean degree, as one row."""
    return fp.degree_summary(tables.friendships(spark, root))


def above_average_degree(
    spark: SparkSession, root: str, out: str | None = None, degrees: str | None = None
) -> DataFrame:
    """People whose degree exceeds the mean, in two steps.

    The per-person degrees come from a folder published by
    :func:`friend_degree` (``degrees=``), or are published first to
    ``<out>/degrees``.  The second step reads that folder back, filters
    against the mean and publishes the result to ``<out>/above_average``.
    """
    base = output_dir(spark, "above_average_degree", out)
    schema = fp.friend_degree(tables.friendships(spark, root)).schema
    if degrees is None:
        degrees = f"{base}/degrees"
        publish_tsv(spark, fp.friend_degree(tables.friendships(spark, root)), degrees)
    stored = read_tsv(spark, degrees, schema)
    return publish_tsv(spark, fp.above_average_degree(stored), f"{base}/above_average")
