"""Jobs for the graph analyses of the friendship and visit networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rapport.plans import graph as gp
from rapport.plans import reach, registrations, similarity
from rapport.sources import tables


def connected_components(spark: SparkSession, root: str) -> DataFrame:
    """Smallest id of each person's connected component."""
    return gp.connected_components(tables.friendships(spark, root))


def friendship_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank over the directed listings."""
    return gp.friendship_pagerank(tables.friendships(spark, root))


def visit_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank over the visit graph weighted by visit counts."""
    return gp.visit_pagerank(tables.access_logs(spark, root))


def hops_from_person(spark: SparkSession, root: str, source: int) -> DataFrame:
    """Friendship distance from one person to everyone reachable."""
    return gp.hops_from_person(tables.friendships(spark, root), source)


def label_propagation_communities(spark: SparkSession, root: str, rounds: int = 5) -> DataFrame:
    """Community labels after synchronous label propagation."""
    return gp.label_propagation_communities(tables.friendships(spark, root), rounds)


def k_core_number(spark: SparkSession, root: str) -> DataFrame:
    """Core number of each person."""
    return gp.k_core_number(tables.friendships(spark, root))


def triangle_count(spark: SparkSession, root: str) -> DataFrame:
    """Friendship triangles per person."""
    return gp.triangle_count(tables.friendships(spark, root))


def local_clustering(spark: SparkSession, root: str) -> DataFrame:
    """Local clustering coefficient per person."""
    return gp.local_clustering(tables.friendships(spark, root))


def mutual_friend_counts(spark: SparkSession, root: str) -> DataFrame:
    """Common friends of every linked pair."""
    return gp.mutual_friend_counts(tables.friendships(spark, root))


def friend_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Top ten friend suggestions per person."""
    return gp.friend_suggestions(tables.friendships(spark, root))


def two_hop_reach(spark: SparkSession, root: str) -> DataFrame:
    """People within two hops of each person (estimated above 1,000)."""
    return gp.two_hop_reach(tables.friendships(spark, root))


def similar_people_minhash(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """All pairs of people with similar friend sets (Jaccard), one person standing for each identical set."""
    return similarity.similar_people_minhash(tables.friendships(spark, root), threshold)


def mutual_reach_circles(spark: SparkSession, root: str) -> DataFrame:
    """Circles in which everybody can reach everybody else along listings."""
    return reach.mutual_reach_circles(tables.friendships(spark, root))


def likely_double_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Groups of people whose names are equal or one slip apart."""
    return registrations.likely_double_registrations(tables.profiles(spark, root))
