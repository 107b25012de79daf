"""Analyses of the friendship listings (``friendships``).

A listing ``person_id -> my_friend`` is directed.  Hub people list tens of
thousands of friends and prominent people are listed by many, so counts are
computed with partial aggregates and pairs are compared as canonical
``(smaller, larger)`` keys instead of self-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rapport.functions import label_key
from rapport.operators import graph
from rapport.operators.ranking import above_mean


def connectedness(friendships: DataFrame) -> DataFrame:
    """How many listings by someone else name each person (self-loops dropped, repeats counted).

    The filter runs before the rename so the output ``person_id`` is the
    listed person, not the lister.
    """
    return (
        friendships.where(F.col("person_id") != F.col("my_friend"))
        .groupBy(F.col("my_friend").alias("person_id"))
        .agg(F.count(F.lit(1)).alias("in_degree"))
    )


def friend_degree(friendships: DataFrame) -> DataFrame:
    """Listing ends touching each person; a self-loop adds 2 and repeated listings count."""
    return graph.friend_degree(friendships)


def degree_summary(friendships: DataFrame) -> DataFrame:
    """One row: total listing ends, people touched by any listing and their mean degree.

    The mean is over people who appear in some listing, and NULL when there
    are none.
    """
    deg = graph.friend_degree(friendships)
    totals = deg.agg(
        F.coalesce(F.sum("degree"), F.lit(0)).cast("bigint").alias("total_degree"),
        F.count(F.lit(1)).alias("total_people"),
    )
    return totals.withColumn(
        "avg_degree", F.try_divide(F.col("total_degree").cast("double"), F.col("total_people"))
    )


def above_average_degree(degrees: DataFrame) -> DataFrame:
    """People whose degree is strictly above the mean degree (unrounded).

    Takes the per-person degree table, as produced by :func:`friend_degree`.
    """
    return above_mean(degrees.select("person_id", "degree"), "degree")


def degree_distribution(friendships: DataFrame) -> DataFrame:
    """How many people have each degree."""
    return graph.friend_degree(friendships).groupBy("degree").agg(F.count(F.lit(1)).alias("people"))


def friend_lists(friendships: DataFrame) -> DataFrame:
    """Each lister's ascending array of the distinct people it lists.

    Pairs are made distinct first (partial aggregate), so a repeated listing
    never reaches the list builder twice.
    """
    pairs = friendships.select("person_id", "my_friend").distinct()
    return pairs.groupBy("person_id").agg(F.array_sort(F.collect_list("my_friend")).alias("friends")).select(
        "person_id", "friends", F.size("friends").cast("int").alias("n_friends")
    )


def in_out_degree(friendships: DataFrame) -> DataFrame:
    """Distinct people listed, distinct people listing, and how many of those ties go both ways.

    Each unordered pair is aggregated once with a flag per direction; each
    pair then credits its two ends.
    """
    pairs = graph.pair_directions(friendships, "person_id", "my_friend")
    fwd = F.col("a_to_b") > 0
    bwd = F.col("b_to_a") > 0
    both = fwd & bwd
    credits = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("person_a").alias("person_id"), fwd.alias("out_"), bwd.alias("in_"), both.alias("mutual_")),
                F.struct(F.col("person_b").alias("person_id"), bwd.alias("out_"), fwd.alias("in_"), both.alias("mutual_")),
            )
        ).alias("c")
    ).select("c.*")
    return credits.groupBy("person_id").agg(
        F.count_if("out_").alias("out_degree"),
        F.count_if("in_").alias("in_degree"),
        F.count_if("mutual_").alias("mutual"),
    )


def reciprocal_friendships(friendships: DataFrame) -> DataFrame:
    """Pairs who each list the other, with the number of listings each way."""
    pairs = graph.pair_directions(friendships, "person_id", "my_friend")
    return pairs.where((F.col("a_to_b") > 0) & (F.col("b_to_a") > 0)).select(
        "person_a", "person_b", F.col("a_to_b").alias("listings_a_to_b"), F.col("b_to_a").alias("listings_b_to_a")
    )


def relation_label_counts(friendships: DataFrame) -> DataFrame:
    """Listings and distinct (lister, listed) pairs per normalised relation label."""
    labelled = friendships.select(label_key("relation").alias("relation"), "person_id", "my_friend")
    per_pair = labelled.groupBy("relation", "person_id", "my_friend").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy("relation").agg(F.sum("n").alias("listings"), F.count(F.lit(1)).alias("distinct_pairs"))


def new_friendships_per_month(friendships: DataFrame) -> DataFrame:
    """Distinct listings started per calendar month and normalised relation label."""
    dated = friendships.where(F.col("friends_since").isNotNull())
    return dated.groupBy(
        F.trunc("friends_since", "month").alias("month"), label_key("relation").alias("relation")
    ).agg(F.count_distinct("friend_rel").alias("listings"))
