"""Views of the friendship listings as a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def edge_ends(friendships: DataFrame) -> DataFrame:
    """One row per end of every listing (``person_id``), read in a single scan."""
    return friendships.select(F.explode(F.array("person_id", "my_friend")).alias("person_id"))


def friend_degree(friendships: DataFrame) -> DataFrame:
    """Listing ends per person: self-loops add 2, repeated listings count each time."""
    return edge_ends(friendships).groupBy("person_id").agg(F.count(F.lit(1)).alias("degree"))


def vertices(friendships: DataFrame) -> DataFrame:
    """Every id on either side of some listing, once."""
    return edge_ends(friendships).distinct()


def undirected_edges(friendships: DataFrame) -> DataFrame:
    """The simple undirected graph: one row ``(a, b)`` per linked pair with ``a < b``.

    Direction, repeats and self-loops are dropped.  The distinct runs with a
    map-side partial aggregate, so repeated listings are collapsed before the
    shuffle.
    """
    return (
        friendships.where(F.col("person_id") != F.col("my_friend"))
        .select(
            F.least("person_id", "my_friend").alias("a"),
            F.greatest("person_id", "my_friend").alias("b"),
        )
        .distinct()
    )


def both_directions(edges: DataFrame) -> DataFrame:
    """``(src, dst)`` in both directions for every undirected edge ``(a, b)``."""
    return edges.select(
        F.explode(
            F.array(
                F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
                F.struct(F.col("b").alias("src"), F.col("a").alias("dst")),
            )
        ).alias("e")
    ).select("e.src", "e.dst")


def pair_directions(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Count rows each way for every unordered pair of different ids.

    Returns ``(person_a, person_b, a_to_b, b_to_a)`` with ``person_a <
    person_b``.  Both directions of a pair land in the same group, so finding
    reciprocated pairs needs one aggregation and no self-join; the partial
    aggregate absorbs repeated rows of a busy pair before the shuffle.
    """
    s, d = F.col(src), F.col(dst)
    forward = s < d
    return (
        df.where(s != d)
        .groupBy(F.least(s, d).alias("person_a"), F.greatest(s, d).alias("person_b"))
        .agg(
            F.count_if(forward).alias("a_to_b"),
            F.count_if(~forward).alias("b_to_a"),
        )
    )
