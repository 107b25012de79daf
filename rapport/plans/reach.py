"""Circles of people who can all reach each other along friendship listings.

These are the strongly connected components of the directed graph.  Listings
that can't lie on any way back are dropped as early as possible: most people
outside large circles go in the first rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rapport.operators import graph
from rapport.operators.iterate import materialize


def _two_way(edges: DataFrame) -> DataFrame:
    """Listings whose lister is listed too and whose listed person lists somebody."""
    listers, listed = edges.select("src").distinct(), edges.select("dst").distinct()
    kept = edges.join(listed.withColumnRenamed("dst", "src"), "src", "left_semi")
    return materialize(kept.join(listers.withColumnRenamed("src", "dst"), "dst", "left_semi").select("src", "dst"))


def _leaders(edges: DataFrame) -> DataFrame:
    """The best-connected person who reaches each vertex: ``v``, ``leader``.

    A vertex counts as well connected if it lists and is listed by many, so
    the first round finds the largest circle.  Only vertices whose leader has
    changed pass it on.
    """
    ends = F.explode(F.array(F.struct(F.col("src").alias("v"), F.lit(1).alias("lists")), F.struct(F.col("dst").alias("v"), F.lit(0).alias("lists"))))
    degrees = edges.select(ends.alias("e")).select("e.*").groupBy("v").agg(F.sum("lists").alias("out"), F.count(F.lit(1)).alias("all"))
    rank = F.least("out", F.col("all") - F.col("out"))
    state = materialize(degrees.select("v", F.struct(rank.alias("rank"), F.col("v").alias("id")).alias("leader"), F.lit(True).alias("changed")))
    while not (news := state.where("changed")).isEmpty():
        offers = news.select(F.col("v").alias("src"), "leader").join(edges, "src").groupBy(F.col("dst").alias("v")).agg(F.max("leader").alias("offer"))
        better = F.coalesce(F.col("offer") > F.col("leader"), F.lit(False))
        state = materialize(state.join(offers, "v", "left").select("v", F.greatest("leader", "offer").alias("leader"), better.alias("changed")))
    return state.select("v", F.col("leader.id").alias("leader"))


def _reaching(edges: DataFrame) -> DataFrame:
    """Vertices that can reach their own leader: ``v``, ``leader``. Both ends of an edge have the same leader."""
    reached = frontier = materialize(edges.where("dst = leader").select(F.col("dst").alias("v"), "leader").distinct())
    while not frontier.isEmpty():
        back = edges.select(F.col("dst").alias("v"), "src").join(frontier, "v").select(F.col("src").alias("v"), "leader").distinct()
        frontier = materialize(back.join(reached.select("v"), "v", "left_anti"))
        reached = reached.unionByName(frontier)
    return reached


def mutual_reach_circles(friendships: DataFrame) -> DataFrame:
    """Circle of every id in the listings, named by its smallest id, with its number of people.

    Each round gives everybody the best-connected person who reaches them as
    leader.  Whoever can also reach that leader shares their circle.  Two
    people with different leaders never share one, so listings between them
    are dropped, and so are those of the circles found.  A round takes as many
    steps as its longest shortest path, which is short in social networks.
    """
    everyone = graph.vertices(friendships)
    edges = friendships.where("person_id != my_friend").select(F.col("person_id").alias("src"), F.col("my_friend").alias("dst")).distinct()
    circles = everyone.select(F.col("person_id").alias("v"), F.col("person_id").alias("leader")).where("false")
    while not (edges := _two_way(_two_way(edges))).isEmpty():
        leaders = _leaders(edges)
        led = edges.join(leaders.withColumnRenamed("v", "src"), "src")
        led = led.join(leaders.toDF("dst", "other"), "dst").where("leader = other").select("src", "dst", "leader")
        led = materialize(led)
        circle = materialize(_reaching(led))
        circles = circles.unionByName(circle)
        for end in ("src", "dst"):
            led = led.join(circle.select(F.col("v").alias(end)), end, "left_anti")
        edges = led.select("src", "dst")
    names = circles.groupBy("leader").agg(F.min("v").alias("circle"), F.count(F.lit(1)).alias("people"))
    found = circles.join(names, "leader").select(F.col("v").alias("person_id"), "circle", "people")
    alone = F.coalesce("circle", "person_id").alias("circle"), F.coalesce("people", F.lit(1)).cast("bigint").alias("people")
    return everyone.join(found, "person_id", "left").select("person_id", *alone)
