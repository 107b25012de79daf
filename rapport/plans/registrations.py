"""People who probably registered more than once, under names one slip apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rapport.functions import name_key
from rapport.operators.iterate import materialize
from rapport.plans.graph import connected_components


def _without(name: Column, place: Column) -> Column:
    """The name without its character at ``place``; at place 0, the whole name."""
    return F.when(place == 0, name).otherwise(
        F.concat(F.substring(name, F.lit(1), place - 1), F.substring(name, place + 1, F.char_length(name)))
    )


def near_name_links(owners: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect the owners of all names one slip apart.

    ``owners`` has different ``name``s with an ``owner`` each.  Names one slip
    apart are equal once a character is left out of one or both of them.  Of
    the names that leave the same text:

    * the text itself, if it is a name, is one character short of all others;
    * those that left a character out at the same place differ in it only;
    * those that left the same character out at neighbouring places have it
      swapped with its neighbour.

    Each is linked to one other name of its kind, not pair by pair.
    """
    places = owners.select("name", "owner", F.explode(F.sequence(F.lit(0), F.char_length("name"))).alias("place"))
    text = _without(F.col("name"), F.col("place"))
    # Hashes of 96 bits stand for the text, so that long names don't travel once for each character.
    key = [F.xxhash64(text).alias("key"), F.hash(text).alias("key2")]
    shortened = places.select("owner", "place", F.substring("name", F.col("place"), F.lit(1)).alias("left_out"), *key)
    # Few names leave the same text: no more than there are characters and places to put one.
    alike = Window.partitionBy("key", "key2")
    whole = F.min(F.when(F.col("place") == 0, F.col("owner"))).over(alike)
    shortened = shortened.select("*", whole.alias("whole"), F.min("owner").over(alike).alias("low"), F.max("owner").over(alike).alias("high"))
    # Most texts are left by one name only. The others lie together already, so nothing travels again.
    shared = shortened.where("low < high")
    replaced = F.min("owner").over(Window.partitionBy("key", "key2", "place"))
    before = Window.partitionBy("key", "key2", "left_out").orderBy("place")
    swapped = F.when(F.lag("place").over(before) == F.col("place") - 1, F.lag("owner").over(before))
    linked = shared.select(F.col("owner").alias("a"), F.coalesce("whole", replaced).alias("near"), swapped.alias("swapped"))
    return linked.select("a", F.explode(F.array("near", "swapped")).alias("b")).where("a != b")


def likely_double_registrations(profiles: DataFrame) -> DataFrame:
    """Groups of people whose names are equal or one slip apart, directly or through others.

    A slip is one character inserted, deleted or replaced, or two neighbours
    swapped.  Names are compared without outer spaces and case; a person
    counts with the names of all their rows.  Returns everybody who is linked
    to somebody else, with the smallest id of the group and its size.
    """
    names = profiles.select("person_id", name_key("name").alias("name")).where("name != ''").distinct()
    owners = materialize(names.groupBy("name").agg(F.min("person_id").alias("owner")))
    same = names.join(owners, "name").where("person_id != owner").select(F.col("person_id").alias("a"), F.col("owner").alias("b"))
    links = materialize(same.unionByName(near_name_links(owners)).distinct())
    groups = connected_components(links.toDF("person_id", "my_friend"))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("people"))
    return groups.join(sizes, "component").select("person_id", F.col("component").alias("group_id"), "people")
