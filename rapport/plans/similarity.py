"""People with similar friend sets.

A person's friend set is the distinct people they list (self-listing
aside).  Two people are similar when the Jaccard similarity of their friend
sets is at or above a threshold.

Two things would make pair generation quadratic, and both are avoided:

* Many people can list exactly the same set (everyone who lists only one
  prominent person).  One of them stands for all, and only that one is
  compared with others.
* Different sets are only compared when they can be similar.  With all friends
  in one common order, rarely listed ones first, two similar sets share one
  of the first few friends of each; how few follows from their sizes.  A
  hashed sketch of each set then bounds from below how many friends differ.

Neither step loses a pair, and what is left is compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rapport.operators.iterate import materialize

# 64-bit words of a set's sketch.
SKETCH_WORDS = 4
# Smallest set size of each size band: single sizes first, then steps of a quarter.
BANDS = [1, 2, 3, 4]
while BANDS[-1] < 1 << 31:
    BANDS.append(BANDS[-1] * 5 // 4)


def _friend_sets(friendships: DataFrame) -> DataFrame:
    """Per person the distinct friends, rarely listed ones first; equal sets give equal arrays."""
    pairs = friendships.where(F.col("person_id") != F.col("my_friend")).select("person_id", "my_friend").distinct()
    listed = pairs.groupBy("my_friend").agg(F.count(F.lit(1)).alias("listed"))
    ordered = F.array_sort(F.collect_list(F.struct("listed", "my_friend")))
    return pairs.join(listed, "my_friend").groupBy("person_id").agg(ordered["my_friend"].alias("friends"))


def _sketch(friends: Column) -> Column:
    """Bits that each say whether an odd number of friends falls on them; every differing bit is a differing friend."""
    empty = F.array(*[F.lit(0).cast("long")] * SKETCH_WORDS)

    def flip(words: Column, friend: Column) -> Column:
        at = F.pmod(F.xxhash64(friend), F.lit(64 * SKETCH_WORDS)).cast("int")
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), at % 64)
        return F.transform(words, lambda word, i: F.when(i == F.floor(at / 64), word.bitwiseXOR(bit)).otherwise(word))

    return F.aggregate(friends, empty, flip)


def _band(size: Column) -> Column:
    return F.size(F.filter(F.array(*map(F.lit, BANDS)), lambda least: least <= size))


def _similar_sets(groups: DataFrame, threshold: float) -> DataFrame:
    """All pairs of different sets at or above the threshold: ``g1 < g2`` and their exact ``similarity``."""
    n = F.col("size")
    sets = groups.select("group", "friends", F.size("friends").alias("size"))
    sets = sets.select("group", "friends", "size", _sketch(F.col("friends")).alias("sketch"), _band(n).alias("band"))
    # The small constant keeps rounding errors from excluding a pair right at the threshold.
    smallest, largest = F.ceil(n * threshold - 1e-6), F.floor(n / threshold + 1e-6)
    met = sets.withColumn("other", F.explode(F.sequence(_band(smallest), _band(largest))))
    least = F.greatest(smallest, F.element_at(F.array(*map(F.lit, BANDS)), F.col("other")))
    common = F.ceil((n + least) * (threshold / (1 + threshold)) - 1e-6)
    first = F.slice("friends", F.lit(1), F.greatest(n - common + 1, F.lit(0)).cast("int"))
    met = met.select("group", "size", "sketch", "band", "other", F.explode(first).alias("friend"))

    x, y = (met.select("friend", *[F.col(c).alias(f"{c}{i}") for c in ("group", "size", "sketch", "band", "other")]) for i in (1, 2))
    differ = sum(F.bit_count(F.col("sketch1")[i].bitwiseXOR(F.col("sketch2")[i])) for i in range(SKETCH_WORDS))
    candidates = (
        x.where("band1 <= other1")
        .join(y, (x["friend"] == y["friend"]) & (F.col("band1") == F.col("other2")) & (F.col("other1") == F.col("band2")))
        .where((F.col("band1") < F.col("band2")) | (F.col("group1") < F.col("group2")))
        .where(differ * (1 + threshold) <= (F.col("size1") + F.col("size2")) * (1 - threshold) + 1e-6)
        .select(F.least("group1", "group2").alias("g1"), F.greatest("group1", "group2").alias("g2"))
        .distinct()
    )
    shared = F.size(F.array_intersect("a", "b"))
    return (
        candidates.join(groups.select(F.col("group").alias("g1"), F.col("friends").alias("a")), "g1")
        .join(groups.select(F.col("group").alias("g2"), F.col("friends").alias("b")), "g2")
        .select("g1", "g2", (shared / (F.size("a") + F.size("b") - shared)).alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )


def similar_people_minhash(friendships: DataFrame, threshold: float = 0.5) -> DataFrame:
    """All pairs of people with similar friend sets, told through one person for each different set.

    Columns ``person_a, person_b, similarity`` with ``person_a < person_b``.
    The smallest id among the people with one identical set stands for them
    all: they are its partners at similarity 1.  Below 1, and down to
    ``threshold``, both people stand for their sets, and the row holds for
    everybody with these sets.
    """
    sets = materialize(_friend_sets(friendships))
    groups = materialize(sets.groupBy("friends").agg(F.min("person_id").alias("group")))
    same = sets.join(groups, "friends").where("group < person_id").select("group", "person_id", F.lit(1.0))
    return same.union(_similar_sets(groups, threshold)).toDF("person_a", "person_b", "similarity")
