"""Similar friend sets: results against exact Jaccard similarity computed in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from rapport import schemas
from rapport.plans.similarity import similar_people_minhash


def friend_sets(pairs):
    sets = defaultdict(set)
    for a, b in pairs:
        if a != b:
            sets[a].add(b)
    return sets


def jaccard(x, y):
    return len(x & y) / len(x | y)


def test_against_exact_jaccard(spark, tables_root):
    root = tables_root.replace("sf0.001", "sf0.01")
    t = pq.read_table(f"{root}/friendships.parquet", columns=["person_id", "my_friend"]).to_pylist()
    sets = friend_sets((r["person_id"], r["my_friend"]) for r in t)
    listings = spark.read.schema(schemas.FRIENDSHIPS).parquet(f"{root}/friendships.parquet")
    found = {(r.person_a, r.person_b): r.similarity for r in similar_people_minhash(listings).collect()}
    first, expected = {}, {}
    for p in sorted(sets):
        one = first.setdefault(frozenset(sets[p]), p)
        if one != p:
            expected[one, p] = 1.0
    listers = defaultdict(set)
    for p in first.values():
        for f in sets[p]:
            listers[f].add(p)
    for p in first.values():
        for q in set().union(*(listers[f] for f in sets[p])):
            if p < q and jaccard(sets[p], sets[q]) >= 0.5:
                expected[p, q] = jaccard(sets[p], sets[q])
    assert min(expected.values()) < 1.0
    assert found == expected


def test_crowd_with_one_identical_set(spark):
    # Made-up listings: 500 people list only person 1; 3 people list 1 and 2.
    pairs = [(p, 1) for p in range(100, 600)] + [(p, f) for p in (700, 701, 702) for f in (1, 2)]
    rows = [(i, a, b, dt.date(2020, 1, 1), "friend") for i, (a, b) in enumerate(pairs)]
    df = spark.createDataFrame(rows, schemas.FRIENDSHIPS)
    got = sorted(map(tuple, similar_people_minhash(df).collect()))
    assert got == [(100, p, 1.0) for p in range(101, 600)] + [(100, 700, 0.5), (700, 701, 1.0), (700, 702, 1.0)]


@pytest.mark.parametrize("crowd", [150, 3000])
def test_all_pairs_are_found_in_any_crowd(spark, crowd):
    # Made-up listings: everybody lists 30 common friends and 12 of their own; planted pairs differ in one friend.
    pairs = [(p, f) for p in range(crowd) for f in range(10**6, 10**6 + 30)]
    pairs += [(p, 2 * 10**6 + 12 * (p // 2 if p < 100 else p) + i) for p in range(crowd) for i in range(12)]
    pairs += [(p, 10**7 + p) for p in range(100)]
    listings = spark.createDataFrame(pairs, "person_id long, my_friend long")
    planted = "person_b < 100 AND person_a % 2 = 0 AND person_b = person_a + 1 AND similarity > 0.9"
    found = similar_people_minhash(listings).selectExpr("count(*)", f"count_if({planted})").first()
    assert tuple(found) == (crowd * (crowd - 1) // 2, 50)
