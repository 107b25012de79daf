"""The core analyses on a small hand-made network with answers derived by hand.

All names, ids and times below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from rapport import schemas
from rapport.plans import friendships as fp
from rapport.plans import profiles as pp
from rapport.plans import social as sp
from rapport.plans import visits as vp

PEOPLE = [
    (1, "Ada", "Norway", 47, "Chess"),
    (2, "Ben", "norway", 47, "Golf"),
    (3, "Cy", "Peru", 51, "Chess"),
    (4, "Dee", "Peru", 51, "Rowing"),
    (5, "Eli", "India", 91, "Kites"),
    (6, "Ada", "Norway", 47, "Chess"),
]

LISTINGS = [
    (0, 1, 2, "2020-01-01", "Friend"),
    (1, 1, 3, "2020-01-02", "Friend"),
    (2, 1, 2, "2020-01-03", "Cousin"),
    (3, 2, 1, "2020-01-04", "Friend"),
    (4, 3, 3, "2020-01-05", "Friend"),
    (5, 4, 1, "2020-01-06", "Friend"),
    (6, 9, 1, "2020-01-07", "Friend"),
    (7, 4, 8, "2020-01-08", "Friend"),
    (8, 4, 2, "2020-01-09", "Cousin"),
]

VISITS = [
    (0, 1, 2, "Viewed Profile", "2024-03-01 00:00:00"),
    (1, 1, 2, "Liked Post", "2024-01-05 10:00:00"),
    (2, 2, 1, "Shared Post", "2024-02-29 23:59:59"),
    (3, 3, 1, "Viewed Profile", "2024-04-01 08:00:00"),
    (4, 7, 8, "Liked Post", "2024-03-10 12:00:00"),
    (5, 1, 4, "Viewed Profile", "2024-02-01 09:00:00"),
    (6, 5, 2, "Liked Post", "2023-12-31 18:00:00"),
]


@pytest.fixture(scope="module")
def people(spark):
    return spark.createDataFrame(PEOPLE, schemas.PROFILES)


@pytest.fixture(scope="module")
def listings(spark):
    rows = [(a, b, c, dt.date.fromisoformat(d), e) for a, b, c, d, e in LISTINGS]
    return spark.createDataFrame(rows, schemas.FRIENDSHIPS)


@pytest.fixture(scope="module")
def visits(spark):
    rows = [(a, b, c, d, dt.datetime.fromisoformat(t), dt.datetime.fromisoformat(t)) for a, b, c, d, t in VISITS]
    return spark.createDataFrame(rows, schemas.ACCESS_LOGS)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_people_by_nationality_ignores_case_and_keeps_repeats(people):
    assert rows(pp.people_by_nationality(people, "NORWAY")) == [("Ada", "Chess"), ("Ada", "Chess"), ("Ben", "Golf")]


def test_page_popularity_keeps_both_outer_sides(visits, people):
    assert rows(vp.page_popularity(visits, people)) == [
        (1, "Ada", "Norway", 2),
        (2, "Ben", "norway", 3),
        (3, "Cy", "Peru", 0),
        (4, "Dee", "Peru", 1),
        (5, "Eli", "India", 0),
        (6, "Ada", "Norway", 0),
        (8, "", "", 1),
    ]


def test_citizens_per_country_is_case_sensitive(people):
    assert rows(pp.citizens_per_country(people)) == [("India", 1), ("Norway", 2), ("Peru", 2), ("norway", 1)]


def test_connectedness_drops_self_loops_and_counts_repeats(listings):
    assert rows(fp.connectedness(listings)) == [(1, 3), (2, 3), (3, 1), (8, 1)]


def test_visitor_stats_total_differs_from_distinct(visits):
    assert rows(vp.visitor_stats(visits)) == [(1, 3, 2), (2, 1, 1), (3, 1, 1), (5, 1, 1), (7, 1, 1)]


def test_access_pairs_keeps_duplicates(visits):
    assert rows(vp.access_pairs(visits)) == [(1, 2), (1, 2), (1, 4), (2, 1), (3, 1), (5, 2), (7, 8)]


def test_never_visited_friends_means_none_visited(listings, visits, people):
    assert rows(sp.never_visited_friends(listings, visits, people)) == [(3, "Cy"), (4, "Dee")]


def test_inactive_people_cutoff_is_inclusive(visits, people):
    got = rows(vp.inactive_people(visits, people, as_of=dt.date(2024, 3, 15), days=14))
    assert got == [(2, "Ben"), (4, "Dee"), (5, "Eli"), (6, "Ada")]


def test_inactive_people_only_shrinks_as_days_grow(visits, people):
    sizes = [vp.inactive_people(visits, people, as_of=dt.date(2024, 3, 15), days=d).count() for d in (0, 14, 60, 200)]
    assert sizes == sorted(sizes, reverse=True)


def test_friend_degree_self_loop_adds_two(listings):
    assert rows(fp.friend_degree(listings)) == [(1, 6), (2, 4), (3, 3), (4, 3), (8, 1), (9, 1)]


def test_degree_summary_totals_edge_ends(listings):
    assert rows(fp.degree_summary(listings)) == [(18, 6, 3.0)]


def test_above_average_degree_is_strict(listings):
    assert rows(fp.above_average_degree(fp.friend_degree(listings))) == [(1, 6), (2, 4)]


def test_empty_tables(spark):
    people = spark.createDataFrame([], schemas.PROFILES)
    listings = spark.createDataFrame([], schemas.FRIENDSHIPS)
    visits = spark.createDataFrame([], schemas.ACCESS_LOGS)
    assert rows(fp.degree_summary(listings)) == [(0, 0, None)]
    assert rows(fp.above_average_degree(fp.friend_degree(listings))) == []
    assert rows(vp.page_popularity(visits, people)) == []
    assert rows(sp.never_visited_friends(listings, visits, people)) == []


def test_duplicate_profile_ids_report_the_greatest_row(spark, listings, visits):
    people = spark.createDataFrame(PEOPLE + [(4, "Zed", "Peru", 51, "Golf"), (10, "Fox, Jr.", "Peru", 51, "Golf")], schemas.PROFILES)
    popularity = dict((r[0], r[1]) for r in vp.page_popularity(visits, people).collect())
    assert popularity[4] == "Zed"
    assert (4, "Zed") in rows(sp.never_visited_friends(listings, visits, people))
    assert dict(rows(pp.citizens_per_country(people)))["Peru"] == 4
