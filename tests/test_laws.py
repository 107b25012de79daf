"""Laws the core reports obey on the sample tables, and the shape of their plans."""

from __future__ import annotations

import datetime as dt

import pytest

from rapport.plans import friendships as fp
from rapport.plans import profiles as pp
from rapport.plans import social as sp
from rapport.plans import visits as vp
from rapport.sources import tables


@pytest.fixture(scope="module")
def t(spark, tables_root):
    root = tables_root.replace("sf0.001", "sf0.01")
    return tables.access_logs(spark, root), tables.profiles(spark, root), tables.friendships(spark, root)


def total(df, column):
    return sum(r[0] for r in df.select(column).collect())


def test_visit_totals(t):
    visits, people, _ = t
    n = visits.count()
    assert total(vp.page_popularity(visits, people), "access_count") == n
    assert total(vp.visitor_stats(visits), "total_accesses") == n
    assert total(vp.page_visits_by_type(visits), "visits") == n
    for r in vp.visitor_stats(visits).collect():
        assert 1 <= r.distinct_pages <= r.total_accesses


def test_profile_and_listing_totals(t):
    _, people, listings = t
    assert total(pp.citizens_per_country(people), "citizen_count") == people.count()
    non_loops = listings.where("person_id <> my_friend").count()
    assert total(fp.connectedness(listings), "in_degree") == non_loops
    assert total(fp.friend_degree(listings), "degree") == 2 * listings.count()
    summary = fp.degree_summary(listings).collect()[0]
    assert summary.total_degree == 2 * listings.count()


def test_page_popularity_lists_each_profile_once(t):
    visits, people, _ = t
    ids = [r.page_id for r in vp.page_popularity(visits, people).collect()]
    assert len(ids) == len(set(ids))
    assert {r.person_id for r in people.select("person_id").collect()} <= set(ids)


def test_inactive_set_only_shrinks(t):
    visits, people, _ = t
    as_of = dt.date(2026, 7, 1)
    sets = [
        {r.person_id for r in vp.inactive_people(visits, people, as_of=as_of, days=d).collect()} for d in (0, 14, 30, 90)
    ]
    assert all(a >= b for a, b in zip(sets, sets[1:]))


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_avoid_python_cartesian_and_global_windows(t):
    visits, people, listings = t
    plans = [
        pp.people_by_nationality(people, "x"),
        vp.page_popularity(visits, people),
        pp.citizens_per_country(people),
        fp.connectedness(listings),
        vp.visitor_stats(visits),
        vp.access_pairs(visits),
        sp.never_visited_friends(listings, visits, people),
        vp.inactive_people(visits, people, as_of=dt.date(2026, 7, 1)),
        fp.friend_degree(listings),
        fp.degree_summary(listings),
        fp.above_average_degree(fp.friend_degree(listings)),
        sp.top_pages_per_nationality(visits, people),
    ]
    for df in plans:
        text = physical_plan(df)
        assert "CartesianProduct" not in text
        assert "BroadcastNestedLoopJoin" not in text
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "Exchange SinglePartition" not in text or "partial_" in text


def test_single_table_listings_plan_no_shuffle(t):
    visits, people, _ = t
    for df in (pp.people_by_nationality(people, "x"), vp.access_pairs(visits)):
        assert "Exchange" not in physical_plan(df)


def test_partial_aggregation_before_shuffle(t):
    visits, _, listings = t
    for df in (vp.visitor_stats(visits), fp.friend_degree(listings), vp.page_visits_by_type(visits)):
        assert "partial_count" in physical_plan(df)


def test_time_reports_do_not_depend_on_session_time_zone(spark, tables_root):
    from rapport.plans import sequences as sq
    from tests.compare import bag

    visits = tables.access_logs(spark, tables_root)

    def run():
        return [
            bag(vp.lapsed_visitors(visits, dt.datetime(2026, 7, 1)).collect()),
            bag(vp.daily_active_visitors(visits).collect()),
            bag(vp.weekly_retention_cohorts(visits).collect()),
            bag(sq.visitor_inter_visit_gaps(visits).collect()),
        ]

    before = run()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after
