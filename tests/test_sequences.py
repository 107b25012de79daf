"""Per-visitor ordered analyses on made-up visits with exact boundary cases, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from rapport import schemas
from rapport.plans import sequences as sq

T0 = dt.datetime(2026, 2, 1, 12, 0, 0)


def visits_df(spark, rows):
    # Made-up visits: (access_id, by_who, what_page, time); each delivered once.
    data = [(i, w, p, "profile_view", t, t) for i, w, p, t in rows]
    return spark.createDataFrame(data, schemas.ACCESS_LOGS)


def timed(rows):
    return [r for r in rows if r[3] is not None]


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(11)
    out = []
    aid = 0
    # A hot visitor: a burst of 40 visits one second apart, then sparse visits.
    for j in range(40):
        aid += 1
        out.append((aid, 1, 100 + j % 3, T0 + dt.timedelta(seconds=j)))
    for j in range(300):
        aid += 1
        out.append((aid, 1, 200, T0 + dt.timedelta(minutes=5 + 7 * j, microseconds=rnd.randint(0, 999999))))
    # Boundary visitor: 30 visits where the 30th is exactly 60 s after the first.
    for j in range(29):
        aid += 1
        out.append((aid, 2, 5, T0 + dt.timedelta(seconds=2 * j)))
    aid += 1
    out.append((aid, 2, 5, T0 + dt.timedelta(seconds=60)))
    # Session and silence boundaries: exactly 30 min, then 30 min + 1 us, then exactly 14 days.
    base = T0
    for gap in (dt.timedelta(0), dt.timedelta(minutes=30), dt.timedelta(minutes=30, microseconds=1), dt.timedelta(days=14)):
        base = base + gap
        aid += 1
        out.append((aid, 3, 7, base))
    # Equal times, a null time and a single-visit visitor.
    for j in range(3):
        aid += 1
        out.append((aid, 4, 8, T0))
    out.append((aid + 1, 4, 9, None))
    out.append((aid + 2, 5, 9, T0))
    return out


def by_visitor(rows):
    groups = {}
    for aid, who, page, t in sorted(timed(rows), key=lambda r: (r[1], r[3], r[0])):
        groups.setdefault(who, []).append((aid, page, t))
    return groups


def test_gaps_and_exact_median(spark, rows):
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        got = {r.by_who: r for r in sq.visitor_inter_visit_gaps(visits_df(spark, rows)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    for who, vs in by_visitor(rows).items():
        gaps = [(b[2] - a[2]) / dt.timedelta(seconds=1) for a, b in zip(vs, vs[1:])]
        if not gaps:
            assert who not in got
            continue
        r = got[who]
        assert r.gaps == len(gaps)
        assert r.median_gap_seconds == pytest.approx(statistics.median(gaps), abs=1e-9)
        assert r.max_gap_seconds == pytest.approx(max(gaps), abs=1e-9)


def test_bursts(spark, rows):
    got = {r.by_who: r for r in sq.burst_visitors(visits_df(spark, rows)).collect()}
    want = {}
    for who, vs in by_visitor(rows).items():
        best = None
        for _, _, t in vs:
            n = sum(1 for _, _, u in vs if t <= u < t + dt.timedelta(seconds=60))
            if best is None or n > best[0]:
                best = (n, t)
        if best[0] >= 30:
            want[who] = best
    assert {w: (r.peak_visits, r.peak_start) for w, r in got.items()} == want
    assert 2 not in got


def test_sessions_and_alerts(spark, rows):
    df = visits_df(spark, rows).where("access_time IS NOT NULL")
    visits = df.select("by_who", "what_page", "access_id", "access_time")
    sessions = sorted((r.by_who, r.session_start, r.session_end, r.visits, r.distinct_pages) for r in sq.sessions(visits).collect())
    expected = []
    for who, vs in by_visitor(rows).items():
        current = [vs[0]]
        for prev, nxt in zip(vs, vs[1:]):
            if nxt[2] - prev[2] > dt.timedelta(minutes=30):
                expected.append((who, current))
                current = []
            current.append(nxt)
        expected.append((who, current))
    want = sorted((who, s[0][2], s[-1][2], len(s), len({p for _, p, _ in s})) for who, s in expected)
    assert sessions == want
    visitor3 = [s for s in sessions if s[0] == 3]
    assert [s[3] for s in visitor3] == [2, 1, 1]
    alerts = sq.visit_gap_alerts(visits).collect()
    assert [(a.by_who, a.gap_seconds) for a in alerts] == [(3, 14 * 24 * 3600)]


def test_ranked_median_equals_the_median_aggregate(spark, rows):
    df = visits_df(spark, rows)
    ranked = {r.by_who: r.median_gap_seconds for r in sq.visitor_inter_visit_gaps(df).collect()}
    gathered = sq.visit_gaps(df).groupBy("by_who").agg(F.median("gap_micros").alias("median")).collect()
    assert ranked == {r.by_who: r.median / 1e6 for r in gathered}
