"""Every analysis with a SQL statement gives the same rows as that statement run by DuckDB."""

from __future__ import annotations

import datetime as dt
from functools import partial

import pytest

from rapport.jobs import core, ingest, maintenance, network, reports, sequences
from rapport.streaming import jobs as streaming
from rapport.plans import reference_sql, sql_names
from tests.compare import assert_same, duck_views

PARAMS = {"nationality": "fenavia", "as_of": "2026-07-01", "days": 14}

JOBS = {
    "people_by_nationality": partial(core.people_by_nationality, nationality=PARAMS["nationality"]),
    "page_popularity": core.page_popularity,
    "citizens_per_country": core.citizens_per_country,
    "connectedness": core.connectedness,
    "visitor_stats": core.visitor_stats,
    "access_pairs": core.access_pairs,
    "never_visited_friends": core.never_visited_friends,
    "inactive_people": partial(core.inactive_people, as_of=dt.date(2026, 7, 1), days=14),
    "friend_degree": core.friend_degree,
    "degree_summary": core.degree_summary,
    "above_average_degree": core.above_average_degree,
    "export_friend_degree_tsv": ingest.export_friend_degree_tsv,
    "lapsed_visitors": partial(reports.lapsed_visitors, as_of="2026-07-01"),
}


def job_for(name):
    if name in JOBS:
        return JOBS[name]
    for module in (reports, network, sequences, maintenance, streaming):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sql_names())
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, name, folder, tables_root):
    root = tables_root.replace("sf0.001", folder)
    df = job_for(name)(spark, root)
    rel = duck_views(root).sql(reference_sql(name, **PARAMS))
    assert_same(df, rel.fetchall(), rel.columns)
