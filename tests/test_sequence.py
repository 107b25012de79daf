"""Neighbours and running sums within a key against plain Python, with keys cut into many stretches."""

from __future__ import annotations

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from rapport.operators.sequence import with_next, with_previous, with_running_sum

ORDER = ["t", "id"]


@pytest.fixture(scope="module")
def rows():
    # Made-up rows: key 1 holds most of them, one key is null, times repeat and values are missing at random.
    pick = random.Random(3)
    keys = [1] * 500 + [key for key in range(2, 30) for _ in range(pick.randint(1, 5))] + [None] * 9
    return [(key, pick.randint(-40, 40), i, pick.choice([None, 0, 1, 5])) for i, key in enumerate(keys)]


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_matches_plain_python(spark, rows, width):
    df = spark.createDataFrame(rows, "k bigint, t bigint, id bigint, v bigint")
    stretch = F.floor(F.col("t") / width)
    df = with_previous(df, "k", stretch, ORDER, "v", "before")
    df = with_next(df, "k", stretch, ORDER, "id", "after")
    got = {r.id: (r.before, r.after, r.total) for r in with_running_sum(df, "k", stretch, ORDER, "v", "total").collect()}
    want = {}
    for key in {row[0] for row in rows}:
        own = sorted((row for row in rows if row[0] == key), key=lambda row: row[1:3])
        before = [None, *(row[3] for row in own[:-1])]
        after = [*(row[2] for row in own[1:]), None]
        totals = accumulate(row[3] or 0 for row in own)
        want.update({row[2]: found for row, found in zip(own, zip(before, after, totals))})
    assert got == want


def test_no_rows(spark):
    empty = spark.createDataFrame([], "k bigint, t bigint, id bigint, v bigint")
    rows = with_running_sum(with_previous(empty, "k", F.col("t"), ORDER, "v", "before"), "k", F.col("t"), ORDER, "v", "total")
    assert rows.columns == [*empty.columns, "before", "total"] and rows.count() == 0
