"""Headerless TSV results: exact round trips, text order and refusal to overwrite."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql.utils import AnalysisException

from rapport.sinks.tsv import read_tsv, write_tsv

SCHEMA = "id bigint, s string, t timestamp_ntz, d date, x double"


def test_round_trip_keeps_nulls_empties_tabs_and_microseconds(spark, scratch):
    rows = [
        (1, None, dt.datetime(2026, 1, 2, 3, 4, 5, 123456), dt.date(2026, 1, 2), 1.5),
        (2, "", None, None, None),
        (3, "a\tb", dt.datetime(2026, 1, 2), dt.date(1970, 1, 1), -0.25),
        (4, 'quote " and, comma', dt.datetime(2026, 6, 30, 23, 59, 59, 1), dt.date(2026, 6, 30), 0.0),
        (5, "line\nbreak", None, None, 1e-9),
        (6, " padded ", None, None, None),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    path = os.path.join(scratch, "out")
    write_tsv(df, path)
    back = read_tsv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_files_are_headerless_and_tab_separated(spark, scratch):
    df = spark.createDataFrame([(7, "x", None, None, 2.0)], SCHEMA).coalesce(1)
    path = os.path.join(scratch, "out")
    write_tsv(df, path)
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.startswith("part-"))
    assert text == "7\tx\t\\N\t\\N\t2.0\n"


def test_text_order_across_files(spark, scratch):
    ids = [5, 10, 2, 1000000, 999, 1, 20, 3]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint").repartition(4)
    path = os.path.join(scratch, "out")
    write_tsv(df, path, sort_by_text="id")
    lines = []
    for f in sorted(os.listdir(path)):
        if f.startswith("part-"):
            lines += open(os.path.join(path, f)).read().split()
    assert lines == sorted(str(i) for i in ids)
    assert lines.index("1000000") < lines.index("999")


def test_existing_folder_is_not_overwritten(spark, scratch):
    df = spark.createDataFrame([(1,)], "id bigint")
    path = os.path.join(scratch, "out")
    write_tsv(df, path)
    with pytest.raises(AnalysisException):
        write_tsv(df, path)


def test_above_average_degree_reads_a_published_degree_folder(spark, tables_root, scratch):
    from rapport.jobs import core

    degrees = os.path.join(scratch, "degrees")
    core.friend_degree(spark, tables_root, out=degrees)
    chained = core.above_average_degree(spark, tables_root, out=os.path.join(scratch, "a"), degrees=degrees)
    direct = core.above_average_degree(spark, tables_root, out=os.path.join(scratch, "b"))
    assert sorted(chained.collect()) == sorted(direct.collect())
