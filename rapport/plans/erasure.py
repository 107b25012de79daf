"""Erasing people whose account was deleted from all tables that name them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rapport.plans.history import last_change_per_person

# The columns of each table that name a person.
PERSON_COLUMNS = {
    "profiles": ("person_id",),
    "friendships": ("person_id", "my_friend"),
    "club_friendships": ("person_id", "my_friend"),
    "access_logs": ("by_who", "what_page"),
}


def deleted_people(changes: DataFrame) -> DataFrame:
    """People whose last change is a delete."""
    return last_change_per_person(changes).where(F.col("op") == "delete").select("person_id")


def rows_naming(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How many rows name each person; a row that names one twice counts once."""
    people = rows.select(F.explode(F.array_distinct(F.array(*columns))).alias("person_id"))
    return people.groupBy("person_id").agg(F.count(F.lit(1)).alias("n"))


def without_people(rows: DataFrame, people: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows that name none of ``people``, unchanged and as often as before."""
    kept = rows
    for name in columns:
        kept = kept.join(people.select(F.col("person_id").alias(name)), name, "left_anti")
    return kept.select(*rows.columns)


def erasure_report(people: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per erased person, the rows of profiles, friendships and visits that name them."""
    listings = tables["friendships"].unionByName(tables["club_friendships"])
    report = people
    for label, rows, table in (
        ("profile_rows", tables["profiles"], "profiles"),
        ("friendship_rows", listings, "friendships"),
        ("visit_rows", tables["access_logs"], "access_logs"),
    ):
        counts = rows_naming(rows, PERSON_COLUMNS[table]).withColumnRenamed("n", label)
        report = report.join(counts, "person_id", "left")
    return report.fillna(0)
