"""Analyses of the profile table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rapport.functions import label_key, name_key
from rapport.operators.profiles import one_profile_per_person, with_country
from rapport.operators.ranking import top_k_per_group


def people_by_nationality(profiles: DataFrame, nationality: str) -> DataFrame:
    """Name and hobby of every profile row whose nationality equals ``nationality``, ignoring case.

    The whole value must match; nothing is trimmed.  Repeated rows stay.  The
    filter runs in the scan's stage, so the plan has no shuffle.
    """
    if nationality is None:
        raise ValueError("nationality is required")
    return profiles.where(F.lower(F.col("nationality")) == F.lower(F.lit(nationality))).select("name", "hobby")


def citizens_per_country(profiles: DataFrame) -> DataFrame:
    """Profile rows per nationality exactly as stored (case and spaces matter; NULL is a group)."""
    return profiles.groupBy("nationality").agg(F.count(F.lit(1)).alias("citizen_count"))


def latest_profile_per_person(profiles: DataFrame) -> DataFrame:
    """One profile per person: the row greatest by (name, nationality, country_code, hobby)."""
    return one_profile_per_person(profiles)


def namesake_groups(profiles: DataFrame) -> DataFrame:
    """Name keys (trimmed, lower-cased) held by two or more distinct people, with their ids ascending."""
    keyed = profiles.where(F.col("name").isNotNull()).select(
        name_key("name").alias("name_key"), "person_id"
    ).distinct()
    return (
        keyed.groupBy("name_key")
        .agg(F.count(F.lit(1)).alias("people"), F.array_sort(F.collect_list("person_id")).alias("person_ids"))
        .where(F.col("people") >= 2)
    )


def nationality_normalization_report(profiles: DataFrame, countries: DataFrame) -> DataFrame:
    """Every stored nationality spelling, its canonical country (or NULL) and its profile rows.

    Profiles are counted per spelling first, so only one row per spelling
    meets the country list.
    """
    spellings = profiles.groupBy("nationality").agg(F.count(F.lit(1)).alias("profiles"))
    return with_country(spellings, countries).select("nationality", "country", "profiles")


def country_code_mismatches(profiles: DataFrame, countries: DataFrame) -> DataFrame:
    """Profile rows whose dialling code differs from that of their nationality's country."""
    matched = with_country(profiles.select("person_id", "nationality", "country_code"), countries)
    return matched.where(
        F.col("country").isNotNull()
        & F.col("country_code").isNotNull()
        & (F.col("country_code") != F.col("dialling_code"))
    ).select("person_id", "nationality", "country_code", F.col("dialling_code").alias("expected_code"))


def hobby_popularity_by_country(profiles: DataFrame, countries: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most common hobbies (trimmed, lower-cased) among the people of each country."""
    people = with_country(one_profile_per_person(profiles), countries)
    counted = (
        people.where(F.col("country").isNotNull() & F.col("hobby").isNotNull())
        .groupBy("country", label_key("hobby").alias("hobby"))
        .agg(F.count(F.lit(1)).alias("people"))
    )
    top = top_k_per_group(counted, ["country"], [F.desc("people"), F.asc("hobby")], k)
    return top.select("country", F.col("rank").cast("int").alias("rank"), "hobby", "people")


def person_countries(profiles: DataFrame, countries: DataFrame) -> DataFrame:
    """``(person_id, country)`` from one profile per person (by name, nationality); country may be NULL."""
    people = one_profile_per_person(profiles, ("name", "nationality"))
    return with_country(people, countries).select("person_id", "country")


