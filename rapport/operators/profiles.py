"""Choosing one profile per person and matching nationalities to countries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rapport.functions import country_key

PROFILE_FIELDS = ("name", "nationality", "country_code", "hobby")


def one_profile_per_person(profiles: DataFrame, order: Sequence[str] = PROFILE_FIELDS) -> DataFrame:
    """One row per ``person_id``: the row greatest by ``order``, NULL lowest.

    Strings compare by UTF-8 bytes, which is Unicode code point order, with case
    and spaces as stored.  The choice is a max over a struct, so it runs as a
    hash aggregate with a map-side partial step: a person with millions of
    repeated rows costs one partial row per task, not one hot reducer.
    Returns ``person_id`` and the ``order`` columns.
    """
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("_best")
    return profiles.groupBy("person_id").agg(best).select("person_id", *[F.col(f"_best.{c}").alias(c) for c in order])


def canonical_countries(countries: DataFrame) -> DataFrame:
    """Countries keyed by their matching key; one country per key."""
    return countries.groupBy(country_key("country").alias("_country_key")).agg(
        F.min("country").alias("country"), F.min("dialling_code").alias("dialling_code")
    )


def with_country(df: DataFrame, countries: DataFrame, nationality: str = "nationality") -> DataFrame:
    """Add ``country`` and ``dialling_code`` of the country matching ``nationality``, or NULLs.

    The country list is a small reference table; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    keyed = df.withColumn("_country_key", country_key(nationality))
    return keyed.join(canonical_countries(countries), "_country_key", "left").drop("_country_key")
