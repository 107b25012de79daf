"""Comparing exported visits with the stored ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rapport.functions import access_type_key, blank_to_null, date_literal


def export_period(lines: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """First and last day that the paths of the export files name."""
    day = F.regexp_extract("file", r"/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1).try_cast("date")
    return tuple(lines.agg(F.min(day), F.max(day)).first())


def reconcile_visits(exported: DataFrame, stored: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """Visits that are ``missing`` from the export, ``extra`` in it, or ``different``; those that agree are left out.

    Only visits that arrived from ``first`` to ``last`` can be missing.  All
    exported rows of a visit agree with the stored one exactly when the
    smallest and the largest of them do, so both sides are reduced to one row
    per visit before they meet.
    """
    details = F.struct("by_who", "what_page", blank_to_null(access_type_key("access_type")).alias("type"), "access_time")
    rows = exported.where("access_id IS NOT NULL").groupBy("access_id").agg(
        F.min(details).alias("low"), F.max(details).alias("high")
    )
    arrived = F.to_date("received_at")
    due = arrived.between(date_literal(first), date_literal(last)) if first else F.lit(False)
    visits = stored.groupBy("access_id").agg(F.max(details).alias("visit"), F.bool_or(due).alias("due"))
    status = (
        F.when(F.col("low").isNull(), F.when(F.col("due"), F.lit("missing")))
        .when(F.col("visit").isNull(), F.lit("extra"))
        .when((F.col("low") != F.col("visit")) | (F.col("high") != F.col("visit")), F.lit("different"))
    )
    return rows.join(visits, "access_id", "full").select("access_id", status.alias("status")).where("status IS NOT NULL")
