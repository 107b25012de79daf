"""Jobs over each visitor's visits in time order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rapport.plans import sequences as sq
from rapport.sources import tables


def visitor_inter_visit_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Number, exact median and maximum of the gaps between a visitor's consecutive visits."""
    return sq.visitor_inter_visit_gaps(tables.access_logs(spark, root))


def burst_visitors(spark: SparkSession, root: str, min_visits: int = 30, span_seconds: int = 60) -> DataFrame:
    """Visitors with a burst of at least 30 visits within 60 seconds."""
    return sq.burst_visitors(tables.access_logs(spark, root), min_visits, span_seconds)
