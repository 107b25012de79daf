"""Jobs for approximate and sampled visit reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rapport.plans import approx as ap
from rapport.sources import tables


def approx_distinct_visitors_per_page(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct visitors per page."""
    return ap.approx_distinct_visitors_per_page(tables.access_logs(spark, root))


def shared_page_audience(spark: SparkSession, root: str, page: int) -> DataFrame:
    """Visitors that every other page has in common with one page."""
    return ap.shared_page_audience(tables.access_logs(spark, root), page)


def approx_heavy_hitter_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages with at least one percent of all visits."""
    return ap.approx_heavy_hitter_pages(tables.access_logs(spark, root))


def approx_visit_count_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Percentiles of visits per visitor."""
    return ap.approx_visit_count_percentiles(tables.access_logs(spark, root))


def sampled_visits_by_type(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """Visits per type estimated from a one percent sample."""
    return ap.sampled_visits_by_type(tables.access_logs(spark, root), seed)
