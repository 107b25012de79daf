"""Approximate and sampled reports over the whole visit history.

Sketches are merged with partial aggregates, so a page visited from
everywhere costs one sketch per task, never its full visitor list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rapport.functions import access_type_key


def approx_distinct_visitors_per_page(access_logs: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct visitors per page, from HyperLogLog sketches.

    ``lg_config_k`` 12 gives a relative standard error of about 1.6%; small
    counts are held exactly by the sketch's list mode, and a sketch stays
    small for pages with few visitors.
    """
    return access_logs.groupBy("what_page").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("by_who", lg_config_k)).alias("distinct_visitors")
    )


def shared_page_audience(access_logs: DataFrame, page: int, lg_entries: int = 12) -> DataFrame:
    """How many visitors of every other page also visited ``page``, estimated from theta sketches.

    Unlike distinct-count sketches these can be intersected, so no visitor
    lists are joined.  One sketch holds at most ``2 ** lg_entries`` hashes (32
    KB at 12), which bounds the broadcast of the page's own.  Pages with fewer
    visitors than that are compared exactly.  Columns ``what_page, visitors,
    shared_visitors``; pages without a shared visitor are left out.
    """
    sketches = access_logs.where("what_page IS NOT NULL").groupBy("what_page").agg(F.theta_sketch_agg("by_who", lg_entries).alias("seen"))
    own = access_logs.where(F.col("what_page") == page).agg(F.theta_sketch_agg("by_who", lg_entries).alias("own"))
    shared = F.theta_sketch_estimate(F.theta_intersection("seen", own.scalar()))
    others = sketches.where(F.col("what_page") != page)
    return others.select("what_page", F.theta_sketch_estimate("seen").alias("visitors"), shared.alias("shared_visitors")).where("shared_visitors > 0")


def approx_heavy_hitter_pages(access_logs: DataFrame, share: float = 0.01) -> DataFrame:
    """Pages receiving at least ``share`` of all visits, with their visit counts.

    Counting per page with a map-side partial aggregate already ships only
    one row per page and task, so the counts are exact at the cost a sketch
    would have; the threshold is a scalar subquery over the total.
    """
    counts = access_logs.groupBy("what_page").agg(F.count(F.lit(1)).alias("est_visits"))
    total = access_logs.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("est_visits") >= F.lit(share) * total)


def approx_visit_count_percentiles(access_logs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Visitors, approximate 50th, 90th and 99th percentile of visits per visitor, and the maximum.

    The percentiles come from a quantile summary whose rank error is at most
    ``1 / accuracy`` of the number of visitors.
    """
    totals = access_logs.groupBy("by_who").agg(F.count(F.lit(1)).alias("total"))
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return totals.agg(
        F.count(F.lit(1)).alias("visitors"),
        q.alias("q"),
        F.max("total").alias("max_visits"),
    ).select(
        "visitors",
        F.col("q")[0].cast("bigint").alias("p50_visits"),
        F.col("q")[1].cast("bigint").alias("p90_visits"),
        F.col("q")[2].cast("bigint").alias("p99_visits"),
        F.col("max_visits").cast("bigint").alias("max_visits"),
    )


def sampled_visits_by_type(access_logs: DataFrame, seed: int, fraction: float = 0.01) -> DataFrame:
    """Visits per normalised access type estimated from a Bernoulli sample of visits.

    A row is kept when a hash of the seed, its file and its place in the file
    falls into the lowest ``fraction`` of all hashes.  The file counts with the
    folders of a partitioned table, where files share names.  The same seed
    over the same stored table therefore gives the same sample, however the
    files are split over tasks.  ``access_logs`` must come straight from
    Parquet files.
    """
    file = F.regexp_extract("_metadata.file_path", "((?:[^/=]+=[^/]*/)*[^/]+)$", 1)
    place = F.xxhash64(F.lit(seed), file, F.col("_metadata.row_index"))
    sample = access_logs.where(F.pmod(place, F.lit(1 << 30)) < int(fraction * (1 << 30)))
    scale = round(1.0 / fraction)
    return sample.groupBy(access_type_key("access_type").alias("access_type")).agg(
        F.count(F.lit(1)).alias("sampled")
    ).withColumn("est_visits", F.col("sampled") * F.lit(scale))
