"""Removing lines that many sites share.

Every different line gets a sketch of the sites it occurs on.  Sketches merge
by aggregation, so even a line on every page costs one small row per task.
Only lines whose estimate lies near the limit are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A line on at least so many sites is boilerplate.
MIN_SITES = 5
# Size of the sketches as a power of two, and how far estimates may be off; beyond that no exact count is needed.
SKETCH_BITS = 8
MARGIN = 0.4


def line_hash(line: Column) -> Column:
    """Hash of a line without case and outer blanks."""
    return F.xxhash64(F.lower(F.trim(line)))


def common_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of the lines that occur on at least ``min_sites`` different sites.

    ``lines`` has ``line`` (a hash) and ``site``; rows without a site don't count.
    """
    sites = (
        lines.groupBy("line")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
        .where(F.col("sites") >= min_sites * (1 - MARGIN))
    )
    clear = sites.where(F.col("sites") > min_sites * (1 + MARGIN)).select("line")
    near = sites.where(F.col("sites") <= min_sites * (1 + MARGIN)).select("line")
    exact = lines.join(near, "line", "left_semi").distinct().groupBy("line").count()
    exact = exact.where(F.col("count") >= min_sites)
    return clear.unionByName(exact.select("line"))


def remove_common_lines(
    documents: DataFrame, min_sites: int = MIN_SITES, key: str = "doc_id", site: str = "source", text: str = "text"
) -> DataFrame:
    """Drop the lines of each text that occur on at least ``min_sites`` sites.

    Returns ``key``, ``text`` without those lines, ``n_lines`` and
    ``n_removed``.  Blank lines stay.  A null text stays null with no lines.
    Rows with a null or repeated key are each handled as they are.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(site).cast("string").alias("site"), F.col(text).alias("text"))
    split = F.split("text", "\n")
    lines = rows.select("key", "site", F.explode(F.transform(split, lambda x: F.when(F.trim(x) != "", line_hash(x)))).alias("line"))
    lines = lines.where("line IS NOT NULL")
    common = common_lines(lines.where("site IS NOT NULL").select("line", "site"), min_sites)
    found = lines.select("key", "line").join(common, "line", "left_semi").groupBy("key").agg(F.collect_set("line").alias("common"))
    rows = rows.join(found.withColumnRenamed("key", "_key"), F.col("key").eqNullSafe(F.col("_key")), "left")
    common = F.coalesce("common", F.array().cast("array<long>"))
    kept = F.filter(split, lambda x: (F.trim(x) == "") | ~F.array_contains(common, line_hash(x)))
    rows = rows.select("key", "text", F.coalesce(F.size(split), F.lit(0)).alias("n_lines"), F.when(F.size(common) > 0, kept).otherwise(split).alias("kept"))
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.col("n_lines"))
    n_removed = F.when(F.col("text").isNull(), 0).otherwise(F.col("n_lines") - F.size("kept"))
    return rows.select(F.col("key").alias(key), F.array_join("kept", "\n").alias("text"), n_lines.alias("n_lines"), n_removed.alias("n_removed"))
