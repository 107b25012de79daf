"""Positions and running sums within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Parts that each group is cut into, so that no task orders a whole large group.
PARTS = 1024


def running_total(rows: DataFrame, group: list[str], value: Column, part: Column, order: list[str], into: str) -> DataFrame:
    """Add ``into``: the sum of ``value`` over the rows that come earlier in the same group.

    Rows are ordered by ``part``, a small whole number, then by ``order``.
    Each part is summed by itself and starts where the parts before it end,
    which only needs one row per part.
    """
    rows = rows.withColumns({"_part": part, "_value": value})
    keys = [*group, "_part"]
    earlier_parts = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*keys).agg(F.sum("_value").alias("_sum"))
    starts = starts.select(*keys, F.coalesce(F.sum("_sum").over(earlier_parts), F.lit(0)).alias("_start"))
    earlier_rows = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_within", F.coalesce(F.sum("_value").over(earlier_rows), F.lit(0)))
    return rows.join(starts, keys).withColumn(into, F.col("_start") + F.col("_within")).drop("_part", "_value", "_within", "_start")
