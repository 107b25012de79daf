"""Neighbouring values and running sums within a key, in order, without
gathering a key's rows in one task.

A window partitioned by the key alone would send every row of a key to one
task; a visitor holding a third of all visits would then be one task's work.
So each key's rows are also cut into stretches, such as hours, that follow one
another in the order.  Windows run within a stretch, and what crosses from one
stretch to the next is settled over one or two rows of each stretch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _neighbour(rows: DataFrame, key: str, stretch: Column, order: Sequence[str], column: str, into: str, shift: Callable) -> DataFrame:
    rows = rows.withColumn("_stretch", stretch)
    within = Window.partitionBy(key, "_stretch").orderBy(*order)
    present = F.lit(True)
    rows = rows.withColumns({
        "_near": shift(column).over(within),
        "_first": F.lag(present).over(within).isNull(),
        "_last": F.lead(present).over(within).isNull(),
    })
    # The first and last rows of all stretches of a key, in order: next to a first row stands the last one before it.
    edge = F.col("_first") | F.col("_last")
    across = Window.partitionBy(key, F.when(~edge, F.col("_stretch"))).orderBy(*order)
    open_end = F.col("_first" if shift is F.lag else "_last")
    rows = rows.withColumn("_across", shift(column).over(across))
    return rows.withColumn(into, F.when(open_end, F.col("_across")).otherwise(F.col("_near"))).drop(
        "_stretch", "_near", "_first", "_last", "_across"
    )


def with_previous(rows: DataFrame, key: str, stretch: Column, order: Sequence[str], column: str, into: str) -> DataFrame:
    """Add ``into``: the value of ``column`` in the row just before of the same ``key``, NULL for the first row.

    ``order`` names columns that give every row of a key its own place.
    ``stretch`` is never NULL and never falls along that order.
    """
    return _neighbour(rows, key, stretch, order, column, into, F.lag)


def with_next(rows: DataFrame, key: str, stretch: Column, order: Sequence[str], column: str, into: str) -> DataFrame:
    """Add ``into``: the value of ``column`` in the row just after, NULL for the last row; see :func:`with_previous`."""
    return _neighbour(rows, key, stretch, order, column, into, F.lead)


def with_running_sum(rows: DataFrame, key: str, stretch: Column, order: Sequence[str], column: str, into: str) -> DataFrame:
    """Add ``into``: the sum of ``column`` over the rows of the same ``key`` up to and including this one.

    NULL counts as 0; ``order`` and ``stretch`` are those of :func:`with_previous`.
    """
    rows = rows.withColumn("_stretch", stretch)
    earlier = Window.partitionBy(key).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(key, "_stretch").agg(F.sum(column).alias("_sum"))
    starts = sums.select(
        F.col(key).alias("_key"), F.col("_stretch").alias("_from"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")
    )
    within = Window.partitionBy(key, "_stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_within", F.coalesce(F.sum(column).over(within), F.lit(0)))
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_stretch") == F.col("_from"))
    return rows.join(starts, same).withColumn(into, F.col("_start") + F.col("_within")).drop(
        "_stretch", "_within", "_key", "_from", "_start"
    )
