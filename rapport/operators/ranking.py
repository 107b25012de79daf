"""Top-k per group and filters against a global mean."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order``, numbered 1..k in ``rank``.

    ``row_number() <= k`` lets Spark plan a partial group limit before the
    shuffle, so each task sends at most ``k`` rows per group however large a
    group is.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def above_mean(df: DataFrame, value: str) -> DataFrame:
    """Rows whose ``value`` is strictly above the mean of ``value`` over all rows.

    The mean is a scalar subquery: a global aggregate whose partial sums are
    merged into one number and inlined into the filter, with no join.  With
    no rows the mean is NULL and nothing passes.
    """
    mean = df.select(F.avg(value)).scalar()
    return df.where(F.col(value) > mean)
