"""Runnable jobs: read the stored tables, run an analysis, write its result.

Every job takes the Spark session and the folder holding the tables, plus
its own parameters, and returns the result as a DataFrame.  Jobs whose result
is published as headerless TSV write it to a new folder (by default under the
session's checkpoint folder) and return what they read back from it, so the
returned rows are exactly the published ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rapport.session import new_work_dir
from rapport.sinks.tsv import read_tsv, write_tsv


def output_dir(spark: SparkSession, label: str, out: str | None) -> str:
    return out if out is not None else new_work_dir(spark, label)


def publish_tsv(spark: SparkSession, df: DataFrame, path: str, sort_by_text: str | None = None) -> DataFrame:
    """Write ``df`` as a headerless TSV folder at ``path`` (failing if it exists) and read it back."""
    write_tsv(df, path, sort_by_text=sort_by_text)
    return read_tsv(spark, path, df.schema)
