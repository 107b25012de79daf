"""Reading CSV export files directly from storage.

Files are read as lines and go through the same classification and parsing
as :mod:`rapport.sources.export_lines`: header lines are dropped wherever
they occur, blank lines and lines without usable ids are dropped, fields are
trimmed and typed.  No header option, no schema inference and no
``DROPMALFORMED``: what is kept never depends on which columns are selected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rapport.sources.export_lines import KINDS, parse_lines


def read_export_csv(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Typed rows of the export files of one kind (``profiles``, ``friendships`` or ``access_logs``)."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line")
    )
    parsed = parse_lines(lines, kind)
    names = [f.name for f in KINDS[kind].fields]
    return parsed.where(F.col("line_class") == F.lit("accepted")).select(*names)


def read_profiles_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_export_csv(spark, path, "profiles")


def read_friendships_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_export_csv(spark, path, "friendships")


def read_access_logs_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_export_csv(spark, path, "access_logs")
