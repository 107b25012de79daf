"""Stored tables: versioned snapshots and date-partitioned tables.

A versioned table is a folder of immutable Parquet versions
(``v=000001``, ``v=000002`` ...) and a ``CURRENT`` file naming the live one.
A job reads the current version, writes its result as the next version and
only then moves ``CURRENT``; a job stopped half-way leaves the table as it
was, and a rerun simply writes another version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rapport.session import exists, list_names, replace_text


def _read_text(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return str(reader.readLine() or "").strip()
    finally:
        stream.close()


def current_version(spark: SparkSession, path: str) -> int:
    """The live version number of a versioned table, 0 if it has none yet."""
    marker = f"{path}/CURRENT"
    if not exists(spark, marker):
        return 0
    return int(_read_text(spark, marker))


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The live version of a versioned table, or None if the table is empty."""
    version = current_version(spark, path)
    if version == 0:
        return None
    return spark.read.parquet(f"{path}/v={version:06d}")


def write_next(df: DataFrame, path: str) -> int:
    """Write ``df`` as the next version and make it live; returns the new version number."""
    spark = df.sparkSession
    taken = [int(n[2:]) for n in list_names(spark, path) if n.startswith("v=")]
    version = max(taken + [current_version(spark, path)]) + 1
    df.write.parquet(f"{path}/v={version:06d}")
    replace_text(spark, f"{path}/CURRENT", f"{version}\n")
    return version


def overwrite_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it contains."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )
