"""Ingest jobs for the raw CSV export lines and the TSV degree export.

An ingest job writes two Parquet tables under its output folder:
``accepted`` (typed rows with file and line number) and ``rejected`` (the
quarantine: file, line number, raw line and reason).  It returns the
accepted table as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rapport.jobs import output_dir
from rapport.operators.graph import friend_degree
from rapport.plans.reconciliation import export_period, reconcile_visits
from rapport.sinks.tsv import read_tsv, write_tsv
from rapport.sources import tables
from rapport.sources.export_lines import accepted_rows, export_lines, line_report, parse_lines, rejected_lines


def ingest_lines(spark: SparkSession, root: str, kind: str, out: str | None = None) -> DataFrame:
    """Parse the export lines of one kind; store accepted rows and quarantine the rest."""
    base = output_dir(spark, f"ingest_{kind}", out)
    parsed = parse_lines(export_lines(tables.csv_lines(spark, root), kind), kind)
    # Both tables come from one parse; persisting it avoids parsing twice.
    parsed = parsed.persist()
    try:
        accepted = accepted_rows(parsed, kind)
        accepted.write.parquet(f"{base}/accepted")
        rejected_lines(parsed).write.parquet(f"{base}/rejected")
    finally:
        parsed.unpersist()
    return spark.read.schema(accepted.schema).parquet(f"{base}/accepted")


def ingest_profile_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Profiles from raw export lines."""
    return ingest_lines(spark, root, "profiles", out)


def ingest_friendship_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Friendship listings from raw export lines."""
    return ingest_lines(spark, root, "friendships", out)


def ingest_access_log_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Visits from raw export lines, salvaging partly valid times."""
    return ingest_lines(spark, root, "access_logs", out)


def ingest_line_report(spark: SparkSession, root: str) -> DataFrame:
    """How each export file's lines split into headers, blanks, rejected and accepted."""
    return line_report(tables.csv_lines(spark, root))


def read_back_with_position(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a TSV folder and number its lines 0.. across files in name order.

    Each file split is scanned in line order, so within a split a line's place
    is its generated id minus the split's smallest id.  Splits are then
    ordered by (file name, offset) and their sizes summed into offsets over a
    table with one row per split (its size is bounded by the number of
    splits, not by the rows).  No step sorts or gathers the rows themselves.
    """
    rows = read_tsv(spark, path, schema).select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
    )
    blocks = rows.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first_id"))
    order = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(order), F.lit(0)))
    return rows.join(offsets, ["_file", "_block"]).select(
        *schema.fieldNames(), (F.col("_offset") + F.col("_id") - F.col("_first_id")).alias("position")
    )


def export_friend_degree_tsv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish per-person degrees as TSV ordered by id as text, then read them back with positions.

    Writing fails if the folder exists.  The global order comes from a range
    partitioned sort on the id's text, so part files in name order hold
    consecutive key ranges and no single task sorts everything.
    """
    path = output_dir(spark, "friend_degree_tsv", out)
    degrees = friend_degree(tables.friendships(spark, root))
    write_tsv(degrees, path, sort_by_text="person_id")
    return read_back_with_position(spark, path, degrees.schema)


def reconcile_visit_exports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Compare the visit export files with the stored visits: missing, extra and different ones.

    Accepted lines are stored under ``accepted``; rejected lines and those
    without a visit id, which match nothing, under ``rejected``.
    """
    base = output_dir(spark, "reconcile_visit_exports", out)
    lines = export_lines(tables.visit_exports(spark, root), "access_logs")
    parsed = parse_lines(lines, "access_logs").persist()
    try:
        accepted = accepted_rows(parsed, "access_logs").where("access_id IS NOT NULL")
        accepted.write.parquet(f"{base}/accepted")
        unnamed = parsed.where("line_class = 'accepted' AND access_id IS NULL")
        unnamed = unnamed.select("file", "line_no", "line", F.lit("no visit id").alias("reason"))
        rejected_lines(parsed).unionByName(unnamed).write.parquet(f"{base}/rejected")
    finally:
        parsed.unpersist()
    exported = spark.read.schema(accepted.schema).parquet(f"{base}/accepted")
    return reconcile_visits(exported, tables.access_logs(spark, root), *export_period(lines))
