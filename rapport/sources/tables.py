"""Parquet tables of the social network, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rapport.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under ``root`` with its declared schema.

    Selecting columns or filtering the result reaches the Parquet scan as
    column pruning and pushed filters, so nothing here reads more than the
    analysis needs.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def profiles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "profiles")


def friendships(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "friendships")


def access_logs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "access_logs")


def profile_changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "profile_changes")


def csv_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "csv_lines")


def countries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "countries")


def club_friendships(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "club_friendships")


def visit_exports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "visit_exports")
