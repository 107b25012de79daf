"""Headerless tab-separated text, the format the core reports are published in.

A result folder holds one ``part-*`` file per task, each line one row with
fields joined by tabs and no header.  To read a folder back exactly:

* a NULL is written as ``\\N`` and an empty string as ``""``, so the two stay
  apart (Spark reads an unquoted empty field as NULL);
* a value holding a tab, a quote or a line break is quoted CSV-style;
* timestamps keep all six fractional digits.

Writing fails if the folder already exists, so a finished result is never
overwritten by accident.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

NULL_TOKEN = "\\N"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_OPTIONS = {
    "sep": "\t",
    "header": "false",
    "nullValue": NULL_TOKEN,
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}


def text_order(column: str | Column) -> Column:
    """Order key comparing a value as decimal text, so ``'10'`` precedes ``'2'``."""
    col = F.col(column) if isinstance(column, str) else column
    return col.cast("string")


def write_tsv(df: DataFrame, path: str, sort_by_text: str | None = None, mode: str = "errorifexists") -> None:
    """Write ``df`` as headerless TSV under ``path``.

    With ``sort_by_text`` the rows are globally ordered by that column's decimal
    text, the order a text-keyed shuffle produces: Spark range-partitions on the
    key, so part files in name order hold consecutive, sorted key ranges.
    """
    out = df
    if sort_by_text is not None:
        out = df.orderBy(text_order(sort_by_text))
    writer = out.write.mode(mode)
    for key, value in _OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(path)


def read_tsv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a folder written by :func:`write_tsv` with a declared schema."""
    reader = spark.read.schema(schema)
    for key, value in _OPTIONS.items():
        reader = reader.option(key, value)
    # Reading, an empty quoted field is the empty string, and a quoted value
    # may span lines.  A file is then read by one task; files are written one
    # per task, so their size is bounded by a task's output.
    reader = reader.option("emptyValue", "").option("multiLine", "true")
    return reader.csv(path)
