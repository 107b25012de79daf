"""Parsing raw lines of the CSV export files into typed rows.

The exports are comma-separated with double-quote quoting, one file per
kind and day under ``exports/<kind>/``.  Lines are dirty: header lines recur
inside files, blank lines occur, fields are padded with spaces, ids carry
leading zeros or are not numbers, and lines may end with a carriage return.

Every line falls in exactly one class:

* ``header``   its first field is the kind's first header name;
* ``blank``    it is empty;
* ``rejected`` a required id is missing or not a base-10 integer;
* ``accepted`` anything else, parsed into typed columns.

Splitting into fields is Spark's own CSV parser (``from_csv``), so the work
stays inside the JVM and scales with the number of lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rapport.functions import blank_to_null, parse_int, parse_iso_date, parse_long, salvage_timestamp


@dataclass(frozen=True)
class Field:
    name: str
    parse: str  # long, int, date, time or text
    required: bool = False


@dataclass(frozen=True)
class ExportKind:
    header: str
    fields: tuple[Field, ...]


# The three export layouts, their header's first name and their fields in order.
KINDS = {
    "profiles": ExportKind(
        "PersonID",
        (
            Field("person_id", "long", required=True),
            Field("name", "text"),
            Field("nationality", "text"),
            Field("country_code", "int"),
            Field("hobby", "text"),
        ),
    ),
    "friendships": ExportKind(
        "FriendRel",
        (
            Field("friend_rel", "long"),
            Field("person_id", "long", required=True),
            Field("my_friend", "long", required=True),
            Field("friends_since", "date"),
            Field("relation", "text"),
        ),
    ),
    "access_logs": ExportKind(
        "AccessID",
        (
            Field("access_id", "long"),
            Field("by_who", "long", required=True),
            Field("what_page", "long", required=True),
            Field("access_type", "text"),
            Field("access_time", "time"),
        ),
    ),
}

_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "mode": "PERMISSIVE",
}


def kind_of(file: Column) -> Column:
    """The export kind named by the folder after ``exports/``."""
    return F.regexp_extract(file, r"^exports/([^/]+)/", 1)


def _typed(raw: Column, parse: str) -> Column:
    text = blank_to_null(raw)
    if parse == "long":
        return parse_long(text)
    if parse == "int":
        return parse_int(text)
    if parse == "date":
        return parse_iso_date(text)
    if parse == "time":
        return salvage_timestamp(text)
    return text


def parse_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Classify and parse lines of one export kind.

    ``lines`` has ``file``, ``line_no`` and ``line``.  The result keeps
    ``file``, ``line_no`` and ``line`` and adds ``line_class``, ``reason``
    (for rejected lines) and the kind's typed fields.
    """
    spec = KINDS[kind]
    schema = ", ".join(f"f{i} string" for i in range(len(spec.fields)))
    text = F.regexp_replace(F.col("line"), r"\r$", "")
    parsed = lines.withColumn("_text", text).withColumn("_f", F.from_csv(F.col("_text"), schema, _CSV_OPTIONS))
    typed = [_typed(F.col(f"_f.f{i}"), fld.parse).alias(fld.name) for i, fld in enumerate(spec.fields)]
    required = [(i, fld) for i, fld in enumerate(spec.fields) if fld.required]
    out = parsed.select(
        "file",
        "line_no",
        "line",
        "_text",
        F.trim(F.col("_f.f0")).alias("_first"),
        *[blank_to_null(F.col(f"_f.f{i}")).alias(f"_raw_{fld.name}") for i, fld in required],
        *typed,
    )
    reason = F.lit(None).cast("string")
    for _, fld in reversed(required):
        raw = F.col(f"_raw_{fld.name}")
        reason = (
            F.when(raw.isNull(), F.lit(f"missing {fld.name}"))
            .when(F.col(fld.name).isNull(), F.lit(f"{fld.name} is not an integer"))
            .otherwise(reason)
        )
    line_class = (
        F.when(F.col("_text") == F.lit(""), F.lit("blank"))
        .when(F.col("_first") == F.lit(spec.header), F.lit("header"))
        .when(reason.isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("accepted"))
    )
    return out.select(
        "file",
        "line_no",
        "line",
        line_class.alias("line_class"),
        F.when(line_class == F.lit("rejected"), reason).alias("reason"),
        *[fld.name for fld in spec.fields],
    )


def accepted_rows(parsed: DataFrame, kind: str) -> DataFrame:
    """Accepted lines as typed rows, with their ``file`` and ``line_no``."""
    names = [f.name for f in KINDS[kind].fields]
    return parsed.where(F.col("line_class") == F.lit("accepted")).select("file", "line_no", *names)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Quarantine: rejected lines with file, line number, raw text and reason."""
    return parsed.where(F.col("line_class") == F.lit("rejected")).select("file", "line_no", "line", "reason")


def export_lines(csv_lines: DataFrame, kind: str) -> DataFrame:
    """The lines of ``csv_lines`` that belong to files of one export kind."""
    return csv_lines.where(F.col("file").startswith(f"exports/{kind}/"))


def line_report(csv_lines: DataFrame) -> DataFrame:
    """Per export file: total lines and how many are headers, blank, rejected or accepted."""
    classified = None
    for kind in KINDS:
        part = parse_lines(export_lines(csv_lines, kind), kind).select(
            "file", F.lit(kind).alias("kind"), "line_class"
        )
        classified = part if classified is None else classified.unionByName(part)
    cls = F.col("line_class")
    return classified.groupBy("file", "kind").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(cls == "header").alias("header_lines"),
        F.count_if(cls == "blank").alias("blank_lines"),
        F.count_if(cls == "rejected").alias("rejected_lines"),
        F.count_if(cls == "accepted").alias("accepted_rows"),
    )
