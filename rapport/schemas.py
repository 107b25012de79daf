"""Declared schemas of the input tables.

Schemas are always declared, never inferred: inference costs an extra pass
over the data and silently changes types when a file is dirty.
"""

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PROFILES = StructType(
    [
        StructField("person_id", LongType()),
        StructField("name", StringType()),
        StructField("nationality", StringType()),
        StructField("country_code", IntegerType()),
        StructField("hobby", StringType()),
    ]
)

FRIENDSHIPS = StructType(
    [
        StructField("friend_rel", LongType()),
        StructField("person_id", LongType()),
        StructField("my_friend", LongType()),
        StructField("friends_since", DateType()),
        StructField("relation", StringType()),
    ]
)

ACCESS_LOGS = StructType(
    [
        StructField("access_id", LongType()),
        StructField("by_who", LongType()),
        StructField("what_page", LongType()),
        StructField("access_type", StringType()),
        StructField("access_time", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

PROFILE_CHANGES = StructType(
    [
        StructField("change_id", LongType()),
        StructField("person_id", LongType()),
        StructField("op", StringType()),
        StructField("changed_at", TimestampNTZType()),
        StructField("name", StringType()),
        StructField("nationality", StringType()),
        StructField("country_code", IntegerType()),
        StructField("hobby", StringType()),
    ]
)

CSV_LINES = StructType(
    [
        StructField("file", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

COUNTRIES = StructType(
    [
        StructField("country", StringType()),
        StructField("dialling_code", IntegerType()),
    ]
)

TABLES = {
    "profiles": PROFILES,
    "friendships": FRIENDSHIPS,
    "access_logs": ACCESS_LOGS,
    "profile_changes": PROFILE_CHANGES,
    "csv_lines": CSV_LINES,
    "countries": COUNTRIES,
    "club_friendships": FRIENDSHIPS,
    "visit_exports": CSV_LINES,
}
