"""Column expressions shared by the analyses; all run inside Spark's JVM."""

from rapport.functions.text import (
    access_type_key,
    blank_to_null,
    country_key,
    label_key,
    name_key,
)
from rapport.functions.parse import (
    date_literal,
    ntz_literal,
    parse_iso_date,
    parse_long,
    parse_int,
    salvage_timestamp,
)

__all__ = [
    "access_type_key",
    "date_literal",
    "ntz_literal",
    "blank_to_null",
    "country_key",
    "label_key",
    "name_key",
    "parse_iso_date",
    "parse_int",
    "parse_long",
    "salvage_timestamp",
]
