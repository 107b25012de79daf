"""Normalisation of free-text columns.

``trim`` here removes spaces only, the padding the exports carry; ``lower`` is
Unicode lower-casing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_key(c: str | Column) -> Column:
    """A label trimmed of spaces and lower-cased; NULL stays NULL."""
    return F.lower(F.trim(_col(c)))


def access_type_key(c: str | Column) -> Column:
    """Visit type normalised: trimmed, lower-cased, each space an underscore (' Post Like ' -> 'post_like')."""
    return F.translate(F.lower(F.trim(_col(c))), " ", "_")


def country_key(c: str | Column) -> Column:
    """Key matching a stored nationality to a canonical country name."""
    return F.lower(F.trim(_col(c)))


def name_key(c: str | Column) -> Column:
    """Key under which two spellings of a name count as the same name."""
    return F.lower(F.trim(_col(c)))


def blank_to_null(c: str | Column) -> Column:
    """Trim spaces; an empty result becomes NULL."""
    t = F.trim(_col(c))
    return F.when(t == F.lit(""), F.lit(None).cast("string")).otherwise(t)
