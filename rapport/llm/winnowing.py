"""Document fingerprints by winnowing, in Spark's own expressions.

Every run of five words gets a rolling hash, and of each eight neighbouring
hashes the smallest is kept, the rightmost of equal ones.  Two texts that
share twelve words in a row therefore share a fingerprint.  Long runs of
letters count as several words, so texts without blanks work too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM_WORDS = 5
WINDOW = 8

WORD = r"[\p{L}\p{N}]{1,12}"
BASE = 1_000_003
PRIME = 2**31 - 1  # products of two hashes stay within 64 bits


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _neighbours(values: Column, distance: int, combine: Callable[[Column, Column], Column], others: Column | None = None) -> Column:
    """Combine each value with the one ``distance`` places on; the result is shorter by as much."""
    others = values if others is None else others
    size = F.greatest(F.size(others) - distance, F.lit(0))
    return F.zip_with(F.slice(values, 1, size), F.slice(others, distance + 1, size), combine)


def _gram_hashes(words: Column) -> Column:
    """Rolling hashes of all runs of five words; shorter texts have one hash of all their words."""

    def joined(shift: int) -> Callable[[Column, Column], Column]:
        factor = pow(BASE, shift, PRIME)
        return lambda a, b: (a * F.lit(factor).cast("long") + b) % PRIME

    fours = _let(_neighbours(words, 1, joined(1)), lambda twos: _neighbours(twos, 2, joined(2)))
    fives = _neighbours(fours, 4, joined(1), others=words)
    whole = F.array(F.aggregate(words, F.lit(1).cast("long"), joined(1)))
    return F.when(F.size(words) >= GRAM_WORDS, fives).otherwise(whole)


def fingerprint(text: Column) -> Column:
    """The selected hashes of a text with their word positions, packed as whole numbers.

    ``hashes`` and ``positions`` unpack them.  Case and punctuation don't
    count.  A null text counts as empty.  Texts without letters or digits are
    hashed whole.
    """
    text = F.coalesce(text, F.lit(""))
    plain = F.pmod(F.xxhash64(text), F.lit(PRIME))
    words = F.transform(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)), lambda w: F.pmod(F.xxhash64(w), F.lit(PRIME)))
    words = _let(words, lambda found: F.when(F.size(found) > 0, found).otherwise(F.array(plain)))
    # A later position makes a smaller number, so the rightmost of equal hashes wins.
    placed = _let(_let(words, _gram_hashes), lambda grams: F.transform(grams, lambda h, i: h * 2**31 + (PRIME - i)))

    def smaller(a: Column, b: Column) -> Column:
        return F.least(a, b)

    def smallest(grams: Column) -> Column:
        twos = _neighbours(grams, 1, smaller)
        fours = _let(twos, lambda x: _neighbours(x, 2, smaller))
        eights = _let(fours, lambda x: _neighbours(x, 4, smaller))
        return F.when(F.size(grams) >= WINDOW, F.array_distinct(eights)).otherwise(F.array(F.array_min(grams)))

    return _let(placed, smallest)


def hashes(prints: Column) -> Column:
    return F.transform(prints, lambda x: F.shiftright(x, 31))


def positions(prints: Column) -> Column:
    """Word positions, from 0, at which the hashed runs begin."""
    return F.transform(prints, lambda x: PRIME - F.pmod(x, F.lit(2**31)))


def as_text(prints: Column) -> Column:
    """A fingerprint as ``hash@position`` pairs in reading order."""
    return F.array_join(F.transform(prints, lambda x: F.concat(F.hex(F.shiftright(x, 31)), F.lit("@"), (PRIME - F.pmod(x, F.lit(2**31))).cast("string"))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of the hashes of two fingerprints, from 0 to 1."""
    return _let(
        F.struct(hashes(a).alias("a"), hashes(b).alias("b")),
        lambda x: F.size(F.array_intersect(x["a"], x["b"])) / F.size(F.array_union(x["a"], x["b"])),
    )
