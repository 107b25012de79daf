"""Removing passages that occur more than once anywhere in a collection.

A byte goes when some string of 200 bytes around it also starts elsewhere.
Sorting all suffixes of a large collection in one place is out of reach, so
each string is first sent to where its equals must be: under the smallest
hash of its 100-byte grams.  Neighbouring strings with the same smallest gram
travel as one stretch.  Stretches that are equal as a whole are settled by
counting.  Only the rest, at the edges of repeated passages, are compared by
a suffix array, in which equal strings are neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rapport.llm.suffix_array import common_prefixes, suffix_array
from rapport.llm.text import blocks, content, span_hashes, squeeze, unsqueeze
from rapport.session import new_work_dir

# Bytes of the strings that must not repeat, and of the grams that bring equal strings together.
PASSAGE = 200
GRAM = 100
# Symbols that one suffix array covers, unless a single gram has more.
SORT_SYMBOLS = 200_000
# Bytes of text that are cut into stretches at once; each byte takes over 100 bytes of memory meanwhile.
PART_BYTES = 512 << 10

_PLACE_BITS = np.uint64(28)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def stretches(data: np.ndarray, offsets: np.ndarray, passage: int, gram: int) -> tuple[np.ndarray, ...]:
    """Cut the passage starts of all texts into runs with the same smallest gram.

    Returns text number, first start within the text, number of starts, place
    of the gram within the stretch, hash of the gram, and hash of the stretch.
    """
    if len(data) < passage:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    places = np.arange(len(data) - gram + 1)
    grams = span_hashes(data, places, places + gram)
    # Compare the upper hash bits; the leftmost of equal grams wins, which again depends on the text alone.
    best = _smallest((grams >> _PLACE_BITS << _PLACE_BITS) | places.astype(np.uint64), passage - gram + 1)
    starts = np.arange(len(best))
    row = np.searchsorted(offsets, starts, side="right") - 1
    inside = starts + passage <= offsets[row + 1]
    starts, row, place = starts[inside], row[inside], (best[inside] & np.uint64((1 << 28) - 1)).astype(np.int64)
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    first = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (row[1:] != row[:-1])))
    count = np.diff(np.append(first, len(starts)))
    begin, row, place = starts[first], row[first], place[first]
    whole = span_hashes(data, begin, begin + count - 1 + passage)
    return row, begin - offsets[row], count, place - begin, grams[place], whole


def stretches_in_parts(
    data: np.ndarray, offsets: np.ndarray, passage: int, gram: int, part: int = PART_BYTES
) -> Iterator[tuple[np.ndarray, ...]]:
    """The stretches of all texts, or of a single text longer than ``part`` bytes in parts.

    Parts overlap by a passage less one byte, so each passage starts in exactly one.
    """
    if len(offsets) > 2 or len(data) <= part:
        yield stretches(data, offsets, passage, gram)
        return
    for begin in range(0, len(data), part):
        piece = data[begin : begin + part + passage - 1]
        row, start, *others = stretches(piece, np.array([0, len(piece)]), passage, gram)
        yield row, start + begin, *others


def _shared_lengths(texts: list[bytes], width: int) -> list[int]:
    """For each text, the most leading bytes that it shares with any other one."""
    order = sorted(range(len(texts)), key=texts.__getitem__)
    numbers = [int.from_bytes(texts[i].ljust(width, b"\0"), "big") for i in order]
    shared = [0] * len(texts)
    for k in range(1, len(order)):
        i, j = order[k - 1], order[k]
        common = min(width - (((numbers[k - 1] ^ numbers[k]).bit_length() + 7) >> 3), len(texts[i]), len(texts[j]))
        shared[i] = max(shared[i], common)
        shared[j] = max(shared[j], common)
    return shared


def trimmed(strings: list[tuple[int, bytes, int]], passage: int, gram: int) -> list[tuple[int, bytes, int, int, int]]:
    """Cut stretches ``(group, bytes, place of the gram)`` down to what can repeat within their group.

    No repeated passage reaches further to either side of the gram than the
    longest match on that side.  Stretches without room for a passage between
    these ends are left out.  Adds each one's number and the bytes cut in front.
    """
    out, first = [], 0
    while first < len(strings):
        end = first
        while end < len(strings) and strings[end][0] == strings[first][0]:
            end += 1
        own = strings[first:end]
        lefts = _shared_lengths([text[:place][::-1] for _, text, place in own], passage)
        rights = _shared_lengths([text[place + gram :] for _, text, place in own], passage)
        for i, (group, text, place), left, right in zip(range(first, end), own, lefts, rights):
            if left + gram + right >= passage:
                out.append((group, text[place - left : place + gram + right], left, i, place - left))
        first = end
    return out


def repeated_starts(strings: list[tuple[int, bytes, int]], passage: int, gram: int) -> list[np.ndarray]:
    """For stretches ``(group, bytes, place of the gram)``: which starts up to the gram repeat within the group.

    The gram that a group shares becomes a single symbol of its own, so that
    strings of different groups never match.
    """
    if not strings:
        return []
    symbols: list[int] = []
    begins = []
    stops, groups = len(strings), {}
    for i, (group, text, place) in enumerate(strings):
        begins.append(len(symbols))
        symbols += [stops + byte for byte in text[:place]]
        symbols.append(stops + 256 + groups.setdefault(group, len(groups)))
        symbols += [stops + byte for byte in text[place + gram :]]
        symbols.append(stops - 1 - i)  # a stop of its own, so no match runs on; the last is the smallest
    order = suffix_array(symbols)
    shared = np.array(common_prefixes(symbols, order) + [0])
    longest = np.zeros(len(symbols), np.int64)
    longest[order] = np.maximum(shared[:-1], shared[1:])
    return [longest[begin : begin + place + 1] > passage - gram for begin, (_, _, place) in zip(begins, strings)]


def repeated_ranges(texts: DataFrame, passage: int = PASSAGE, gram: int = GRAM) -> DataFrame:
    """Where repeated passages start in each different text: ``doc`` (a hash of the text), ``first``, ``last``.

    ``texts`` has ``doc`` and ``text``, one row per document, copies included.
    """
    spark = texts.sparkSession

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", PART_BYTES):
            for row, start, count, place, key, whole in stretches_in_parts(*content(block.column("text")), passage, gram):
                arrays = [pa.array(x.view(np.int64)) for x in (key, whole)]
                at = start << 32 | count << 16 | place  # one number takes less room in shuffles
                yield pa.record_batch([block.column("doc").take(pa.array(row)), *arrays, pa.array(at)], ["doc", "gram", "whole", "at"])

    path = new_work_dir(spark, "stretches")
    columns = "doc long, gram long, whole long, at long"
    texts.select("doc", "text").mapInArrow(cut, columns).write.parquet(path)
    cuts = spark.read.schema(columns).parquet(path)

    often = cuts.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    path = new_work_dir(spark, "shared_stretches")
    cuts.join(often, "gram", "left_semi").write.parquet(path)
    shared = spark.read.schema(columns).parquet(path)

    # One row for each different stretch. Where all of them occur twice, there is nothing left to compare.
    kinds = shared.groupBy("gram", "whole").agg(F.count("*").alias("n"), F.min(F.struct("doc", "at")).alias("x"))
    path = new_work_dir(spark, "different_stretches")
    kinds.select("gram", "whole", "n", "x.*").write.parquet(path)
    kinds = spark.read.parquet(path)
    open_grams = kinds.groupBy("gram").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 AND least = 1")
    open_kinds = kinds.join(open_grams.select("gram"), "gram", "left_semi")
    wanted = open_kinds.groupBy("doc").agg(F.collect_list(F.struct("gram", "n", "at")).alias("cuts"))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, wanted_cuts in zip(
                batch.column("doc").to_pylist(), unsqueeze(batch.column("squeezed")), batch.column("cuts").to_pylist()
            ):
                rows = []
                for one in wanted_cuts:
                    start, count, place = one["at"] >> 32, one["at"] >> 16 & 0xFFFF, one["at"] & 0xFFFF
                    rows.append((one["gram"], one["n"], doc, start, count, place, text[start : start + count - 1 + passage]))
                yield pa.record_batch([pa.array(x) for x in zip(*rows)], string_columns)

    string_columns = ["gram", "n", "doc", "start", "count", "place", "bytes"]
    strings = wanted.join(squeeze(texts.select("doc", "text")), "doc").mapInArrow(
        cut_out, "gram long, n long, doc long, start long, count long, place long, bytes binary"
    )
    # Copies of a document give the same strings again.
    strings = strings.dropDuplicates(["gram", "doc", "start"]).repartition("gram").sortWithinPartitions("gram")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def settle(rows: list[tuple]) -> pa.RecordBatch:
            shared = trimmed([(key, text, place) for key, _, _, _, _, place, text in rows], passage, gram)
            found = repeated_starts([x[:3] for x in shared], passage, gram)
            out = []
            for (_, _, _, i, skipped), hit in zip(shared, found):
                _, n, doc, start, count, *_ = rows[i]
                if n == 1:
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit[: count - skipped], [False]]))) + start + skipped
                    out += [(doc, a, b - 1) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]
            return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*out) if out else ([], [], []), kinds_of)], names)

        rows, held = [], 0
        for batch in batches:
            for row in zip(*(batch.column(name).to_pylist() for name in ("gram", "n", "doc", "start", "count", "place", "bytes"))):
                if held > SORT_SYMBOLS and row[0] != rows[-1][0]:
                    yield settle(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[6]) - gram + 2
        if rows:
            yield settle(rows)

    names, kinds_of = ["doc", "first", "last"], [pa.int64()] * 3
    edges = strings.mapInArrow(compare, "doc long, first long, last long")
    full = shared.join(kinds.where("n > 1").select("gram", "whole"), ["gram", "whole"], "left_semi")
    start, count = F.shiftright("at", 32), F.shiftright("at", 16).bitwiseAND(F.lit(0xFFFF))
    full = full.select("doc", start.alias("first"), (start + count - 1).alias("last"))
    return full.unionByName(edges).distinct()


def remove_repeated(documents: DataFrame, text: str = "text", passage: int = PASSAGE, gram: int = GRAM) -> DataFrame:
    """Add to each document what is left of its text without repeated passages.

    New columns: ``kept`` (bytes, which may begin or end within a character),
    ``clean_text`` (the same without such cut characters), ``n_bytes``, ``n_removed`` and ``n_spans``, the number of stretches
    removed.  Every occurrence goes, also the first.  A null text counts as
    empty and becomes it.  Repeated rows are documents of their own, so all of a text of at
    least ``passage`` bytes that occurs twice is removed.  Other columns stay;
    those with the new names are replaced.
    """
    new = ["kept", "n_bytes", "n_removed", "n_spans", "clean_text"]
    plain = F.coalesce(F.col(text), F.lit(""))
    columns = [name for name in documents.columns if name not in new]
    texts = documents.select(F.xxhash64(plain).alias("doc"), plain.alias("text"))
    ranges = repeated_ranges(texts, passage, gram).groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    others = [name for name in columns if name != text]
    rows = documents.select(F.struct(F.lit(0), *others).alias("row"), F.xxhash64(plain).alias("doc"), plain.alias("text"))
    rows = squeeze(rows).join(ranges, "doc", "left")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = unsqueeze(batch.column("squeezed"))
            out = [without(x, y or [], passage) for x, y in zip(texts, batch.column("ranges").to_pylist())]
            made = [pa.array(x, t) for x, t in zip(zip(*out) if out else ([],) * 4, (pa.binary(), *[pa.int64()] * 3))]
            made.append(pa.array([x[0].decode(errors="ignore") for x in out], pa.string()))
            yield pa.record_batch([batch.column("row"), pa.array([x.decode() for x in texts], pa.string()), *made], ["row", "text", *new])

    schema = rows.select("row", F.lit("").alias("text"))
    schema = schema.withColumns({"kept": F.lit(b""), **dict.fromkeys(new[1:4], F.lit(0).cast("long")), "clean_text": F.lit("")}).schema
    cleaned = rows.select("row", "squeezed", "ranges").mapInArrow(clean, schema)
    return cleaned.select(*[F.col("text").alias(text) if name == text else F.col("row")[name].alias(name) for name in columns], *new)


def without(data: bytes, ranges: list[dict], passage: int) -> tuple[bytes, int, int, int]:
    """The bytes that no passage starting in ``ranges`` covers, and counts of all, removed, and removed stretches."""
    kept, at, spans, end = [], 0, 0, -1
    for first, last in sorted((r["first"], r["last"]) for r in ranges):
        if first > end:
            spans += 1
            kept.append(data[at:first])
        end = max(end, last + passage)
        at = end
    kept.append(data[at:])
    left = b"".join(kept)
    return left, len(data), len(data) - len(left), spans

