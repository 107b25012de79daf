"""Packing tokenized documents into training sequences of a fixed length.

Only the number of pieces of each length decides which lengths share a
sequence, so the packing is worked out on that histogram, whose size is
bounded by the sequence length however many documents there are.  Pieces then
look up their places by their rank among pieces of equal length.
"""

from __future__ import annotations

import bisect
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rapport.llm.places import PARTS, running_total
from rapport.llm.text import blocks, keep_one
from rapport.session import new_work_dir

# Bytes of text that are cut into words at once; as Python strings these take some 15 times the room.
CUT_BYTES = 256 << 10
# Words whose ids a Python worker remembers before it starts afresh.
CACHE_WORDS = 500_000
# Letters between ASCII marks other than the apostrophe: tokenizers cut here in any case.
MARKED_WORD = re.compile(r"([!-&(-/:-@\[-`{-~]*)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


@dataclass
class Run:
    """``count`` pieces of one length, ``copies`` to a sequence, from sequence ``first`` on."""

    length: int
    rank: int
    count: int
    first: int
    copies: int
    offset: int


def pack_lengths(counts: dict[int, int], capacity: int) -> list[Run]:
    """Decide where the pieces of each length go.

    Pieces above a third of the capacity come first: at most two fit a
    sequence, so each of the longest takes the longest partner that still
    fits, which gives the fewest sequences for them.  Shorter pieces follow in
    falling length, each into the smallest gap that holds it; a new sequence
    starts only when no gap does.  Equal sequences are handled together.
    """
    left = {length: count for length, count in counts.items() if count}
    ranks = dict.fromkeys(left, 0)
    runs: list[Run] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens -> (first sequence, sequences)
    gap_sizes: list[int] = []
    sequences = 0

    def place(length: int, first: int, bins: int, copies: int, offset: int, count: int) -> None:
        runs.append(Run(length, ranks[length], count, first, copies, offset))
        ranks[length] += count
        left[length] -= count

    def add_gap(size: int, first: int, bins: int) -> None:
        if size and bins:
            if size not in gaps:
                gaps[size] = []
                bisect.insort(gap_sizes, size)
            gaps[size].append((first, bins))

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        length = large[-1]
        if not left[length]:
            large.pop()
            continue
        partner = None
        for i in range(bisect.bisect_right(large, capacity - length) - 1, -1, -1):
            if left[large[i]] > (large[i] == length):
                partner = large[i]
                break
        if partner is None:
            bins = left[length]
            place(length, sequences, bins, 1, 0, bins)
            add_gap(capacity - length, sequences, bins)
        elif partner == length:
            bins = left[length] // 2
            place(length, sequences, bins, 2, 0, 2 * bins)
            add_gap(capacity - 2 * length, sequences, bins)
        else:
            bins = min(left[length], left[partner])
            place(length, sequences, bins, 1, 0, bins)
            place(partner, sequences, bins, 1, length, bins)
            add_gap(capacity - length - partner, sequences, bins)
        sequences += bins

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect.bisect_left(gap_sizes, length)
            if at == len(gap_sizes):
                bins = -(-left[length] // (capacity // length))
                add_gap(capacity, sequences, bins)
                sequences += bins
                continue
            gap = gap_sizes[at]
            first, bins = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap]
                gap_sizes.pop(at)
            copies = gap // length
            filled = min(bins, left[length] // copies)
            if filled:
                place(length, first, filled, copies, capacity - gap, filled * copies)
                add_gap(gap - copies * length, first, filled)
                add_gap(gap, first + filled, bins - filled)
            else:
                count = left[length]
                place(length, first, 1, count, capacity - gap, count)
                add_gap(gap - count * length, first, 1)
                add_gap(gap, first + 1, bins - 1)
    return runs


class WordTokenizer:
    """Encodes each different word once.

    For tokenizers that drop white space, never join words across it, and cut
    letters from marks.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        normalizer = self.tokenizer.normalizer
        self.fold = str.lower if normalizer and normalizer.normalize_str("A") == "a" else str
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers, without special tokens."""
        if len(self.known) > CACHE_WORDS:
            self.known = {}
        known = self.known
        cut = [text.replace("\n", " ").split(" ") for text in texts]
        ids = [list(map(known.get, words)) for words in cut]
        gaps = [found for found in zip(cut, ids) if None in found[1]]
        self.learn({word for words, found in gaps for word, word_ids in zip(words, found) if word_ids is None})
        for words, found in gaps:
            found[:] = map(known.__getitem__, words)
        return [b"".join(found) for found in ids]

    def learn(self, words: set[str]) -> None:
        """Encode new words; those that differ only in case or in the marks around them share their letters' ids."""
        known = self.known
        parts, whole, plain = [], set(), set()
        for word in words:
            if match := MARKED_WORD.fullmatch(word):
                before, letters, after = match.groups()
                letters = self.fold(letters)
                parts.append((word, before, letters, after))
                whole.update(mark for mark in (before, after) if mark not in known)
                if letters not in known:
                    plain.add(letters)
            else:
                whole.add(word)
        whole, plain = list(whole), list(plain)
        for word, encoding in zip(whole, self.tokenizer.encode_batch_fast(whole, add_special_tokens=False)):
            known[word] = array("I", encoding.ids).tobytes()
        # One call for many words is cheaper; the tokenizer tells which word each id belongs to.
        for start in range(0, len(plain), 1000):
            some = plain[start : start + 1000]
            encoding = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            ids = array("I", encoding.ids).tobytes()
            cuts = (4 * np.flatnonzero(np.diff(encoding.word_ids, prepend=-1))).tolist()
            known.update((word, ids[a:b]) for word, a, b in zip(some, cuts, [*cuts[1:], len(ids)], strict=True))
        for word, before, letters, after in parts:
            known[word] = known[before] + known[letters] + known[after]


def tokenize_pieces(
    documents: DataFrame, definition: str, capacity: int = 2048, end_id: int = 0, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Token ids of every document, ended by ``end_id`` and cut into pieces of at most ``capacity`` tokens.

    ``definition`` is the tokenizer's JSON.  Returns ``key``, ``piece``,
    ``start``, ``length``, ``ids`` (little-endian bytes).  A null or empty
    text gives one piece holding only the end id.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = keep_one(WordTokenizer, shared.value)
        for block in blocks(batches, "text", CUT_BYTES):
            rows, starts, ids = [], [], []
            for row, found in enumerate(tokenizer.encode([t or "" for t in block.column("text").to_pylist()])):
                found += end
                for start in range(0, len(found), 4 * capacity):
                    rows.append(row)
                    starts.append(start // 4)
                    ids.append(found[start : start + 4 * capacity])
            starts = np.array(starts, np.int64)
            lengths = np.array([len(x) // 4 for x in ids], np.int64)
            yield pa.record_batch(
                [block.column("key").take(pa.array(rows)), (starts // capacity).astype(np.int32), starts, lengths, pa.array(ids, pa.binary())],
                ["key", "piece", "start", "length", "ids"],
            )

    source = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(run, f"key {kind}, piece int, start long, length long, ids binary").withColumnRenamed("key", key)


def place_pieces(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    ``pieces`` is read twice and must give the same rows each time, such as a
    stored table.  ``order`` names columns that tell pieces apart.  Pieces
    that agree in all of them are interchangeable.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    runs = sorted(pack_lengths(counts, capacity), key=lambda run: (run.length, run.rank))
    table = np.array([(r.length, r.rank, r.first, r.copies, r.offset) for r in runs], np.int64).reshape(-1, 5)
    shared = pieces.sparkSession.sparkContext.broadcast(table)
    part = F.pmod(F.xxhash64(*order), F.lit(PARTS)).cast("int")
    ranked = running_total(pieces, ["length"], F.lit(1), part, order, "_rank")

    columns = pieces.columns

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, firsts, sequence, copies, offsets = shared.value.T
        keys = lengths << 44 | firsts
        for batch in batches:
            length, rank = (batch.column(name).to_numpy() for name in ("length", "_rank"))
            at = np.searchsorted(keys, length << 44 | rank, side="right") - 1
            rank = rank - firsts[at]
            found = [pa.array(sequence[at] + rank // copies[at]), pa.array(offsets[at] + rank % copies[at] * length)]
            kept = [batch.column(name) for name in columns]
            yield pa.record_batch(kept + found, [*columns, "sequence_id", "offset"])

    schema = ranked.select(*pieces.columns, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return ranked.mapInArrow(look_up, schema)


def pack_documents(
    documents: DataFrame, definition: str, capacity: int = 2048, key: str = "doc_id", text: str = "text", tokens: bool = False
) -> DataFrame:
    """Pack all documents into as few sequences as possible of at most ``capacity`` tokens.

    Returns one row per piece: ``key``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``; with ``tokens`` also
    ``ids``, the token ids as little-endian unsigned 32-bit integers.
    Documents longer than a sequence are cut; no other is.  Null keys and
    repeated rows are packed like any other.
    """
    spark = documents.sparkSession
    about = [key, "piece", "start", "length", F.crc32("ids").alias("ids_crc32")]
    pieces = tokenize_pieces(documents, definition, capacity, key=key, text=text)
    pieces = pieces.select(*about, *(["ids", F.monotonically_increasing_id().alias("number")] if tokens else []))
    path = new_work_dir(spark, "pieces")
    pieces.write.parquet(path)
    stored = spark.read.schema(pieces.schema).parquet(path)
    placed = place_pieces(stored.drop("ids"), capacity, [key, "piece", "ids_crc32"])
    if not tokens:
        return placed
    # Only the places are worked out in Python; the ids join them afterwards.
    return placed.join(stored.select("number", "ids"), "number").drop("number")
