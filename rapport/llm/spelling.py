"""Groups of words that are spelling variants of one another.

Two words are near when one inserted, deleted or replaced letter turns one
into the other.  Such an edit raises the count of at most one group of letters
and lowers that of at most one other.  So all words are arranged in a trie by
how many letters of each group they have, group after group, and a search may
meet one letter too many and one too few on its way down.  The words at the
leaves it reaches are compared letter by letter.

The upper levels of the trie are Spark's partitioning: a shard holds the words
that share their first counts, and a word is sent to each shard that one edit
can reach.  Every word's near words are added up, so no pair is ever written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rapport.llm.text import content
from rapport.operators.iterate import materialize
from rapport.session import new_work_dir

LETTERS = "[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LETTERS, MIN_COUNT = 6, 5
# A word's form must be so many times as frequent as the word itself.
DOMINANCE = 5

# Levels of the trie: a letter belongs to the group of its code point modulo LEVELS.
LEVELS = 12
# Shards hold at most so many words; where all levels together can't tell more apart, a shard is cut into parts.
SHARD_WORDS = 20_000
# Nodes of the trie with so few words aren't divided further.
LEAF_WORDS = 24
MANY = 1000
# Letters that one step of the comparison handles.
BLOCK = 1 << 21

# Small enough for keys of the longest possible words.
_WEIGHTS = np.random.default_rng(11).integers(1, 2**31, LEVELS)


def small_letters(run: str) -> Column:
    """A column of letter runs with A to Z, and no other letter, in lower case."""
    # lower() would also change accented capitals, but is much faster where there are none.
    plain = F.octet_length(run) == F.char_length(run)
    return F.when(plain, F.lower(run)).otherwise(F.translate(run, CAPITALS, SMALL))


def count_words(documents: DataFrame, text: str = "text") -> DataFrame:
    """Words of at least six letters that occur at least five times: ``word``, ``n``.

    A word is a whole run of Latin letters, with A to Z in lower case. Null
    texts have none.
    """
    run = F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0)))
    runs = documents.select(run.alias("word")).where(F.char_length("word") >= MIN_LETTERS)
    return runs.groupBy(small_letters("word").alias("word")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_COUNT)


def letter_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per word, how many of its letters fall into each group."""
    words = len(offsets) - 1
    row = np.repeat(np.arange(words), np.diff(offsets))
    return np.bincount(row * LEVELS + data % LEVELS, minlength=words * LEVELS).reshape(words, LEVELS)


def _with_keys(words: DataFrame) -> DataFrame:
    """Add ``keys``: for each depth of the trie a number that stands for the counts down to there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.cumsum(letter_counts(*content(batch.column("word"))) * _WEIGHTS, axis=1)
            starts = pa.array(np.arange(0, keys.size + 1, LEVELS, dtype=np.int32))
            lists = pa.ListArray.from_arrays(starts, pa.array(keys.ravel()))
            yield pa.record_batch([batch.column("word"), batch.column("n"), lists], ["word", "n", "keys"])

    return words.mapInArrow(run, "word binary, n long, keys array<long>")


def _reachable(depth: int) -> list[int]:
    """What one edit can add to the key of a node at this depth."""
    steps = [int(w) for w in _WEIGHTS[:depth]]
    swaps = [up - down for up in steps for down in steps if up != down]
    return [0, *steps, *(-step for step in steps), *swaps]


def one_edit(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Whether words ``i`` of ``a`` and ``j`` of ``b`` differ by exactly one inserted, deleted or replaced letter."""
    found = np.zeros(len(i), bool)
    (data_a, at_a), (data_b, at_b) = a, b
    size_a, size_b = np.diff(at_a)[i], np.diff(at_b)[j]
    longest = np.maximum(size_a, size_b)
    order = np.argsort(longest)
    start = 0
    while start < len(order):
        # Pairs are sorted by length, so the last one of a block tells its width.
        end = min(len(order), start + max(1, BLOCK // int(longest[order[start]] + 8)))
        while end > start + 1 and (end - start) * int(longest[order[end - 1]]) > 2 * BLOCK:
            end = start + (end - start) // 2
        part = order[start:end]
        place = np.arange(longest[part[-1]])
        n, m = size_a[part, None], size_b[part, None]
        first_a, first_b = at_a[i[part], None], at_b[j[part], None]
        shorter = place < np.minimum(n, m)

        def same(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            equal = data_a[np.where(shorter, x, 0)] == data_b[np.where(shorter, y, 0)]
            return np.cumprod(equal & shorter, axis=1, dtype=np.uint8).sum(axis=1, dtype=np.int64)

        ahead = same(first_a + place, first_b + place)
        behind = same(first_a + n - 1 - place, first_b + m - 1 - place)
        n, m = n[:, 0], m[:, 0]
        found[part] = np.where(n == m, ahead + behind == n - 1, (np.abs(n - m) == 1) & (ahead + behind >= np.minimum(n, m)))
        start = end
    return found


def near_pairs(words: pa.Array, asked: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Places of all near pairs of a word in ``words`` and one in ``asked``, found through a trie of ``words``."""
    stored, wanted = content(words), content(asked)
    # Counts above the limit are taken for equal, which only makes more to compare.
    counts, needs = (np.minimum(letter_counts(*side), MANY).astype(np.int16) for side in (stored, wanted))
    order = np.lexsort(counts.T[::-1])  # the words of every node lie side by side
    counts, length, size = counts[order], np.diff(stored[1])[order], np.diff(wanted[1])
    pairs = []

    def visit(level: int, low: int, high: int, at: np.ndarray, more: np.ndarray, less: np.ndarray) -> None:
        if level == LEVELS or high - low <= LEAF_WORDS:
            rows = max(1, BLOCK // len(at))
            for start in range(low, high, rows):
                held = np.arange(start, min(high, start + rows))
                # Sizes at most one apart, and counts at most two: one letter too many and one too few.
                differ = np.zeros((len(held), len(at)), np.int16)
                for group in range(LEVELS):
                    differ += np.abs(needs[at, group] - counts[held, group][:, None])
                i, j = np.nonzero((differ <= 2) & (np.abs(size[at] - length[held][:, None]) <= 1))
                i, j = order[held[i]], at[j]
                good = one_edit(stored, wanted, i, j)
                pairs.append((i[good], j[good]))
            return
        column = counts[low:high, level]
        edges = low + np.append(0, np.flatnonzero(np.diff(column)) + 1)
        for start, end in zip(edges, [*edges[1:], high]):
            differ = needs[at, level] - counts[start, level]
            fits = (differ == 0) | ((differ == 1) & ~more) | ((differ == -1) & ~less)
            if fits.any():
                visit(level + 1, start, end, at[fits], (more | (differ == 1))[fits], (less | (differ == -1))[fits])

    none = np.zeros(len(asked), bool)
    if len(words) and len(asked):
        visit(0, 0, len(words), np.arange(len(asked)), none, none)
    i, j = zip(*pairs) if pairs else ([np.zeros(0, np.int64)],) * 2
    return np.concatenate(i), np.concatenate(j)


def near_words(words: DataFrame) -> DataFrame:
    """Per word with near words: ``n_near``, their number, and ``best``, the most frequent one with its ``n``."""
    words = materialize(_with_keys(words))
    depths = words.select(F.posexplode("keys").alias("depth", "key")).groupBy("depth", "key").count()
    crowds = dict(depths.groupBy("depth").agg(F.max("count")).collect())
    depth = next((d for d in range(LEVELS) if crowds.get(d, 0) <= SHARD_WORDS), LEVELS - 1)

    words = words.select("word", "n", F.col("keys")[depth].alias("key"))
    shards = words.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / SHARD_WORDS).alias("parts"))

    def parted(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Every word in one part of its own side, beside all parts of the other."""
        rows = rows.join(shards, "key").withColumn(own, F.pmod(F.xxhash64("word"), "parts"))
        rows = rows.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")
        return rows.toDF(*rows.columns)  # fresh columns, as both sides come from the same words

    steps = F.explode(F.array(*[F.lit(step).cast("long") for step in _reachable(depth + 1)]))
    asked = words.select("word", "key", steps.alias("step")).select("word", (F.col("key") + F.col("step")).alias("key"))

    def search(held: pa.Table, wanted: pa.Table) -> pa.Table:
        held, wanted = held.combine_chunks(), wanted.combine_chunks()
        names, counts = held.column("word").combine_chunks(), held.column("n").to_numpy()
        rank = np.empty(len(names), np.int64)
        rank[pa.compute.sort_indices(names).to_numpy()] = np.arange(len(names))
        i, j = near_pairs(names, wanted.column("word").combine_chunks())
        order = np.lexsort((rank[i], -counts[i], j))
        i, j = i[order], j[order]
        first = np.flatnonzero(np.append(True, j[1:] != j[:-1])[: len(j)])
        number = np.diff(np.append(first, len(j)))
        found = wanted.column("word").take(pa.array(j[first]))
        return pa.table([found, pa.array(number), pa.array(-counts[i[first]]), names.take(pa.array(i[first]))], ["word", "n_near", "less", "near"])

    held, wanted = parted(words, "part", "block"), parted(asked, "block", "part")
    shard = ["key", "part", "block"]
    found = held.groupBy(*shard).cogroup(wanted.groupBy(*shard)).applyInArrow(search, "word binary, n_near long, less long, near binary")
    best = F.min(F.struct("less", "near")).alias("best")
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return found.select("word", "n_near", F.struct((-F.col("best.less")).alias("n"), F.col("best.near").alias("word")).alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from word to word to the last one, ``root``; each round doubles the distance looked ahead."""
    ahead = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        ahead = moved.select("word", "root")
        if moved.where("next IS NOT NULL").isEmpty():
            return ahead


def spelling_variants(documents: DataFrame, text: str = "text") -> DataFrame:
    """The frequent words of all texts, each with the form that it is probably a variant of.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.
    ``form`` is the most frequent near word (the first in code-point order
    among equals), if it is at least five times as frequent as the word, and
    null otherwise.  ``root`` is reached by following the forms, and is the
    word itself if it has none.  Repeated rows count each time; null and empty
    texts and other columns don't matter; without words there are no rows.
    """
    path = new_work_dir(documents.sparkSession, "words")
    counted = count_words(documents, text)
    counted.select(F.encode("word", "ISO-8859-1").alias("word"), "n").write.parquet(path)
    words = documents.sparkSession.read.schema("word binary, n long").parquet(path)
    found = words.join(near_words(words), "word", "left")
    dominant = F.col("best.n") >= DOMINANCE * F.col("n")
    found = materialize(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(dominant, F.col("best")).alias("form")))
    roots = last_forms(found.where("form IS NOT NULL").select("word", F.col("form.word").alias("form")))
    found = found.join(roots, "word", "left")

    def string(column: str | Column) -> Column:
        return F.decode(column, "ISO-8859-1")

    root = string(F.coalesce("root", "word")).alias("root")
    return found.select(string("word").alias("word"), string("form.word").alias("form"), root, "n", "n_near", F.col("form.n").alias("form_n"))
