"""How quality filters for documents interact when they run one after another.

Each document fails some of five filters.  What a filter removes depends on
those before it, so the audit states for every order of the filters what each
step removes, what it would have removed anyway, and what it costs in documents
known to be good.  All of that follows from how many documents fail which set
of filters, so documents are read once, whatever the number of orders.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rapport.llm.term_matrix import row_totals, term_matrix
from rapport.llm.text import blocks, content, stored

FILTERS = "ABCDE"
MIN_WORDS = 50
# Percentages: different words of all words, and capitals of all characters.
MIN_DISTINCT, MAX_CAPITALS = 65, 5
SYMBOLS = b"#$%&*|"


def character_marks(documents: DataFrame) -> DataFrame:
    """Add ``capitals`` (too many capitals from A to Z) and ``symbols`` (any of the symbols) to documents with a binary text."""
    symbol = np.isin(np.arange(256), list(SYMBOLS))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            data, offsets = content(block.column("text"))

            def number(of: np.ndarray) -> np.ndarray:
                places = np.flatnonzero(of)
                return np.diff(np.searchsorted(places, offsets))

            characters = np.diff(offsets) - number(data & 0xC0 == 0x80)
            capitals = 100 * number((data >= 65) & (data <= 90)) > MAX_CAPITALS * characters
            marks = [pa.array(capitals), pa.array(number(symbol[data]) > 0)]
            yield pa.record_batch([*block.columns, *marks], [*block.schema.names, "capitals", "symbols"])

    return documents.mapInArrow(mark, documents.select("*", F.lit(True).alias("capitals"), F.lit(True).alias("symbols")).schema)


def failed_filters(documents: DataFrame) -> DataFrame:
    """Per document ``doc_id``, ``part`` (its source) and ``fails``, a bit for each filter that it fails.

    A: too few words. B: too many repeated words. C: too many capitals from
    A to Z. D: holds one of the symbols. E: a document with a smaller id has
    the same text.  Null texts are empty, and a null source is an empty name.
    Rows without an id are never copies, nor do they make others copies; rows
    that share the smallest id don't either.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    part = F.coalesce("source", F.lit("")).alias("part")
    docs = character_marks(documents.select("doc_id", part, F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text")))
    matrix, _ = term_matrix(docs)
    docs = stored(row_totals(matrix), "document_totals")
    copies = docs.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("size")).where("size > 1")
    docs = docs.join(copies.drop("size"), "digest", "left")
    conditions = [
        F.col("n_words") < MIN_WORDS,
        100 * F.col("n_distinct") < MIN_DISTINCT * F.col("n_words"),
        F.col("capitals"),
        F.col("symbols"),
        F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)),
    ]
    return docs.select("doc_id", "part", sum(failed.cast("int") * (1 << bit) for bit, failed in enumerate(conditions)).alias("fails"))


def filter_steps() -> list[dict]:
    """Each filter after each set of others, with the orders in which that happens."""
    steps: dict[tuple[int, int], list[str]] = {}
    for order in permutations(range(len(FILTERS))):
        before = 0
        for bit in order:
            steps.setdefault((1 << bit, before), []).append("".join(FILTERS[i] for i in order))
            before |= 1 << bit
    return [{"own": own, "before": before, "orders": orders} for (own, before), orders in steps.items()]


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each step of every order of the filters does to the documents of each source.

    ``labels`` tells good (``quality`` 1) and toxic (``toxic`` 1) documents by
    ``doc_id``; one label row that says so is enough.  Returns, per ``part``,
    ``filter_order`` and ``step`` from 1, numbers of documents: ``kept`` after
    the step, ``removed`` by it, ``redundant`` (fail its filter but were removed
    earlier), ``unique_fails`` (fail no other filter), ``good_lost`` and
    ``toxic_lost`` of those removed, and ``shapley``, what its filter removes
    in all orders together.  Without documents there are no rows.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    docs = failed_filters(documents).join(marks, "doc_id", "left")
    seen = docs.groupBy("part", "fails").agg(
        F.count(F.lit(1)).alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    steps = F.from_json(F.lit(json.dumps(filter_steps())), "array<struct<own: int, before: int, orders: array<string>>>")
    seen = seen.select("*", F.inline(steps))

    own, before = (F.col("fails").bitwiseAND(F.col(name)) for name in ("own", "before"))
    here = (own != 0) & (before == 0)

    def total(condition, number=F.col("docs")):
        return F.sum(F.when(condition, number).otherwise(0))

    # Of the orders, those count in which no other failed filter comes first.
    share = F.col("docs") * (len(list(permutations(FILTERS))) / F.bit_count("fails")).cast("long")
    counts = seen.groupBy("part", "own", "before", "orders").agg(
        total((own == 0) & (before == 0)).alias("kept"),
        total(here).alias("removed"),
        total((own != 0) & (before != 0)).alias("redundant"),
        total(F.col("fails") == F.col("own")).alias("unique_fails"),
        total(here, F.col("good")).alias("good_lost"),
        total(here, F.col("toxic")).alias("toxic_lost"),
        total(own != 0, share).alias("shapley"),
    )
    step = (F.bit_count("before") + 1).cast("int").alias("step")
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return counts.select("part", F.explode("orders").alias("filter_order"), step, *columns)
