"""Documents as a sparse matrix: how often each document holds each word.

All words get numbers from one dictionary.  The matrix comes in shards of
compressed sparse rows.  A shard's rows are the documents of one block of
text, and its columns come in two blocks: common words, which every task
knows, and the others, which are brought together to get their numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rapport.llm.text import blocks, stored

# So many common words are known to every task, and so many documents are looked at to choose them.
# Both only decide how many words travel: any choice gives the same matrix, but for the numbers.
COMMON = 1 << 17
LOOKED_AT = 20_000

ROWS = "`row` array<int>, starts array<int>, term array<long>, n array<int>"


def words_of(text: str | bytes | None) -> list[bytes]:
    """Runs of characters other than ASCII white space; null has none."""
    return (text.encode() if isinstance(text, str) else text or b"").split()


def common_words(documents: DataFrame, text: str) -> list[bytes]:
    """The most frequent words of some documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            seen = Counter(word for value in block.column(text).to_pylist() for word in words_of(value))
            often = {word: n for word, n in seen.items() if n > 1}
            yield pa.record_batch([pa.array(often.keys(), pa.binary()), pa.array(often.values(), pa.int64())], ["word", "n"])

    share = min(1.0, LOOKED_AT / max(1, documents.count()))
    counts = documents.select(text).sample(share, seed=1).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.orderBy(F.desc("n"), "word").limit(COMMON).select("word").toArrow().column("word").to_pylist()


def numbered(entries: DataFrame) -> DataFrame:
    """Add ``term``, a number for each different ``word``."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term, last = ((TaskContext.get().partitionId() + 1) << 32) - 1, None
        for batch in batches:
            if not batch.num_rows:
                continue
            word = batch.column("word")
            new = pa.compute.not_equal(word[1:], word[:-1]).to_numpy(zero_copy_only=False)
            terms = term + np.cumsum(np.append(word[0].as_py() != last, new))
            term, last = int(terms[-1]), word[-1].as_py()
            yield pa.record_batch([*batch.columns, pa.array(terms)], [*batch.schema.names, "term"])

    rows = entries.repartition("word").sortWithinPartitions("word")
    return rows.mapInArrow(number, rows.select("*", F.lit(0).cast("long").alias("term")).schema)


def compressed_rows(row: np.ndarray, term: np.ndarray, n: np.ndarray) -> list[pa.ListArray]:
    """One shard's columns: the rows with entries, where each starts, and the entries by row and term."""
    order = np.lexsort((term, row))
    row, term, n = row[order], term[order], n[order]
    starts = np.flatnonzero(np.append(True, row[1:] != row[:-1])[: len(row)])
    columns = (row[starts], pa.int32()), (np.append(starts, len(row)), pa.int32()), (term, pa.int64()), (n, pa.int32())
    return [pa.ListArray.from_arrays([0, len(values)], pa.array(values, kind)) for values, kind in columns]


def term_matrix(documents: DataFrame, text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The matrix of all documents, and its dictionary (``term``, ``word``).

    The matrix has ``shard``, ``row``, ``starts``, ``term``, ``n`` and
    ``about``.  Entries ``starts[i]`` to ``starts[i + 1]``
    of ``term`` and ``n`` belong to the document in place ``row[i]`` of the
    shard.  ``about`` lists the other columns of its documents, once per shard.
    """
    about = [name for name in documents.columns if name != text]
    spark = documents.sparkSession
    words = common_words(documents, text)
    known = spark.sparkContext.broadcast({word: term for term, word in enumerate(words)})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        number = known.value
        for block in blocks(batches, text):
            row, term, n = [], [], []
            other_row, other_word, other_n = [], [], []
            for place, value in enumerate(block.column(text).to_pylist()):
                counts = Counter(words_of(value))
                found = np.array(list(map(number.get, counts, repeat(-1))), np.int64)
                times = np.fromiter(counts.values(), np.int64, len(found))
                other = found < 0
                other_word += compress(counts, other)
                other_row.append(np.full(int(other.sum()), place))
                other_n.append(times[other])
                row.append(np.full(len(found) - len(other_n[-1]), place))
                term.append(found[~other])
                n.append(times[~other])
            others = pa.StructArray.from_arrays(
                [
                    pa.array(np.concatenate(other_row), pa.int32()),
                    pa.array(other_word, pa.binary()),
                    pa.array(np.concatenate(other_n), pa.int32()),
                ],
                ["row", "word", "n"],
            )
            attributes = pa.StructArray.from_arrays([block.column(name) for name in about], about)
            lists = [pa.ListArray.from_arrays([0, len(values)], values) for values in (others, attributes)]
            rows = compressed_rows(*map(np.concatenate, (row, term, n)))
            yield pa.record_batch([pa.array([shard]), *rows, *lists], ["shard", "row", "starts", "term", "n", "others", "about"])
            shard += 1

    kinds = ", ".join(f"`{field.name}`: {field.dataType.simpleString()}" for field in documents.select(*about).schema)
    schema = f"shard long, {ROWS}, others array<struct<`row`: int, word: binary, n: int>>, about array<struct<{kinds}>>"
    common = stored(documents.mapInArrow(encode, schema), "term_matrix")

    def shard_rows(entries: pa.Table) -> pa.Table:
        rows = compressed_rows(*(entries.column(name).to_numpy() for name in ("row", "term", "n")))
        return pa.table([entries.column("shard").combine_chunks()[:1], *rows], ["shard", "row", "starts", "term", "n"])

    others = stored(numbered(common.select("shard", F.inline("others"))), "other_terms")
    terms = spark.createDataFrame(pa.table([pa.array(range(len(words)), pa.int64()), pa.array(words, pa.binary())], ["term", "word"]))
    terms = terms.unionByName(others.select("term", "word").distinct())
    others = others.select("shard", "row", "term", "n").groupBy("shard").applyInArrow(shard_rows, f"shard long, {ROWS}")
    return common.drop("others").unionByName(others, allowMissingColumns=True), terms


def row_totals(matrix: DataFrame) -> DataFrame:
    """Per document of a matrix its other columns, ``n_words`` (row sum) and ``n_distinct`` (entries of the row)."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, row, starts, n in zip(*(batch.column(name) for name in ("shard", "row", "starts", "n"))):
                starts = starts.values.to_numpy()
                sums = np.add.reduceat(n.values.to_numpy(), starts[:-1], dtype=np.int64) if len(starts) > 1 else np.zeros(0, np.int64)
                shards = pa.array(np.full(len(sums), shard.as_py(), np.int64))
                yield pa.record_batch([shards, row.values, pa.array(sums), pa.array(np.diff(starts).astype(np.int64))], names)

    names = ["shard", "row", "n_words", "n_distinct"]
    sums = matrix.select("shard", "row", "starts", "n").mapInArrow(total, "shard long, `row` int, n_words long, n_distinct long")
    about = matrix.where("about IS NOT NULL").select("shard", F.posexplode("about").alias("row", "about"))
    none = F.lit(0).cast("long")
    rows = sums.unionByName(about.withColumns({"n_words": none, "n_distinct": none}), allowMissingColumns=True)
    rows = rows.groupBy("shard", "row").agg(F.sum("n_words").alias("n_words"), F.sum("n_distinct").alias("n_distinct"), F.first("about", True).alias("about"))
    return rows.select("about.*", "n_words", "n_distinct")
