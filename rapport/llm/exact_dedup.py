"""Exact deduplication by hash partitioning with spill files.

Spark's shuffle sends equal texts to the same task.  There a hash table
compares complete contents; texts that it has no room for go to spill files
by further hash bits, and each file is then handled the same way.  Copies
within one input block are folded before the shuffle, so a text that fills a
third of the table reaches its task once per block, not once per row.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from rapport.llm.text import blocks
from rapport.session import new_work_dir

# Bytes of different texts that one table holds before the rest is spilled.
TABLE_BYTES = 64 << 20
SPILL_FILES = 16
# Rows of one task are numbered from the task's own range.
TASK_ROWS = 1 << 36


def normalize(text: str | None) -> bytes:
    """The text with A to Z in lower case, in UTF-8; null counts as empty."""
    return (text or "").encode().lower()


def group_equal(
    records: Iterable[tuple], combine: Callable[[tuple, tuple], tuple], table_bytes: int = TABLE_BYTES, level: int = 0
) -> Iterator[tuple[bytes, tuple]]:
    """Combine the values of records ``(content, value)`` whose complete contents are equal.

    The first different contents fill a hash table.  Once it is full, records
    with other contents go to spill files by bits of a hash that differ at
    each ``level``, and every file becomes a smaller task of the same kind.
    """
    table: dict[bytes, tuple] = {}
    held = 0
    with tempfile.TemporaryDirectory(prefix="spill-") as folder:
        files: list = []
        for content, value in records:
            if content in table:
                table[content] = combine(table[content], value)
            elif held <= table_bytes:
                table[content] = value
                held += len(content) + 200
            else:
                if not files:
                    files = [open(f"{folder}/{i}", "w+b") for i in range(SPILL_FILES)]
                digest = hashlib.blake2b(content, digest_size=8, salt=level.to_bytes(8, "little")).digest()
                pickle.dump((content, value), files[digest[0] % SPILL_FILES])
        yield from table.items()
        table.clear()
        for file in files:
            file.seek(0)
            yield from group_equal(_read(file), combine, table_bytes, level + 1)
            file.close()


def _read(file) -> Iterator[tuple]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def _merge(a: tuple, b: tuple) -> tuple:
    """Keep the row with the larger key; count all rows and add the blocks' groups to the first list."""
    a[2].extend(b[2])
    return max(a[0], b[0]), a[1] + b[1], a[2]


def equal_texts(documents: DataFrame, key: str = "doc_id", text: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Group documents whose texts are equal but for the case of A to Z.

    Returns one row per input row: ``key``, ``keep_id`` (the largest key of
    the group), ``group_size``, ``kept`` and ``text_sha256`` of the normalized
    text.  ``key`` is a whole number.  Null texts count as empty, a null key
    as smaller than all others.  Of repeated rows with the largest key exactly
    one is kept.
    """
    lowest = -(2**63)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() * TASK_ROWS
        for block in blocks(batches, "text", 8 << 20):
            keys = block.column("key").to_pylist()
            groups: dict[bytes, list] = {}  # content -> best (key, row), rows
            rows = [groups.setdefault(normalize(t), []) for t in block.column("text").to_pylist()]
            for i, members in enumerate(rows):
                members.append((lowest if keys[i] is None else keys[i], row + i))
            contents: list[bytes | None] = [None] * len(rows)
            best = {id(members): max(members) for members in rows}
            for content, members in groups.items():
                contents[best[id(members)][1] - row] = content
            yield pa.record_batch(
                [
                    block.column("key"),
                    pa.array(range(row, row + len(rows)), pa.int64()),
                    pa.array([best[id(members)][1] for members in rows], pa.int64()),
                    pa.array([len(members) for members in rows], pa.int64()),
                    pa.array(contents, pa.binary()),
                ],
                ["key", "row", "group", "size", "content"],
            )
            row += len(rows)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records():
            for batch in batches:
                keys, groups, sizes = (batch.column(name).to_pylist() for name in ("key", "group", "size"))
                for k, group, size, content in zip(keys, groups, sizes, batch.column("content").to_pylist()):
                    yield content, ((lowest if k is None else k, group), size, [group])

        out: list[tuple] = []
        for content, ((keep, row), size, groups) in group_equal(records(), _merge, table_bytes):
            digest = hashlib.sha256(content).hexdigest()
            out.extend((group, None if keep == lowest else keep, row, size, digest) for group in groups)
            if len(out) > 10_000:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
                out = []
        if out:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    names = ["group", "keep_id", "keep_row", "group_size", "text_sha256"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
    spark = documents.sparkSession
    path = new_work_dir(spark, "folded_texts")
    source = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    columns = "key long, row long, `group` long, size long, content binary"
    source.mapInArrow(fold, columns).write.parquet(path)
    folded = spark.read.schema(columns).parquet(path)
    matched = (
        folded.where("content IS NOT NULL")
        .select("key", "group", "size", "content")
        .repartition(F.xxhash64("content"))
        .mapInArrow(match, "`group` long, keep_id long, keep_row long, group_size long, text_sha256 string")
    )
    return folded.select("key", "row", "group").join(matched, "group").select(
        F.col("key").alias(key), "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"
    )


def drop_copies(documents: DataFrame, key: str = "doc_id", text: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Keep of all rows with equal texts the one with the largest key, whole and with all its columns.

    Texts are compared as in ``equal_texts``; of repeated rows one stays.
    """

    def order(row: dict) -> int:
        return -(2**63) if row[key] is None else row[key]

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text, 8 << 20):
            keys = block.column(key).to_pylist()
            best: dict[bytes, int] = {}
            for i, content in enumerate(map(normalize, block.column(text).to_pylist())):
                if content not in best or order({key: keys[i]}) > order({key: keys[best[content]]}):
                    best[content] = i
            hashes = [int.from_bytes(hashlib.blake2b(c, digest_size=8).digest(), "little", signed=True) for c in best]
            rows = block.take(pa.array(best.values(), pa.int64()))
            yield pa.record_batch([pa.StructArray.from_arrays(rows.columns, rows.schema.names), pa.array(hashes, pa.int64())], ["row", "hash"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = None

        def records():
            nonlocal kind
            for batch in batches:
                kind = batch.column("row").type
                for row in batch.column("row").to_pylist():
                    yield normalize(row[text]), row

        out = []
        for _, row in group_equal(records(), lambda a, b: a if order(a) >= order(b) else b, table_bytes):
            out.append(row)
            if len(out) == 1000:
                yield pa.record_batch([pa.array(out, kind)], ["row"])
                out = []
        if out:
            yield pa.record_batch([pa.array(out, kind)], ["row"])

    rows = documents.select(F.struct(*documents.columns).alias("row"))
    folded = documents.mapInArrow(fold, rows.withColumn("hash", F.lit(0).cast("long")).schema)
    return folded.repartition("hash").select("row").mapInArrow(match, rows.schema).select("row.*")
