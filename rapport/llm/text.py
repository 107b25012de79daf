"""Documents as Arrow batches, and hashes over the bytes of many texts at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rapport.session import new_work_dir

# Bytes of text that one numpy step handles; longer documents are handled alone.
BLOCK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256).astype(np.uint64)
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)
_kept: dict = {}


def keep_one(make: Callable, *arguments: object) -> object:
    """The result of ``make(*arguments)``, which a Python worker keeps from task to task.

    It keeps one result at a time: the next operation that keeps something
    frees what the one before has gathered.
    """
    if (make, arguments) not in _kept:
        _kept.clear()
        _kept[make, arguments] = make(*arguments)
    return _kept[make, arguments]


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to the shared work folder and continue from there, so that nothing before is computed again."""
    path = new_work_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def blocks(batches: Iterator[pa.RecordBatch], text: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each slice holds at most ``limit`` bytes of text, or a single row."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, offsets = content(batch.column(text))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def content(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows in one array, and where each row starts (nulls are empty)."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def squeeze(rows: DataFrame, text: str = "text") -> DataFrame:
    """Replace a text column by ``squeezed``, its compressed bytes, so that a shuffle moves less; null becomes empty."""
    columns = [name for name in rows.columns if name != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3).compress
        for block in blocks(batches, text):
            small = [compress((value or "").encode()) for value in block.column(text).to_pylist()]
            yield pa.record_batch([*(block.column(name) for name in columns), pa.array(small, pa.binary())], [*columns, "squeezed"])

    return rows.mapInArrow(run, rows.select(*columns, F.lit(b"").alias("squeezed")).schema)


def unsqueeze(column: pa.Array) -> list[bytes]:
    """The texts behind a ``squeezed`` column, in UTF-8."""
    expand = zstandard.ZstdDecompressor().decompress
    return [expand(value) for value in column.to_pylist()]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``, from one running polynomial sum."""
    global _powers, _inverse_powers
    size = len(data) + 1
    powers, inverse_powers = _powers, _inverse_powers
    if len(powers) < size:
        inverse = pow(_BASE, -1, 2**64)
        powers = np.cumprod(np.append(np.uint64(1), np.full(size, _BASE, np.uint64)))
        inverse_powers = np.cumprod(np.append(np.uint64(1), np.full(size, inverse, np.uint64)))
        if size <= 2 * BLOCK_BYTES:  # those for a single very long text aren't kept
            _powers, _inverse_powers = powers, inverse_powers
    sums = np.zeros(size, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[: size - 1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse_powers[starts])
