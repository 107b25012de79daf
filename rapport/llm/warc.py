"""Writing web archives and reading them back, damaged ones included.

Archives hold one gzip member per record, so a reader can start again at any
record.  Spark writes and commits the files, on any file system it knows.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Payloads below this size are always stored again instead of referring to an earlier record.
SMALLEST_REVISIT = 100
# A reader holds one file at a time, so both of these bound its memory.
RECORDS_PER_FILE = 4000
FILE_BYTES = 32 << 20

MEMBER = b"\x1f\x8b\x08"
VERSION = re.compile(rb"WARC/\d\.\d\r\n")
EMPTY_MEMBER = gzip.compress(b"", mtime=0)


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def build_record(page_id: int | None, url: str | None, payload: bytes | None, size: int, digest: str, first: int | None) -> bytes:
    """One gzip member with a response record or, where ``payload`` is None, a revisit record that refers to page ``first``."""
    revisit = payload is None
    body = payload or b""
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Target-URI": re.sub(r"\s", "%20", url or ""),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Payload-Length": size,
        "Content-Length": len(body),
    }
    if revisit:
        head["WARC-Refers-To"] = record_id(first)
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n", 5, mtime=0)


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write one record per page to gzip archives in the new folder ``path``.

    Of pages with equal payloads of at least ``SMALLEST_REVISIT`` bytes the
    one with the smallest key holds the payload; the others refer to it.  A
    null payload counts as empty.  Pages with a null key always hold theirs.
    A file ends with the record that takes it past ``FILE_BYTES``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = 0
        for batch in batches:
            members, volumes = [], []
            for row in zip(*(batch.column(i).to_pylist() for i in range(6))):
                member = build_record(*row)
                # A gzip member ends in the top byte of its length.  The line end that the
                # text writer adds supplies that zero; after a huge record an empty member does.
                members.append((member if member[-1] == 0 else member + EMPTY_MEMBER)[:-1])
                volumes.append(written // FILE_BYTES)
                written += len(member)
            yield pa.record_batch([pa.array(members, pa.binary()), pa.array(volumes, pa.int32())], ["member", "volume"])

    payload = F.coalesce(F.col(html).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).cast("long").alias("k"), F.col(url).alias("u"), payload.alias("p"), F.sha2(payload, 256).alias("digest"))
    copies = (
        rows.where(F.octet_length("p") >= SMALLEST_REVISIT)
        .groupBy("digest")
        .agg(F.min("k").alias("first"), F.count("k").alias("pages"))
        .where("pages > 1")
        .select("digest", "first")
    )
    # A payload that another record holds goes no further than this.
    stored = F.when(F.col("first").isNull() | F.col("k").isNull() | (F.col("k") == F.col("first")), F.col("p"))
    rows = rows.join(copies, "digest", "left").select("k", "u", stored, F.octet_length("p"), "digest", "first")
    members = rows.mapInArrow(run, "member binary, volume int").select(F.col("member").cast("string"), "volume")
    # Every row becomes its bytes and the line end; the name tells readers that the files are gzip.
    members.write.partitionBy("volume").option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


@dataclass
class Found:
    """Records of one archive and the stretches in which something could not be read."""

    records: list[tuple[dict[str, str], bytes]] = field(default_factory=list)
    gaps: list[tuple[int, int, str]] = field(default_factory=list)  # offset, length, reason


def read_archive(data: bytes, packed: bool = True) -> Found:
    """Read every intact record of an archive, gzip or plain, and note the bytes that failed a check.

    After a failed check the reader looks for the next version line or, if
    ``packed``, the next gzip member that starts a whole record and goes on
    there.  A damaged member is searched in the same way, as far as it can be
    unpacked: its stretch is noted, and the records that are whole are kept.
    """
    found = Found()
    at, bad, reason = 0, None, ""
    while at < len(data):
        if packed and data.startswith(MEMBER, at):
            content, end, error = _unpack(data, at)
            inner = read_archive(content, packed=False)
            found.records += inner.records
            intact = error is None
            if intact and inner.gaps:
                start, size, why = inner.gaps[0]
                error = f"{why} ({size} bytes from {start} of the unpacked member)"
        else:
            try:
                record, end = _read_plain(data, at)
                found.records.append(record)
                intact, error = True, None
            except ValueError as problem:
                intact, end, error = False, at + 1, str(problem)
        if not intact:
            if bad is None:
                bad, reason = at, error
            at = _next_start(data, at + 1, end, packed)
            continue
        if bad is not None:
            found.gaps.append((bad, at - bad, reason))
            bad = None
        if error:
            found.gaps.append((at, end - at, error))
        at = end
    if bad is not None:
        found.gaps.append((bad, len(data) - bad, reason))
    return found


def _next_start(data: bytes, at: int, unread: int, packed: bool) -> int:
    """Where the next member or version line is; bytes before ``unread`` were unpacked, so their lines are known."""
    member = data.find(MEMBER, at) if packed else -1
    end = member if member >= 0 else len(data)
    line = VERSION.search(data, unread, end)
    return line.start() if line else end


def _unpack(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """What the gzip member at ``at`` holds, where reading it ended and, if it is damaged, what is wrong."""
    unpack = zlib.decompressobj(31)
    parts, fed, step = [], at, 1 << 16
    while not unpack.eof:
        if fed >= len(data):
            return b"".join(parts), len(data), "gzip member is cut short"
        try:
            parts.append(unpack.decompress(data[fed : fed + step]))
        except zlib.error as error:
            if step == 1:
                return b"".join(parts), fed, str(error)
            # Once more up to here, then byte by byte to the damage.
            unpack, step = zlib.decompressobj(31), 1
            unpack.decompress(data[at:fed])
            continue
        fed += step
    return b"".join(parts), min(fed, len(data)) - len(unpack.unused_data), None


def _read_plain(data: bytes, at: int) -> tuple[tuple[dict[str, str], bytes], int]:
    """The record whose version line is at ``at`` and where it ends; length and digest must hold."""
    if not VERSION.match(data, at):
        raise ValueError("no record starts here")
    end = data.find(b"\r\n\r\n", at)
    lines = data[at : max(end, at)].decode("utf-8", "replace").split("\r\n")[1:]
    head = dict(line.split(": ", 1) for line in lines if ": " in line)
    if end < 0 or not head.get("Content-Length", "").isdigit():
        raise ValueError("record header is damaged")
    start = end + 4
    end = start + int(head["Content-Length"])
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("record does not end where its length says")
    payload = data[start:end]
    digest = head.get("WARC-Payload-Digest", "")
    if head.get("WARC-Type") == "response" and digest.startswith("sha256:") and digest[7:] != hashlib.sha256(payload).hexdigest():
        raise ValueError("payload does not match its digest")
    return (head, payload), end + 4


RECORD = "file string, page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"
GAP = "gap_offset long, gap_bytes long, reason string"


def read_archives(spark, path: str) -> DataFrame:
    """Records of all archives under ``path``, and one row per damaged stretch.

    Rows of records have a ``record_type`` and null gap columns; rows of gaps
    have ``file``, ``gap_offset``, ``gap_bytes`` and ``reason`` only.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                found = read_archive(content)
                rows = [
                    {
                        "file": file,
                        "page_id": _page(head.get("WARC-Record-ID")),
                        "url": head.get("WARC-Target-URI"),
                        "record_type": head.get("WARC-Type"),
                        "payload_digest": head.get("WARC-Payload-Digest", "").removeprefix("sha256:"),
                        "payload_bytes": int(head.get("WARC-Payload-Length", len(payload))),
                        "refers_to": _page(head.get("WARC-Refers-To")),
                        "payload": payload,
                    }
                    for head, payload in found.records
                ]
                rows += [{"file": file, "gap_offset": at, "gap_bytes": size, "reason": why} for at, size, why in found.gaps]
                for i in range(0, len(rows), 1000):
                    yield pa.RecordBatch.from_pylist(rows[i : i + 1000], schema=schema)

    whole, text = pa.int64(), pa.string()
    kinds = {"long": whole, "string": text, "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in f"{RECORD}, {GAP}".split(", "))])
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, f"{RECORD}, {GAP}")


def _page(identifier: str | None) -> int | None:
    match = re.fullmatch(r"<urn:page:(-?\d+)>", identifier or "")
    return int(match[1]) if match else None
