"""Byte-level BPE encoding and decoding with a bucketed rank queue.

Merges must happen in the order of their ranks, leftmost first.  The queue
keeps one bucket of linked-list positions per rank and a bitmap of the ranks
whose buckets hold anything, so finding the next merge costs the same however
long the text is.  All new pre-tokens of a batch share one linked list: they
never merge with each other, and each rank is then looked up once per batch.
"""

from __future__ import annotations

import base64
import hashlib
import pickle
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from rapport.llm.text import blocks, keep_one

# How text is cut into pre-tokens before merging; \s+(?!\S) leaves the last blank to the next word.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Encoded words that a Python worker remembers before it starts afresh.
CACHE_WORDS = 1_200_000

_NONE = -1


def read_ranks(lines: Iterable[str]) -> dict[bytes, int]:
    """Parse a rank file: one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class RankQueue:
    """Positions waiting to merge, by rank; a three-level bitmap finds the lowest rank in use."""

    def __init__(self, ranks: int):
        self.buckets: dict[int, list[int]] = {}
        self.low = [0] * ((ranks >> 6) + 1)
        self.middle = [0] * ((ranks >> 12) + 1)
        self.top = 0

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is None:
            self.fill(rank, [position])
        else:
            bucket.append(position)

    def fill(self, rank: int, positions: list[int]) -> None:
        """Start the bucket of a rank that has none."""
        self.buckets[rank] = positions
        self.low[rank >> 6] |= 1 << (rank & 63)
        self.middle[rank >> 12] |= 1 << (rank >> 6 & 63)
        self.top |= 1 << (rank >> 12)

    def pop(self) -> tuple[int, list[int]]:
        """Take the whole bucket of the lowest rank, leftmost position first."""
        a = (self.top & -self.top).bit_length() - 1
        word = self.middle[a]
        b = a << 6 | ((word & -word).bit_length() - 1)
        word = self.low[b]
        rank = b << 6 | ((word & -word).bit_length() - 1)
        self.low[b] &= self.low[b] - 1
        if not self.low[b]:
            self.middle[a] &= self.middle[a] - 1
            if not self.middle[a]:
                self.top &= self.top - 1
        bucket = self.buckets.pop(rank)
        bucket.sort()
        return rank, bucket


class ByteBpe:
    """Encoder and decoder for one table of ranks, which are also the token ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.symbol_ids = np.array([ranks[bytes([b])] for b in range(256)] + [_NONE])
        self.byte_pairs = np.full((257, 257), _NONE)
        for token, rank in ranks.items():
            if len(token) == 2:
                self.byte_pairs[token[0], token[1]] = rank
        self.shift = max(self.tokens).bit_length()
        # Which two neighbouring tokens make up which other one.
        self.pairs = {
            ranks[token[:cut]] << self.shift | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.queue = RankQueue(max(self.tokens) + 1)
        self.known: dict[str, bytes] = {}  # what follows a blank, the blank included in its ids
        self.double_blank = re.compile(r" \s|\s |^ | $").search

    def merge(self, pieces: list[bytes]) -> list[list[int]]:
        """Token ids of each piece; no merge crosses from one piece to another."""
        pairs, shift, queue = self.pairs, self.shift, self.queue
        buckets, fill, pair_rank = queue.buckets, queue.fill, pairs.get
        # Every piece ends in a stop that merges with nothing.
        symbols = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.int64)
        stops = np.cumsum([len(piece) + 1 for piece in pieces]) - 1
        symbols[stops] = 256
        first_ranks = self.byte_pairs[symbols[:-1], symbols[1:]]
        waiting = np.append(first_ranks, _NONE).tolist()  # the rank at which a position waits; other entries are stale
        order = np.argsort(first_ranks, kind="stable")
        order = order[np.searchsorted(first_ranks[order], 0) :]
        ranks, starts = np.unique(first_ranks[order], return_index=True)
        for rank, bucket in zip(ranks.tolist(), np.split(order, starts[1:])):
            queue.fill(rank, bucket.tolist())
        ids = self.symbol_ids[symbols].tolist()
        size = len(ids)
        following, before = list(range(1, size + 1)), list(range(-1, size - 1))
        while queue.top:
            rank, bucket = queue.pop()
            for done, i in enumerate(bucket, 1):
                if waiting[i] != rank:
                    continue
                gone = following[i]
                after = following[gone]
                ids[i], ids[gone] = rank, -2
                waiting[gone] = waiting[i] = _NONE
                following[i] = after
                before[after] = i
                lowest = rank
                right = ids[after]
                if right >= 0:
                    new = pair_rank(rank << shift | right)
                    if new is not None:
                        waiting[i] = new
                        if new in buckets:
                            buckets[new].append(i)
                        else:
                            fill(new, [i])
                        lowest = new
                left = before[i]
                if left >= 0 and ids[left] >= 0:
                    new = waiting[left] = pair_rank(ids[left] << shift | rank, _NONE)
                    if new >= 0:
                        if new in buckets:
                            buckets[new].append(left)
                        else:
                            fill(new, [left])
                        if new < lowest:
                            lowest = new
                if lowest < rank:  # a lower rank has turned up and goes first
                    for rest in bucket[done:]:
                        if waiting[rest] == rank:
                            queue.push(rank, rest)
                    break
        out, piece = [], []
        for token in ids:
            if token >= 0:
                piece.append(token)
            elif token == _NONE:
                out.append(piece)
                piece = []
        return out

    def encode_pieces(self, texts: Iterable[str]) -> list[bytes]:
        """Ids of each text, every pre-token of the texts merged once."""
        cut = [[piece.encode() for piece in self.split(text)] for text in texts]
        ids = {piece: self.ranks.get(piece) for pieces in cut for piece in pieces}
        new = [piece for piece, rank in ids.items() if rank is None]
        ids = {piece: array("I", [rank]).tobytes() for piece, rank in ids.items() if rank is not None}
        if new:
            ids.update((piece, array("I", merged).tobytes()) for piece, merged in zip(new, self.merge(new)))
        return [b"".join(map(ids.__getitem__, pieces)) for pieces in cut]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers.

        Every pre-token ends before a single blank between two non-blanks, so
        a text is cut there and each different part is encoded once.  A text
        with other runs of blanks stays whole, since there the split depends
        on what follows.
        """
        if len(self.known) > CACHE_WORDS:
            self.known = {}
        known = self.known
        plain = [not self.double_blank(text) for text in texts]
        parts = [text.split(" ") if cut else [text] for text, cut in zip(texts, plain)]
        new = list({part for words, cut in zip(parts, plain) if cut for part in words[1:] if part not in known})
        first = [words[0] for words in parts]
        encoded = self.encode_pieces(first + [" " + part for part in new])
        known.update(zip(new, encoded[len(first) :]))
        return [ids + b"".join(map(known.__getitem__, words[1:])) for ids, words in zip(encoded, parts)]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, array("I", ids)))


def coder(pickled_ranks: bytes) -> ByteBpe:
    return ByteBpe(pickle.loads(pickled_ranks))


def encode_documents(documents: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text and decode it again: ``key``, ``ids`` (little-endian bytes) and ``decoded``.

    A null text counts as empty.  Keys may be null or repeated: every input
    row gives one output row.
    """
    shared = documents.sparkSession.sparkContext.broadcast(pickle.dumps(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ids, decoded in _encoded(batches, shared):
            yield pa.record_batch([keys, pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], ["key", "ids", "decoded"])

    source = documents.select(documents[key].alias("key"), documents[text].alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(run, f"key {kind}, ids binary, decoded binary").withColumnRenamed("key", key)


def token_digests(documents: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the number of tokens and SHA-256 digests of its ids and of the decoded bytes.

    The digests are made where the ids are, so that only they travel.
    """
    shared = documents.sparkSession.sparkContext.broadcast(pickle.dumps(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ids, decoded in _encoded(batches, shared):
            yield pa.record_batch(
                [
                    keys,
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in decoded], pa.string()),
                ],
                ["key", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    source = documents.select(documents[key].alias("key"), documents[text].alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    columns = f"key {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return source.mapInArrow(run, columns).withColumnRenamed("key", key)


def _encoded(batches, shared):
    bpe = keep_one(coder, shared.value)
    for block in blocks(batches, "text", 4 << 20):
        ids = bpe.encode([text or "" for text in block.column("text").to_pylist()])
        yield block.column("key"), ids, [bpe.decode(x) for x in ids]
