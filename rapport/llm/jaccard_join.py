"""Joining documents whose sets of word shingles are similar, without comparing all pairs.

Two sets can only reach the threshold when they share one of their first few
shingles in a common order, and when their sizes lie close together.
Documents that do are tiles of a shared shingle and a size band.  Within a
tile, 512-bit signatures bound the overlap from above, and pairs that pass
are checked by intersecting the sorted shingle arrays.

Large groups of near copies are first linked through a few leaders; after
that only pairs from different groups are compared.  That leaves the groups
the same, since a link inside a group changes nothing.  Sets that then still
meet many others are dealt out again by the shingles that are rarest among them:
what most of a large group shares then brings no sets together that have too
little else in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from rapport.llm.shingles import distinct_by_row, shingle_hashes
from rapport.llm.text import blocks, content, squeeze, stored, unsqueeze
from rapport.operators.ranking import top_k_per_group
from rapport.plans.graph import connected_components

# Two sets link when PERCENT of their union is shared, at least.
PERCENT = 75
# 64-bit words of the signature that rows of tiles carry. Pairs that pass it are held against wider
# ones, which have two to four bits for each shingle.
SIGNATURE_WORDS = 8
# Bytes of text whose words are hashed at once; this takes dozens of bytes of memory for each.
HASHED_BYTES = 512 << 10
# So many of the most frequent shingles are sorted last. This bounds a broadcast and decides how
# much is compared, never what is found: any common order gives the same links.
FREQUENT = 1 << 17
# Where a set meets more than so many of other groups in a tile, on average, those that may share KIN percent
# with a leader are dealt out again. Both decide how much is compared, never what is found.
CROWDED = 32
KIN = 50
# Sets are compared with so many leaders before all pairs of different groups are.
LEADERS = 2
# Rows of tiles know so many shingles that their set shared before. A pair that has one of them in common
# has met already; more of them only save repeated meetings.
EARLIER = 3


def frequent_shingles(texts: DataFrame) -> np.ndarray:
    """The most frequent shingles of all texts, rarest first.

    Only repeats within a block of texts are counted.  In many texts, a
    shingle of dozens has few such repeats, so a single one is enough.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            texts = [part.column("text") for part in blocks(iter([block]), "text", HASHED_BYTES)]
            hashes = [distinct_by_row(*shingle_hashes(*content(part)), len(part))[0] for part in texts]
            found, counts = np.unique(np.concatenate(hashes), return_counts=True)
            often = counts > 1
            yield pa.record_batch([pa.array(found[often].astype(np.int64)), pa.array(counts[often])], ["shingle", "n"])

    counts = texts.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = counts.orderBy(F.desc("n"), "shingle").limit(FREQUENT).select("shingle").toArrow()
    return rows.column(0).to_numpy().astype(np.uint64)[::-1]


def signatures(hashes: np.ndarray, starts: np.ndarray, words: np.ndarray) -> pa.ListArray:
    """Per set as many 64-bit words as ``words`` says, each bit the parity of the shingles that fall on it."""
    ends = np.append(0, np.cumsum(words))
    row = np.repeat(np.arange(len(words)), np.diff(starts))
    at = 64 * ends[row] + (hashes % (64 * words[row]).astype(np.uint64)).astype(np.int64)
    bits = np.bincount(at, minlength=64 * ends[-1]) & 1
    return pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(np.packbits(bits.astype(np.uint8)).view(np.int64)))


def wide_words(sizes: np.ndarray) -> np.ndarray:
    """Words of the wider signatures: powers of two, so that a long one can be folded to half its length."""
    return 1 << np.ceil(np.log2(np.maximum(sizes / 32, SIGNATURE_WORDS))).astype(np.int64)


def set_identity(hashes: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True)


def describe_sets(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Per text: set size, identity of the set, its signature, and the shingles that a similar set must share one of."""
    order = np.argsort(frequent)
    shared = texts.sparkSession.sparkContext.broadcast((frequent[order], order.astype(np.uint64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ranks = shared.value
        for block in blocks(batches, "text", HASHED_BYTES):
            data, offsets = content(block.column("text"))
            rows = block.num_rows
            hashes, starts = distinct_by_row(*shingle_hashes(data, offsets), rows)
            sizes = np.diff(starts)
            identity = [set_identity(hashes[a:b]) for a, b in zip(starts, starts[1:])]
            # The common order: by hash, frequent shingles last.
            row = np.repeat(np.arange(rows), sizes)
            at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
            often = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
            place = np.where(often, (ranks[at] if len(known) else hashes) + np.uint64(1 << 63), hashes)
            sorted_hashes = hashes[np.lexsort((place, row))]
            kept = sizes - (sizes * PERCENT + 99) // 100 + (sizes > 0)
            first = np.arange(len(hashes)) - np.repeat(starts[:-1], sizes) < np.repeat(kept, sizes)
            lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(kept)).astype(np.int32), pa.array(sorted_hashes[first].astype(np.int64)))
            marks = [signatures(hashes, starts, words) for words in (np.full(rows, SIGNATURE_WORDS), wide_words(sizes))]
            yield pa.record_batch([block.column("key"), pa.array(sizes), pa.array(identity, pa.int64()), *marks, lists], names)

    names = ["key", "n", "set", "signature", "wide", "first"]
    return texts.mapInArrow(run, "key long, n long, `set` long, signature array<long>, wide array<long>, first array<long>")


def _shingles(squeezed: pa.Array) -> list[np.ndarray]:
    """The sorted shingles of compressed texts."""
    texts = pa.array(unsqueeze(squeezed), pa.large_binary())
    hashes, starts = distinct_by_row(*shingle_hashes(*content(texts)), len(texts))
    return [hashes[a:b] for a, b in zip(starts, starts[1:])]


def texts_by_set(squeezed: DataFrame) -> DataFrame:
    """Compressed texts with the identity of their sets; they take a fraction of the room of the shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("squeezed")
            for at in range(0, len(column), 200):
                part = column.slice(at, 200)
                yield pa.record_batch([pa.array(map(set_identity, _shingles(part)), pa.int64()), part], ["set", "squeezed"])

    return squeezed.select("squeezed").mapInArrow(run, "`set` long, squeezed binary")


def within_bound(n_a: Column, n_b: Column, differ: Column, percent: int = PERCENT) -> Column:
    """Whether two sets can still reach the threshold, by their sizes and the bits in which their signatures differ.

    Every such bit is at least one shingle that only one of the sets has.
    """
    sizes = 100 * F.least(n_a, n_b) >= PERCENT * F.greatest(n_a, n_b)
    return sizes & ((100 + percent) * differ <= (100 - percent) * (n_a + n_b))


def enough_left(a: str, b: str) -> Column:
    """Whether two sets that share a shingle can still reach the threshold if it is the first that they share.

    ``left`` counts the shingles from there on, in the common order. Similar
    sets pass this test in the tile of the first shingle that they share.
    """
    return (100 + PERCENT) * F.least(f"{a}.left", f"{b}.left") >= PERCENT * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def may_link(a: str, b: str) -> Column:
    """The bound by the short signatures."""
    words = [F.col(f"{a}.signature")[i].bitwiseXOR(F.col(f"{b}.signature")[i]) for i in range(SIGNATURE_WORDS)]
    return within_bound(F.col(f"{a}.n"), F.col(f"{b}.n"), sum(map(F.bit_count, words)))


def may_link_wide(a: str, b: str, percent: int = PERCENT) -> Column:
    """The bound by the wide signatures; sets of similar sizes have equally long ones, or one is twice as long."""
    wide_a, wide_b = F.col(f"{a}.wide"), F.col(f"{b}.wide")
    words = F.least(F.size(wide_a), F.size(wide_b))

    def xor(x: Column, y: Column) -> Column:
        return F.zip_with(x, y, lambda p, q: p.bitwiseXOR(q))

    def folded(wide: Column) -> Column:
        return F.when(F.size(wide) == words, wide).otherwise(xor(F.slice(wide, 1, words), F.slice(wide, words + 1, words)))

    differ = F.aggregate(xor(folded(wide_a), folded(wide_b)), F.lit(0), lambda total, word: total + F.bit_count(word))
    return within_bound(F.col(f"{a}.n"), F.col(f"{b}.n"), differ, percent)


def linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the ``pairs`` of sets (``a``, ``b``) that reach the threshold exactly."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, np.ndarray] = {}  # neighbouring pairs often share a set
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                good, used = [], {}
                for side in "ab":
                    sets = part.column(side).to_pylist()
                    new = {key: i for i, key in enumerate(sets) if key not in known and key not in used}
                    used.update((key, known[key]) for key in sets if key in known)
                    used.update(zip(new, _shingles(part.column(f"text_{side}").take(pa.array(new.values(), pa.int64())))))
                known = used
                for x, y in zip(part.column("a").to_pylist(), part.column("b").to_pylist()):
                    x, y = known[x], known[y]
                    shared = int((x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y).sum())
                    good.append(100 * shared >= PERCENT * (len(x) + len(y) - shared))
                yield part.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    rows = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return rows.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def groups_of(links: DataFrame) -> DataFrame:
    """Connected sets and the smallest identity in their group: ``set``, ``group``."""
    return connected_components(links.toDF("person_id", "my_friend")).toDF("set", "group")


def size_band(n: Column) -> Column:
    """Similar sets are in the same band or in neighbouring ones."""
    return F.floor(F.log(n) / F.lit(float(np.log(100 / PERCENT)))).cast("int")


def tiles_by_rarity(texts: DataFrame) -> DataFrame:
    """Tiles of some sets among themselves, with their rarest shingles first: ``shingle``, ``band``, ``set``, ``n``, ``left``.

    ``texts`` has one compressed text for each ``set``. Shingles are negative,
    so that these tiles stay apart from those in the order of all sets.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                lists = pa.array([~hashes.astype(np.int64) for hashes in _shingles(part.column("squeezed"))], pa.list_(pa.int64()))
                yield pa.record_batch([part.column("set"), lists], ["set", "shingles"])

    lists = texts.select("set", "squeezed").mapInArrow(run, "`set` long, shingles array<long>")
    entries = lists.select("set", F.size("shingles").cast("long").alias("n"), F.explode("shingles").alias("shingle"))
    held = entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    # Shingles that only one set has come first and bring nothing together.
    from_here = Window.partitionBy("set").orderBy("sets", "shingle").rowsBetween(0, Window.unboundedFollowing)
    tiles = entries.join(held, "shingle").withColumn("left", F.count(F.lit(1)).over(from_here)).where(100 * F.col("left") >= PERCENT * F.col("n"))
    tiles = tiles.select("shingle", size_band(F.col("n")).alias("band"), "set", "n", "left")
    # Sets that can't reach the threshold even with the smallest one there leave the tile.
    nearby = Window.partitionBy("shingle").orderBy("band").rangeBetween(-1, 1)
    tiles = tiles.withColumn("least", F.min("n").over(nearby))
    return tiles.where((100 + PERCENT) * F.col("left") >= PERCENT * (F.col("n") + F.col("least"))).drop("least")


def meetings(tiles: DataFrame) -> DataFrame:
    """Pairs of sets (``a``, ``b``) of different groups that share a tile and may be similar; few are listed twice.

    Two sets with a true ``crowd`` don't meet: tiles by rarity, in which it is false, bring them together.
    """
    crowd = F.col("crowd") if "crowd" in tiles.columns else F.lit(False)
    tiles = tiles.withColumn("crowd", crowd)
    in_order = Window.partitionBy("set", F.col("shingle") < 0).orderBy(F.desc("left"))
    tiles = tiles.withColumn("earlier", F.array(*(F.lag("shingle", i).over(in_order) for i in range(1, EARLIER + 1))))
    # Both sides are the same rows, dealt out once. The larger set, by its band, is on the left.
    whole = F.struct("set", "group", "n", "left", "band", "signature", "earlier", "crowd")
    met = tiles.select("shingle", whole.alias("x")).join(tiles.select("shingle", whole.alias("y")), "shingle")
    bands = F.col("x.band") - F.col("y.band")
    met = met.where((F.col("x.group") != F.col("y.group")) & ((bands == 1) | ((bands == 0) & (F.col("x.set") < F.col("y.set")))))
    met = met.where(~(F.col("x.crowd") & F.col("y.crowd")))
    before = F.coalesce(F.arrays_overlap("x.earlier", "y.earlier"), F.lit(False))
    met = met.where(enough_left("x", "y") & may_link("x", "y") & ~before)
    return met.select(F.least("x.set", "y.set").alias("a"), F.greatest("x.set", "y.set").alias("b"))


def similar_documents(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents that are linked by similar texts, directly or through others.

    Returns one row per document: ``key``, ``n_shingles`` and ``component_id``,
    the smallest key of its group.  ``key`` is a whole number.  Texts without
    words, null ones included, are linked with nothing.  Repeated rows are
    copies like any others; rows with a null key take part, but name no group
    unless all keys in it are null.
    """
    texts = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    described = stored(describe_sets(texts, frequent_shingles(texts.select("text"))), "shingle_sets")
    filled = described.where("n > 0")
    sets = filled.groupBy("set").agg(F.min("key").alias("key"), F.any_value(F.struct("n", "signature", "wide", "first")).alias("x"))
    sets = stored(sets.select("set", "key", "x.*"), "distinct_sets")

    # Shingles that only one set begins with bring nothing together.
    others = Window.partitionBy("shingle").orderBy("set")
    tiles = sets.select("set", "n", F.posexplode("first").alias("place", "shingle"))
    tiles = tiles.withColumn("other", F.coalesce(F.lag("set").over(others), F.lead("set").over(others))).where("other IS NOT NULL")
    tiles = stored(tiles.select("shingle", size_band(F.col("n")).alias("band"), "set", "n", (F.col("n") - F.col("place")).alias("left")), "tiles")

    squeezed = squeeze(texts)

    def texts_of_sets(members: DataFrame) -> DataFrame:
        keys = members.join(sets.select("set", "key"), "set").select(F.col("key").alias("_key")).distinct()
        return texts_by_set(squeezed.join(keys, F.col("key").eqNullSafe(F.col("_key")), "left_semi"))

    def texts_of(pairs: DataFrame) -> DataFrame:
        return stored(texts_of_sets(pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()), "paired_texts")

    def near(pairs: DataFrame, percent: int = PERCENT) -> DataFrame:
        whole = F.struct("n", "wide")
        a = sets.select(F.col("set").alias("a"), whole.alias("x"))
        b = sets.select(F.col("set").alias("b"), whole.alias("y"))
        return pairs.join(a, "a").join(b, "b").where(may_link_wide("x", "y", percent)).select("a", "b", may_link_wide("x", "y").alias("close"))

    def through_leaders(tiles: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Links, and looser pairs, to the leaders that a set shares the most tiles with, of its size or the next smaller one.

        A leader has few shingles before the shared one. Where the rarest come
        first, it is close to most of a group of near copies.
        """
        first = F.struct((F.col("n") - F.col("left")).alias("before"), "set", "n", "left")
        leaders = tiles.groupBy("shingle", "band").agg(F.min(first).alias("y"))
        wide = tiles.select("shingle", F.struct("set", "n", "left").alias("x"), F.explode(F.array(F.col("band"), F.col("band") - 1)).alias("band"))
        stars = wide.join(leaders, ["shingle", "band"]).where((F.col("x.set") != F.col("y.set")) & enough_left("x", "y"))
        stars = stars.groupBy(F.col("x.set").alias("a"), F.col("y.set").alias("b")).agg(F.count(F.lit(1)).alias("shared"))
        stars = top_k_per_group(stars, ["a"], [F.desc("shared"), F.col("b")], LEADERS)
        kin = stored(near(stars.select("a", "b"), KIN), "pairs")
        pairs = kin.where("close").select("a", "b")
        return stored(linked(pairs, texts_of(pairs)), "links"), kin.select(F.explode(F.array("a", "b")).alias("set"))

    def with_groups(tiles: DataFrame) -> DataFrame:
        return tiles.join(groups, "set", "left").withColumn("group", F.coalesce("group", "set"))

    links, kin = through_leaders(tiles)
    groups = stored(groups_of(links), "groups")

    members = with_groups(tiles).groupBy("shingle", "group").agg(F.count(F.lit(1)).alias("sets"))
    members = members.groupBy("shingle").agg(F.sum("sets").alias("sets"), F.sum(F.col("sets") * F.col("sets")).alias("inside"))
    crowded = members.where(F.col("sets") * F.col("sets") - F.col("inside") > CROWDED * F.col("sets")).select("shingle")
    crowd = tiles.join(crowded, "shingle", "left_semi").select("set").distinct().join(kin, "set", "left_semi")
    crowd = stored(crowd, "crowd")
    tiles = tiles.withColumn("crowd", F.lit(False))
    if not crowd.isEmpty():
        again = stored(tiles_by_rarity(texts_of_sets(crowd).join(crowd, "set", "left_semi").dropDuplicates(["set"])), "tiles")
        tiles = tiles.drop("crowd").join(crowd.withColumn("crowd", F.lit(True)), "set", "left").fillna(False, ["crowd"])
        tiles = tiles.unionByName(again.withColumn("crowd", F.lit(False)))
        links = links.unionByName(through_leaders(again)[0])
        groups = stored(groups_of(links), "groups")

    # Then pairs from different groups in tiles that hold several.
    placed = with_groups(tiles)
    mixed = placed.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    placed = placed.join(mixed.select("shingle"), "shingle", "left_semi").join(sets.select("set", "signature"), "set")
    pairs = stored(near(meetings(placed).distinct()).select("a", "b"), "pairs")
    if not pairs.isEmpty():
        more = stored(linked(pairs, texts_of(pairs)), "more_links")
        groups = groups_of(links.unionByName(more))

    named = sets.select("set", "key").join(groups, "set", "left").withColumn("group", F.coalesce("group", "set"))
    names = named.groupBy("group").agg(F.min("key").alias("component_id"))
    named = named.join(names, "group").select("set", "component_id")
    rows = filled.select("key", "n", "set").join(named, "set").select("key", "n", "component_id")
    rows = rows.unionByName(described.where("n = 0").select("key", "n", F.col("key").alias("component_id")))
    return rows.toDF(key, "n_shingles", "component_id")
