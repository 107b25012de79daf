"""Toxicity of texts from two language models, one of toxic and one of ordinary texts.

Both are Kneser-Ney models of pairs of words: how likely a word is after the one
before it, by the texts of a class that hold the pair.  Pairs back off to the
word alone, for which counts after how many different words it follows, not how
often.  Words that a class has seldom or never seen back off to the counts that
both classes share.  Equal texts count once.

A word speaks for toxicity when it is far likelier in toxic texts.  A text's
evidence is how much its words exceed that margin of the log likelihoods, per
word of the text.  Milder differences only tell languages and topics apart.
After a word that it seldom follows in toxic texts, a word counts as it does alone.
The words and pairs that matter form a table of weights, which grows with the
labelled texts: every task knows the commonest, the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rapport.llm.text import BLOCK_BYTES, blocks, content, span_hashes, squeeze, stored, unsqueeze

DISCOUNT = 0.75
# A word must follow so many different words in toxic texts before it counts, a pair must be in so many of them.
MIN_CONTEXTS = 3
# Log likelihood by which a word must be likelier in toxic texts.
MARGIN = 3.0

# So many weights are known to every task. This bounds a broadcast, not the model.
KNOWN = 1 << 20
# Bits of the filters that keep most words without a weight, and documents without a label, out of joins.
FILTER_BITS = 1 << 26
# The bound of the sample of labelled texts that turns evidence into probabilities.
SAMPLE_TEXTS = 20_000

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def word_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the text and a 32-bit key for each word of many texts.

    Words are runs of letters, with A to Z in lower case; every character
    beyond ASCII counts as a letter.
    """
    letter = _LETTER[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(letter & (edge[:-1] | ~np.append(False, letter[:-1])))
    ends = np.flatnonzero(letter & (edge[1:] | ~np.append(letter[1:], False))) + 1
    row = np.searchsorted(offsets, starts, side="right") - 1
    return row, (span_hashes(_LOWER[data], starts, ends) >> np.uint64(32)).astype(np.int64)


def marked_texts(documents: DataFrame, marks: DataFrame) -> DataFrame:
    """``squeezed`` text and ``toxic`` of all documents with a mark, equal texts of a class once; both tables have ``key``.

    Digests tell which document stands for its equals, so that each different
    text travels once, and compressed; a few others do where their keys fall
    on the same bit.
    """

    def among(rows: DataFrame, keys: DataFrame) -> DataFrame:
        shared = rows.sparkSession.sparkContext.broadcast(key_filter(keys))

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                slot = batch.column("key").to_numpy(zero_copy_only=False) % FILTER_BITS
                yield batch.filter(pa.array(shared.value[slot >> 6] >> (slot & 63) & 1 == 1))

        return rows.where("key IS NOT NULL").mapInArrow(choose, rows.schema)

    texts = documents.withColumn("digest", F.md5(F.coalesce("text", F.lit(""))))
    equals = among(texts.select("key", "digest"), marks).join(marks, "key").groupBy("digest", "toxic")
    chosen = stored(equals.agg(F.min("key").alias("key")), "marked_texts")
    # Always the same kind of join, whatever the number of marks: a text is read and compressed once.
    found = squeeze(among(texts, chosen)).join(chosen.hint("merge"), ["key", "digest"])
    return found.dropDuplicates(["key", "digest"]).select("squeezed", "toxic")


def pair_keys(pairs: np.ndarray) -> np.ndarray:
    """Keys of pairs of words, two 32-bit keys each, whose last bits depend on both words."""
    pairs = pairs.view(np.uint64)
    return (pairs ^ (pairs >> np.uint64(38))).view(np.int64)


def word_pairs(labelled: DataFrame) -> DataFrame:
    """All different pairs of neighbouring words: ``first``, ``word``, ``key``, and how many texts of each class hold them.

    Both words travel and are stored as one number, as there are far more
    pairs than anything else.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "squeezed", BLOCK_BYTES // 4):
            row, word = word_keys(*content(pa.array(unsqueeze(block.column("squeezed")), pa.large_binary())))
            follows = np.flatnonzero(row[1:] == row[:-1]) + 1
            pairs, at = np.unique((word[follows - 1] << 32) | word[follows], return_inverse=True)
            held = np.unique(at * block.num_rows + row[follows])  # each pair once for each text
            is_toxic = block.column("toxic").to_numpy(zero_copy_only=False)[held % block.num_rows] == 1
            counts = [np.bincount(held[chosen] // block.num_rows, minlength=len(pairs)) for chosen in (is_toxic, ~is_toxic)]
            yield pa.record_batch([pa.array(column, pa.int64()) for column in (pairs, *counts)], names)

    names = ["pair", "toxic", "ordinary"]
    pairs = labelled.mapInArrow(collect, ", ".join(f"{name} long" for name in names))
    pairs = stored(pairs.groupBy("pair").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")), "word_pairs")
    pair = F.col("pair")
    first, word = F.shiftrightunsigned(pair, 32), pair.bitwiseAND(F.lit(0xFFFFFFFF))
    key = pair.bitwiseXOR(F.shiftrightunsigned(pair, 38))  # as pair_keys
    return pairs.select(first.alias("first"), word.alias("word"), key.alias("key"), "toxic", "ordinary")


def word_weights(labelled: DataFrame) -> DataFrame:
    """What speaks for toxicity: ``key`` of a word or a pair, ``weight`` and ``contexts``.

    A word's weight is how far its likelihoods exceed the margin.  A pair's is
    what has to be added to the weight of its second word, because that word
    is likelier or less likely after the first.
    """
    pairs = word_pairs(labelled)
    classes = ("toxic", "ordinary")
    seen = [F.count_if(F.col(name) > 0).alias(name) for name in classes]
    words = stored(pairs.groupBy("word").agg(*seen, F.count(F.lit(1)).alias("either")), "word_contexts")
    sums = words.agg(*(F.sum(name).alias(name) for name in (*classes, "either")), *(F.count_if(F.col(name) > 0).alias(f"{name}_words") for name in classes)).first()
    if not sums.toxic or not sums.ordinary:
        return words.selectExpr("word AS key", "0D AS weight", "toxic AS contexts").where("false")

    def likelihood(name: str):
        """Of a word after any other: by the different words that it follows, backed off to both classes."""
        backoff = DISCOUNT * sums[f"{name}_words"] * F.col("either") / sums.either
        return (F.greatest(F.col(name) - DISCOUNT, F.lit(0.0)) + backoff) / sums[name]

    def likelihood_after(name: str):
        """Of a word after the first of its pair, backed off to the word after any other."""
        backoff = DISCOUNT * F.col(f"{name}_followers") * F.col(f"{name}_alone")
        found = (F.greatest(F.col(name) - DISCOUNT, F.lit(0.0)) + backoff) / F.col(f"{name}_total")
        return F.when(F.col(f"{name}_total") > 0, found).otherwise(F.col(f"{name}_alone"))

    excess = F.greatest(F.log(likelihood("toxic") / likelihood("ordinary")) - MARGIN, F.lit(0.0))
    alone = words.select("word", *(likelihood(name).alias(f"{name}_alone") for name in classes), F.when(F.col("toxic") >= MIN_CONTEXTS, excess).otherwise(0.0).alias("weight"), F.col("toxic").alias("contexts"))
    often = pairs.where(f"toxic >= {MIN_CONTEXTS}")
    followers = pairs.groupBy("first").agg(*(F.sum(name).alias(f"{name}_total") for name in classes), *(F.count_if(F.col(name) > 0).alias(f"{name}_followers") for name in classes))
    often = often.join(followers, "first").join(alone.drop("contexts"), "word")
    excess_after = F.greatest(F.log(likelihood_after("toxic") / likelihood_after("ordinary")) - MARGIN, F.lit(0.0))
    of_pairs = often.select("key", (excess_after - F.col("weight")).alias("weight"), F.col("toxic").alias("contexts"))
    found = alone.select(F.col("word").alias("key"), "weight", "contexts").unionByName(of_pairs)
    return stored(found.where("weight != 0"), "word_weights")


def key_filter(keys: DataFrame) -> np.ndarray:
    """Which remainders by FILTER_BITS the column ``key`` leaves, as 64-bit words of bits."""
    words = keys.where("key IS NOT NULL").select(F.pmod("key", F.lit(FILTER_BITS)).alias("slot")).select(F.shiftright("slot", 6).alias("at"), F.expr("shiftleft(1L, int(slot % 64))").alias("bit"))
    words = words.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64 + 1, np.int64)
    bits[words.column("at").to_numpy()] = words.column("bits").to_numpy()
    return bits


def evidence(documents: DataFrame, weights: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text of each document by ``evidence``: the weights of its words and pairs, per word; 0 without words."""
    top = weights.orderBy(F.desc("contexts"), "key").limit(KNOWN).select("key", F.col("weight").cast("float").alias("weight"), "contexts").toArrow()
    last = min(zip(top.column("contexts").to_pylist(), (-k for k in top.column("key").to_pylist())), default=(0, 0))
    rare = weights.where(f"contexts < {last[0]} OR (contexts = {last[0]} AND key > {-last[1]})")
    top = top.sort_by("key")
    model = top.column("key").to_numpy(), top.column("weight").to_numpy(), key_filter(rare)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    about = [name for name in documents.columns if name != text]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, weight, rare_bits = shared.value
        number = TaskContext.get().partitionId() << 40
        for block in blocks(batches, text, BLOCK_BYTES // 4):
            row, found = word_keys(*content(block.column(text)))
            words = np.bincount(row, minlength=block.num_rows)
            follows = np.flatnonzero(row[1:] == row[:-1]) + 1
            found = np.append(found, pair_keys((found[follows - 1] << 32) | found[follows]))
            row = np.append(row, row[follows])
            found, back = np.unique(found, return_inverse=True)
            at = np.minimum(np.searchsorted(keys, found), max(len(keys) - 1, 0))
            known = keys[at] == found if len(keys) else np.zeros(len(found), bool)
            value = np.where(known, weight[at], 0.0) if len(keys) else np.zeros(len(found))
            total = np.bincount(row, value[back], block.num_rows)
            slot = found % FILTER_BITS
            joined = (~known & (rare_bits[slot >> 6] >> (slot & 63) & 1 == 1))[back]
            order = np.argsort(row[joined], kind="stable")
            ends = np.append(0, np.cumsum(np.bincount(row[joined], minlength=block.num_rows)))
            others = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found[back[joined][order]]))
            numbers = pa.array(number + np.arange(block.num_rows))
            number += block.num_rows
            attributes = pa.StructArray.from_arrays([block.column(name) for name in about], about)
            yield pa.record_batch([attributes, numbers, pa.array(total), pa.array(words), others], names)

    names = ["about", "number", "total", "words", "others"]
    kinds = ", ".join(f"`{field.name}`: {field.dataType.simpleString()}" for field in documents.select(*about).schema)
    rows = documents.mapInArrow(add_up, f"about struct<{kinds}>, number long, total double, words long, others array<long>")
    rows = stored(rows, "known_evidence")
    more = rows.select("number", F.explode("others").alias("key")).join(rare.select("key", "weight"), "key")
    rows = rows.join(more.groupBy("number").agg(F.sum("weight").alias("more")), "number", "left")
    total = F.col("total") + F.coalesce("more", F.lit(0.0))
    return rows.select("about.*", (total / F.greatest("words", F.lit(1))).alias("evidence"))


def fit_curve(sample: list[tuple[float, int]]) -> tuple[float, float]:
    """Slope and offset of the logistic curve that best turns evidence into the chance of being toxic."""
    x, y = np.array(sample, float).reshape(-1, 2).T
    spread = float(x.std()) if len(x) else 0.0
    scaled = np.column_stack([x / (spread or 1.0), np.ones(len(x))])
    fitted = np.zeros(2)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(scaled @ fitted, -30, 30)))
        slopes = scaled.T @ (y - chance) - 0.01 * fitted
        fitted += np.linalg.solve((scaled * (chance * (1 - chance))[:, None]).T @ scaled + 0.01 * np.eye(2), slopes)
    return float(fitted[0] / (spread or 1.0)), float(fitted[1])


def score_toxicity(documents: DataFrame, labelled: DataFrame, learn: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Replace the text of each document by ``score``, the chance that its label is toxic, from 0 to 1.

    ``labelled`` gives ``toxic`` (0, 1 or null) by ``key``; only rows of both
    tables for which the condition ``learn`` over ``key`` holds are learned
    from.  Nothing but the text decides a score; null texts, empty ones and
    those without words get the same.  Repeated documents count like one,
    repeated labels once, 1 before 0.  Columns named ``score`` or ``evidence``
    in the input are replaced.
    """
    marks = labelled.where(learn).groupBy(F.col(key).alias("key")).agg(F.max("toxic").alias("toxic")).where("toxic IS NOT NULL")
    texts = documents.where(learn).select(F.col(key).alias("key"), F.col(text).alias("text"))
    weights = word_weights(marked_texts(texts, marks))
    about = [name for name in documents.columns if name not in (text, "score", "evidence")]
    rows = stored(evidence(documents.select(*about, text), weights, text), "evidence")
    sample = rows.where(learn).select(F.col(key).alias("key"), "evidence").join(marks, "key")
    sample = sample.orderBy(F.xxhash64("key"), "key", "evidence").limit(SAMPLE_TEXTS).select("evidence", "toxic").collect()
    slope, offset = fit_curve([tuple(row) for row in sample])
    score = 1 / (1 + F.exp(-(F.lit(slope) * F.col("evidence") + F.lit(offset))))
    return rows.select(*about, score.alias("score"))
