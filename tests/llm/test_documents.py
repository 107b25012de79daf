"""Operations over documents, compared with brute force on small made-up rows.

The rows hold nulls, empty and very long texts, ties, repeated rows and
columns whose names clash with those that the operations add.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from array import array
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rapport.llm import boilerplate, byte_bpe, exact_dedup, jaccard_join, jobs, language_id, packing, passages, resharding, winnowing
from rapport.llm.suffix_array import common_prefixes, suffix_array

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size string, n int"


def made_up_texts(seed: int = 5) -> list[tuple]:
    """Invented documents with copies, near copies, shared passages and odd rows."""
    pick = random.Random(seed)
    words = ["".join(pick.choice("abcdeéñ漢") for _ in range(pick.randint(1, 9))) for _ in range(400)]
    prose = lambda n: " ".join(pick.choice(words) for _ in range(n))
    shared = prose(60)
    texts = [prose(pick.randint(1, 300)) for _ in range(30)]
    texts += [f"{prose(20)} {shared}\n{prose(20)}" for _ in range(6)]
    for text in texts[:8]:
        changed = text.split(" ")
        changed[pick.randrange(len(changed))] = "changed"
        texts += [" ".join(changed), text.upper(), text]
    texts += [None, "", " ", "!", "one two", "One two", "ab" * 3000, "long " * 3000, "x\n\n  y\n"]
    rows = [(i, text, None, f"s{i % 7}" if i % 5 else None, None, "r", "s", 1) for i, text in enumerate(texts)]
    return rows + [rows[3], rows[3], (None, texts[4], "en", "s1", 3, None, None, None), (None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_byte_bpe_equals_tiktoken(docs, rows, empty):
    ranks = byte_bpe.read_ranks(jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken").splitlines())
    known = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = byte_bpe.encode_documents(docs, ranks).collect()
    expected = [(r[0], known.encode_ordinary(r[1] or ""), (r[1] or "").encode()) for r in rows]
    found = [(r[0], [int.from_bytes(r[1][i : i + 4], "little") for i in range(0, len(r[1]), 4)], bytes(r[2])) for r in got]
    assert Counter(map(repr, found)) == Counter(map(repr, expected))
    assert byte_bpe.token_digests(empty, ranks).count() == 0


def test_packing_places_every_token_once(docs, rows, empty):
    definition = jobs.tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(definition)
    packed = packing.pack_documents(docs, definition, capacity=64).collect()
    sequences = {}
    for row in packed:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    lengths = [len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids) + 1 for r in rows]
    assert sum(r.length for r in packed) == sum(lengths)
    assert len(packed) == sum(-(-n // 64) for n in lengths)
    assert len(sequences) <= 1.1 * sum(lengths) / 64 + 1

    expected = Counter()
    for row in rows:
        ids = array("I", [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 0])
        for piece, start in enumerate(range(0, len(ids), 64)):
            part = ids[start : start + 64]
            expected[row[0], piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in packed) == expected
    assert packing.pack_documents(empty, definition).count() == 0


def test_word_tokenizer_equals_the_library():
    definition = jobs.tokenizer_file("word_bpe_49k.json")
    known = Tokenizer.from_str(definition)
    known.encode_special_tokens = True
    pick = random.Random(2)
    # Made-up strings of characters at which tokenizers may cut: marks, joined accents, letters that change when lowered.
    symbols = [*"aAsStTzZ'\"’.,;!?()<>|=-_ \n\t059éÉßİſªΣ中\u0301\u0338\u0307Ÿ×🙂\u200d", "'s", "'LL", "<|endoftext|>"]
    texts = ["".join(pick.choices(symbols, k=pick.randint(0, 14))) for _ in range(20_000)]
    expected = [array("I", found.ids).tobytes() for found in known.encode_batch(texts, add_special_tokens=False)]
    assert packing.WordTokenizer(definition).encode(texts) == expected


def test_large_pieces_pair_up_best():
    runs = packing.pack_lengths({60: 3, 40: 3, 50: 2, 35: 1, 5: 1}, 100)
    assert max(run.first + run.count - 1 for run in runs) == 4


def test_cheapest_transfers_moves_only_what_must_move():
    found = resharding.cheapest_transfers([90, 5, 5], [34, 33, 33])
    assert found == {(0, 0): 34, (1, 1): 5, (2, 2): 5, (0, 1): 28, (0, 2): 28}
    # The cheap way out of the first shard must be given up for the second.
    found = resharding.cheapest_transfers([5, 5], [5, 5], [[1, 2], [1, 9]])
    assert found == {(0, 1): 5, (1, 0): 5}


def test_resharding_keeps_rows_and_evens_out_bytes(docs, rows, scratch):
    old = docs.withColumn("old", F.when(F.col("doc_id") < 50, 0).otherwise(2))
    got = resharding.reshard(old, "old", 4, scratch + "/shards").collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((r[0], r[1]) for r in rows)
    sizes = Counter()
    for row in got:
        sizes[row.shard] += len((row.text or "").encode()) + 8
    assert max(sizes.values()) - min(sizes[i] for i in range(4)) <= 2 * max(len((r[1] or "").encode()) for r in rows)


def test_resharding_to_given_room(spark, rows, scratch):
    # Half of the documents have no shard yet, and the old shard's column is called like the new one.
    placed = [(row[0], row[1], i % 3 if i % 2 else None) for i, row in enumerate(rows)]
    old = spark.createDataFrame(placed, "doc_id long, text string, shard int")
    sizes = Counter()
    for _, text, shard in placed:
        sizes[shard] += len((text or "").encode()) + 8
    room = [sizes[0], sizes[1] + sizes[None] + 100, sizes[2] + 100]
    stored = resharding.reshard(old, "shard", room, scratch + "/shards")
    assert stored.columns == ["doc_id", "text", "shard"]
    got = Counter((r.doc_id, r.text, r.shard) for r in stored.collect())
    assert sum(got.values()) == len(placed)
    assert not Counter(row for row in placed if row[2] is not None) - got  # whoever had a shard stays there
    with pytest.raises(ValueError, match="lack room"):
        resharding.reshard(old, "shard", [10, 10], scratch + "/small")


def same_text(text):
    return (text or "").encode().lower()


@pytest.mark.parametrize("table_bytes", [exact_dedup.TABLE_BYTES, 500])
def test_exact_copies(docs, rows, empty, table_bytes):
    groups = {}
    for row in rows:
        groups.setdefault(same_text(row[1]), []).append(-1 if row[0] is None else row[0])
    got = exact_dedup.equal_texts(docs, table_bytes=table_bytes).collect()
    expected = Counter()
    for text, ids in groups.items():
        keep = max(ids)
        for i in ids:
            expected[None if i < 0 else i, None if keep < 0 else keep, len(ids), hashlib.sha256(text).hexdigest()] += 1
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    assert sum(r.kept for r in got) == len(groups)
    left = exact_dedup.drop_copies(docs, table_bytes=table_bytes)
    assert left.columns == docs.columns
    assert Counter((r.doc_id, same_text(r.text)) for r in left.collect()) == Counter(
        (None if max(ids) < 0 else max(ids), text) for text, ids in groups.items()
    )
    assert exact_dedup.equal_texts(empty).count() == exact_dedup.drop_copies(empty).count() == 0


def test_similar_documents(docs, rows, empty):
    word = re.compile(rb"[^\x20\x09-\x0D]+")
    sets = []
    for row in rows:
        words = word.findall(same_text(row[1]))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    smallest = {}
    for row, name in zip(rows, label):
        if row[0] is not None:
            smallest[name] = min(row[0], smallest.get(name, row[0]))
    expected = Counter((row[0], len(s), smallest.get(name)) for row, s, name in zip(rows, sets, label))
    assert Counter(map(tuple, jaccard_join.similar_documents(docs).collect())) == expected
    assert jaccard_join.similar_documents(empty).count() == 0


def test_similar_documents_meet_once(spark):
    """Two sets that share their first 40 shingles are listed for the first of these only."""
    rows = [(shingle, 20, name, name, 300, 300 - shingle, [0] * 8) for name in (1, 2) for shingle in range(40)]
    tiles = spark.createDataFrame(rows, "shingle long, band int, `set` long, `group` long, n long, left long, signature array<long>")
    assert jaccard_join.meetings(tiles).collect() == [(1, 2)]


def test_sets_just_below_the_threshold_do_not_meet_a_large_group(spark, monkeypatch):
    words = [f"w{i}" for i in range(200)]
    near = [" ".join([*words[: 4 * i], f"near{i}", *words[4 * i + 1 :]]) for i in range(1, 41)]
    # A run of 25 other words leaves 167 of 196 shingles; the threshold takes 168.
    far = [" ".join([*words[: 4 * i], *(f"far{i}-{k}" for k in range(25)), *words[4 * i + 25 :]]) for i in range(1, 41)]
    met = []
    meetings = jaccard_join.meetings
    monkeypatch.setattr(jaccard_join, "meetings", lambda tiles: met.append(meetings(tiles).distinct().count()) or meetings(tiles))
    docs = spark.createDataFrame(list(enumerate([" ".join(words), *near, *far])), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in jaccard_join.similar_documents(docs).collect()}
    assert found == {i: 0 if i <= 40 else i for i in range(81)}
    assert met == [0]


def test_similar_documents_with_signatures_of_different_lengths(spark):
    words = [f"w{i}" for i in range(1100)]
    texts = [" ".join(words[:n]) for n in (1100, 1000, 830, 700)] + [" ".join(words[::-1])]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in jaccard_join.similar_documents(rows).collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 0, 4: 4}


def test_suffix_array_equals_sorting():
    pick = random.Random(2)
    for _ in range(500):
        symbols = [pick.randint(1, 3) for _ in range(pick.randint(0, 30))] * pick.randint(1, 3) + [0]
        order = suffix_array(symbols)
        assert order == sorted(range(len(symbols)), key=lambda i: symbols[i:])
        shared = common_prefixes(symbols, order)
        for k in range(1, len(order)):
            assert symbols[order[k] :][: shared[k]] == symbols[order[k - 1] :][: shared[k]]


def test_long_texts_are_cut_into_the_same_stretches():
    data = np.frombuffer(random.Random(4).randbytes(5000), np.uint8) % 4

    def grams(found):
        return {s + i: (s + p, key) for _, starts, counts, places, keys, _ in found for s, n, p, key in zip(starts, counts, places, keys) for i in range(n)}

    whole = grams(passages.stretches_in_parts(data, np.array([0, 5000]), 20, 10))
    assert sorted(whole) == list(range(5000 - 20 + 1))
    assert grams(passages.stretches_in_parts(data, np.array([0, 5000]), 20, 10, part=300)) == whole


def test_repeated_passages(docs, rows, empty):
    texts = [(r[1] or "").encode() for r in rows]
    starts = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    expected = Counter()
    for row, text in zip(rows, texts):
        covered = bytearray(len(text))
        for i in range(len(text) - 199):
            if starts[text[i : i + 200]] > 1:
                covered[i : i + 200] = b"\1" * 200
        spans = len(re.findall(rb"\x01+", bytes(covered)))
        expected[row[0], bytes(b for b, gone in zip(text, covered) if not gone), sum(covered), spans] += 1
    got = passages.remove_repeated(docs)
    assert Counter((r.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in got.collect()) == expected
    assert passages.remove_repeated(empty).count() == 0


def test_fingerprints_by_brute_force(docs, rows):
    prints = winnowing.fingerprint(F.col("text"))
    got = docs.select("text", prints.alias("p")).select("text", winnowing.hashes(F.col("p")).alias("h"), winnowing.positions(F.col("p")).alias("i")).collect()
    same = {}
    for row in got:
        assert same.setdefault(row.text or "", (row.h, row.i)) == (row.h, row.i)
        words = len(re.findall(r"[^\W_]{1,12}", row.text or ""))
        # No eight neighbouring runs of words go without a fingerprint.
        ends = [-1, *row.i, max(words - 4, 1)]
        assert all(b - a <= 8 for a, b in zip(ends, ends[1:]))
    pair = docs.sparkSession.createDataFrame([("a b c d e f g h i j k l m n o p", "q r s t u v w x a b c d e f g h i j k l")], "a string, b string")
    likeness = winnowing.likeness(winnowing.fingerprint(F.col("a")), winnowing.fingerprint(F.col("b")))
    assert pair.select(likeness).first()[0] > 0


def test_boilerplate_lines(spark, docs, rows, empty):
    pages = [(i, f"own line {i}\nCookie notice\n\nrare", f"site{i % 6}") for i in range(12)] + [(99, None, "site1"), (None, "cookie notice ", None)]
    pages += [(200 + i, "four sites only", f"site{i}") for i in range(4)]
    table = spark.createDataFrame(pages, "doc_id long, text string, source string")
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in boilerplate.remove_common_lines(table).collect()}
    assert got[3] == ("own line 3\n", 4, 2)
    assert got[99] == (None, 0, 0)
    assert got[None] == ("", 1, 1)
    assert got[201] == ("four sites only", 1, 0)
    assert boilerplate.remove_common_lines(docs).count() == len(rows)
    assert boilerplate.remove_common_lines(empty).count() == 0


def test_languages_of_held_out_documents(spark, docs, rows, empty):
    table = jobs.document_languages(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    truth = jobs.documents(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).select("doc_id", "lang")
    right = table.where("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.95
    samples = {"en": b"the house and the garden", "fr": "la maison et le jardin".encode()}
    got = language_id.identify_languages(docs, samples).collect()
    assert len(got) == len(rows)
    assert all((r.lang_pred == "und") == (not re.search(r"[^\W\d_]", r.text or "")) for r in got)
    assert language_id.sample_texts(empty) == {}
    assert language_id.identify_languages(empty, {}).count() == 0


def test_rarely_repeated_shingles_come_last(spark):
    """A shingle of many texts has few repeats in each block of them."""
    texts = spark.createDataFrame([("one two three four five",), ("One two three four five",), ("six seven eight nine ten",)], "text string")
    assert len(jaccard_join.frequent_shingles(texts.coalesce(1))) == 1
