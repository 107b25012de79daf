"""The filter audit, compared with applying every order of the filters to small made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from rapport.llm import filter_audit, term_matrix

DOCUMENTS = "doc_id long, text string, source string, part string, n_words int"
LABELS = "doc_id long, quality int, toxic int"


def made_up_rows():
    """Documents that fail every mixture of filters, copies, null and empty texts, and a row given twice."""
    pick = random.Random(8)
    rows = []
    for i in range(300):
        size, variety = pick.choice([5, 49, 50, 80]), pick.choice([3, 500])
        words = [f"w{pick.randrange(variety)}" for _ in range(size)]
        if pick.random() < 0.3:
            words[0] = "LOUD" * 10
        if pick.random() < 0.3:
            words[-1] = pick.choice("#$%&*|")
        rows.append((i, pick.choice(" \n\t").join(words), pick.choice(["a", "b", None]), "x", 1))
    rows += [(400 + i, rows[i % 7][1], "b", "x", 1) for i in range(40)]
    rows += [(500, None, "a", None, None), (501, "", "a", None, None), (502, "\u00a0é 漢", "only", None, None), (0, rows[0][1], "a", None, None)]
    return rows


def plain_audit(rows, labels):
    good, toxic = ({i for i, *marks in labels if marks[column] == 1} for column in (0, 1))
    first = {}
    for i, text, *_ in rows:
        first[text or ""] = min(i, first.get(text or "", i))
    parts = {}
    for i, text, source, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = "A" * (len(words) < 50) + "B" * (100 * len(set(words)) < 65 * len(words))
        fails += "C" * (100 * len(re.findall("[A-Z]", text)) > 5 * len(text)) + "D" * bool(re.search("[#$%&*|]", text)) + "E" * (i > first[text])
        parts.setdefault(source or "", []).append((i, fails))
    result, shapley = {}, Counter()
    for part, docs in parts.items():
        for order in permutations("ABCDE"):
            left = docs
            for step, letter in enumerate(order, 1):
                gone = [i for i, fails in left if letter in fails]
                failed = sum(letter in fails for _, fails in docs)
                left = [doc for doc in left if letter not in doc[1]]
                shapley[part, letter] += len(gone)
                counts = len(left), len(gone), failed - len(gone), sum(fails == letter for _, fails in docs)
                result[part, "".join(order), step] = *counts, sum(i in good for i in gone), sum(i in toxic for i in gone)
    return {(*key, *counts, shapley[key[0], key[1][key[2] - 1]]) for key, counts in result.items()}


def test_filter_audit(spark, monkeypatch):
    # Few common words, so that most words travel to get their numbers.
    monkeypatch.setattr(term_matrix, "COMMON", 20)
    rows = made_up_rows()
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 450, 2)] + [(4, 1, 1), (999, 1, 1), (6, None, None)]
    docs = spark.createDataFrame(rows, DOCUMENTS).repartition(3)
    got = filter_audit.audit_filters(docs, spark.createDataFrame(labels, LABELS))
    found = got.collect()
    assert set(map(tuple, found)) == plain_audit(rows, labels)
    assert len(found) == 4 * 120 * 5


def test_term_matrix(spark, monkeypatch):
    monkeypatch.setattr(term_matrix, "COMMON", 1)
    texts = ["b a b", None, "", "a c\u00a0c\tb"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").coalesce(1)
    matrix, terms = term_matrix.term_matrix(docs)
    word = {r.term: bytes(r.word).decode() for r in terms.collect()}
    assert sorted(word.values()) == ["a", "b", "c\u00a0c"]
    found = {}
    for shard in matrix.collect():
        for row, start, end in zip(shard.row, shard.starts, shard.starts[1:]):
            found.setdefault(row, {}).update(zip(map(word.get, shard.term[start:end]), shard.n[start:end]))
    assert found == {0: {"a": 1, "b": 2}, 3: {"a": 1, "b": 1, "c\u00a0c": 1}}


def test_audit_of_nothing(spark):
    none = spark.createDataFrame([], DOCUMENTS)
    assert filter_audit.audit_filters(none, spark.createDataFrame([], LABELS)).count() == 0
