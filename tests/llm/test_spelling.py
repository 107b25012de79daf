"""Spelling variants, compared with brute force over small made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from rapport.llm import spelling

ASCII_LOWER = str.maketrans(spelling.CAPITALS, spelling.SMALL)


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected_rows(texts) -> Counter:
    counts = Counter(w.translate(ASCII_LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[word] = best if best and words[best] >= 5 * words[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return Counter((w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items())


@pytest.fixture(scope="module")
def texts():
    """Invented words with misspellings put in, anagrams, a very long word, and odd texts."""
    pick = random.Random(3)
    rows = []
    for i in range(60):
        word = "".join(pick.choice("abcdeÀéß") for _ in range(pick.randint(5, 9)))
        at = pick.randrange(len(word))
        variants = [word[:at] + word[at + 1 :], word[:at] + "x" + word[at:], word[:at] + "é" + word[at + 1 :], word[::-1]]
        rows += [word] * pick.choice([5, 40, 300]) + [v for v in variants for _ in range(pick.randint(3, 60))]
    rows += ["Chainedword"] * 200 + ["chainedwords"] * 40 + ["chainedwordsy"] * 8 + ["ab" * 20000, "ab" * 20000 + "c"] * 5
    pick.shuffle(rows)
    return [" ".join(rows[i : i + 50]) + ", 7x." for i in range(0, len(rows), 50)] + [None, "", " ", "漢字 漢字"]


@pytest.mark.parametrize("shard_words", [spelling.SHARD_WORDS, 3])
def test_spelling_variants(spark, texts, shard_words, monkeypatch):
    monkeypatch.setattr(spelling, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(spelling, "LEAF_WORDS", min(shard_words, spelling.LEAF_WORDS))
    # The other columns have names that the result uses too.
    docs = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int")
    got = spelling.spelling_variants(docs)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert Counter(map(tuple, got.collect())) == expected_rows(texts)
    assert any(row[0] == "chainedwordsy" and row[2] == "chainedword" for row in expected_rows(texts))


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("few",)], "text string")).count() == 0
