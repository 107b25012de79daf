"""Toxicity scores: accuracy on held-out documents, and odd rows. The insults below are made up for the test."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from rapport.llm import jobs, toxicity

DOCUMENTS = "doc_id long, text string, score string, evidence int"


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(4)
    words = [f"{a}{b}{c}" for a in "bdfg" for b in "aeiou" for c in "lmnrst"]
    rows = []
    for i in range(400):
        text = [pick.choice(words) for _ in range(pick.randint(10, 200))]
        if i % 5 == 0:
            for _ in range(1 + len(text) // 30):
                text[pick.randrange(len(text))] = pick.choice(["blorkface", "Snurgh", "PLÖTZ"])
        rows.append((i, " ".join(text), "x", 1))
    return rows


def test_scores(spark, texts, monkeypatch):
    odd = [(1000, None, None, None), (1001, "", None, None), (1002, "7 !", None, None), (1003, "snurgh " * 50000, None, None), (None, "snurgh", None, None)]
    docs = spark.createDataFrame(texts + odd + texts[:2], DOCUMENTS).repartition(3)
    labels = [(i, int(i % 5 == 0)) for i in range(400)] + [(1000, 0), (5, 0), (7, None), (9999, 1), (None, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    got = toxicity.score_toxicity(docs, labels, "doc_id % 4 != 2")
    assert got.columns == ["doc_id", "score"]
    rows = got.collect()
    score = dict(map(tuple, rows))
    assert len(rows) == len(texts) + len(odd) + 2
    assert all((score[i] >= 0.5) == (i % 5 == 0) for i in range(400))
    assert score[1000] == score[1001] == score[1002] < 0.3 < min(score[1003], score[None])
    # The same scores when only one weight is known to every task and the others are joined.
    monkeypatch.setattr(toxicity, "KNOWN", 1)
    again = dict(map(tuple, toxicity.score_toxicity(docs, labels, "doc_id % 4 != 2").collect()))
    assert again == pytest.approx(score, abs=1e-5)


def test_harmless_words_that_insult_together(spark):
    """Both words occur in all texts, but only toxic ones hold them side by side in this order."""
    pick = random.Random(8)
    words = [f"{a}{b}{c}" for a in "bdfg" for b in "aeiou" for c in "lmn"]
    rows = []
    for i in range(400):
        text = [pick.choice(words) for _ in range(40)]
        for at in (5, 15, 25):
            text[at : at + 2] = ["wooden", "spoon"] if i % 5 == 0 else ["spoon", "wooden"]
        rows.append((i, " ".join(text), None, None))
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int")
    score = dict(map(tuple, toxicity.score_toxicity(spark.createDataFrame(rows, DOCUMENTS), labels, "doc_id % 4 != 2").collect()))
    assert all((score[i] >= 0.5) == (i % 5 == 0) for i in range(400))


def test_nothing_to_learn_from(spark, texts):
    docs = spark.createDataFrame(texts[:9], DOCUMENTS)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_toxicity(docs, none, "true").count() == 9
    assert toxicity.score_toxicity(docs.where("false"), none, "true").count() == 0


def test_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = jobs.toxic_documents(spark, root).where("held_out").join(jobs.labels(spark, root).where("toxic IS NOT NULL"), "doc_id")
    found = dict(scored.groupBy("toxic").agg(F.avg("predicted")).collect())
    assert found[1] >= 0.9 and found[0] <= 0.02


def test_equal_texts_travel_once(spark):
    docs = spark.createDataFrame([(i, "same words" if i < 8 else f"text {i}") for i in (*range(10), 3)], "key long, text string")
    marks = spark.createDataFrame([(i, int(i < 2)) for i in range(9)], "key long, toxic int")
    assert sorted(row.toxic for row in toxicity.marked_texts(docs, marks).collect()) == [0, 0, 1]
