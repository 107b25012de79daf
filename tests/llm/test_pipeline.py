"""The corpus pipeline: each stage takes effect and keeps the other documents, odd rows and empty tables included."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from rapport.llm.jobs import DOCUMENTS, tokenizer_file


def made_up_documents():
    """Two invented languages, with an exact copy, a near copy, a shared passage and texts without letters."""
    pick = random.Random(12)
    words = {
        "aa": ["".join(pick.choice("abcdefg") for _ in range(5)) for _ in range(300)],
        "zz": ["".join(pick.choice("tuvwxyz") for _ in range(5)) for _ in range(300)],
    }
    prose = lambda lang, n: " ".join(pick.choice(words[lang]) for _ in range(n))
    texts = [(prose(lang, 120), lang) for lang in ("aa", "zz") for _ in range(12)]
    passage = prose("aa", 60)
    texts[3] = (f"{prose('aa', 70)} {passage} {prose('aa', 70)}", "aa")
    texts[5] = (f"{prose('aa', 70)} {passage} {prose('aa', 70)}", "aa")
    near = texts[7][0].split()
    near[60] = "other"
    texts += [(texts[0][0].upper(), "aa"), (" ".join(near), None), (None, "aa"), ("", "zz"), ("12 !", None)]
    return [(i, text, lang, None, len(text or "")) for i, (text, lang) in enumerate(texts)], passage


def test_stages(spark):
    rows, passage = made_up_documents()
    docs = spark.createDataFrame(rows, DOCUMENTS)
    left = set(range(len(rows)))
    gone = {"language": {26, 27, 28}, "exact copies": {0}, "near copies": {25}, "repeated passages": set()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), DOCUMENTS)
        left -= gone[name]
        kept = {row.doc_id: row for row in docs.collect()}
        assert kept.keys() == left, name
    # The passage is cut out of both texts that hold it; all other texts are as they were.
    for i, row in kept.items():
        assert (passage in row.text) is False
        assert row.text == rows[i][1] or i in (3, 5)
        assert row.n_chars == len(row.text)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert {row.doc_id for row in packed} == left
    # The sequences hold the tokens of all texts that are left, each text ended by id 0, without gaps.
    tokenizer = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json"))
    texts, sequences = {i: [] for i in left}, {}
    for row in packed:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        sequence = sequences.setdefault(row.sequence_id, [])
        assert row.offset == len(sequence) and row.start == len(texts[row.doc_id])
        sequence += ids
        texts[row.doc_id] += ids
    assert texts == {i: [*tokenizer.encode(row.text, add_special_tokens=False).ids, 0] for i, row in kept.items()}
    assert max(map(len, sequences.values())) <= 2048


def test_empty_table(spark, scratch):
    spark.createDataFrame([], DOCUMENTS).write.parquet(os.path.join(scratch, "documents.parquet"))
    assert corpus_pipeline.run(spark, scratch).count() == 0
