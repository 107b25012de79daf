"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents
that the step before kept, and the folder of the tables, and all but the last
return documents again.  Every step's result is stored before the next reads
it, so a stop costs one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rapport.llm import exact_dedup, jaccard_join, jobs, language_id, packing, passages
from rapport.session import new_work_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, those without any letter included."""
    jobs.ship_library(spark)
    found = language_id.identify_languages(docs, language_id.sample_texts(docs))
    return found.where("accepted").select(*docs.columns)


def different_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents with equal texts."""
    return exact_dedup.drop_copies(docs)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies.

    Documents without an id stay.
    """
    groups = jaccard_join.similar_documents(docs)
    stays = F.max(F.col("doc_id") == F.col("component_id"))
    dropped = groups.where("doc_id IS NOT NULL").groupBy("doc_id").agg(stays.alias("stays")).where("NOT stays")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def unrepeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes that occur more than once out of the texts; every document stays."""
    cleaned = passages.remove_repeated(docs)
    changed = {"text": F.when(F.col("n_removed") > 0, F.col("clean_text")).otherwise(F.col("text"))}
    cleaned = cleaned.withColumns(changed)
    n_chars = F.when(F.col("n_removed") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars).select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and fill sequences of 2048 tokens with them.

    Each row holds the token ids of one piece of a document.  The pieces of a
    sequence follow each other in the order of their places.
    """
    packed = packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"), jobs.SEQUENCE_TOKENS, tokens=True)
    return packed.repartition("sequence_id").sortWithinPartitions("sequence_id", "offset")


STAGES = [
    ("language", known_languages),
    ("exact copies", different_texts),
    ("near copies", dissimilar_texts),
    ("repeated passages", unrepeated_passages),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written as Parquet and read again."""
    docs = jobs.documents(spark, sf_dir)
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
