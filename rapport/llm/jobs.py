"""Text operations over stored tables: each takes the session and the folder that holds the tables."""

from __future__ import annotations

import os
import pathlib
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import rapport
from rapport.llm import (
    boilerplate,
    byte_bpe,
    exact_dedup,
    filter_audit,
    jaccard_join,
    language_id,
    packing,
    passages,
    resharding,
    toxicity,
    warc,
)
from rapport.llm.places import PARTS, running_total
from rapport.session import new_work_dir
from rapport.sources.tables import table_path

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
PAGES = "page_id long, url string, html string"

SEQUENCE_TOKENS = 2048
SHARDS = 24


def ship_library(spark: SparkSession) -> None:
    """Send this package to executors, which may not have it installed; once per Spark application."""
    context = spark.sparkContext
    if not getattr(context, "_rapport_shipped", False):
        package = pathlib.Path(rapport.__file__).parent
        folder = tempfile.mkdtemp(prefix="rapport-package-")
        context.addPyFile(shutil.make_archive(f"{folder}/rapport_package", "zip", package.parent, package.name))
        context._rapport_shipped = True


def documents(spark: SparkSession, root: str) -> DataFrame:
    ship_library(spark)
    return spark.read.schema(DOCUMENTS).parquet(table_path(root, "documents"))


def pages(spark: SparkSession, root: str) -> DataFrame:
    ship_library(spark)
    return spark.read.schema(PAGES).parquet(table_path(root, "pages"))


def labels(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "labels")).selectExpr("doc_id", "int(quality) AS quality", "int(toxic) AS toxic")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_bpe_round_trip(spark: SparkSession, root: str, ranks: str = "byte_bpe_multi_50k.tiktoken") -> DataFrame:
    """Encode every document, decode it again, and give digests of both."""
    table = byte_bpe.read_ranks(tokenizer_file(ranks).splitlines())
    return byte_bpe.token_digests(documents(spark, root), table)


def packed_sequences(spark: SparkSession, root: str, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Where each tokenized piece of every document lies in training sequences."""
    return packing.pack_documents(documents(spark, root), tokenizer_file(tokenizer), SEQUENCE_TOKENS)


def resharded_documents(spark: SparkSession, root: str, shards: int = SHARDS) -> DataFrame:
    """Even out shards that were filled by source, moving as few bytes as possible, and list the new files' rows."""
    filled = F.pmod(F.crc32(F.coalesce("source", F.lit(""))), F.lit(shards)).cast("int")
    path = new_work_dir(spark, "shards")
    stored = resharding.reshard(documents(spark, root).withColumn("old_shard", filled), "old_shard", shards, path)
    text = F.coalesce("text", F.lit(""))
    rows = stored.select(
        "doc_id",
        (F.octet_length(text) + resharding.ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "old_shard",
    )
    part = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(PARTS)).cast("int")
    rows = running_total(rows, ["shard"], F.lit(1), part, ["doc_id", "text_crc32"], "slot")
    slot, none = F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    return rows.select("doc_id", "size", "text_crc32", "law", "shard", slot, none, "old_shard")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents have equal texts, and which of them stays."""
    return exact_dedup.equal_texts(documents(spark, root))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    held_out = (F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2).alias("held_out")
    rows = documents(spark, root).select("doc_id", "text", "lang", held_out)
    samples = language_id.sample_texts(rows.where("NOT held_out"))
    return language_id.identify_languages(rows.select("doc_id", "held_out", "text"), samples).drop("text")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives, read these back and list the records."""
    path = new_work_dir(spark, "archives")
    warc.write_archives(pages(spark, root), path)
    records = warc.read_archives(spark, path).where("record_type IS NOT NULL")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def boilerplate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that five or more sources share."""
    return boilerplate.remove_common_lines(documents(spark, root))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least 0.75 of their five-word shingles."""
    return jaccard_join.similar_documents(documents(spark, root))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere too."""
    rows = passages.remove_repeated(documents(spark, root).select("doc_id", "text"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What every order of five quality filters removes from each source, step by step."""
    return filter_audit.audit_filters(documents(spark, root), labels(spark, root))


def toxic_documents(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """How likely each document is toxic, learned from three quarters of the labelled ones."""
    remainder = "pmod(crc32(string(doc_id)), 4)"
    scored = toxicity.score_toxicity(documents(spark, root).select("doc_id", "text"), labels(spark, root), f"{remainder} != 2")
    held_out = F.coalesce(F.expr(f"{remainder} = 2"), F.lit(False)).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
