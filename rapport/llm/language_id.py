"""Language identification by compression.

A text compresses best with a dictionary of its own language.  Each language
gets a zstandard dictionary of raw text from labelled documents; a text is
given the language whose dictionary leaves the fewest bytes, and is rejected
when the runner-up comes too close.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rapport.llm.text import blocks, keep_one

# The bound of the training sample: labelled documents per language, and characters taken from each.
SAMPLE_DOCUMENTS = 1000
SAMPLE_CHARS = 1500
# Groups of input tasks that choose their share of the sample by themselves first.
SAMPLE_PARTS = 64
# Long texts are compressed in parts of this size, so that the dictionary counts throughout.
PART_BYTES = 1024
# A text is rejected when the best dictionary saves less than this share over the second best.
MARGIN = 0.001

UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")


def sample_texts(labelled: DataFrame, language: str = "lang", text: str = "text", order: str = "doc_id") -> dict[str, bytes]:
    """Collect a bounded sample of different texts per language, chosen by a hash of ``order``.

    Rows without text or language are passed over.  The choice is made for
    groups of input tasks first, so that no task sees what all tasks offer.
    """
    order_by = F.xxhash64("order"), "order", "text"
    in_part, overall = (F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) for keys in (["language", "part"], ["language"]))
    rows = (
        labelled.select(F.col(language).alias("language"), F.substring(text, 1, SAMPLE_CHARS).alias("text"), F.col(order).alias("order"))
        .where("language IS NOT NULL AND trim(text) != ''")
        .withColumn("part", F.pmod(F.spark_partition_id(), F.lit(SAMPLE_PARTS)))
        .withColumn("place", in_part)
        .where(F.col("place") <= SAMPLE_DOCUMENTS)
        .withColumn("place", overall)
        .where(F.col("place") <= SAMPLE_DOCUMENTS)
        .select("language", "text")
        .distinct()
        .collect()
    )
    samples: dict[str, list[str]] = {}
    for row in sorted(rows):
        samples.setdefault(row["language"], []).append(row["text"])
    return {name: "\n".join(texts).lower().encode() for name, texts in samples.items()}


def compressors(samples: tuple[tuple[str, bytes], ...]) -> list:
    """One compression function per language, in the order of ``samples``."""
    made = []
    for _, sample in samples:
        dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=3)
        made.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False).compress)
    return made


def classify(text: str | None, samples: tuple[tuple[str, bytes], ...]) -> tuple[str, float, bool]:
    """Language, score from 0 to 1, and whether the margin over the second best is wide enough.

    The score is 0.5 for a tie and nears 1 as the best language pulls ahead.
    Null texts and texts without a letter are undetermined and rejected.
    """
    if not text or not LETTER.search(text) or not samples:
        return UNDETERMINED, 0.0, False
    content = text.lower().encode()
    parts = [content[i : i + PART_BYTES] for i in range(0, len(content), PART_BYTES)]
    sizes = sorted((sum(len(compress(part)) for part in parts), name) for compress, (name, _) in zip(keep_one(compressors, samples), samples))
    best, name = sizes[0]
    if len(sizes) == 1:
        return name, 1.0, True
    margin = (sizes[1][0] - best) / sizes[1][0]
    return name, min(1.0, 0.5 + 2 * margin), margin >= MARGIN


def identify_languages(documents: DataFrame, samples: dict[str, bytes], text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to documents, judged by their whole texts alone.

    Columns of these names in the input are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tuple(sorted(samples.items())))
    kept = [name for name in documents.columns if name not in ("lang_pred", "score", "accepted")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            found = [classify(t, shared.value) for t in block.column(text).to_pylist()]
            made = [pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.float64(), pa.bool_()))]
            yield pa.record_batch([block.column(name) for name in kept] + made, [*kept, "lang_pred", "score", "accepted"])

    source = documents.select(*kept)
    made = [F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("accepted")]
    return source.mapInArrow(run, source.select("*", *made).schema)
