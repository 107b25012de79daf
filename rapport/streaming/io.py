"""Stream sources over stored tables, and an upsert sink for streaming aggregates.

Upsert sink: every micro-batch writes the rows it updated to its own folder
``batch_id=<n>``, replacing that folder if the batch is replayed after a
failure, so a replay never doubles anything.  A key's current value is the
one written by the latest batch that touched it.  On a long-running
stream the number of batch folders grows; reading the latest values once
and storing them elsewhere keeps later reads cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rapport.operators.tasks import ROWS_PER_TASK, tasks_for
from rapport.schemas import TABLES
from rapport.session import exists


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` as a stream of its files, oldest first.

    ``<root>/<name>.parquet`` may be a single file or a folder that new files
    keep arriving in.
    """
    reader = spark.readStream.schema(TABLES[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = f"{root.rstrip('/')}/{name}.parquet"
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def write_updates(batch: DataFrame, batch_id: int, path: str) -> None:
    """Store one micro-batch's updated rows; replaying the batch replaces them."""
    batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType | None = None, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Current rows of an upsert sink: per key, the row from the latest batch.

    Rows with the same first key lie in one task, so sums over the other keys need no further shuffle.

    A sink no batch has written to yet reads as empty with ``schema``.
    """
    if not exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    stored = spark.read.parquet(path)
    stored = stored.repartition(tasks_for(stored, rows_per_task), keys[0])
    values = [c for c in stored.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("v")
    return stored.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def run_to_end(writer, checkpoint: str) -> None:
    """Run a streaming write over everything available now, then stop.

    Progress and state live in ``checkpoint``; starting again with the same
    checkpoint resumes where the previous run stopped.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
