"""Streaming reads of stored tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Arriving Parquet files as a stream with a declared schema.

    path is a folder that receives files, or a single Parquet file, which is
    then streamed as the only file of its folder.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


_ATTEMPTS = "_attempts"
_ATTEMPTS_SCHEMA = "_batch long, _attempt string"


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Append one micro-batch's rows to folder, tagged with the batch and this attempt.

    The attempt is recorded only after all its rows are stored, and readers
    take recorded attempts alone. An attempt that a stop cut short therefore
    never shows, and a batch replayed after a restart counts once.
    """
    attempt = uuid.uuid4().hex
    tagged = df.withColumns({"_batch": F.lit(int(batch_id)).cast("long"), "_attempt": F.lit(attempt)})
    tagged.write.mode("append").parquet(folder)
    record = df.sparkSession.createDataFrame([(int(batch_id), attempt)], _ATTEMPTS_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(f"{folder}/{_ATTEMPTS}")


def read_batches(
    spark: SparkSession,
    folder: str,
    latest_only: bool = False,
    schema: StructType | None = None,
    before: int | None = None,
) -> DataFrame:
    """Rows written by write_batch, one recorded attempt per batch; only the last batch if latest_only.

    With before, only batches of smaller numbers are read, so that a replayed
    batch finds the state it found the first time.

    The table of attempts has one row per batch, so it is broadcast to pick the
    rows. The last batch alone is picked by a filter that reaches the files'
    statistics, so earlier batches are skipped. Before the first batch is
    recorded, given the schema of the rows, an empty table is returned.
    """
    def no_rows() -> DataFrame:
        empty = spark.createDataFrame([], schema)
        return empty.withColumns({"_batch": F.lit(0).cast("long"), "_attempt": F.lit("")})

    try:
        recorded = spark.read.schema(_ATTEMPTS_SCHEMA).parquet(f"{folder}/{_ATTEMPTS}")
    except Exception as err:
        missing = "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err)
        if not missing or schema is None:
            raise
        return no_rows()
    stored = spark.read.parquet(folder)
    attempts = recorded.groupBy("_batch").agg(F.min("_attempt").alias("_attempt"))
    if before is not None:
        attempts = attempts.where(F.col("_batch") < before)
    if latest_only:
        last = attempts.orderBy(F.desc("_batch")).first()
        if last is None:
            return no_rows()
        return stored.where((F.col("_batch") == last["_batch"]) & (F.col("_attempt") == last["_attempt"]))
    return stored.join(F.broadcast(attempts), ["_batch", "_attempt"], "left_semi")
