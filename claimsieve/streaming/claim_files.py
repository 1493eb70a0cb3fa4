"""Loading delivered claim files continuously as their lines arrive.

The lines of a delivered file may arrive in any order and over any number of
micro-batches, its header last. The header, line 1 of each file, is stored when
it arrives. A line whose file has a header is loaded or quarantined at once;
the others wait. So each batch reads its new lines and the waiting ones only,
and each line is classified once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimsieve.schema import CLAIM_COLUMNS, CLAIM_FILE_LINES_SCHEMA, CLAIMS_SCHEMA
from claimsieve.sources.claim_files import claim_line_rejects, classify_lines, ingest_claim_files
from claimsieve.streaming.sources import read_batches, write_batch

LINE_COLUMNS = ["file_name", "line_no", "line"]
REJECT_COLUMNS = [*LINE_COLUMNS, "reason"]
LOADED_SCHEMA = T.StructType(
    list(CLAIMS_SCHEMA.fields)
    + [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
)


def _waiting(spark: SparkSession, loaded: str, before: int | None = None) -> DataFrame:
    """The lines whose header had not arrived by the last batch, or by the last one before a given batch."""
    stored = read_batches(spark, f"{loaded}-waiting", latest_only=True, schema=CLAIM_FILE_LINES_SCHEMA, before=before)
    return stored.select(*LINE_COLUMNS)


def _load_batch(loaded: str, quarantine: str):
    def load(lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        lines = lines.select(*LINE_COLUMNS).persist()
        write_batch(lines.where("line_no = 1"), f"{loaded}-headers", batch_id)
        headers = read_batches(spark, f"{loaded}-headers").select(*LINE_COLUMNS)
        files = headers.select("file_name").distinct()
        pending = lines.where("line_no != 1").unionByName(_waiting(spark, loaded, batch_id))
        ready = pending.join(files, "file_name", "left_semi")
        needed = headers.join(ready.select("file_name").distinct(), "file_name", "left_semi")
        classified = classify_lines(ready.unionByName(needed)).persist()
        accepted = classified.where(F.col("reason").isNull())
        write_batch(accepted.select(*CLAIM_COLUMNS, "file_name", "line_no"), loaded, batch_id)
        write_batch(classified.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS), quarantine, batch_id)
        write_batch(pending.join(files, "file_name", "left_anti"), f"{loaded}-waiting", batch_id)
        classified.unpersist()
        lines.unpersist()

    return load


def read_loaded(spark: SparkSession, loaded: str) -> DataFrame:
    """The rows loaded so far. A file without line 1 so far has its smallest line as header."""
    columns = LOADED_SCHEMA.fieldNames()
    stored = read_batches(spark, loaded, schema=LOADED_SCHEMA).select(*columns)
    return stored.unionByName(ingest_claim_files(_waiting(spark, loaded)).select(*columns))


def read_rejects(spark: SparkSession, loaded: str, quarantine: str) -> DataFrame:
    """The lines rejected so far, each with its reason."""
    schema = T.StructType([*CLAIM_FILE_LINES_SCHEMA.fields, T.StructField("reason", T.StringType())])
    stored = read_batches(spark, quarantine, schema=schema).select(*REJECT_COLUMNS)
    return stored.unionByName(claim_line_rejects(_waiting(spark, loaded)))


def run_stream_ingest(
    spark: SparkSession, lines_stream: DataFrame, loaded: str, quarantine: str, checkpoint: str
) -> DataFrame:
    """Process all arrived lines; return the rows loaded so far."""
    query = (
        lines_stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_load_batch(loaded, quarantine))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_loaded(spark, loaded)
