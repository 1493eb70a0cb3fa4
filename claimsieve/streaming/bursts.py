"""Burst alerts: one alert per patient as soon as arriving claims show a burst of visits.

The stream's state holds the visit days of each patient, one row per patient,
so it grows with the claims by a few bytes each. A micro-batch reads and writes
the rows of its own patients only.

Visits are only added, so a late claim can only move a patient's first window
to an earlier day or enlarge it. The alert table therefore is the earliest and
then the largest window found so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimsieve.schema import MIN_CLAIMS, WINDOW_DAYS
from claimsieve.streaming.sources import read_batches, write_batch

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("burst_start", T.DateType()),
        T.StructField("burst_end", T.DateType()),
        T.StructField("claims_in_window", T.LongType()),
    ]
)


def burst_alert_changes(
    claims: DataFrame, window_days: int = WINDOW_DAYS, min_claims: int = MIN_CLAIMS
) -> DataFrame:
    """The first window of at least min_claims visits per patient.

    On a stream, each micro-batch gives the windows of the patients that its
    claims belong to.
    """
    if min_claims < 1:
        raise ValueError("min_claims must be at least 1")
    length, others = int(window_days), int(min_claims) - 1
    dated = claims.where(F.col("patient_id").isNotNull() & F.col("visit_date").isNotNull())
    visits = dated.groupBy("patient_id").agg(F.sort_array(F.collect_list(F.unix_date("visit_date"))).alias("days"))
    # A burst starts with a visit whose min_claims-th visit, itself included, is at most window_days later.
    starts = F.filter("days", lambda day, i: F.get("days", i + others) <= day + length)
    found = visits.withColumn("start", F.get(starts, F.lit(0))).where(F.col("start").isNotNull())
    inside = F.filter("days", lambda day: day.between(F.col("start"), F.col("start") + length))
    return found.withColumn("inside", inside).select(
        "patient_id",
        F.date_from_unix_date("start").alias("burst_start"),
        F.date_from_unix_date(F.array_max("inside")).alias("burst_end"),
        F.size("inside").cast("long").alias("claims_in_window"),
    )


def first_windows(found: DataFrame) -> DataFrame:
    """One alert per patient: the earliest window found, in its largest version."""
    size = F.struct("claims_in_window", "burst_end")
    return (
        found.groupBy("patient_id", "burst_start")
        .agg(F.max(size).alias("size"))
        .groupBy("patient_id")
        .agg(F.min(F.struct("burst_start", "size")).alias("first"))
        .select("patient_id", "first.burst_start", "first.size.burst_end", "first.size.claims_in_window")
    )


def current_alerts(spark: SparkSession, changes: str) -> DataFrame:
    """The alert table over all stored changes."""
    return first_windows(read_batches(spark, changes, schema=ALERT_SCHEMA))


def run_burst_alerts(
    spark: SparkSession,
    claims_stream: DataFrame,
    changes: str,
    checkpoint: str,
    window_days: int = WINDOW_DAYS,
    min_claims: int = MIN_CLAIMS,
) -> DataFrame:
    """Process all arrived claims and return the alert table."""
    query = (
        burst_alert_changes(claims_stream, window_days, min_claims)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_batch(df, changes, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_alerts(spark, changes)
