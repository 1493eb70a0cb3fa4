"""Running aggregates kept current as claims arrive.

The aggregation state lives in Spark's checkpointed state store. Every
micro-batch appends the whole current result as that batch's rows; the
result is the last batch's rows, so a replayed batch changes nothing. The
keys (employers, weeks, providers) are few compared with claims.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimsieve.functions.columns import amount_value, week_start
from claimsieve.operators.provider_rule import standardise
from claimsieve.schema import Z_THRESHOLD
from claimsieve.streaming.sources import read_batches, write_batch


def _run_complete(aggregated: DataFrame, target: str, checkpoint: str, finish=None) -> None:
    def publish(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish is not None else batch
        write_batch(out, target, batch_id)

    query = (
        aggregated.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def employer_running_totals(claims_stream: DataFrame) -> DataFrame:
    """Streaming aggregate: claims, cost and labelled claims per non-null employer."""
    return (
        claims_stream.where(F.col("employer_id").isNotNull())
        .groupBy("employer_id")
        .agg(
            F.count("*").alias("claim_count"),
            F.coalesce(F.sum(amount_value("claim_amount")), F.lit(0.0)).alias("total_amount"),
            F.count_if(F.col("is_injected_fraud")).alias("labelled_count"),
        )
    )


def weekly_visit_counts(claims_stream: DataFrame, lateness_days: int = 30) -> DataFrame:
    """Streaming aggregate: per Monday-to-Sunday visit week, on-time and late claims.

    A claim is on time when it was reported at most lateness_days after the
    visit. Late rows still count: no watermark drops them, and the state is
    one row per week.
    """
    on_time = F.coalesce(
        F.datediff("report_date", "visit_date") <= F.lit(int(lateness_days)), F.lit(False)
    )
    return (
        claims_stream.where(F.col("visit_date").isNotNull())
        .groupBy(week_start("visit_date").alias("week_start"))
        .agg(
            F.count_if(on_time).alias("on_time_count"),
            F.coalesce(F.sum(F.when(on_time, amount_value("claim_amount"))), F.lit(0.0)).alias(
                "on_time_amount"
            ),
            F.count_if(~on_time).alias("late_count"),
        )
    )


def provider_running_means(claims_stream: DataFrame) -> DataFrame:
    """Streaming aggregate: mean and count of non-null amounts per non-null provider."""
    amount = amount_value("claim_amount")
    return (
        claims_stream.where(F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(F.avg(amount).alias("avg_claim_amount"), F.count(amount).alias("claim_count"))
    )


def run_employer_running_totals(
    spark: SparkSession, claims_stream: DataFrame, target: str, checkpoint: str
) -> DataFrame:
    """Process all arrived claims into the running employer totals at target."""
    aggregated = employer_running_totals(claims_stream)
    _run_complete(aggregated, target, checkpoint)
    return _latest(spark, target, aggregated.schema)


def run_weekly_visit_counts(
    spark: SparkSession, claims_stream: DataFrame, target: str, checkpoint: str,
    lateness_days: int = 30,
) -> DataFrame:
    """Process all arrived claims into the weekly on-time and late counts at target."""
    aggregated = weekly_visit_counts(claims_stream, lateness_days)
    _run_complete(aggregated, target, checkpoint)
    return _latest(spark, target, aggregated.schema)


def run_provider_running_stats(
    spark: SparkSession, claims_stream: DataFrame, target: str, checkpoint: str,
    z_threshold: float = Z_THRESHOLD,
) -> DataFrame:
    """Process all arrived claims into provider statistics with current z-scores at target.

    The state holds each provider's running mean and count; every batch
    re-standardises the current means, so each provider is weighted once.
    """

    def finish(means: DataFrame) -> DataFrame:
        scored = standardise(means, "avg_claim_amount")
        return scored.select(
            "provider_id",
            "avg_claim_amount",
            "claim_count",
            "provider_z_score",
            F.coalesce(F.col("provider_z_score") > F.lit(float(z_threshold)), F.lit(False)).alias(
                "flagged_provider"
            ),
        )

    _run_complete(provider_running_means(claims_stream), target, checkpoint, finish)
    return _latest(spark, target, PROVIDER_STATS_SCHEMA)


PROVIDER_STATS_SCHEMA = T.StructType(
    [
        T.StructField("provider_id", T.StringType()),
        T.StructField("avg_claim_amount", T.DoubleType()),
        T.StructField("claim_count", T.LongType()),
        T.StructField("provider_z_score", T.DoubleType()),
        T.StructField("flagged_provider", T.BooleanType()),
    ]
)


def _latest(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    latest = read_batches(spark, target, latest_only=True, schema=schema)
    return latest.select(*schema.fieldNames())


# DuckDB statements of the final state over a view named claims, used as test oracles.
EMPLOYER_RUNNING_TOTALS_SQL = """
SELECT employer_id, count(*) AS claim_count,
    coalesce(sum(CASE WHEN isnan(claim_amount) THEN NULL ELSE claim_amount END), 0.0) AS total_amount,
    count(*) FILTER (WHERE is_injected_fraud) AS labelled_count
FROM claims WHERE employer_id IS NOT NULL GROUP BY employer_id
"""

WEEKLY_VISIT_COUNTS_SQL = """
WITH c AS (
    SELECT date_trunc('week', visit_date)::DATE AS week_start,
        coalesce(report_date - visit_date <= 30, false) AS on_time,
        CASE WHEN isnan(claim_amount) THEN NULL ELSE claim_amount END AS amt
    FROM claims WHERE visit_date IS NOT NULL
)
SELECT week_start, count(*) FILTER (WHERE on_time) AS on_time_count,
    coalesce(sum(amt) FILTER (WHERE on_time), 0.0) AS on_time_amount,
    count(*) FILTER (WHERE NOT on_time) AS late_count
FROM c GROUP BY week_start
"""
