"""Scoring arriving claims against category fences fixed from earlier history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.functions.joins import BROADCAST_MAX_ROWS, broadcast_if_small
from claimsieve.operators.amount_rule import category_bounds, flag_against_bounds
from claimsieve.schema import CLAIM_COLUMNS, IQR_MULTIPLIER

DEFAULT_CUTOFF = dt.date(2026, 1, 1)


def history_fences(
    history: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Category fences from the claims visited before cutoff."""
    before = history.where(F.col("visit_date") < F.lit(cutoff))
    return category_bounds(before, iqr_multiplier)


def score_against_fences(
    claims_stream: DataFrame,
    fences: DataFrame,
    cutoff: dt.date = DEFAULT_CUTOFF,
    max_broadcast_rows: int | None = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Streaming rows visited on or after cutoff with the fixed fences and the amount flag.

    The fences are a static table joined to every micro-batch; it is
    broadcast behind a size check.
    """
    arriving = claims_stream.where(F.col("visit_date") >= F.lit(cutoff)).select(*CLAIM_COLUMNS)
    fixed = broadcast_if_small(fences, max_broadcast_rows)
    return flag_against_bounds(
        arriving, fixed, order=("lower_bound", "upper_bound"), max_broadcast_rows=None
    )


def run_score_against_fences(
    spark: SparkSession,
    claims_stream: DataFrame,
    fences: DataFrame,
    target: str,
    checkpoint: str,
    cutoff: dt.date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Append scored arriving rows to a Parquet table with exactly-once file commits."""
    scored = score_against_fences(claims_stream, fences, cutoff)
    query = (
        scored.writeStream.outputMode("append")
        .format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(scored.schema).parquet(target)


# DuckDB statement of the scored stream over a view named claims, used as a test oracle.
SCORE_AGAINST_FENCES_SQL = """
WITH h AS (
    SELECT diagnosis_category,
        quantile_cont(CASE WHEN isnan(claim_amount) THEN NULL ELSE claim_amount END, 0.25) AS q1,
        quantile_cont(CASE WHEN isnan(claim_amount) THEN NULL ELSE claim_amount END, 0.75) AS q3
    FROM claims WHERE visit_date < DATE '2026-01-01' AND diagnosis_category IS NOT NULL
    GROUP BY diagnosis_category
),
b AS (SELECT diagnosis_category, q1 - 1.5 * (q3 - q1) AS lb, q3 + 1.5 * (q3 - q1) AS ub FROM h)
SELECT c.*, b.lb AS lower_bound, b.ub AS upper_bound,
    coalesce(CASE WHEN isnan(claim_amount) THEN NULL ELSE claim_amount END > b.ub
        OR CASE WHEN isnan(claim_amount) THEN NULL ELSE claim_amount END < b.lb, false)
        AS flagged_amount
FROM claims c LEFT JOIN b ON c.diagnosis_category = b.diagnosis_category
WHERE c.visit_date >= DATE '2026-01-01'
"""
