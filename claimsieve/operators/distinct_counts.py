"""Distinct patients per provider from mergeable sketches, exact where counts are small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.joins import BROADCAST_MAX_ROWS, broadcast_if_small

# Relative standard deviation of the HyperLogLog++ sketch.
SKETCH_RSD = 0.01
# Providers whose estimate is below this are recounted exactly.
EXACT_BELOW = 1000


def approx_distinct_patients_per_provider(
    claims: DataFrame,
    rsd: float = SKETCH_RSD,
    exact_below: int = EXACT_BELOW,
    max_broadcast_rows: int | None = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """approx_patients per non-null provider: a sketch estimate, exact for small providers.

    The sketch is fixed-size per provider and merged map-side, so a provider
    with a large share of the claims costs no more than any other. Providers
    estimated below exact_below are recounted from their distinct (provider,
    patient) pairs, a table bounded by exact_below per such provider, which
    makes small counts exact.
    """
    rows = claims.where(F.col("provider_id").isNotNull())
    estimate = rows.groupBy("provider_id").agg(
        F.approx_count_distinct("patient_id", rsd).alias("_estimate")
    )
    small = broadcast_if_small(
        estimate.where(F.col("_estimate") < int(exact_below)).select("provider_id"), max_broadcast_rows
    )
    exact = (
        rows.where(F.col("patient_id").isNotNull())
        .join(small, "provider_id", "left_semi")
        .select("provider_id", "patient_id")
        .distinct()
        .groupBy("provider_id")
        .agg(F.count("*").alias("_exact"))
    )
    return estimate.join(exact, "provider_id", "left").select(
        "provider_id",
        F.coalesce(F.col("_exact"), F.col("_estimate")).cast("bigint").alias("approx_patients"),
    )
