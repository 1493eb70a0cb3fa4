"""Provider rule: providers whose mean claim is unusually high.

Each provider's mean amount is standardised against the mean and sample
standard deviation of all provider means, one value per provider whatever its
volume. The test is one-sided: only expensive providers are flagged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.columns import amount_value, month_start
from claimsieve.functions.joins import BROADCAST_MAX_ROWS, broadcast_if_small
from claimsieve.schema import Z_THRESHOLD


def provider_means(
    claims: DataFrame, provider_col: str = "provider_id", amount_col: str = "claim_amount"
) -> DataFrame:
    """Per non-null provider: mean and count of its non-null, non-NaN amounts.

    The aggregate is partial on the map side, so a provider holding a large
    share of the rows costs one partial row per task, not a hot shuffle key.
    """
    amount = amount_value(amount_col)
    return (
        claims.where(F.col(provider_col).isNotNull())
        .groupBy(provider_col)
        .agg(
            F.avg(amount).alias("avg_claim_amount"),
            F.count(amount).alias("claim_count"),
        )
    )


def standardise(means: DataFrame, value_col: str, z_col: str = "provider_z_score") -> DataFrame:
    """Add (value - mean) / sample deviation over all non-null values of value_col.

    The baseline is a one-row aggregate evaluated once as a scalar subquery, so
    no unpartitioned window or cross join is needed however many groups there
    are. The score is NULL when the deviation is zero or undefined.
    """
    baseline = means.agg(
        F.avg(value_col).alias("mu"), F.stddev_samp(value_col).alias("sd")
    )
    mu = baseline.select("mu").scalar()
    sd = baseline.select("sd").scalar()
    return means.withColumn(z_col, F.try_divide(F.col(value_col) - mu, sd))


def standardise_within(
    means: DataFrame,
    group: str,
    value_col: str,
    z_col: str = "provider_z_score",
    max_broadcast_rows: int | None = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """standardise with a baseline of its own for each value of the group column."""
    baselines = means.groupBy(group).agg(
        F.avg(value_col).alias("_mu"), F.stddev_samp(value_col).alias("_sd")
    )
    baselines = broadcast_if_small(baselines, max_broadcast_rows)
    z = F.try_divide(F.col(value_col) - F.col("_mu"), F.col("_sd"))
    return means.join(baselines, group, "left").withColumn(z_col, z).drop("_mu", "_sd")


def provider_stats(
    claims: DataFrame,
    z_threshold: float = Z_THRESHOLD,
    provider_col: str = "provider_id",
    amount_col: str = "claim_amount",
) -> DataFrame:
    """One row per provider: avg_claim_amount, claim_count, provider_z_score, flagged_provider."""
    means = provider_means(claims, provider_col, amount_col)
    scored = standardise(means, "avg_claim_amount")
    return scored.select(
        provider_col,
        "avg_claim_amount",
        "claim_count",
        "provider_z_score",
        F.coalesce(F.col("provider_z_score") > F.lit(float(z_threshold)), F.lit(False)).alias(
            "flagged_provider"
        ),
    )


def flag_provider_outliers(
    claims: DataFrame,
    z_threshold: float = Z_THRESHOLD,
    provider_col: str = "provider_id",
    amount_col: str = "claim_amount",
    max_broadcast_rows: int | None = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Claims with their provider's provider_z_score and flagged_provider appended.

    Rows with a NULL provider, or whose provider has no score, get NULL and
    false. The provider table is broadcast when its size check passes.
    """
    stats = provider_stats(claims, z_threshold, provider_col, amount_col).select(
        F.col(provider_col).alias("_provider"), "provider_z_score", "flagged_provider"
    )
    stats = broadcast_if_small(stats, max_broadcast_rows)
    joined = claims.join(stats, F.col(provider_col) == F.col("_provider"), "left")
    return joined.select(
        *[F.col(c) for c in claims.columns],
        F.col("provider_z_score"),
        F.coalesce(F.col("flagged_provider"), F.lit(False)).alias("flagged_provider"),
    )


def monthly_provider_zscores(
    claims: DataFrame,
    z_threshold: float = Z_THRESHOLD,
    max_broadcast_rows: int | None = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Provider statistics recomputed within each calendar month of visit.

    One row per (visit_month, provider_id). Month baselines come from a small
    per-month aggregate joined back, so each month is scored independently.
    """
    amount = amount_value("claim_amount")
    means = (
        claims.where(F.col("provider_id").isNotNull() & F.col("visit_date").isNotNull())
        .groupBy(month_start("visit_date").alias("visit_month"), "provider_id")
        .agg(
            F.avg(amount).alias("avg_claim_amount"),
            F.count(amount).alias("claim_count"),
        )
    )
    return (
        standardise_within(means, "visit_month", "avg_claim_amount", max_broadcast_rows=max_broadcast_rows)
        .select(
            "visit_month",
            "provider_id",
            "avg_claim_amount",
            "claim_count",
            "provider_z_score",
            F.coalesce(F.col("provider_z_score") > F.lit(float(z_threshold)), F.lit(False)).alias(
                "flagged_provider"
            ),
        )
    )


def robust_provider_outliers(
    claims: DataFrame, z_threshold: float = Z_THRESHOLD, max_rounds: int | None = None
) -> DataFrame:
    """Provider outliers found by removing flagged providers from the baseline round by round.

    Round 1 scores every provider with a mean against all means; providers
    above the threshold leave the baseline. Each later round scores the
    remaining providers against the remaining baseline. It stops when a round
    removes nobody or fewer than two baseline providers remain. The result
    scores every provider against the final baseline, with round_removed
    (NULL if never removed) and flagged_provider = round_removed is not NULL.

    Each round is a small distributed aggregate over the provider table; only
    two numbers per round reach the driver. The provider table is
    checkpointed so the plan does not grow with the number of rounds.
    """
    spark = claims.sparkSession
    means = (
        provider_means(claims)
        .where(F.col("avg_claim_amount").isNotNull())
        .select("provider_id", "avg_claim_amount", F.lit(None).cast("int").alias("round_removed"))
    )
    state = _cut_lineage(spark, means)
    round_no = 0
    while max_rounds is None or round_no < max_rounds:
        baseline = state.where(F.col("round_removed").isNull())
        row = baseline.agg(
            F.count("*").alias("n"),
            F.avg("avg_claim_amount").alias("mu"),
            F.stddev_samp("avg_claim_amount").alias("sd"),
        ).first()
        if row["n"] < 2 or row["sd"] is None or row["sd"] == 0.0:
            break
        round_no += 1
        z = (F.col("avg_claim_amount") - F.lit(row["mu"])) / F.lit(row["sd"])
        newly = F.col("round_removed").isNull() & (z > F.lit(float(z_threshold)))
        removed = state.where(newly).limit(1).count()
        if removed == 0:
            break
        state = _cut_lineage(
            spark,
            state.withColumn(
                "round_removed",
                F.when(newly, F.lit(round_no)).otherwise(F.col("round_removed")),
            ),
        )
    final = state.where(F.col("round_removed").isNull()).agg(
        F.avg("avg_claim_amount").alias("mu"), F.stddev_samp("avg_claim_amount").alias("sd")
    )
    mu = final.select("mu").scalar()
    sd = final.select("sd").scalar()
    return state.select(
        "provider_id",
        "avg_claim_amount",
        F.try_divide(F.col("avg_claim_amount") - mu, sd).alias("provider_z_score"),
        "round_removed",
        F.col("round_removed").isNotNull().alias("flagged_provider"),
    )


def _cut_lineage(spark, df: DataFrame) -> DataFrame:
    """Checkpoint to the session's checkpoint folder, so retries never recompute old rounds."""
    if spark.sparkContext.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            raise ValueError("robust_provider_outliers needs spark.checkpoint.dir to be set")
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return df.checkpoint(eager=True)


# DuckDB statement of provider_stats over a view named claims, used as a test oracle.
PROVIDER_STATS_SQL = """
WITH c AS (
    SELECT provider_id, CASE WHEN isnan(claim_amount) THEN NULL ELSE claim_amount END AS amt
    FROM claims WHERE provider_id IS NOT NULL
),
pm AS (
    SELECT provider_id, avg(amt) AS avg_claim_amount, count(amt) AS claim_count
    FROM c GROUP BY provider_id
),
pb AS (SELECT avg(avg_claim_amount) AS mu, stddev_samp(avg_claim_amount) AS sd FROM pm)
SELECT provider_id, avg_claim_amount, claim_count,
    (avg_claim_amount - mu) / NULLIF(sd, 0) AS provider_z_score,
    coalesce((avg_claim_amount - mu) / NULLIF(sd, 0) > 2.5, false) AS flagged_provider
FROM pm, pb
"""

# DuckDB statement of provider_outlier_flags.
PROVIDER_OUTLIER_FLAGS_SQL = f"""
WITH ps AS ({PROVIDER_STATS_SQL})
SELECT claims.*, ps.provider_z_score, coalesce(ps.flagged_provider, false) AS flagged_provider
FROM claims LEFT JOIN ps ON claims.provider_id = ps.provider_id
"""

# DuckDB statement of monthly_provider_zscores.
MONTHLY_PROVIDER_ZSCORES_SQL = """
WITH c AS (
    SELECT date_trunc('month', visit_date)::DATE AS visit_month, provider_id,
        CASE WHEN isnan(claim_amount) THEN NULL ELSE claim_amount END AS amt
    FROM claims WHERE provider_id IS NOT NULL AND visit_date IS NOT NULL
),
pm AS (
    SELECT visit_month, provider_id, avg(amt) AS avg_claim_amount, count(amt) AS claim_count
    FROM c GROUP BY visit_month, provider_id
),
pb AS (
    SELECT visit_month, avg(avg_claim_amount) AS mu, stddev_samp(avg_claim_amount) AS sd
    FROM pm GROUP BY visit_month
)
SELECT pm.visit_month, provider_id, avg_claim_amount, claim_count,
    (avg_claim_amount - mu) / NULLIF(sd, 0) AS provider_z_score,
    coalesce((avg_claim_amount - mu) / NULLIF(sd, 0) > 2.5, false) AS flagged_provider
FROM pm JOIN pb ON pm.visit_month = pb.visit_month
"""
