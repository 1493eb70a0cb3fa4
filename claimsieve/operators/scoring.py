"""Scoring: all three rules on every claim, the combined flag and its reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.columns import amount_value
from claimsieve.functions.joins import BROADCAST_MAX_ROWS, broadcast_if_small, spread_nulls
from claimsieve.operators.amount_rule import category_bounds
from claimsieve.operators.frequency_rule import frequent_patients, shortest_visit_spans
from claimsieve.operators.provider_rule import provider_stats
from claimsieve.schema import (
    AMOUNT_REASON,
    FREQUENCY_REASON,
    IQR_MULTIPLIER,
    MIN_CLAIMS,
    NO_REASON,
    PROVIDER_REASON,
    REASON_SEPARATOR,
    SCORE_COLUMNS,
    WINDOW_DAYS,
    Z_THRESHOLD,
)


def unscored(claims: DataFrame) -> DataFrame:
    """The input without any score columns it already carries."""
    return claims.drop(*[c for c in SCORE_COLUMNS if c in claims.columns])


def score_claims(
    claims: DataFrame,
    z_threshold: float = Z_THRESHOLD,
    iqr_multiplier: float = IQR_MULTIPLIER,
    window_days: int = WINDOW_DAYS,
    min_claims: int = MIN_CLAIMS,
    labels: tuple[str, str, str] = (PROVIDER_REASON, AMOUNT_REASON, FREQUENCY_REASON),
    max_broadcast_rows: int | None = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Every claims row with the eight score columns appended.

    The statistics of each rule are computed from the whole input and never
    from another rule's output, so the three small statistics tables each
    read the claims once and join back to the main path. Scoring a scored
    table replaces its score columns, so scoring is idempotent.
    """
    bursts = frequent_patients(claims, window_days, min_claims)
    return _score(claims, z_threshold, iqr_multiplier, bursts, labels, max_broadcast_rows)


def _score(
    claims: DataFrame,
    z_threshold: float,
    iqr_multiplier: float,
    bursts: DataFrame,
    labels: tuple[str, str, str],
    max_broadcast_rows: int | None,
) -> DataFrame:
    """Score with a given table of bursting patients; its columns other than patient_id come last."""
    base = unscored(claims)
    measured = [c for c in bursts.columns if c != "patient_id"]
    providers = broadcast_if_small(
        provider_stats(base, z_threshold).select(
            F.col("provider_id").alias("_provider"), "provider_z_score", "flagged_provider"
        ),
        max_broadcast_rows,
    )
    fences = broadcast_if_small(
        category_bounds(base, iqr_multiplier).select(
            F.col("diagnosis_category").alias("_category"), "upper_bound", "lower_bound"
        ),
        max_broadcast_rows,
    )
    bursts = broadcast_if_small(
        bursts.select(F.col("patient_id").alias("_burst_patient"), *measured), max_broadcast_rows
    )
    amount = amount_value("claim_amount")
    outside = (amount > F.col("upper_bound")) | (amount < F.col("lower_bound"))
    # The table of patients can be too large to broadcast. The other flags are set before its
    # join, which then need not move the fences and providers that only they depend on.
    ruled = (
        base.join(providers, F.col("provider_id") == F.col("_provider"), "left")
        .join(fences, F.col("diagnosis_category") == F.col("_category"), "left")
        .select(
            *[F.col(c) for c in base.columns],
            F.col("provider_z_score"),
            F.coalesce(F.col("flagged_provider"), F.lit(False)).alias("flagged_provider"),
            F.col("upper_bound"),
            F.col("lower_bound"),
            F.coalesce(outside, F.lit(False)).alias("flagged_amount"),
            spread_nulls("patient_id", "provider_id", "claim_amount").alias("_patient"),
        )
    )
    with_flags = ruled.join(bursts, F.col("_patient") == F.col("_burst_patient"), "left").select(
        *[c for c in ruled.columns if c != "_patient"],
        F.col("_burst_patient").isNotNull().alias("flagged_frequency"),
        *measured,
    )
    return with_flags.select(
        *[c for c in with_flags.columns if c not in measured],
        reasons(labels).alias("flag_reasons"),
        (F.col("flagged_provider") | F.col("flagged_amount") | F.col("flagged_frequency")).alias(
            "is_flagged"
        ),
        *measured,
    )


def reasons(labels: tuple[str, str, str] = (PROVIDER_REASON, AMOUNT_REASON, FREQUENCY_REASON)):
    """The reasons that apply, in rule order, joined by '; ', or '-' when none does."""
    provider, amount, frequency = labels
    listed = F.concat_ws(
        REASON_SEPARATOR,
        F.when(F.col("flagged_provider"), F.lit(provider)),
        F.when(F.col("flagged_amount"), F.lit(amount)),
        F.when(F.col("flagged_frequency"), F.lit(frequency)),
    )
    any_flag = F.col("flagged_provider") | F.col("flagged_amount") | F.col("flagged_frequency")
    return F.when(any_flag, listed).otherwise(F.lit(NO_REASON))


def claim_flag_explanations(
    claims: DataFrame,
    z_threshold: float = Z_THRESHOLD,
    iqr_multiplier: float = IQR_MULTIPLIER,
    window_days: int = WINDOW_DAYS,
    min_claims: int = MIN_CLAIMS,
    max_broadcast_rows: int | None = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """One row per scored claim and rule that fired, with the measured value and its threshold.

    provider: the provider's z-score against z_threshold. amount: the amount
    against the fence it crossed. frequency: the fewest days spanned by any
    min_claims consecutive visits of the patient, against window_days.
    """
    spans = shortest_visit_spans(claims, window_days, min_claims).withColumnRenamed("shortest_span_days", "_span_days")
    labels = (PROVIDER_REASON, AMOUNT_REASON, FREQUENCY_REASON)
    scored = _score(claims, z_threshold, iqr_multiplier, spans, labels, max_broadcast_rows)
    amount = amount_value("claim_amount")
    fired = F.array(
        F.when(
            F.col("flagged_provider"),
            F.struct(
                F.lit("provider").alias("rule"),
                F.col("provider_z_score").alias("observed"),
                F.lit(float(z_threshold)).alias("threshold"),
            ),
        ),
        F.when(
            F.col("flagged_amount"),
            F.struct(
                F.lit("amount").alias("rule"),
                amount.alias("observed"),
                F.when(amount > F.col("upper_bound"), F.col("upper_bound"))
                .otherwise(F.col("lower_bound"))
                .alias("threshold"),
            ),
        ),
        F.when(
            F.col("flagged_frequency"),
            F.struct(
                F.lit("frequency").alias("rule"),
                F.col("_span_days").cast("double").alias("observed"),
                F.lit(float(window_days)).alias("threshold"),
            ),
        ),
    )
    return scored.where(F.col("is_flagged")).select(
        "claim_id", F.inline(F.filter(fired, lambda x: x.isNotNull()))
    ).select("claim_id", "rule", "observed", "threshold")


# DuckDB statement of score_claims over a view named claims, used as a test oracle.
# The frequency rule is stated as a count over a 30-day range frame of raw rows.
SCORE_CLAIMS_SQL = """
WITH c AS (
    SELECT *, CASE WHEN isnan(claim_amount) THEN NULL ELSE claim_amount END AS amt FROM claims
),
pm AS (SELECT provider_id, avg(amt) AS m FROM c WHERE provider_id IS NOT NULL GROUP BY provider_id),
pb AS (SELECT avg(m) AS mu, stddev_samp(m) AS sd FROM pm),
pz AS (SELECT provider_id, (m - mu) / NULLIF(sd, 0) AS z FROM pm, pb),
cq AS (
    SELECT diagnosis_category, quantile_cont(amt, 0.25) AS q1, quantile_cont(amt, 0.75) AS q3
    FROM c WHERE diagnosis_category IS NOT NULL GROUP BY diagnosis_category
),
fe AS (SELECT diagnosis_category, q1 - 1.5 * (q3 - q1) AS lb, q3 + 1.5 * (q3 - q1) AS ub FROM cq),
fw AS (
    SELECT patient_id, count(*) OVER (
        PARTITION BY patient_id ORDER BY visit_date
        RANGE BETWEEN CURRENT ROW AND INTERVAL 30 DAY FOLLOWING) AS n
    FROM c WHERE patient_id IS NOT NULL AND visit_date IS NOT NULL
),
fp AS (SELECT DISTINCT patient_id FROM fw WHERE n >= 4),
f AS (
    SELECT c.claim_id, c.patient_id, c.employer_id, c.provider_id, c.age, c.gender,
        c.diagnosis_category, c.claim_amount, c.visit_date, c.report_date, c.is_injected_fraud,
        pz.z AS provider_z_score,
        coalesce(pz.z > 2.5, false) AS flagged_provider,
        fe.ub AS upper_bound,
        fe.lb AS lower_bound,
        coalesce(c.amt > fe.ub OR c.amt < fe.lb, false) AS flagged_amount,
        fp.patient_id IS NOT NULL AS flagged_frequency
    FROM c
    LEFT JOIN pz ON c.provider_id = pz.provider_id
    LEFT JOIN fe ON c.diagnosis_category = fe.diagnosis_category
    LEFT JOIN fp ON c.patient_id = fp.patient_id
)
SELECT *,
    CASE WHEN flagged_provider OR flagged_amount OR flagged_frequency THEN concat_ws('; ',
        CASE WHEN flagged_provider THEN 'provider outlier' END,
        CASE WHEN flagged_amount THEN 'amount outlier' END,
        CASE WHEN flagged_frequency THEN 'frequency outlier' END) ELSE '-' END AS flag_reasons,
    flagged_provider OR flagged_amount OR flagged_frequency AS is_flagged
FROM f
"""

# DuckDB statement of claim_flag_explanations: the shortest span of four consecutive
# visits is taken from a row-level LAG over each patient's sorted visits.
CLAIM_FLAG_EXPLANATIONS_SQL = f"""
WITH s AS ({SCORE_CLAIMS_SQL}),
spans AS (
    SELECT patient_id, min(span) AS span FROM (
        SELECT patient_id,
            visit_date - lag(visit_date, 3) OVER (PARTITION BY patient_id ORDER BY visit_date) AS span
        FROM claims WHERE patient_id IS NOT NULL AND visit_date IS NOT NULL
    ) GROUP BY patient_id
)
SELECT claim_id, 'provider' AS rule, provider_z_score AS observed, 2.5 AS threshold
FROM s WHERE flagged_provider
UNION ALL
SELECT claim_id, 'amount', claim_amount,
    CASE WHEN claim_amount > upper_bound THEN upper_bound ELSE lower_bound END
FROM s WHERE flagged_amount
UNION ALL
SELECT s.claim_id, 'frequency', CAST(spans.span AS DOUBLE), 30.0
FROM s JOIN spans ON s.patient_id = spans.patient_id WHERE flagged_frequency
"""
