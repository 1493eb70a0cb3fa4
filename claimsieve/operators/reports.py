"""Reports over scored claims: the dashboard tables and whole-table summaries.

Filtered reports take the output of filter_claims, so filters never reach
the statistics behind the flags. Whole-table summaries take scored claims.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.functions.columns import amount_value, month_number, month_start, ratio_or_zero, sum_or_zero
from claimsieve.functions.joins import BROADCAST_MAX_ROWS, broadcast_if_small
from claimsieve.functions.quantiles import PERCENTILE_MAX_GROUP, grouped_quantiles, value_counts
from claimsieve.operators.scoring import SCORE_CLAIMS_SQL

FLAGGED_CLAIM_COLUMNS = (
    "claim_id",
    "patient_id",
    "provider_id",
    "employer_id",
    "diagnosis_category",
    "claim_amount",
    "visit_date",
    "flag_reasons",
)


def filter_claims(
    scored: DataFrame, employers: Sequence[str] = (), only_flagged: bool = False
) -> DataFrame:
    """Narrow scored claims by an employer list and by the combined flag, with AND.

    An empty list keeps every row, NULL employers included; a non-empty list
    never matches a NULL employer.
    """
    out = scored
    if employers:
        out = out.where(F.col("employer_id").isin(list(employers)))
    if only_flagged:
        out = out.where(F.col("is_flagged"))
    return out


def employer_options(claims: DataFrame) -> DataFrame:
    """Distinct non-null employers, ascending."""
    return (
        claims.where(F.col("employer_id").isNotNull())
        .select("employer_id")
        .distinct()
        .orderBy("employer_id")
    )


def kpi_summary(filtered: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Headline figures in one row, zeros on empty input; or one row per group of the by columns."""
    amount = amount_value("claim_amount")
    flagged = F.col("is_flagged")
    return filtered.groupBy(*by).agg(
        F.count("*").alias("claim_count"),
        sum_or_zero(amount).alias("total_amount"),
        F.count_if(flagged).alias("flagged_count"),
        F.sum(F.when(flagged, amount)).alias("_flagged_amount"),
    ).select(
        *by,
        "claim_count",
        "total_amount",
        "flagged_count",
        (F.lit(100.0) * ratio_or_zero(F.col("flagged_count"), F.col("claim_count"))).alias(
            "flagged_pct"
        ),
        F.coalesce(F.col("_flagged_amount"), F.lit(0.0)).alias("flagged_amount_total"),
    )


def category_summary(filtered: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Total amount and count of flagged claims per category (and by columns), largest total first."""
    return (
        filtered.where(F.col("diagnosis_category").isNotNull())
        .groupBy(*by, "diagnosis_category")
        .agg(
            sum_or_zero(amount_value("claim_amount")).alias("total_amount"),
            F.count_if(F.col("is_flagged")).alias("flagged"),
        )
        .orderBy(*by, F.desc("total_amount"), F.asc("diagnosis_category"))
    )


def top_providers(filtered: DataFrame, k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """The k providers present with the highest whole-table z-score, ties by provider_id.

    With by columns, the k highest of each of their groups.
    """
    present = (
        filtered.where(F.col("provider_id").isNotNull() & F.col("provider_z_score").isNotNull())
        .groupBy(*by, "provider_id")
        .agg(F.max("provider_z_score").alias("provider_z_score"))
    )
    order = [F.desc("provider_z_score"), F.asc("provider_id")]
    if not by:
        return present.orderBy(*order).limit(int(k))
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return present.select("*", rank.alias("_rank")).where(F.col("_rank") <= int(k)).drop("_rank")


def amount_distribution(
    filtered: DataFrame,
    whisker: float = 1.5,
    max_broadcast_rows: int | None = BROADCAST_MAX_ROWS,
    percentile_max_group: int = PERCENTILE_MAX_GROUP,
    by: Sequence[str] = (),
) -> DataFrame:
    """Box statistics of amounts per (by columns, category, flagged_amount) over the filtered rows.

    Quartiles are exact and interpolated as in the amount rule. Whiskers are
    the most extreme amounts within whisker * IQR of the quartiles. The rows are
    counted once per distinct amount, and everything is taken from these counts.
    """
    amount = amount_value("claim_amount")
    keys = [*by, "diagnosis_category", "flagged_amount"]
    rows = filtered.where(F.col("diagnosis_category").isNotNull()).select(*keys, amount.alias("_amount")).where(
        F.col("_amount").isNotNull()
    )
    counts = value_counts(rows, keys, "_amount")
    quartiles = grouped_quantiles(
        rows, keys, "_amount", [0.25, 0.5, 0.75], ["q1", "median", "q3"], percentile_max_group, max_broadcast_rows, counts
    )
    reach = F.lit(float(whisker)) * (F.col("q3") - F.col("q1"))
    return (
        counts.join(quartiles, keys)
        .groupBy(*keys, "q1", "median", "q3")
        .agg(
            F.sum("_count").alias("n"),
            F.min("_amount").alias("min"),
            F.max("_amount").alias("max"),
            F.min(F.when(F.col("_amount") >= F.col("q1") - reach, F.col("_amount"))).alias("whisker_low"),
            F.max(F.when(F.col("_amount") <= F.col("q3") + reach, F.col("_amount"))).alias("whisker_high"),
        )
        .select(*keys, "n", "min", "q1", "median", "q3", "max", "whisker_low", "whisker_high")
    )


def flagged_claims(filtered: DataFrame) -> DataFrame:
    """Audit list of flagged claims with reasons, largest amount first, NULL amounts last."""
    return (
        filtered.where(F.col("is_flagged"))
        .select(*FLAGGED_CLAIM_COLUMNS)
        .orderBy(
            F.desc_nulls_last("claim_amount"),
            F.asc("claim_id"),
            *[F.asc_nulls_first(c) for c in FLAGGED_CLAIM_COLUMNS[1:] if c != "claim_amount"],
        )
    )


def flag_reason_counts(scored: DataFrame) -> DataFrame:
    """Claims, amount and labelled claims per combination of reasons, '-' included."""
    return scored.groupBy("flag_reasons").agg(
        F.count("*").alias("claim_count"),
        sum_or_zero(amount_value("claim_amount")).alias("total_amount"),
        F.count_if(F.col("is_injected_fraud")).alias("labelled_count"),
    )


def employer_claim_summary(scored: DataFrame) -> DataFrame:
    """Per employer: claims, cost, flagged claims, flagged share and flagged cost."""
    amount = amount_value("claim_amount")
    return (
        scored.where(F.col("employer_id").isNotNull())
        .groupBy("employer_id")
        .agg(
            F.count("*").alias("claim_count"),
            sum_or_zero(amount).alias("total_amount"),
            F.count_if(F.col("is_flagged")).alias("flagged_count"),
            sum_or_zero(F.when(F.col("is_flagged"), amount)).alias("flagged_amount"),
        )
        .select(
            "employer_id",
            "claim_count",
            "total_amount",
            "flagged_count",
            (F.lit(100.0) * ratio_or_zero(F.col("flagged_count"), F.col("claim_count"))).alias(
                "flagged_pct"
            ),
            "flagged_amount",
        )
    )


def monthly_claim_trend(scored: DataFrame) -> DataFrame:
    """Claims, cost and flags per calendar month of visit; undated rows left out."""
    amount = amount_value("claim_amount")
    return (
        scored.where(F.col("visit_date").isNotNull())
        .groupBy(month_start("visit_date").alias("visit_month"))
        .agg(
            F.count("*").alias("claim_count"),
            sum_or_zero(amount).alias("total_amount"),
            F.count_if(F.col("is_flagged")).alias("flagged_count"),
            sum_or_zero(F.when(F.col("is_flagged"), amount)).alias("flagged_amount"),
        )
    )


def provider_claim_summary(scored: DataFrame) -> DataFrame:
    """Per provider: claims, distinct patients, cost, z-score, flag and flagged claims."""
    return (
        scored.where(F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(
            F.count("*").alias("claim_count"),
            F.count_distinct("patient_id").alias("distinct_patients"),
            sum_or_zero(amount_value("claim_amount")).alias("total_amount"),
            F.max("provider_z_score").alias("provider_z_score"),
            F.bool_or("flagged_provider").alias("flagged_provider"),
            F.count_if(F.col("is_flagged")).alias("flagged_claims"),
        )
    )


def report_lag_triangle(claims: DataFrame) -> DataFrame:
    """Development triangle: claims and amount by visit month and reporting delay in months.

    cumulative_count runs over the delays of each visit month, a window over
    one row per (month, delay), which stays small however many claims there are.
    """
    dated = claims.where(F.col("visit_date").isNotNull() & F.col("report_date").isNotNull())
    cells = dated.groupBy(
        month_start("visit_date").alias("visit_month"),
        (month_number("report_date") - month_number("visit_date")).cast("int").alias("lag_months"),
    ).agg(
        F.count("*").alias("claim_count"),
        sum_or_zero(amount_value("claim_amount")).alias("total_amount"),
    )
    w = (
        Window.partitionBy("visit_month")
        .orderBy("lag_months")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return cells.select(
        "visit_month",
        "lag_months",
        "claim_count",
        "total_amount",
        F.sum("claim_count").over(w).cast("bigint").alias("cumulative_count"),
    )


def category_cost_drift(
    claims: DataFrame, costs: DataFrame, max_broadcast_rows: int | None = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Observed amounts per profiled category against the category's cost profile.

    Categories match only when exactly equal. One row per profile row.
    """
    amount = amount_value("claim_amount")
    observed = (
        claims.where(F.col("diagnosis_category").isNotNull())
        .select("diagnosis_category", amount.alias("_amount"))
        .where(F.col("_amount").isNotNull())
        .join(
            broadcast_if_small(costs.select("diagnosis_category").distinct(), max_broadcast_rows),
            "diagnosis_category",
            "left_semi",
        )
        .groupBy("diagnosis_category")
        .agg(
            F.count("*").alias("claim_count"),
            F.avg("_amount").alias("observed_mean"),
            F.stddev_samp("_amount").alias("observed_std"),
        )
    )
    return costs.join(observed, "diagnosis_category", "left").select(
        "diagnosis_category",
        "mean_cost",
        "std_cost",
        F.coalesce(F.col("claim_count"), F.lit(0)).cast("bigint").alias("claim_count"),
        "observed_mean",
        "observed_std",
        F.try_divide(F.col("observed_mean"), F.col("mean_cost")).alias("mean_ratio"),
    )


# DuckDB statements of the reports over a view named claims, used as test oracles.
# They report over the unfiltered scored table.
_AMT = "CASE WHEN isnan(claim_amount) THEN NULL ELSE claim_amount END"

FILTER_CLAIMS_SQL = SCORE_CLAIMS_SQL

EMPLOYER_OPTIONS_SQL = """
SELECT DISTINCT employer_id FROM claims WHERE employer_id IS NOT NULL ORDER BY employer_id
"""

KPI_SUMMARY_SQL = f"""
WITH s AS ({SCORE_CLAIMS_SQL})
SELECT count(*) AS claim_count,
    coalesce(sum({_AMT}), 0.0) AS total_amount,
    count(*) FILTER (WHERE is_flagged) AS flagged_count,
    CASE WHEN count(*) = 0 THEN 0.0
        ELSE 100.0 * (count(*) FILTER (WHERE is_flagged)) / count(*) END AS flagged_pct,
    coalesce(sum({_AMT}) FILTER (WHERE is_flagged), 0.0) AS flagged_amount_total
FROM s
"""

CATEGORY_SUMMARY_SQL = f"""
WITH s AS ({SCORE_CLAIMS_SQL})
SELECT diagnosis_category, coalesce(sum({_AMT}), 0.0) AS total_amount,
    count(*) FILTER (WHERE is_flagged) AS flagged
FROM s WHERE diagnosis_category IS NOT NULL
GROUP BY diagnosis_category ORDER BY total_amount DESC, diagnosis_category
"""

TOP_PROVIDERS_SQL = f"""
WITH s AS ({SCORE_CLAIMS_SQL})
SELECT provider_id, max(provider_z_score) AS provider_z_score
FROM s WHERE provider_id IS NOT NULL AND provider_z_score IS NOT NULL
GROUP BY provider_id ORDER BY provider_z_score DESC, provider_id LIMIT 10
"""

AMOUNT_DISTRIBUTION_SQL = f"""
WITH s AS ({SCORE_CLAIMS_SQL}),
r AS (
    SELECT diagnosis_category, flagged_amount, {_AMT} AS a FROM s
    WHERE diagnosis_category IS NOT NULL AND {_AMT} IS NOT NULL
),
g AS (
    SELECT diagnosis_category, flagged_amount, count(*) AS n, min(a) AS min,
        quantile_cont(a, 0.25) AS q1, quantile_cont(a, 0.5) AS median,
        quantile_cont(a, 0.75) AS q3, max(a) AS max
    FROM r GROUP BY diagnosis_category, flagged_amount
)
SELECT g.diagnosis_category, g.flagged_amount, n, min, q1, median, q3, max,
    min(a) FILTER (WHERE a >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
    max(a) FILTER (WHERE a <= q3 + 1.5 * (q3 - q1)) AS whisker_high
FROM g JOIN r ON g.diagnosis_category = r.diagnosis_category
    AND g.flagged_amount = r.flagged_amount
GROUP BY ALL
"""

FLAGGED_CLAIMS_SQL = f"""
WITH s AS ({SCORE_CLAIMS_SQL})
SELECT claim_id, patient_id, provider_id, employer_id, diagnosis_category, claim_amount,
    visit_date, flag_reasons
FROM s WHERE is_flagged
ORDER BY claim_amount DESC NULLS LAST, claim_id
"""

FLAG_REASON_COUNTS_SQL = f"""
WITH s AS ({SCORE_CLAIMS_SQL})
SELECT flag_reasons, count(*) AS claim_count, coalesce(sum({_AMT}), 0.0) AS total_amount,
    count(*) FILTER (WHERE is_injected_fraud) AS labelled_count
FROM s GROUP BY flag_reasons
"""

EMPLOYER_CLAIM_SUMMARY_SQL = f"""
WITH s AS ({SCORE_CLAIMS_SQL})
SELECT employer_id, count(*) AS claim_count, coalesce(sum({_AMT}), 0.0) AS total_amount,
    count(*) FILTER (WHERE is_flagged) AS flagged_count,
    100.0 * (count(*) FILTER (WHERE is_flagged)) / count(*) AS flagged_pct,
    coalesce(sum({_AMT}) FILTER (WHERE is_flagged), 0.0) AS flagged_amount
FROM s WHERE employer_id IS NOT NULL GROUP BY employer_id
"""

MONTHLY_CLAIM_TREND_SQL = f"""
WITH s AS ({SCORE_CLAIMS_SQL})
SELECT date_trunc('month', visit_date)::DATE AS visit_month, count(*) AS claim_count,
    coalesce(sum({_AMT}), 0.0) AS total_amount,
    count(*) FILTER (WHERE is_flagged) AS flagged_count,
    coalesce(sum({_AMT}) FILTER (WHERE is_flagged), 0.0) AS flagged_amount
FROM s WHERE visit_date IS NOT NULL GROUP BY 1
"""

PROVIDER_CLAIM_SUMMARY_SQL = f"""
WITH s AS ({SCORE_CLAIMS_SQL})
SELECT provider_id, count(*) AS claim_count, count(DISTINCT patient_id) AS distinct_patients,
    coalesce(sum({_AMT}), 0.0) AS total_amount, max(provider_z_score) AS provider_z_score,
    bool_or(flagged_provider) AS flagged_provider,
    count(*) FILTER (WHERE is_flagged) AS flagged_claims
FROM s WHERE provider_id IS NOT NULL GROUP BY provider_id
"""

REPORT_LAG_TRIANGLE_SQL = f"""
WITH cells AS (
    SELECT date_trunc('month', visit_date)::DATE AS visit_month,
        CAST((year(report_date) * 12 + month(report_date))
            - (year(visit_date) * 12 + month(visit_date)) AS INTEGER) AS lag_months,
        count(*) AS claim_count, coalesce(sum({_AMT}), 0.0) AS total_amount
    FROM claims WHERE visit_date IS NOT NULL AND report_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, CAST(sum(claim_count) OVER (PARTITION BY visit_month ORDER BY lag_months
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_count
FROM cells
"""

CATEGORY_COST_DRIFT_SQL = f"""
WITH o AS (
    SELECT diagnosis_category, count(*) AS claim_count, avg(a) AS observed_mean,
        stddev_samp(a) AS observed_std
    FROM (SELECT diagnosis_category, {_AMT} AS a FROM claims) WHERE a IS NOT NULL
    GROUP BY diagnosis_category
)
SELECT d.diagnosis_category, d.mean_cost, d.std_cost, coalesce(o.claim_count, 0) AS claim_count,
    o.observed_mean, o.observed_std, o.observed_mean / d.mean_cost AS mean_ratio
FROM diagnosis_costs d LEFT JOIN o ON d.diagnosis_category = o.diagnosis_category
"""
