"""Measuring the rules against the planted label."""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.columns import amount_value, month_start, ratio_or_zero, sum_or_zero
from claimsieve.functions.joins import BROADCAST_MAX_ROWS, broadcast_if_small, keep, spread_nulls
from claimsieve.operators.amount_rule import amount_counts, category_bounds
from claimsieve.operators.frequency_rule import burst_known_dates, daily_visits, visit_windows
from claimsieve.operators.provider_rule import provider_stats, standardise_within
from claimsieve.operators.sampling import sample_exact
from claimsieve.operators.scoring import SCORE_CLAIMS_SQL, unscored
from claimsieve.schema import CLAIM_COLUMNS, IQR_MULTIPLIER, MIN_CLAIMS, WINDOW_DAYS, Z_THRESHOLD

LABEL = "is_injected_fraud"


def _confusion(flag: Column, label: Column) -> list[Column]:
    return [
        F.count_if(flag & label).alias("tp"),
        F.count_if(flag & ~label).alias("fp"),
        F.count_if(~flag & label).alias("fn"),
    ]


def _with_ratios(df: DataFrame, *keys: str) -> DataFrame:
    return df.select(
        *keys,
        "tp",
        "fp",
        "fn",
        ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
    )


def evaluate_flags(scored: DataFrame, flag: str = "is_flagged", label: str = LABEL) -> DataFrame:
    """One row: tp, fp, fn, precision and recall of a flag against the label."""
    return _with_ratios(scored.agg(*_confusion(F.col(flag), F.col(label))))


def label_summary(claims: DataFrame, label: str = LABEL) -> DataFrame:
    """One row: claims, labelled claims and the labelled share on a 0-100 scale."""
    return claims.agg(
        F.count("*").alias("claim_count"), F.count_if(F.col(label)).alias("injected_count")
    ).select(
        "claim_count",
        "injected_count",
        (F.lit(100.0) * ratio_or_zero(F.col("injected_count"), F.col("claim_count"))).alias(
            "injected_pct"
        ),
    )


RULE_FLAGS = (
    ("provider", "flagged_provider"),
    ("amount", "flagged_amount"),
    ("frequency", "flagged_frequency"),
    ("any", "is_flagged"),
)


def evaluate_rules_separately(scored: DataFrame, label: str = LABEL) -> DataFrame:
    """One row per rule and for their combination, all counted in a single pass."""
    lab = F.col(label)
    aggs = []
    for name, flag in RULE_FLAGS:
        f = F.col(flag)
        aggs += [
            F.count_if(f & lab).alias(f"{name}_tp"),
            F.count_if(f & ~lab).alias(f"{name}_fp"),
            F.count_if(~f & lab).alias(f"{name}_fn"),
        ]
    counts = scored.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("rule"),
                F.col(f"{name}_tp").alias("tp"),
                F.col(f"{name}_fp").alias("fp"),
                F.col(f"{name}_fn").alias("fn"),
            )
            for name, _ in RULE_FLAGS
        ]
    )
    return _with_ratios(counts.select(F.inline(rows)), "rule")


def rule_overlap_matrix(scored: DataFrame, label: str = LABEL) -> DataFrame:
    """Claims and amount per combination of the three rule flags and the label."""
    return scored.groupBy("flagged_provider", "flagged_amount", "flagged_frequency", label).agg(
        F.count("*").alias("claim_count"),
        sum_or_zero(amount_value("claim_amount")).alias("total_amount"),
    )


def evaluate_by_employer(scored: DataFrame, label: str = LABEL) -> DataFrame:
    """tp, fp, fn, precision and recall of the combined flag per non-null employer."""
    counts = (
        scored.where(F.col("employer_id").isNotNull())
        .groupBy("employer_id")
        .agg(*_confusion(F.col("is_flagged"), F.col(label)))
    )
    return _with_ratios(counts, "employer_id")


def threshold_sweep_evaluation(
    claims: DataFrame,
    z_thresholds: Sequence[float] = (2.0, 2.5, 3.0),
    iqr_multipliers: Sequence[float] = (1.5, 2.0, 3.0),
    min_claims_list: Sequence[int] = (3, 4, 5),
    window_days: int = WINDOW_DAYS,
    label: str = LABEL,
    max_broadcast_rows: int | None = BROADCAST_MAX_ROWS,
    counted: Column | None = None,
) -> DataFrame:
    """Flagged count and tp, fp, fn, precision, recall for every combination of thresholds.

    All claims enter the statistics; with counted, only rows that meet it are counted.

    A rule's statistics do not depend on its threshold: the provider z-score,
    the category quartiles and each patient's densest window are computed
    once, and the sweep reads the claims as often as a single scoring. Patients
    whose densest window passes no threshold are left out of the join.
    """
    if any(int(m) < 1 for m in min_claims_list):
        raise ValueError("min_claims must be at least 1")
    base = unscored(claims)
    measured = base if counted is None else base.where(counted)
    providers = broadcast_if_small(
        provider_stats(base).select(F.col("provider_id").alias("_provider"), "provider_z_score"),
        max_broadcast_rows,
    )
    quartiles = broadcast_if_small(
        category_bounds(base).select(F.col("diagnosis_category").alias("_category"), "q1", "q3"),
        max_broadcast_rows,
    )
    densest = broadcast_if_small(
        visit_windows(daily_visits(base), window_days)
        .groupBy("patient_id")
        .agg(F.max("in_window").alias("_densest"))
        .where(F.col("_densest") >= min(int(m) for m in min_claims_list))
        .select(F.col("patient_id").alias("_patient"), "_densest"),
        max_broadcast_rows,
    )
    measured = (
        measured.join(providers, F.col("provider_id") == F.col("_provider"), "left")
        .join(quartiles, F.col("diagnosis_category") == F.col("_category"), "left")
        .join(densest, spread_nulls("patient_id", "provider_id", "claim_amount") == F.col("_patient"), "left")
        .select(
            "provider_z_score", "q1", "q3", "_densest",
            amount_value("claim_amount").alias("_amount"), F.col(label).alias("_label"),
        )
    )

    # Each rule's flag is monotone in its threshold, so a row is summarised by how many
    # of the sorted thresholds it passes; rows are then counted per (levels, label),
    # a table of at most (len + 1)^3 * 2 cells, and every combination reads from it.
    zs = sorted(set(float(z) for z in z_thresholds))
    ks = sorted(set(float(k) for k in iqr_multipliers))
    ms = sorted(set(int(m) for m in min_claims_list))
    iqr = F.col("q3") - F.col("q1")

    def level(conditions: list[Column]) -> Column:
        return sum((F.coalesce(c, F.lit(False)).cast("int") for c in conditions), F.lit(0))

    z_level = level([F.col("provider_z_score") > F.lit(z) for z in zs])
    a_level = level(
        [
            (F.col("_amount") > F.col("q3") + F.lit(k) * iqr)
            | (F.col("_amount") < F.col("q1") - F.lit(k) * iqr)
            for k in ks
        ]
    )
    f_level = level([F.col("_densest") >= F.lit(m) for m in ms])
    cells = measured.groupBy(
        z_level.alias("_zl"), a_level.alias("_al"), f_level.alias("_fl"), F.col("_label")
    ).agg(F.count("*").alias("_rows"))

    grid = list(itertools.product(z_thresholds, iqr_multipliers, min_claims_list))
    aggs = [F.sum(F.when(F.col("_label"), F.col("_rows")).otherwise(0)).alias("_labelled")]
    for i, (z, k, m) in enumerate(grid):
        # Passing threshold number j (1-based, ascending) means a level of at least j.
        flag = (
            (F.col("_zl") >= zs.index(float(z)) + 1)
            | (F.col("_al") >= ks.index(float(k)) + 1)
            | (F.col("_fl") >= ms.index(int(m)) + 1)
        )
        aggs += [
            F.sum(F.when(flag, F.col("_rows")).otherwise(0)).alias(f"_flagged_{i}"),
            F.sum(F.when(flag & F.col("_label"), F.col("_rows")).otherwise(0)).alias(f"_tp_{i}"),
        ]
    counts = cells.agg(*aggs).na.fill(0)  # sums over no rows are NULL
    rows = F.array(
        *[
            F.struct(
                F.lit(float(z)).alias("z_threshold"),
                F.lit(float(k)).alias("iqr_multiplier"),
                F.lit(int(m)).alias("min_claims"),
                F.col(f"_flagged_{i}").cast("bigint").alias("flagged_count"),
                F.col(f"_tp_{i}").cast("bigint").alias("tp"),
                (F.col(f"_flagged_{i}") - F.col(f"_tp_{i}")).cast("bigint").alias("fp"),
                (F.col("_labelled") - F.col(f"_tp_{i}")).cast("bigint").alias("fn"),
            )
            for i, (z, k, m) in enumerate(grid)
        ]
    )
    return _with_ratios(
        counts.select(F.inline(rows)), "z_threshold", "iqr_multiplier", "min_claims", "flagged_count"
    )


def tune_rule_thresholds(
    claims: DataFrame,
    cutoff: dt.date = dt.date(2026, 1, 1),
    z_thresholds: Sequence[float] = (2.0, 2.5, 3.0),
    iqr_multipliers: Sequence[float] = (1.5, 2.0, 3.0),
    min_claims_list: Sequence[int] = (3, 4, 5),
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Two rows, chosen and default: thresholds, their F1 on earlier claims, and how they do on later ones.

    The thresholds chosen are those with the highest F1 on the claims reported
    before cutoff, scored alone; on a tie the strictest ones. The measures
    cover the claims reported from cutoff on, scored together with the earlier
    ones. Claims without a report date take no part. Each of the two parts is
    scored once for all combinations.
    """
    default = {"z_threshold": Z_THRESHOLD, "iqr_multiplier": IQR_MULTIPLIER, "min_claims": MIN_CLAIMS}
    lists = dict(zip(default, (z_thresholds, iqr_multipliers, min_claims_list)))
    grid = [sorted({*values, default[name]}) for name, values in lists.items()]
    known = claims.where(F.col("report_date").isNotNull())
    later = F.col("report_date") >= F.lit(cutoff)
    f1 = ratio_or_zero(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))
    history = threshold_sweep_evaluation(known.where(~later), *grid, window_days).select(*default, f1.alias("history_f1"))
    listed, usual = F.lit(True), F.lit(True)
    for name, value in default.items():
        listed, usual = listed & F.col(name).isin(*lists[name]), usual & (F.col(name) == F.lit(value))
    best = history.where(listed).orderBy(F.desc("history_f1"), *map(F.desc, default)).limit(1)
    settings = best.select(F.lit("chosen").alias("setting"), "*").unionByName(
        history.where(usual).select(F.lit("default").alias("setting"), "*")
    )
    tested = threshold_sweep_evaluation(known, *grid, window_days, counted=later).drop("flagged_count")
    return settings.join(tested, list(default)).select(
        "setting", *default, "history_f1", "tp", "fp", "fn", "precision", "recall"
    )


def estimate_flag_quality_by_audit(scored: DataFrame, n: int = 2_000, seed: int = 42, finding: str = LABEL) -> DataFrame:
    """One row: precision and recall of the combined flag, estimated from an audit of random claims.

    n flagged and n unflagged claims are drawn, or all where there are fewer.
    The finding is read for drawn claims only. What share of the unflagged
    claims turns out to be fraud tells how much fraud the flags miss. The scored
    table is read several times, so pass a stored one.
    """
    rows = scored.select(*CLAIM_COLUMNS, "is_flagged")  # statistics may differ in their last digits between runs
    flag = F.col("is_flagged")
    audited = [sample_exact(rows.where(part), n=n, seed=seed) for part in (flag, ~flag)]
    tally = rows.select(flag, F.lit(False).alias("_drawn"), F.lit(False).alias("_fraud"))
    for drawn in audited:
        tally = tally.union(drawn.select(flag, F.lit(True), F.col(finding)))
    drawn, fraud = F.col("_drawn"), F.col("_fraud")
    counts = tally.agg(*[
        F.count_if(part & condition).alias(f"{name}_{what}")
        for name, part in (("flagged", flag), ("unflagged", ~flag))
        for what, condition in (("count", ~drawn), ("audited", drawn), ("fraud", drawn & fraud))
    ])
    precision = ratio_or_zero(F.col("flagged_fraud"), F.col("flagged_audited"))
    found = F.col("flagged_count") * precision
    missed = F.col("unflagged_count") * ratio_or_zero(F.col("unflagged_fraud"), F.col("unflagged_audited"))
    return counts.select("*", precision.alias("precision"), ratio_or_zero(found, found + missed).alias("recall"))


def monthly_screening_backtest(
    claims: DataFrame,
    z_threshold: float = Z_THRESHOLD,
    iqr_multiplier: float = IQR_MULTIPLIER,
    window_days: int = WINDOW_DAYS,
    min_claims: int = MIN_CLAIMS,
    label: str = LABEL,
) -> DataFrame:
    """Per month of report: how well scoring the claims reported so far found that month's fraud.

    Each month's claims are flagged by statistics over everything reported up
    to the end of that month, and by nothing later. Claims without a report
    date take no part.

    All months are scored together. A provider's sums and the counts of a
    category's amounts hold for their own month and each later one, so these
    small tables, not the claims, are repeated per month. Bursts only need the month from
    which they are known, since a burst once known stays one.
    """
    rows = claims.where(F.col("report_date").isNotNull()).select(
        "patient_id", "provider_id", "diagnosis_category", "visit_date", "claim_amount",
        F.col(label).alias("_label"), month_start("report_date").alias("report_month"),
    )
    last_month = rows.agg(F.max("report_month")).scalar()

    def seen_from_then_on(df: DataFrame) -> DataFrame:
        months = F.sequence("report_month", last_month, F.expr("interval 1 month"))
        return df.withColumn("report_month", F.explode(months))

    amount = amount_value("claim_amount")
    sums = rows.groupBy("report_month", "provider_id").agg(F.sum(amount).alias("_sum"), F.count(amount).alias("_n"))
    means = (
        seen_from_then_on(sums.where(F.col("provider_id").isNotNull()))
        .groupBy("report_month", "provider_id")
        .agg(F.try_divide(F.sum("_sum"), F.sum("_n")).alias("_mean"))
    )
    providers = standardise_within(means, "report_month", "_mean").where(
        F.col("provider_z_score") > F.lit(float(z_threshold))
    ).select("report_month", "provider_id", F.lit(True).alias("_provider_flag"))
    amounts = rows.select("report_month", "diagnosis_category", "claim_amount")
    groups = ["report_month", "diagnosis_category", "_amount"]
    counts = seen_from_then_on(amount_counts(amounts, ["report_month"])).groupBy(*groups).agg(F.sum("_count").alias("_count"))
    fences = category_bounds(seen_from_then_on(amounts), iqr_multiplier, by=["report_month"], counts=keep(counts))
    bursts = burst_known_dates(rows, "report_month", window_days, min_claims)

    marked = (
        rows.join(broadcast_if_small(providers), ["report_month", "provider_id"], "left")
        .join(broadcast_if_small(fences), ["report_month", "diagnosis_category"], "left")
        .join(broadcast_if_small(bursts), "patient_id", "left")
    )
    outside = (amount > F.col("upper_bound")) | (amount < F.col("lower_bound"))
    rules = (F.col("_provider_flag"), outside, F.col("known_from") <= F.col("report_month"))
    provider, amount_flag, frequency = (F.coalesce(rule, F.lit(False)) for rule in rules)
    counts = marked.groupBy("report_month").agg(
        F.count("*").alias("claim_count"), *_confusion(provider | amount_flag | frequency, F.col("_label"))
    )
    return _with_ratios(counts, "report_month", "claim_count")


# DuckDB statements of the evaluations over a view named claims, used as test oracles.
EVALUATE_FLAGS_SQL = f"""
WITH s AS ({SCORE_CLAIMS_SQL}),
t AS (
    SELECT count(*) FILTER (WHERE is_flagged AND is_injected_fraud) AS tp,
        count(*) FILTER (WHERE is_flagged AND NOT is_injected_fraud) AS fp,
        count(*) FILTER (WHERE NOT is_flagged AND is_injected_fraud) AS fn
    FROM s
)
SELECT tp, fp, fn,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
FROM t
"""

LABEL_SUMMARY_SQL = """
SELECT count(*) AS claim_count, count(*) FILTER (WHERE is_injected_fraud) AS injected_count,
    CASE WHEN count(*) = 0 THEN 0.0
        ELSE 100.0 * (count(*) FILTER (WHERE is_injected_fraud)) / count(*) END AS injected_pct
FROM claims
"""

EVALUATE_RULES_SEPARATELY_SQL = f"""
WITH s AS ({SCORE_CLAIMS_SQL}),
r AS (
    SELECT 'provider' AS rule, flagged_provider AS f, is_injected_fraud AS l FROM s
    UNION ALL SELECT 'amount', flagged_amount, is_injected_fraud FROM s
    UNION ALL SELECT 'frequency', flagged_frequency, is_injected_fraud FROM s
    UNION ALL SELECT 'any', is_flagged, is_injected_fraud FROM s
),
t AS (
    SELECT rule, count(*) FILTER (WHERE f AND l) AS tp, count(*) FILTER (WHERE f AND NOT l) AS fp,
        count(*) FILTER (WHERE NOT f AND l) AS fn
    FROM r GROUP BY rule
)
SELECT rule, tp, fp, fn,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
FROM t
"""

RULE_OVERLAP_MATRIX_SQL = f"""
WITH s AS ({SCORE_CLAIMS_SQL})
SELECT flagged_provider, flagged_amount, flagged_frequency, is_injected_fraud,
    count(*) AS claim_count,
    coalesce(sum(CASE WHEN isnan(claim_amount) THEN NULL ELSE claim_amount END), 0.0)
        AS total_amount
FROM s GROUP BY ALL
"""

EVALUATE_BY_EMPLOYER_SQL = f"""
WITH s AS ({SCORE_CLAIMS_SQL}),
t AS (
    SELECT employer_id, count(*) FILTER (WHERE is_flagged AND is_injected_fraud) AS tp,
        count(*) FILTER (WHERE is_flagged AND NOT is_injected_fraud) AS fp,
        count(*) FILTER (WHERE NOT is_flagged AND is_injected_fraud) AS fn
    FROM s WHERE employer_id IS NOT NULL GROUP BY employer_id
)
SELECT employer_id, tp, fp, fn,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
FROM t
"""
