"""Frequency rule: patients with a burst of visits.

A patient bursts when some min_claims of their dated claims fall within
window_days days of each other, the bound inclusive. Equivalently, among the
sorted visits, some min_claims consecutive ones span at most window_days
days. The flag then covers every claim the patient ever made.

Claims are first counted per (patient, visit date), a map-side combined
aggregate. The range window then runs over one row per distinct visit day,
so a patient's window group is bounded by the calendar, not by how many
claims the patient files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.functions.columns import amount_value, day_number, sum_or_zero
from claimsieve.functions.joins import BROADCAST_MAX_ROWS, broadcast_if_small, spread_nulls
from claimsieve.schema import MIN_CLAIMS, WINDOW_DAYS


def _check(window_days: int, min_claims: int) -> None:
    if min_claims < 1:
        raise ValueError("min_claims must be at least 1")
    if window_days < 0:
        raise ValueError("window_days must not be negative")


def daily_visits(
    claims: DataFrame, patient_col: str = "patient_id", date_col: str = "visit_date"
) -> DataFrame:
    """Claims per (patient, visit day); rows with a NULL patient or date take no part."""
    return (
        claims.where(F.col(patient_col).isNotNull() & F.col(date_col).isNotNull())
        .groupBy(F.col(patient_col).alias("patient_id"), F.col(date_col).alias("visit_date"))
        .agg(F.count("*").alias("visits"))
    )


def visit_windows(daily: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """For each patient visit day d: claims and last visit day within [d, d + window_days]."""
    w = (
        Window.partitionBy("patient_id")
        .orderBy(day_number("visit_date"))
        .rangeBetween(0, int(window_days))
    )
    return daily.select(
        "patient_id",
        "visit_date",
        "visits",
        F.sum("visits").over(w).alias("in_window"),
        F.max("visit_date").over(w).alias("window_end"),
    )


def frequent_patients(
    claims: DataFrame,
    window_days: int = WINDOW_DAYS,
    min_claims: int = MIN_CLAIMS,
    patient_col: str = "patient_id",
    date_col: str = "visit_date",
) -> DataFrame:
    """One row per patient with a burst of visits."""
    _check(window_days, min_claims)
    windows = visit_windows(daily_visits(claims, patient_col, date_col), window_days)
    return (
        windows.where(F.col("in_window") >= F.lit(int(min_claims)))
        .select("patient_id")
        .distinct()
    )


def flag_frequency_outliers(
    claims: DataFrame,
    window_days: int = WINDOW_DAYS,
    min_claims: int = MIN_CLAIMS,
    patient_col: str = "patient_id",
    date_col: str = "visit_date",
    max_broadcast_rows: int | None = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Claims with flagged_frequency: the row's patient had a burst at any time.

    The set of bursting patients is broadcast when its size check passes;
    otherwise it is a shuffle join on the patient, where adaptive execution
    splits a patient with very many claims, and claims without a patient are
    spread by their dates.
    """
    hits = frequent_patients(claims, window_days, min_claims, patient_col, date_col).select(
        F.col("patient_id").cast("string").alias("_burst_patient")
    )
    hits = broadcast_if_small(hits, max_broadcast_rows)
    joined = claims.join(hits, spread_nulls(patient_col, date_col) == F.col("_burst_patient"), "left")
    return joined.select(
        *[F.col(c) for c in claims.columns],
        F.col("_burst_patient").isNotNull().alias("flagged_frequency"),
    )


def patient_burst_windows(
    claims: DataFrame, window_days: int = WINDOW_DAYS, min_claims: int = MIN_CLAIMS
) -> DataFrame:
    """The earliest qualifying window of each bursting patient.

    burst_start is the earliest visit day d with at least min_claims dated
    claims in [d, d + window_days]; burst_end is the last visit in that
    interval and claims_in_window counts the claims in it.
    """
    _check(window_days, min_claims)
    windows = visit_windows(daily_visits(claims), window_days)
    first = (
        windows.where(F.col("in_window") >= F.lit(int(min_claims)))
        .groupBy("patient_id")
        .agg(F.min(F.struct("visit_date", "window_end", "in_window")).alias("_w"))
    )
    return first.select(
        "patient_id",
        F.col("_w.visit_date").alias("burst_start"),
        F.col("_w.window_end").alias("burst_end"),
        F.col("_w.in_window").alias("claims_in_window"),
    )


def shortest_visit_spans(
    claims: DataFrame, window_days: int = WINDOW_DAYS, min_claims: int = MIN_CLAIMS
) -> DataFrame:
    """Per bursting patient: the fewest days spanned by any min_claims consecutive visits.

    Starting from the first visit of each visit day d, the window
    [d, d + window_days] is walked in date order until min_claims visits are
    reached. Every bursting patient reaches it within some window, so the
    minimum over all days is the shortest span. The walk uses an array of at
    most window_days + 1 entries per day.
    """
    _check(window_days, min_claims)
    w = (
        Window.partitionBy("patient_id")
        .orderBy(day_number("visit_date"))
        .rangeBetween(0, int(window_days))
    )
    ahead = daily_visits(claims).select(
        "patient_id",
        "visit_date",
        F.array_sort(F.collect_list(F.struct("visit_date", "visits")).over(w)).alias("_ahead"),
    )
    reached = _date_reaching("_ahead", "visit_date", min_claims)
    spans = ahead.select(
        "patient_id", F.datediff(reached, F.col("visit_date")).alias("_span")
    ).where(F.col("_span").isNotNull())
    return spans.groupBy("patient_id").agg(F.min("_span").alias("shortest_span_days"))


def _date_reaching(entries: str, date_field: str, min_claims: int) -> Column:
    """The date of the first entry at which the running total of visits is min_claims, else NULL."""
    start = F.struct(
        F.lit(0).cast("bigint").alias("total"), F.lit(None).cast("date").alias("reached")
    )

    def step(acc, x):
        total = acc["total"] + x["visits"]
        reached = F.coalesce(acc["reached"], F.when(total >= F.lit(int(min_claims)), x[date_field]))
        return F.struct(total.alias("total"), reached.alias("reached"))

    return F.aggregate(entries, start, step, lambda acc: acc["reached"])


def burst_known_dates(
    claims: DataFrame, known_col: str, window_days: int = WINDOW_DAYS, min_claims: int = MIN_CLAIMS
) -> DataFrame:
    """Per bursting patient: the earliest date in known_col by which some burst was fully known.

    Each claim is known from its date in known_col on, which must not be NULL.
    Of the visits in a window, the burst is known once min_claims of them are.
    """
    bursting = broadcast_if_small(frequent_patients(claims, window_days, min_claims))
    visits = (
        claims.where(F.col("visit_date").isNotNull())
        .join(bursting, "patient_id", "left_semi")
        .groupBy("patient_id", "visit_date", F.col(known_col).alias("_known"))
        .agg(F.count("*").alias("visits"))
    )
    w = Window.partitionBy("patient_id").orderBy(day_number("visit_date")).rangeBetween(0, int(window_days))
    ahead = visits.select(
        "patient_id", F.array_sort(F.collect_list(F.struct("_known", "visits")).over(w)).alias("_ahead")
    )
    known = ahead.select("patient_id", _date_reaching("_ahead", "_known", min_claims).alias("_known"))
    return known.groupBy("patient_id").agg(F.min("_known").alias("known_from"))


def patient_claim_profile(claims: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Per patient: volume, distinct providers, cost, visit span and densest window.

    max_claims_31d is the largest number of dated claims in any interval
    [d, d + window_days], 0 when the patient has no dated claim.
    """
    profile = (
        claims.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("claim_count"),
            F.count_distinct("provider_id").alias("distinct_providers"),
            sum_or_zero(amount_value("claim_amount")).alias("total_amount"),
            F.min("visit_date").alias("first_visit"),
            F.max("visit_date").alias("last_visit"),
        )
    )
    densest = (
        visit_windows(daily_visits(claims), window_days)
        .groupBy("patient_id")
        .agg(F.max("in_window").alias("_densest"))
    )
    return profile.join(densest, "patient_id", "left").select(
        "patient_id",
        "claim_count",
        "distinct_providers",
        "total_amount",
        "first_visit",
        "last_visit",
        F.coalesce(F.col("_densest"), F.lit(0)).cast("bigint").alias("max_claims_31d"),
    )


# DuckDB statement of frequent_patients over a view named claims: a count over a
# 30-day range frame of the raw rows, used as a test oracle.
FREQUENT_PATIENTS_SQL = """
SELECT DISTINCT patient_id FROM (
    SELECT patient_id, count(*) OVER (
        PARTITION BY patient_id ORDER BY visit_date
        RANGE BETWEEN CURRENT ROW AND INTERVAL 30 DAY FOLLOWING) AS n
    FROM claims WHERE patient_id IS NOT NULL AND visit_date IS NOT NULL
) WHERE n >= 4
"""

# DuckDB statement of frequency_outlier_flags.
FREQUENCY_OUTLIER_FLAGS_SQL = f"""
WITH fp AS ({FREQUENT_PATIENTS_SQL})
SELECT claims.*, fp.patient_id IS NOT NULL AS flagged_frequency
FROM claims LEFT JOIN fp ON claims.patient_id = fp.patient_id
"""

# DuckDB statement of patient_burst_windows.
PATIENT_BURST_WINDOWS_SQL = """
WITH w AS (
    SELECT patient_id, visit_date,
        count(*) OVER win AS n, max(visit_date) OVER win AS last_visit
    FROM claims WHERE patient_id IS NOT NULL AND visit_date IS NOT NULL
    WINDOW win AS (PARTITION BY patient_id ORDER BY visit_date
        RANGE BETWEEN CURRENT ROW AND INTERVAL 30 DAY FOLLOWING)
)
SELECT patient_id, min(visit_date) AS burst_start,
    arg_min(last_visit, visit_date) AS burst_end, arg_min(n, visit_date) AS claims_in_window
FROM w WHERE n >= 4 GROUP BY patient_id
"""

# DuckDB statement of patient_claim_profile.
PATIENT_CLAIM_PROFILE_SQL = """
WITH w AS (
    SELECT patient_id, count(*) OVER (PARTITION BY patient_id ORDER BY visit_date
        RANGE BETWEEN CURRENT ROW AND INTERVAL 30 DAY FOLLOWING) AS n
    FROM claims WHERE patient_id IS NOT NULL AND visit_date IS NOT NULL
),
d AS (SELECT patient_id, max(n) AS densest FROM w GROUP BY patient_id),
p AS (
    SELECT patient_id, count(*) AS claim_count, count(DISTINCT provider_id) AS distinct_providers,
        coalesce(sum(CASE WHEN isnan(claim_amount) THEN NULL ELSE claim_amount END), 0.0)
            AS total_amount,
        min(visit_date) AS first_visit, max(visit_date) AS last_visit
    FROM claims WHERE patient_id IS NOT NULL GROUP BY patient_id
)
SELECT p.*, coalesce(d.densest, 0) AS max_claims_31d
FROM p LEFT JOIN d ON p.patient_id = d.patient_id
"""
