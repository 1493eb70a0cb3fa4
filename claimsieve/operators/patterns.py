"""Patterns across claims: provider outliers among peers, patients who change providers, corrected claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.functions.joins import join_small
from claimsieve.operators.provider_rule import provider_means
from claimsieve.schema import CLAIM_COLUMNS, Z_THRESHOLD

MIN_PROVIDERS = 4
WINDOW_DAYS = 30


def provider_peer_group_outliers(claims: DataFrame, z_threshold: float = Z_THRESHOLD) -> DataFrame:
    """Each provider's mean amount against the means of providers with the same main diagnosis category.

    The main category is the provider's most frequent one, the first by
    character code on a tie. The score is NULL without a category or a mean,
    and where the peers' means are fewer than two or all equal.
    """
    known = claims.where(F.col("provider_id").isNotNull() & F.col("diagnosis_category").isNotNull())
    main = (
        known.groupBy("provider_id", "diagnosis_category")
        .agg((-F.count("*")).alias("order"))
        .groupBy("provider_id")
        .agg(F.min(F.struct("order", "diagnosis_category"))["diagnosis_category"].alias("peer_category"))
    )
    means = provider_means(claims).join(main, "provider_id", "left")
    mean = F.col("avg_claim_amount")
    peers = (
        means.where(F.col("peer_category").isNotNull() & mean.isNotNull())
        .groupBy("peer_category")
        .agg(
            F.count("*").alias("peer_count"),
            F.avg(mean).alias("mu"),
            F.when(F.max(mean) > F.min(mean), F.stddev_samp(mean)).alias("sd"),
        )
    )
    z = F.try_divide(mean - F.col("mu"), F.col("sd"))
    return means.join(peers, "peer_category", "left").select(
        "provider_id",
        "peer_category",
        "avg_claim_amount",
        "claim_count",
        F.coalesce("peer_count", F.lit(0)).cast("long").alias("peer_count"),
        z.alias("provider_z_score"),
        F.coalesce(z > F.lit(float(z_threshold)), F.lit(False)).alias("flagged_provider"),
    )


def patient_provider_hopping(
    claims: DataFrame, window_days: int = WINDOW_DAYS, min_providers: int = MIN_PROVIDERS
) -> DataFrame:
    """Patients with many providers for one diagnosis category within window_days days, and the first such window.

    Claims are counted per patient, category, day and provider first, so a
    window holds no more rows than there are such days, however often a claim repeats.
    """
    keys = ["patient_id", "diagnosis_category"]
    needed = [*keys, "provider_id", "visit_date"]
    complete = claims.dropna(subset=needed)
    visits = complete.groupBy(*needed).agg(F.count("*").alias("n")).withColumn("day", F.unix_date("visit_date"))
    ahead = Window.partitionBy(*keys).orderBy("day").rangeBetween(0, int(window_days))
    windows = visits.select(
        *keys,
        F.col("visit_date").alias("window_start"),
        F.max("visit_date").over(ahead).alias("window_end"),
        F.size(F.collect_set("provider_id").over(ahead)).cast("long").alias("distinct_providers"),
        F.sum("n").over(ahead).alias("claim_count"),
    )
    names = ["window_start", "window_end", "distinct_providers", "claim_count"]
    first = windows.where(F.col("distinct_providers") >= int(min_providers)).groupBy(*keys).agg(
        F.min(F.struct(*names)).alias("first")
    )
    return first.select(*keys, *[f"first.{name}" for name in names])


def claim_resubmission_changes(claims: DataFrame) -> DataFrame:
    """What changed from each version of a claim to the next, in the order of their report dates.

    Versions are the distinct rows of a claim. Equal report dates are ordered
    by the other columns, so a claim's last version is the one that
    deduplication keeps. Copies of a version stand next to each other in that
    order and are dropped there, so the claims are moved and sorted only once.
    """
    others = [c for c in CLAIM_COLUMNS if c not in ("claim_id", "report_date")]
    in_order = Window.partitionBy("claim_id").orderBy(*[F.col(c).asc_nulls_first() for c in ("report_date", *others)])
    row = F.struct(*CLAIM_COLUMNS)
    sorted_rows = claims.select(*CLAIM_COLUMNS).withColumn("before", F.lag(row).over(in_order))
    is_version = ~row.eqNullSafe(F.col("before"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    versions = sorted_rows.withColumn("version_no", F.count_if(is_version).over(so_far).cast("int")).where(is_version)
    changed = [F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in CLAIM_COLUMNS]
    change = F.col("claim_amount") - F.col("before.claim_amount")
    return versions.where("version_no > 1").select(
        "claim_id",
        "version_no",
        "report_date",
        F.col("before.claim_amount").alias("previous_amount"),
        "claim_amount",
        F.when(~F.isnan(change), change).alias("amount_change"),
        F.concat_ws(",", *changed).alias("changed_columns"),
    )


def provider_shared_patients(claims: DataFrame) -> DataFrame:
    """Each pair of providers with patients in common: how many, and how many to expect by chance.

    Chance means that patients choose providers independently: the product of
    both providers' patients over all patients. Rows without a patient or a
    provider do not count. The pairs of one patient's providers are counted in
    the task that makes them, so one row per pair and task is shuffled.
    """
    visits = claims.where(F.col("patient_id").isNotNull() & F.col("provider_id").isNotNull())
    visits = visits.select("patient_id", "provider_id").distinct()
    sizes = visits.groupBy("provider_id").agg(F.count("*").alias("patients"))
    everyone = visits.select(F.count_distinct("patient_id").alias("everyone"))
    side = lambda df, name: df.withColumnsRenamed({"provider_id": f"provider_{name}", "patients": f"patients_{name}"})
    shared = (
        side(visits, "a")
        .join(side(visits, "b"), "patient_id")
        .where("provider_a < provider_b")
        .groupBy("provider_a", "provider_b")
        .agg(F.count("*").alias("shared_patients"))
    )
    joined = join_small(join_small(shared, side(sizes, "a"), "provider_a", "inner"), side(sizes, "b"), "provider_b", "inner")
    expected = F.col("patients_a").cast("double") * F.col("patients_b") / everyone.scalar()
    return joined.withColumn("expected_patients", expected).select(
        "provider_a",
        "provider_b",
        "shared_patients",
        "expected_patients",
        (F.col("shared_patients") / F.col("expected_patients")).alias("share_ratio"),
    )


def rebilled_treatments(cleaned: DataFrame, window_days: int = 7) -> DataFrame:
    """Claims that follow another of the same patient, provider and category within window_days days.

    cleaned holds one row per claim. Each claim is compared with the one just
    before it by visit date, then claim_id. Claims that lack any of the four
    values compared take no part.
    """
    key = ["patient_id", "provider_id", "diagnosis_category"]
    before = Window.partitionBy(*key).orderBy("visit_date", "claim_id")
    earlier = F.lag(F.struct("claim_id", "visit_date", "claim_amount")).over(before)
    followed = cleaned.dropna(subset=[*key, "visit_date"]).withColumn("_earlier", earlier)
    days = F.date_diff("visit_date", "_earlier.visit_date")
    return followed.where(days <= int(window_days)).select(
        "claim_id",
        F.col("_earlier.claim_id").alias("earlier_claim_id"),
        *key,
        "visit_date",
        days.alias("days_apart"),
        "claim_amount",
        F.col("_earlier.claim_amount").alias("earlier_amount"),
    )


PROVIDER_SHARED_PATIENTS_SQL = """
WITH v AS (SELECT DISTINCT patient_id, provider_id FROM claims WHERE patient_id IS NOT NULL AND provider_id IS NOT NULL),
n AS (SELECT provider_id, count(*) AS patients FROM v GROUP BY provider_id),
s AS (
    SELECT a.provider_id AS provider_a, b.provider_id AS provider_b, count(*) AS shared_patients
    FROM v a JOIN v b ON a.patient_id = b.patient_id AND a.provider_id < b.provider_id GROUP BY ALL
)
SELECT provider_a, provider_b, shared_patients, expected_patients, shared_patients / expected_patients AS share_ratio
FROM (
    SELECT s.*, x.patients * y.patients / (SELECT count(DISTINCT patient_id) FROM v) AS expected_patients
    FROM s JOIN n x ON x.provider_id = provider_a JOIN n y ON y.provider_id = provider_b
)
"""
