"""Data quality of the claims table: repeats, resubmissions, nulls and registry gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.joins import BROADCAST_MAX_ROWS, broadcast_if_small, spread_nulls
from claimsieve.operators.versions import greatest_row_per_claim
from claimsieve.schema import CLAIM_COLUMNS

# Columns that decide which version of a claim is current, after the report date.
_VERSION_ORDER = tuple(c for c in CLAIM_COLUMNS if c not in ("claim_id", "report_date"))


def dedupe_claims(claims: DataFrame) -> DataFrame:
    """One current row per claim_id: the latest resubmission, exact repeats collapsed.

    The current row has the greatest report_date (NULL oldest); remaining ties
    go to the row greatest in the other columns in schema order, NULLs lowest
    and NaN highest.
    """
    return greatest_row_per_claim(claims.select(*CLAIM_COLUMNS), ["report_date", *_VERSION_ORDER])


def duplicate_claim_ids(claims: DataFrame) -> DataFrame:
    """claim_ids in two or more rows, with the row count and the number of distinct versions.

    Versions compare all eleven columns, NULL equal to NULL and NaN to NaN.
    Rows are first counted per distinct version, then per claim_id, both
    combined map-side.
    """
    versions = claims.groupBy(*CLAIM_COLUMNS).agg(F.count("*").alias("_rows"))
    return (
        versions.groupBy("claim_id")
        .agg(F.sum("_rows").alias("row_count"), F.count("*").alias("distinct_versions"))
        .where(F.col("row_count") >= 2)
        .select("claim_id", F.col("row_count").cast("bigint"), "distinct_versions")
    )


def claims_quality_report(
    claims: DataFrame,
    costs: DataFrame,
    fail_on_null_claim_id: bool = True,
    max_broadcast_rows: int | None = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """One row per validation check with the number of rows that fail it.

    Checks: null:<column> for each claims column, nan_amount, negative_amount,
    report_before_visit, unknown_category (not exactly a profiled category),
    repeated_row (rows minus distinct rows) and repeated_claim_id (rows minus
    distinct claim_ids). A table with NULL claim_ids cannot be loaded, so by
    default evaluating the report then raises an error.
    """
    known = broadcast_if_small(
        costs.select(F.col("diagnosis_category").alias("_known")).distinct(), max_broadcast_rows
    )
    marked = claims.join(known, F.col("diagnosis_category") == F.col("_known"), "left")
    amount = F.col("claim_amount")
    counts = marked.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"null:{c}") for c in CLAIM_COLUMNS],
        F.count_if(F.isnan(amount)).alias("nan_amount"),
        F.count_if(amount < 0).alias("negative_amount"),
        F.count_if(F.col("report_date") < F.col("visit_date")).alias("report_before_visit"),
        F.count_if(F.col("diagnosis_category").isNotNull() & F.col("_known").isNull()).alias(
            "unknown_category"
        ),
        F.count("*").alias("_rows"),
    )
    distinct_rows = claims.distinct().select(F.count("*")).scalar()
    distinct_ids = claims.select("claim_id").distinct().select(F.count("*")).scalar()
    checks = [f"null:{c}" for c in CLAIM_COLUMNS] + [
        "nan_amount",
        "negative_amount",
        "report_before_visit",
        "unknown_category",
    ]
    rows = F.array(
        *[F.struct(F.lit(c).alias("check"), F.col(f"`{c}`").alias("bad_rows")) for c in checks],
        F.struct(
            F.lit("repeated_row").alias("check"), (F.col("_rows") - distinct_rows).alias("bad_rows")
        ),
        F.struct(
            F.lit("repeated_claim_id").alias("check"),
            (F.col("_rows") - distinct_ids).alias("bad_rows"),
        ),
    )
    report = counts.select(F.inline(rows))
    if fail_on_null_claim_id:
        bad = (F.col("check") == F.lit("null:claim_id")) & (F.col("bad_rows") > 0)
        report = report.select(
            "check",
            F.when(bad, F.raise_error(F.lit("claims has rows without claim_id; load refused")))
            .otherwise(F.col("bad_rows"))
            .cast("bigint")
            .alias("bad_rows"),
        )
    return report


def patient_attribute_conflicts(claims: DataFrame) -> DataFrame:
    """(patient, attribute) pairs whose claims hold more than one distinct non-null value."""
    values = claims.where(F.col("patient_id").isNotNull()).select(
        "patient_id",
        F.inline(
            F.array(
                F.struct(F.lit("employer_id").alias("attribute"), F.col("employer_id").alias("value")),
                F.struct(F.lit("age").alias("attribute"), F.col("age").cast("string").alias("value")),
                F.struct(F.lit("gender").alias("attribute"), F.col("gender").alias("value")),
            )
        ),
    )
    return (
        values.where(F.col("value").isNotNull())
        .groupBy("patient_id", "attribute")
        .agg(F.count_distinct("value").alias("distinct_values"))
        .where(F.col("distinct_values") > 1)
    )


def claims_without_patient(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Claims rows whose non-null patient_id is absent from the registry.

    The registry grows with the claims, so Spark chooses the join.
    """
    known = patients.where(F.col("patient_id").isNotNull()).select("patient_id")
    return claims.where(F.col("patient_id").isNotNull()).join(known, "patient_id", "left_anti").select(
        *CLAIM_COLUMNS
    )


def enrich_claims_from_patients(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Fill NULL employer_id, age and gender from the registry where it is unambiguous.

    The registry is unambiguous for an attribute when the patient's rows hold
    exactly one distinct non-null value, that is when its minimum equals its
    maximum. Non-null claim values never change.
    """
    attrs = ("employer_id", "age", "gender")
    registry = (
        patients.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(*[F.min(a).alias(f"_min_{a}") for a in attrs], *[F.max(a).alias(f"_max_{a}") for a in attrs])
        .select(
            F.col("patient_id").alias("_patient"),
            *[
                F.when(F.col(f"_min_{a}") == F.col(f"_max_{a}"), F.col(f"_min_{a}")).alias(f"_reg_{a}")
                for a in attrs
            ],
        )
    )
    joined = claims.join(registry, spread_nulls("patient_id", "claim_id") == F.col("_patient"), "left")
    return joined.select(
        *[F.coalesce(F.col(c), F.col(f"_reg_{c}")).alias(c) if c in attrs else F.col(c) for c in CLAIM_COLUMNS]
    )


# DuckDB statements over views named claims, patients and diagnosis_costs, used as test oracles.
DEDUPE_CLAIMS_SQL = """
SELECT claim_id, patient_id, employer_id, provider_id, age, gender, diagnosis_category,
    claim_amount, visit_date, report_date, is_injected_fraud
FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY
        report_date DESC NULLS LAST, patient_id DESC NULLS LAST, employer_id DESC NULLS LAST,
        provider_id DESC NULLS LAST, age DESC NULLS LAST, gender DESC NULLS LAST,
        diagnosis_category DESC NULLS LAST, claim_amount DESC NULLS LAST,
        visit_date DESC NULLS LAST, is_injected_fraud DESC NULLS LAST) AS rn
    FROM claims
) WHERE rn = 1
"""

DUPLICATE_CLAIM_IDS_SQL = """
SELECT claim_id, sum(n)::BIGINT AS row_count, count(*) AS distinct_versions
FROM (
    SELECT claim_id, patient_id, employer_id, provider_id, age, gender, diagnosis_category,
        claim_amount, visit_date, report_date, is_injected_fraud, count(*) AS n
    FROM claims GROUP BY ALL
) GROUP BY claim_id HAVING sum(n) >= 2
"""

CLAIMS_QUALITY_REPORT_SQL = """
WITH c AS (
    SELECT claims.*, d.diagnosis_category AS known FROM claims
    LEFT JOIN (SELECT DISTINCT diagnosis_category FROM diagnosis_costs) d
        ON claims.diagnosis_category = d.diagnosis_category
),
t AS (
    SELECT
        count(*) FILTER (WHERE claim_id IS NULL) AS "null:claim_id",
        count(*) FILTER (WHERE patient_id IS NULL) AS "null:patient_id",
        count(*) FILTER (WHERE employer_id IS NULL) AS "null:employer_id",
        count(*) FILTER (WHERE provider_id IS NULL) AS "null:provider_id",
        count(*) FILTER (WHERE age IS NULL) AS "null:age",
        count(*) FILTER (WHERE gender IS NULL) AS "null:gender",
        count(*) FILTER (WHERE diagnosis_category IS NULL) AS "null:diagnosis_category",
        count(*) FILTER (WHERE claim_amount IS NULL) AS "null:claim_amount",
        count(*) FILTER (WHERE visit_date IS NULL) AS "null:visit_date",
        count(*) FILTER (WHERE report_date IS NULL) AS "null:report_date",
        count(*) FILTER (WHERE is_injected_fraud IS NULL) AS "null:is_injected_fraud",
        count(*) FILTER (WHERE isnan(claim_amount)) AS nan_amount,
        count(*) FILTER (WHERE claim_amount < 0) AS negative_amount,
        count(*) FILTER (WHERE report_date < visit_date) AS report_before_visit,
        count(*) FILTER (WHERE diagnosis_category IS NOT NULL AND known IS NULL) AS unknown_category,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM claims)) AS repeated_row,
        count(*) - (SELECT count(DISTINCT claim_id) FROM claims) AS repeated_claim_id
    FROM c
)
UNPIVOT t ON COLUMNS(*) INTO NAME "check" VALUE bad_rows
"""

PATIENT_ATTRIBUTE_CONFLICTS_SQL = """
SELECT patient_id, attribute, count(DISTINCT value) AS distinct_values FROM (
    SELECT patient_id, 'employer_id' AS attribute, employer_id AS value FROM claims
    UNION ALL SELECT patient_id, 'age', CAST(age AS VARCHAR) FROM claims
    UNION ALL SELECT patient_id, 'gender', gender FROM claims
) WHERE patient_id IS NOT NULL AND value IS NOT NULL
GROUP BY patient_id, attribute HAVING count(DISTINCT value) > 1
"""

CLAIMS_WITHOUT_PATIENT_SQL = """
SELECT * FROM claims WHERE patient_id IS NOT NULL
    AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
"""

ENRICH_CLAIMS_FROM_PATIENTS_SQL = """
WITH r AS (
    SELECT patient_id,
        CASE WHEN count(DISTINCT employer_id) = 1 THEN min(employer_id) END AS employer_id,
        CASE WHEN count(DISTINCT age) = 1 THEN min(age) END AS age,
        CASE WHEN count(DISTINCT gender) = 1 THEN min(gender) END AS gender
    FROM patients WHERE patient_id IS NOT NULL GROUP BY patient_id
)
SELECT c.claim_id, c.patient_id, coalesce(c.employer_id, r.employer_id) AS employer_id,
    c.provider_id, coalesce(c.age, r.age) AS age, coalesce(c.gender, r.gender) AS gender,
    c.diagnosis_category, c.claim_amount, c.visit_date, c.report_date, c.is_injected_fraud
FROM claims c LEFT JOIN r ON c.patient_id = r.patient_id
"""
