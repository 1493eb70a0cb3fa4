"""What employers' members cost: against what one would expect, and why it changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.columns import amount_value, sum_or_zero
from claimsieve.functions.joins import broadcast_if_small, keep
from claimsieve.operators.quality import DEDUPE_CLAIMS_SQL, dedupe_claims


def employer_cost_experience(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Per employer: members, their current claims, actual and expected cost, and the ratio of the two.

    A member's expected cost is the mean cost of all members of the same gender
    and ten-year age band. Employer, age and gender come from the registry
    alone, where its rows agree; members with unknown ones are a class of their
    own. Members without claims cost 0 and count in every mean.
    """
    one = lambda c: F.when(F.min(c) == F.max(c), F.min(c)).alias(c)
    members = patients.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(*map(one, ("employer_id", "age", "gender")))
    costs = dedupe_claims(claims).groupBy("patient_id").agg(
        F.count("*").alias("claims"), F.sum(F.coalesce(amount_value(), F.lit(0.0))).alias("cost")
    )
    members = members.join(costs, "patient_id", "left").na.fill(0, ["claims", "cost"])
    # Classes are few and large, so their members are summed by class and employer before they meet.
    members = members.withColumn("band", F.floor(F.col("age") / 10))
    # Both the means and the result read these sums, which stand for all claims, so they are computed once.
    groups = keep(
        members.groupBy("employer_id", "gender", "band").agg(
            F.count("*").alias("members"), F.sum("claims").alias("claims"), F.sum("cost").alias("cost")
        )
    )
    means = groups.groupBy(F.col("gender").alias("_gender"), F.col("band").alias("_band")).agg(
        (F.sum("cost") / F.sum("members")).alias("mean")
    )
    same = F.col("gender").eqNullSafe(F.col("_gender")) & F.col("band").eqNullSafe(F.col("_band"))
    expected = groups.where(F.col("employer_id").isNotNull()).join(broadcast_if_small(means), same)
    return (
        expected.groupBy("employer_id")
        .agg(
            F.sum("members").alias("member_count"),
            F.sum("claims").alias("claim_count"),
            F.sum("cost").alias("actual_cost"),
            F.sum(F.col("members") * F.col("mean")).alias("expected_cost"),
        )
        .withColumn("cost_ratio", F.try_divide("actual_cost", "expected_cost"))
    )


def explain_employer_cost_change(
    cleaned: DataFrame,
    before: tuple[dt.date, dt.date] = (dt.date(2025, 1, 1), dt.date(2025, 6, 30)),
    after: tuple[dt.date, dt.date] = (dt.date(2026, 1, 1), dt.date(2026, 6, 30)),
) -> DataFrame:
    """Per employer: claims and cost in two periods of visits, and what the change in cost comes from.

    volume_effect is what more or fewer claims would have cost at the earlier
    mean, price_effect the rise of the mean within each diagnosis category, and
    mix_effect the rest: dearer or cheaper diagnoses. Pass claims without
    repeats and misspelt categories. Claims without an employer or amount take
    no part. Periods include both ends.
    """
    amount = amount_value()
    earlier, later = (F.col("visit_date").between(*map(F.lit, period)) for period in (before, after))
    rows = cleaned.where(F.col("employer_id").isNotNull() & amount.isNotNull() & (earlier | later))
    categories = rows.groupBy("employer_id", "diagnosis_category").agg(
        *[F.count_if(period).alias(f"claims_{name}") for name, period in (("before", earlier), ("after", later))],
        *[sum_or_zero(F.when(period, amount)).alias(f"cost_{name}") for name, period in (("before", earlier), ("after", later))],
    )
    # NULL, and so left out, for a category that is missing from either period.
    rise = F.try_divide("cost_after", "claims_after") - F.try_divide("cost_before", "claims_before")
    totals = categories.groupBy("employer_id").agg(
        *[F.sum(name).alias(name) for name in ("claims_before", "claims_after", "cost_before", "cost_after")],
        sum_or_zero(F.col("claims_after") * rise).alias("price_effect"),
    )
    more = F.col("claims_after") - F.col("claims_before")
    volume = F.coalesce(F.try_divide(more * F.col("cost_before"), F.col("claims_before")), F.col("cost_after"))
    mix = F.col("cost_after") - F.col("cost_before") - volume - F.col("price_effect")
    money = {"cost_before": "cost_before", "cost_after": "cost_after", "volume_effect": volume, "mix_effect": mix, "price_effect": "price_effect"}
    return totals.select(
        "employer_id", "claims_before", "claims_after", *[F.round(value, 2).alias(name) for name, value in money.items()]
    )


EMPLOYER_COST_EXPERIENCE_SQL = f"""
WITH m AS (
    SELECT patient_id,
        CASE WHEN count(DISTINCT employer_id) = 1 THEN min(employer_id) END AS employer_id,
        CASE WHEN count(DISTINCT age) = 1 THEN floor(min(age) / 10) END AS band,
        CASE WHEN count(DISTINCT gender) = 1 THEN min(gender) END AS gender
    FROM patients WHERE patient_id IS NOT NULL GROUP BY patient_id
), c AS (
    SELECT patient_id, count(*) AS claims,
        sum(CASE WHEN claim_amount IS NULL OR isnan(claim_amount) THEN 0 ELSE claim_amount END) AS cost
    FROM ({DEDUPE_CLAIMS_SQL}) GROUP BY patient_id
), e AS (
    SELECT employer_id, coalesce(claims, 0) AS claims, coalesce(cost, 0) AS cost,
        avg(coalesce(cost, 0)) OVER (PARTITION BY gender, band) AS expected
    FROM m LEFT JOIN c USING (patient_id)
)
SELECT employer_id, count(*) AS member_count, CAST(sum(claims) AS BIGINT) AS claim_count, sum(cost) AS actual_cost,
    sum(expected) AS expected_cost, CASE WHEN sum(expected) != 0 THEN sum(cost) / sum(expected) END AS cost_ratio
FROM e WHERE employer_id IS NOT NULL GROUP BY employer_id
"""
