"""Claims incurred but not yet reported, estimated by chain ladder.

Recent visit months look cheap because many of their claims are still to
arrive. How much earlier months grew from one reporting delay to the next
tells how much the recent ones will still grow.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.columns import amount_value, month_number, month_start, sum_or_zero

VALUATION_DATE = dt.date(2026, 6, 30)


def estimate_unreported_claims(claims: DataFrame, valuation_date: dt.date = VALUATION_DATE) -> DataFrame:
    """Per visit month: reported claims and amount, and what they are expected to grow to.

    Only claims visited and reported by valuation_date count. The growth
    factor of a delay j is the claims reported within j months over those
    reported within j - 1, summed over the months old enough to show both; it
    is 1 where nothing was reported within j - 1. A month is multiplied by the
    factors of all delays it has not reached yet. Amounts have factors of
    their own; NULL and NaN amounts count as none.

    The claims are read into one row per month and delay. Everything after
    that is bounded by the calendar.
    """
    day = F.lit(valuation_date)
    valuation_month = valuation_date.year * 12 + valuation_date.month
    delay = F.greatest(month_number("report_date") - month_number("visit_date"), F.lit(0))
    cells = (
        claims.where((F.col("visit_date") <= day) & (F.col("report_date") <= day))
        .groupBy(
            month_start("visit_date").alias("visit_month"),
            (F.lit(valuation_month) - month_number("visit_date")).alias("_age"),
            delay.alias("_delay"),
        )
        .agg(F.count("*").alias("_count"), sum_or_zero(amount_value("claim_amount")).alias("_amount"))
    )
    # A cell belongs to the sums of every delay from its own up to its month's age.
    later = F.sequence(F.greatest("_delay", F.lit(1)), F.col("_age"))
    steps = cells.where("_age > 0").select("*", F.explode(later).alias("_step")).groupBy("_step").agg(
        _growth("_count").alias("_count"), _growth("_amount").alias("_amount")
    )
    factors = steps.agg(F.sort_array(F.collect_list(F.struct("_step", "_count", "_amount")))).scalar()
    months = cells.groupBy("visit_month", "_age").agg(
        F.sum("_count").alias("reported_count"), F.sum("_amount").alias("reported_amount")
    )

    months = months.withColumn("_factors", factors)

    def still_to_come(measure: str) -> Column:
        ahead = F.filter("_factors", lambda s: s["_step"] > F.col("_age"))
        return F.aggregate(ahead, F.lit(1.0), lambda product, s: product * s[measure])

    return months.select(
        "visit_month",
        "reported_count",
        (F.col("reported_count") * still_to_come("_count")).alias("estimated_count"),
        "reported_amount",
        (F.col("reported_amount") * still_to_come("_amount")).alias("estimated_amount"),
    )


def _growth(measure: str) -> Column:
    """Growth of a measure from the delay before a step to the step itself."""
    before = F.sum(F.when(F.col("_delay") < F.col("_step"), F.col(measure)))
    return F.coalesce(F.try_divide(F.sum(measure).cast("double"), before.cast("double")), F.lit(1.0))


# DuckDB statement of estimate_unreported_claims over a view named claims.
ESTIMATE_UNREPORTED_CLAIMS_SQL = """
WITH r AS (
    SELECT date_trunc('month', visit_date)::DATE AS visit_month,
        date_diff('month', visit_date, DATE '2026-06-30') AS age,
        greatest(date_diff('month', visit_date, report_date), 0) AS lag,
        CASE WHEN isnan(claim_amount) THEN NULL ELSE claim_amount END AS amt
    FROM claims WHERE visit_date <= DATE '2026-06-30' AND report_date <= DATE '2026-06-30'
),
f AS (
    SELECT j, count(*) FILTER (WHERE lag <= j) / nullif(count(*) FILTER (WHERE lag < j), 0) AS fc,
        coalesce(sum(amt) FILTER (WHERE lag <= j), 0)
            / nullif(coalesce(sum(amt) FILTER (WHERE lag < j), 0), 0) AS fa
    FROM range(1, 1200) t(j) JOIN r ON r.age >= j GROUP BY j
),
m AS (
    SELECT visit_month, age, count(*) AS reported_count, coalesce(sum(amt), 0.0) AS reported_amount
    FROM r GROUP BY ALL
)
SELECT visit_month, reported_count,
    reported_count * coalesce((SELECT product(coalesce(fc, 1)) FROM f WHERE j > age), 1) AS estimated_count,
    reported_amount,
    reported_amount * coalesce((SELECT product(coalesce(fa, 1)) FROM f WHERE j > age), 1) AS estimated_amount
FROM m
"""
