"""Amount rule: claims priced outside the interquartile fences of their category.

For each diagnosis category the fences are q1 - k*(q3 - q1) and
q3 + k*(q3 - q1). Quartiles are exact and linearly interpolated between
order statistics; an approximate variant trades exactness for bounded
memory per category.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.columns import amount_value
from claimsieve.functions.joins import BROADCAST_MAX_ROWS, broadcast_if_small
from claimsieve.functions.quantiles import PERCENTILE_MAX_GROUP, grouped_quantiles, value_counts
from claimsieve.schema import IQR_MULTIPLIER

# Accuracy of percentile_approx; its rank error is at most n / accuracy.
APPROX_ACCURACY = 10_000


def _fences(q1: Column, q3: Column, iqr_multiplier: float) -> tuple[Column, Column]:
    k = F.lit(float(iqr_multiplier))
    iqr = q3 - q1
    return q1 - k * iqr, q3 + k * iqr


def _category_amounts(claims: DataFrame, by: Sequence[str], category_col: str, amount_col: str) -> DataFrame:
    return claims.where(F.col(category_col).isNotNull()).select(
        *by, category_col, amount_value(amount_col).alias("_amount")
    )


def amount_counts(
    claims: DataFrame, by: Sequence[str] = (), category_col: str = "diagnosis_category", amount_col: str = "claim_amount"
) -> DataFrame:
    """Claims per category (and by columns) and distinct amount: _amount and _count."""
    return value_counts(_category_amounts(claims, by, category_col, amount_col), [*by, category_col], "_amount")


def category_bounds(
    claims: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    category_col: str = "diagnosis_category",
    amount_col: str = "claim_amount",
    percentile_max_group: int = PERCENTILE_MAX_GROUP,
    by: Sequence[str] = (),
    counts: DataFrame | None = None,
) -> DataFrame:
    """Per non-null category (and by columns): exact q1, q3 and the lower and upper fences.

    Categories are compared exactly as stored. All four values are NULL when
    the category has no non-null amount. Quartiles come from grouped_quantiles:
    percentile while every category is provably small, otherwise a sketch
    bracket refined exactly, so a category holding a third of all claims
    never has to fit in one task. counts is the table amount_counts gives for
    the same claims, where the caller can make it more cheaply.
    """
    rows = _category_amounts(claims, by, category_col, amount_col)
    quartiles = grouped_quantiles(
        rows, [*by, category_col], "_amount", [0.25, 0.75], ["q1", "q3"], percentile_max_group, counts=counts
    )
    lower, upper = _fences(F.col("q1"), F.col("q3"), iqr_multiplier)
    return quartiles.select(
        *by, category_col, "q1", "q3", lower.alias("lower_bound"), upper.alias("upper_bound")
    )


def approx_category_bounds(
    claims: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    accuracy: int = APPROX_ACCURACY,
    category_col: str = "diagnosis_category",
    amount_col: str = "claim_amount",
) -> DataFrame:
    """Per category quartiles from a mergeable sketch, with rank error below n / accuracy.

    Each returned quartile is one of the category's amounts. Memory per
    category is bounded by the accuracy, not by the number of claims.
    """
    amount = amount_value(amount_col)
    quartiles = (
        claims.where(F.col(category_col).isNotNull())
        .groupBy(category_col)
        .agg(
            F.percentile_approx(amount, F.array(F.lit(0.25), F.lit(0.75)), accuracy).alias("_q")
        )
        .select(category_col, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
    )
    lower, upper = _fences(F.col("q1"), F.col("q3"), iqr_multiplier)
    return quartiles.select(
        category_col, "q1", "q3", lower.alias("lower_bound"), upper.alias("upper_bound")
    )


def flag_against_bounds(
    claims: DataFrame,
    bounds: DataFrame,
    category_col: str = "diagnosis_category",
    amount_col: str = "claim_amount",
    order: tuple[str, str] = ("upper_bound", "lower_bound"),
    max_broadcast_rows: int | None = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Append the category's fences and flagged_amount to every claims row.

    A value on a fence is not flagged; NULL and NaN amounts and NULL
    categories never are. The fence table is broadcast behind a size check.
    """
    fences = bounds.select(
        F.col(category_col).alias("_category"), "upper_bound", "lower_bound"
    )
    fences = broadcast_if_small(fences, max_broadcast_rows)
    joined = claims.join(fences, F.col(category_col) == F.col("_category"), "left")
    amount = amount_value(amount_col)
    outside = (amount > F.col("upper_bound")) | (amount < F.col("lower_bound"))
    return joined.select(
        *[F.col(c) for c in claims.columns],
        *[F.col(c) for c in order],
        F.coalesce(outside, F.lit(False)).alias("flagged_amount"),
    )


def flag_amount_outliers(
    claims: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    category_col: str = "diagnosis_category",
    amount_col: str = "claim_amount",
    max_broadcast_rows: int | None = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Claims with upper_bound, lower_bound and flagged_amount from exact fences."""
    bounds = category_bounds(claims, iqr_multiplier, category_col, amount_col)
    return flag_against_bounds(
        claims, bounds, category_col, amount_col, max_broadcast_rows=max_broadcast_rows
    )


def approx_flag_amount_outliers(
    claims: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    accuracy: int = APPROX_ACCURACY,
    max_broadcast_rows: int | None = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Claims with lower_bound, upper_bound and flagged_amount from sketched quartiles."""
    bounds = approx_category_bounds(claims, iqr_multiplier, accuracy)
    return flag_against_bounds(
        claims,
        bounds,
        order=("lower_bound", "upper_bound"),
        max_broadcast_rows=max_broadcast_rows,
    )


# DuckDB statement of category_bounds over a view named claims, used as a test oracle.
CATEGORY_BOUNDS_SQL = """
WITH q AS (
    SELECT diagnosis_category,
        quantile_cont(CASE WHEN isnan(claim_amount) THEN NULL ELSE claim_amount END, 0.25) AS q1,
        quantile_cont(CASE WHEN isnan(claim_amount) THEN NULL ELSE claim_amount END, 0.75) AS q3
    FROM claims WHERE diagnosis_category IS NOT NULL GROUP BY diagnosis_category
)
SELECT diagnosis_category, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_bound,
    q3 + 1.5 * (q3 - q1) AS upper_bound
FROM q
"""

# DuckDB statement of amount_outlier_flags.
AMOUNT_OUTLIER_FLAGS_SQL = f"""
WITH b AS ({CATEGORY_BOUNDS_SQL})
SELECT claims.*, b.upper_bound, b.lower_bound,
    coalesce(CASE WHEN isnan(claim_amount) THEN NULL ELSE claim_amount END > b.upper_bound
        OR CASE WHEN isnan(claim_amount) THEN NULL ELSE claim_amount END < b.lower_bound,
        false) AS flagged_amount
FROM claims LEFT JOIN b ON claims.diagnosis_category = b.diagnosis_category
"""
