"""The two-pass exact quantiles equal percentile, and the amount rule is the same on either path."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimsieve.functions.columns import amount_value
from claimsieve.functions.quantiles import exact_quantiles
from claimsieve.operators import amount_rule, reports, scoring
from claimsieve.sources.tables import read_claims
from tests.support import assert_same_rows, duckdb_result, tables_dir


def test_bracketed_quantiles_equal_percentile(spark):
    claims = read_claims(spark, tables_dir("odd"))
    rows = claims.where("diagnosis_category is not null").select(
        "diagnosis_category", amount_value("claim_amount").alias("a")
    )
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    names = [f"p{i}" for i in range(len(probs))]
    for accuracy in (20, 10_000):
        got = exact_quantiles(rows, ["diagnosis_category"], "a", probs, names, accuracy=accuracy)
        q = F.percentile("a", F.array(*[F.lit(p) for p in probs]))
        expected = rows.groupBy("diagnosis_category").agg(q.alias("q")).select(
            "diagnosis_category", *[F.col("q")[i].alias(n) for i, n in enumerate(names)]
        )
        assert_same_rows(got.toPandas(), expected.toPandas(), rel=0.0, abs_tol=0.0)


def test_two_pass_path_gives_the_same_fences_and_flags(spark):
    d = tables_dir("odd")
    claims = read_claims(spark, d)
    bounded = amount_rule.category_bounds(claims, percentile_max_group=0)
    assert_same_rows(bounded.toPandas(), duckdb_result(d, amount_rule.CATEGORY_BOUNDS_SQL))
    scored = scoring.score_claims(claims)
    dist = reports.amount_distribution(scored, percentile_max_group=0)
    assert_same_rows(dist.toPandas(), duckdb_result(d, reports.AMOUNT_DISTRIBUTION_SQL))
    fences = amount_rule.flag_against_bounds(claims, bounded)
    assert fences.where("flagged_amount").count() == scored.where(F.col("flagged_amount")).count()


def test_approx_flags_respect_the_allowed_band(spark):
    claims = read_claims(spark, tables_dir("odd"))
    eps, k = 0.001, 1.5
    values = {}
    for r in claims.where("diagnosis_category is not null").select(
        "diagnosis_category", amount_value("claim_amount").alias("a")
    ).collect():
        if r["a"] is not None:
            values.setdefault(r["diagnosis_category"], []).append(r["a"])
    ranges = {}
    for cat, xs in values.items():
        xs.sort()
        n = len(xs)

        def allowed(p):
            ok = [xs[r - 1] for r in range(1, n + 1) if abs(r - p * n) <= eps * n + 1]
            return min(ok), max(ok)

        ranges[cat] = (allowed(0.25), allowed(0.75))
    flagged = amount_rule.approx_flag_amount_outliers(claims).select(
        "diagnosis_category", amount_value("claim_amount").alias("a"), "flagged_amount"
    )
    checked = 0
    for r in flagged.collect():
        cat, a = r["diagnosis_category"], r["a"]
        if cat is None or a is None:
            assert r["flagged_amount"] is False
            continue
        (a1, b1), (a3, b3) = ranges[cat]
        if a > b3 + k * (b3 - a1) or a < a1 - k * (b3 - a1):
            assert r["flagged_amount"] is True
            checked += 1
        elif b1 - k * (a3 - b1) <= a <= a3 + k * (a3 - b1):
            assert r["flagged_amount"] is False
            checked += 1
    assert checked > 0
