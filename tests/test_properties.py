"""Laws of scoring, sampling, planting and the approximate operators."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimsieve.operators import (
    amount_rule,
    classifier,
    distinct_counts,
    evaluation,
    sampling,
    scoring,
)
from claimsieve.sources.tables import read_claims
from tests.support import area_under_roc, tables_dir


def rows_of(df):
    return sorted(
        (tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect()),
        key=repr,
    )


def test_scoring_is_idempotent_and_ignores_partitioning(spark):
    claims = read_claims(spark, tables_dir("sf0.001"))
    once = scoring.score_claims(claims)
    twice = scoring.score_claims(once)
    shuffled = scoring.score_claims(claims.repartition(5, "claim_amount"))
    assert once.columns == twice.columns
    assert rows_of(once) == rows_of(twice) == rows_of(shuffled)
    assert once.count() == claims.count()


def test_raising_thresholds_never_adds_flags(spark):
    claims = read_claims(spark, tables_dir("sf0.001"))
    sweep = {
        (r["z_threshold"], r["iqr_multiplier"], r["min_claims"]): r
        for r in evaluation.threshold_sweep_evaluation(claims).collect()
    }
    assert len(sweep) == 27
    for (z, k, m), r in sweep.items():
        for (z2, k2, m2), r2 in sweep.items():
            if z2 >= z and k2 >= k and m2 >= m:
                assert r2["flagged_count"] <= r["flagged_count"]
    default = evaluation.evaluate_flags(scoring.score_claims(claims)).first()
    row = sweep[(2.5, 1.5, 4)]
    assert (row["tp"], row["fp"], row["fn"]) == (default["tp"], default["fp"], default["fn"])
    labelled = claims.where("is_injected_fraud").count()
    assert all(r["tp"] + r["fn"] == labelled for r in sweep.values())
    for z, k, m in ((2.0, 3.0, 5), (3.0, 1.5, 3)):
        separate = evaluation.evaluate_flags(
            scoring.score_claims(claims, z_threshold=z, iqr_multiplier=k, min_claims=m)
        ).first()
        row = sweep[(z, k, m)]
        assert (row["tp"], row["fp"], row["fn"]) == (separate["tp"], separate["fp"], separate["fn"])


def test_evaluation_example(spark):
    # (flag, label) pairs TT, TT, TF, FT, FT, FF
    pairs = [(True, True), (True, True), (True, False), (False, True), (False, True), (False, False)]
    df = spark.createDataFrame(pairs, "is_flagged boolean, is_injected_fraud boolean")
    r = evaluation.evaluate_flags(df).first()
    assert (r["tp"], r["fp"], r["fn"]) == (2, 1, 2)
    assert abs(r["precision"] - 2 / 3) < 1e-9 and r["recall"] == 0.5
    empty = evaluation.evaluate_flags(df.where("false")).first()
    assert (empty["precision"], empty["recall"]) == (0.0, 0.0)


def test_sample_exact_size_and_partition_independence(spark):
    claims = read_claims(spark, tables_dir("odd"))
    total = claims.count()
    a = sampling.sample_exact(claims, n=500, seed=7)
    b = sampling.sample_exact(claims.repartition(7), n=500, seed=7)
    assert a.count() == 500 and rows_of(a) == rows_of(b)
    frac = sampling.sample_exact(claims, fraction=0.1, seed=7)
    assert frac.count() == int(0.1 * total + 0.5)
    assert sampling.sample_exact(claims, n=total + 10).count() == total
    marked = sampling.mark_sample(claims, 1234, seed=3)
    assert marked.where("_chosen").count() == 1234
    assert marked.count() == total


def test_audit_sample_takes_min_n_per_reason(spark):
    scored = scoring.score_claims(read_claims(spark, tables_dir("sf0.01")))
    sample = sampling.audit_sample_flagged(scored, n=20, seed=1)
    sizes = {r[0]: r[1] for r in sample.groupBy("flag_reasons").count().collect()}
    available = {
        r[0]: r[1] for r in scored.where("is_flagged").groupBy("flag_reasons").count().collect()
    }
    assert sizes == {k: min(20, v) for k, v in available.items()}
    again = sampling.audit_sample_flagged(scored.repartition(3), n=20, seed=1)
    assert rows_of(sample) == rows_of(again)


def test_approx_quartiles_within_rank_error(spark):
    claims = read_claims(spark, tables_dir("odd"))
    approx = {r["diagnosis_category"]: r for r in amount_rule.approx_category_bounds(claims).collect()}
    values = {}
    for r in claims.where("diagnosis_category is not null and claim_amount is not null and not isnan(claim_amount)").select(
        "diagnosis_category", "claim_amount"
    ).collect():
        values.setdefault(r[0], []).append(r[1])
    for cat, xs in values.items():
        xs.sort()
        n = len(xs)
        for p, got in ((0.25, approx[cat]["q1"]), (0.75, approx[cat]["q3"])):
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.001 * n + 1


def test_approx_distinct_patients(spark):
    claims = read_claims(spark, tables_dir("odd"))
    got = {r[0]: r[1] for r in distinct_counts.approx_distinct_patients_per_provider(claims).collect()}
    exact = {
        r[0]: r[1]
        for r in claims.where("provider_id is not null")
        .groupBy("provider_id")
        .agg(F.count_distinct("patient_id"))
        .collect()
    }
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert got[k] == v if v < 100 else abs(got[k] - v) <= 0.05 * v
    small = distinct_counts.approx_distinct_patients_per_provider(claims, exact_below=10**9)
    assert {r[0]: r[1] for r in small.collect()} == exact


def test_learned_score_beats_the_rules_out_of_fold(spark):
    claims = read_claims(spark, tables_dir("sf0.001"))
    scored = classifier.learn_claim_fraud_classifier(claims, folds=3, max_iter=10)
    assert scored.count() == claims.count()
    assert scored.where((F.col("fraud_score") < 0) | (F.col("fraud_score") > 1)).count() == 0
    rows = claims.select("claim_id", "is_injected_fraud").dropDuplicates(["claim_id"])
    labelled = scored.dropDuplicates(["claim_id"]).join(rows, "claim_id")
    model_auc = area_under_roc(labelled, "fraud_score", "is_injected_fraud")
    flags = scoring.score_claims(claims).dropDuplicates(["claim_id"]).withColumn(
        "_f", F.col("is_flagged").cast("double")
    )
    flag_auc = area_under_roc(flags, "_f", "is_injected_fraud")
    assert model_auc >= flag_auc
