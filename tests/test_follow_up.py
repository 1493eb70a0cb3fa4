"""Repaired lines, tuned thresholds, audits of the flags and changes in cost."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimsieve.operators import evaluation, experience, scoring
from claimsieve.plans import stored
from claimsieve.schema import  CLAIMS_SCHEMA
from claimsieve.sources.tables import read_claim_file_lines, read_claims
from tests.support import tables_dir

# Made-up claim lines: the values after the member's data vary.
LINES = {
    2: ('"1,250,000",03/15/2025,2025-03-20,YES', "claim_amount,visit_date,is_injected_fraud"),
    3: ("5.0,2025-03-15,12/01/2025,0", "report_date,is_injected_fraud"),
    4: ('"-1,000.50",,,false', "claim_amount"),
    5: ("5.0,2025-03-15,2025-03-20,True", None),  # valid as it stands
    6: ("5.0,02/30/2025,2025-03-20,true", None),
    7: ("5.0,2025-02-30,2025-03-20,yes", None),
    8: ('"12,50",2025-03-15,2025-03-20,true', None),
    9: ('"1,250",3/15/2025,2025-03-20,true', None),
    10: ("5.0,2025-03-15,2025-03-20,maybe", None),
}


def test_repaired_lines_are_loaded_once_and_leave_the_quarantine(spark, scratch_dir):
    lines = read_claim_file_lines(spark, tables_dir("sf0.001"))
    target = f"{scratch_dir}/lines"
    valid = stored.append_claim_files(spark, lines, target).count()
    rejected = stored.quarantined_lines(spark, target).count()
    repaired = stored.recover_rejected_claim_lines(spark, lines, target).count()
    assert 0 < repaired < rejected
    assert stored.recover_rejected_claim_lines(spark, lines, target).count() == repaired
    assert stored.loaded_claims(spark, target).count() == valid + repaired
    assert stored.quarantined_lines(spark, target).count() == rejected - repaired


def test_thresholds_are_chosen_without_hindsight(spark):
    claims, cutoff = read_claims(spark, tables_dir("sf0.001")).cache(), dt.date(2026, 1, 1)
    zs, ms = (1.0, 3.0), (3, 5)
    found = {r.setting: r for r in evaluation.tune_rule_thresholds(claims, cutoff, zs, [2.0], ms).collect()}
    known = claims.where("report_date is not null")
    later = F.col("report_date") >= F.lit(cutoff)

    def history_f1(z, k, m):
        (r,) = evaluation.evaluate_flags(scoring.score_claims(known.where(~later), z, k, min_claims=m)).collect()
        return 2 * r.tp / (2 * r.tp + r.fp + r.fn)

    best = max((history_f1(z, 2.0, m), z, 2.0, m) for z in zs for m in ms)
    chosen, default = found["chosen"], found["default"]
    assert (chosen.history_f1, *tuple(chosen)[1:4]) == pytest.approx(best)
    assert tuple(default)[1:5] == pytest.approx((2.5, 1.5, 4, history_f1(2.5, 1.5, 4)))
    for row in (chosen, default):
        scored = scoring.score_claims(known, row.z_threshold, row.iqr_multiplier, min_claims=row.min_claims)
        assert tuple(row)[5:] == pytest.approx(tuple(evaluation.evaluate_flags(scored.where(later)).first()))


def test_thresholds_without_later_claims(spark):
    rows = evaluation.tune_rule_thresholds(spark.createDataFrame([], CLAIMS_SCHEMA)).collect()
    assert {tuple(r) for r in rows} == {("chosen", 3.0, 3.0, 5, *[0] * 6), ("default", 2.5, 1.5, 4, *[0] * 6)}


def test_audit_estimates_precision_and_recall(spark):
    scored = scoring.score_claims(read_claims(spark, tables_dir("sf0.01"))).cache()
    true = evaluation.evaluate_flags(scored).first()
    whole = evaluation.estimate_flag_quality_by_audit(scored, n=10**9).first()
    assert (whole.precision, whole.recall) == pytest.approx((true.precision, true.recall))
    part = evaluation.estimate_flag_quality_by_audit(scored, n=1_000, seed=3).first()
    assert part.flagged_audited == part.unflagged_audited == 1_000
    assert part.precision == pytest.approx(true.precision, abs=0.08)
    assert part == evaluation.estimate_flag_quality_by_audit(scored.repartition(5), n=1_000, seed=3).first()


def test_cost_change_by_hand(spark):
    before, after = dt.date(2025, 6, 30), dt.date(2026, 1, 1)
    visits = [("a", "Eye", 100.0, before)] * 2 + [("a", "Heart", 400.0, before), ("a", "Eye", 150.0, after)]
    visits += [("a", "Heart", 400.0, after)] * 3 + [("a", None, 50.0, after), ("b", "Eye", 70.0, after), ("c", "Eye", 30.0, before)]
    visits += [("a", "Eye", float("nan"), after), (None, "Eye", 9.0, after), ("a", "Eye", 9.0, dt.date(2025, 7, 1)), ("a", "Eye", 9.0, None)]
    claims = [(str(i), "p", e, "v", 1, "F", c, x, day, None, False) for i, (e, c, x, day) in enumerate(visits)]
    found = experience.explain_employer_cost_change(spark.createDataFrame(claims, CLAIMS_SCHEMA)).orderBy("employer_id")
    assert [tuple(r) for r in found.collect()] == [
        ("a", 3, 5, 600.0, 1400.0, 400.0, 350.0, 50.0),
        ("b", 0, 1, 0.0, 70.0, 70.0, 0.0, 0.0),
        ("c", 1, 0, 30.0, 0.0, -30.0, 0.0, 0.0),
    ]
