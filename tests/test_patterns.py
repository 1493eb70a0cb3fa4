"""Peer groups, provider hopping and corrected claims on small made-up claims."""

import datetime as dt

import pytest

from claimsieve.operators import frequency_rule, patterns, quality
from claimsieve.schema import CLAIMS_SCHEMA
from claimsieve.sources.tables import read_claims
from tests.support import tables_dir

DAY = dt.date(2025, 3, 1)


def claims_of(spark, rows):
    """Claims from (claim, patient, provider, category, amount, day, report day)."""
    day = lambda n: None if n is None else DAY + dt.timedelta(n)
    made = [(c, p, "E", v, 40, "F", k, a, day(d), day(r), False) for c, p, v, k, a, d, r in rows]
    return spark.createDataFrame(made, CLAIMS_SCHEMA)


def test_hopping_window_includes_both_ends(spark):
    rows = [("c", "in", f"v{k}", "x", 1.0, 10 * k, 0) for k in range(4)] * 2
    rows += [("c", "out", f"v{k}", "x", 1.0, d, 0) for k, d in enumerate((0, 10, 20, 31))]
    rows += [("c", None, f"v{k}", "x", 1.0, 1, 0) for k in range(4)]
    (row,) = patterns.patient_provider_hopping(claims_of(spark, rows)).collect()
    assert (row.patient_id, row.window_start, row.window_end) == ("in", DAY, DAY + dt.timedelta(30))
    assert (row.distinct_providers, row.claim_count) == (4, 8)


def test_hopping_patients_are_frequent_patients(spark):
    claims = read_claims(spark, tables_dir("sf0.01"))
    hopping = patterns.patient_provider_hopping(claims).select("patient_id").distinct()
    assert hopping.count() > 0
    assert hopping.join(frequency_rule.frequent_patients(claims), "patient_id", "left_anti").isEmpty()


def test_peers_share_the_main_category(spark):
    amounts = {"a": 10.0, "b": 20.0, "c": 60.0}
    rows = [("c", "p", v, "heart", a, 0, 0) for v, a in amounts.items()]
    rows += [("c", "p", "d", k, 5.0, 0, 0) for k in ("skin", "eye")] + [("c", "p", "e", None, 5.0, 0, 0), ("c", "p", "f", "heart", None, 0, 0)]
    found = {r.provider_id: r for r in patterns.provider_peer_group_outliers(claims_of(spark, rows), 1.0).collect()}
    assert found["c"].provider_z_score == pytest.approx(30 / 26.457513) and found["c"].flagged_provider
    assert (found["d"].peer_category, found["d"].peer_count, found["d"].provider_z_score) == ("eye", 1, None)
    assert (found["e"].peer_category, found["e"].peer_count) == (None, 0)
    assert (found["f"].peer_count, found["f"].provider_z_score, found["f"].flagged_provider) == (3, None, False)


def test_changes_follow_report_order(spark):
    rows = [("one", "p", "v", "x", 5.0, 0, 3), ("one", "p", "v", "X", None, 0, 9), ("one", "p", "v", "x", 2.0, 0, None)]
    rows += [("one", "p", "v", "x", 5.0, 0, 3), ("same", "p", "v", "x", float("nan"), 0, 0), ("same", "p", "v", "x", float("nan"), 0, 0)]
    second, third = sorted(patterns.claim_resubmission_changes(claims_of(spark, rows)).collect(), key=lambda r: r.version_no)
    assert (second.previous_amount, second.claim_amount, second.amount_change) == (2.0, 5.0, 3.0)
    assert second.changed_columns == "claim_amount,report_date" and third.amount_change is None
    assert third.changed_columns == "diagnosis_category,claim_amount,report_date"


def test_last_version_is_the_deduplicated_claim(spark):
    claims = read_claims(spark, tables_dir("sf0.01"))
    changes = patterns.claim_resubmission_changes(claims)
    assert changes.where("changed_columns = ''").isEmpty()
    last = changes.groupBy("claim_id").agg({"version_no": "max"}).toDF("claim_id", "version_no").join(changes, ["claim_id", "version_no"])
    kept = quality.dedupe_claims(claims).selectExpr("claim_id", "report_date as d", "claim_amount as a")
    assert last.join(kept, "claim_id").where("not (report_date <=> d and claim_amount <=> a)").isEmpty()


def test_rebilled_treatments_follow_the_claim_just_before(spark):
    start = dt.date(2025, 3, 1)
    visits = [("c1", 0), ("c2", 5), ("c3", 12), ("c4", 20), ("c6", 40), ("c5", 40), ("c7", None)]
    rows = [
        (name, "p", "e", "h", 30, "F", "Dental", float(k), None if day is None else start + dt.timedelta(day), None, False)
        for k, (name, day) in enumerate(visits)
    ]
    rows += [("d1", None, "e", "h", 30, "F", "Dental", 1.0, start, None, False), ("d2", "p", "e", "h", 30, "F", "Other", 1.0, start, None, False)]
    found = patterns.rebilled_treatments(spark.createDataFrame(rows, CLAIMS_SCHEMA)).collect()
    assert sorted((r.claim_id, r.earlier_claim_id, r.days_apart, r.claim_amount, r.earlier_amount) for r in found) == [
        ("c2", "c1", 5, 1.0, 0.0),
        ("c3", "c2", 7, 2.0, 1.0),
        ("c6", "c5", 0, 4.0, 5.0),
    ]
