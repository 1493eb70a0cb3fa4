"""Boundary cases of the three rules and of the combined score, on small hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimsieve.operators import amount_rule, frequency_rule, provider_rule, scoring
from claimsieve.schema import CLAIMS_SCHEMA


def claims_from(spark, rows):
    """Claims rows from dicts; missing columns are NULL and the label defaults to false."""
    full = []
    for i, r in enumerate(rows):
        rec = {c: None for c in CLAIMS_SCHEMA.fieldNames()}
        rec["claim_id"] = f"C{i:05d}"
        rec["is_injected_fraud"] = False
        rec.update(r)
        full.append(tuple(rec[c] for c in CLAIMS_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, CLAIMS_SCHEMA)


def provider_rows(amounts_by_provider):
    rows = []
    for provider, amounts in amounts_by_provider:
        rows += [{"provider_id": provider, "claim_amount": a} for a in amounts]
    return rows


def z_by_provider(spark, rows):
    out = provider_rule.provider_stats(claims_from(spark, rows)).collect()
    return {r["provider_id"]: (r["provider_z_score"], r["flagged_provider"]) for r in out}


def test_provider_basic_case(spark):
    rows = provider_rows([(f"P{i}", [100.0]) for i in range(8)] + [("P8", [1000.0])])
    z = z_by_provider(spark, rows)
    assert z["P0"][0] == pytest.approx(-1 / 3, abs=1e-6)
    assert z["P8"][0] == pytest.approx(8 / 3, abs=1e-6)
    assert [p for p, (_, f) in z.items() if f] == ["P8"]


def test_provider_uses_sample_deviation(spark):
    rows = provider_rows([(f"P{i}", [100.0]) for i in range(7)] + [("P7", [1000.0])])
    z = z_by_provider(spark, rows)
    assert z["P7"][0] == pytest.approx(2.474874, abs=1e-6)
    assert not any(f for _, f in z.values())


def test_provider_test_is_one_sided(spark):
    rows = provider_rows([(f"P{i}", [1000.0]) for i in range(8)] + [("P8", [100.0])])
    z = z_by_provider(spark, rows)
    assert z["P8"][0] == pytest.approx(-8 / 3, abs=1e-6)
    assert not any(f for _, f in z.values())


def test_provider_means_are_unweighted_and_null_keys_stay_out(spark):
    rows = provider_rows([(f"P{i}", [100.0]) for i in range(8)] + [("P8", [1000.0])])
    rows += [{"provider_id": "P0", "claim_amount": 100.0}] * 49
    rows += [{"provider_id": None, "claim_amount": 1_000_000.0}]
    rows += [{"provider_id": "P1", "claim_amount": float("nan")}]
    z = z_by_provider(spark, rows)
    assert None not in z
    assert z["P8"][0] == pytest.approx(8 / 3, abs=1e-6)
    flags = provider_rule.flag_provider_outliers(claims_from(spark, rows))
    null_row = flags.where(F.col("provider_id").isNull()).first()
    assert null_row["provider_z_score"] is None and null_row["flagged_provider"] is False


@pytest.mark.parametrize("amounts", [[[100.0]] * 9, [[100.0]]])
def test_provider_zero_or_undefined_deviation(spark, amounts):
    rows = provider_rows([(f"P{i}", a) for i, a in enumerate(amounts)])
    z = z_by_provider(spark, rows)
    assert all(v == (None, False) for v in z.values())


def bounds_and_flags(spark, amounts):
    rows = [{"diagnosis_category": "X", "claim_amount": a} for a in amounts]
    claims = claims_from(spark, rows)
    b = amount_rule.category_bounds(claims).first()
    flagged = [
        r["claim_amount"]
        for r in amount_rule.flag_amount_outliers(claims).where("flagged_amount").collect()
    ]
    return (b["q1"], b["q3"], b["lower_bound"], b["upper_bound"]), sorted(flagged)


@pytest.mark.parametrize(
    "amounts, fences, flagged",
    [
        ([10.0, 20.0, 30.0, 40.0, 70.0], (20, 40, -10, 70), []),
        ([10.0, 20.0, 30.0, 40.0, 71.0], (20, 40, -10, 70), [71.0]),
        ([1.0, 2.0, 3.0, 4.0], (1.75, 3.25, -0.5, 5.5), []),
        ([1.0, 100.0, 101.0, 102.0, 103.0], (100, 102, 97, 105), [1.0]),
        ([5.0, 5.0, 5.0, 5.0, 6.0], (5, 5, 5, 5), [6.0]),
        ([42.0], (42, 42, 42, 42), []),
        ([10.0, 20.0, 30.0, 40.0, 70.0, None, float("nan")], (20, 40, -10, 70), []),
    ],
)
def test_amount_fences(spark, amounts, fences, flagged):
    got, got_flagged = bounds_and_flags(spark, amounts)
    assert got == pytest.approx(fences)
    assert got_flagged == flagged


def test_amount_null_category_and_no_amounts(spark):
    rows = [
        {"diagnosis_category": None, "claim_amount": 1e9},
        {"diagnosis_category": "Y", "claim_amount": None},
        {"diagnosis_category": "y", "claim_amount": 5.0},
    ]
    claims = claims_from(spark, rows)
    bounds = {r["diagnosis_category"]: r for r in amount_rule.category_bounds(claims).collect()}
    assert set(bounds) == {"Y", "y"}
    assert bounds["Y"]["q1"] is None and bounds["Y"]["upper_bound"] is None
    assert amount_rule.flag_amount_outliers(claims).where("flagged_amount").count() == 0


BASE_DAY = dt.date(2025, 3, 1)


def burst_flags(spark, offsets, patient="A"):
    rows = [
        {"patient_id": patient, "visit_date": None if o is None else BASE_DAY + dt.timedelta(days=o)}
        for o in offsets
    ]
    out = frequency_rule.flag_frequency_outliers(claims_from(spark, rows)).collect()
    return [r["flagged_frequency"] for r in out]


@pytest.mark.parametrize(
    "offsets, flagged",
    [
        ([0, 10, 20, 30], True),
        ([0, 10, 20, 31], False),
        ([0, 0, 0, 0], True),
        ([0, 1, 2], False),
        ([0, 1, 2, 3, 400], True),
        ([0, 100, 101, 102, 103], True),
        ([0, 25, 50, 75], False),
        ([0, 1, 2, None], False),
    ],
)
def test_frequency_bursts(spark, offsets, flagged):
    assert burst_flags(spark, offsets) == [flagged] * len(offsets)


def test_frequency_null_patient_never_flagged(spark):
    assert burst_flags(spark, [0, 0, 0, 0], patient=None) == [False] * 4


def test_frequency_rejects_min_claims_below_one(spark):
    with pytest.raises(ValueError):
        frequency_rule.frequent_patients(claims_from(spark, []), min_claims=0)


def test_burst_window_and_shortest_span(spark):
    offsets = [0, 40, 41, 45, 60, 61, 62, 63, 90]
    rows = [{"patient_id": "A", "visit_date": BASE_DAY + dt.timedelta(days=o)} for o in offsets]
    claims = claims_from(spark, rows)
    w = frequency_rule.patient_burst_windows(claims).first()
    assert w["burst_start"] == BASE_DAY + dt.timedelta(days=40)
    assert w["burst_end"] == BASE_DAY + dt.timedelta(days=63)
    assert w["claims_in_window"] == 7
    span = frequency_rule.shortest_visit_spans(claims).first()
    assert span["shortest_span_days"] == 3
    profile = frequency_rule.patient_claim_profile(claims).first()
    assert profile["max_claims_31d"] == 7


def test_reasons_for_all_flag_combinations(spark):
    rows = []
    for p in (False, True):
        for a in (False, True):
            for f in (False, True):
                rows.append((p, a, f))
    df = spark.createDataFrame(rows, "flagged_provider boolean, flagged_amount boolean, flagged_frequency boolean")
    got = {(r[0], r[1], r[2]): r[3] for r in df.select("*", scoring.reasons()).collect()}
    assert got[(False, False, False)] == "-"
    assert got[(True, True, True)] == "provider outlier; amount outlier; frequency outlier"
    assert got[(True, False, True)] == "provider outlier; frequency outlier"
    assert got[(False, True, False)] == "amount outlier"
