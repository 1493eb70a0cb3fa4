"""Generated inputs: the burst rule and the fences against brute-force Python."""

from __future__ import annotations

import datetime as dt

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from claimsieve.operators import amount_rule, frequency_rule
from claimsieve.schema import CLAIMS_SCHEMA

BASE = dt.date(2025, 1, 1)
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def claims_rows(records):
    names = CLAIMS_SCHEMA.fieldNames()
    rows = []
    for i, rec in enumerate(records):
        full = {c: None for c in names}
        full.update(claim_id=f"C{i}", is_injected_fraud=False)
        full.update(rec)
        rows.append(tuple(full[c] for c in names))
    return rows


def bursts_brute_force(visits, window_days, min_claims):
    """Patients with some min_claims consecutive sorted visits within window_days days."""
    out = set()
    for patient, days in visits.items():
        dated = sorted(d for d in days if d is not None)
        for i in range(len(dated) - min_claims + 1):
            if dated[i + min_claims - 1] - dated[i] <= window_days:
                out.add(patient)
                break
    return out


@SLOW
@given(
    visits=st.dictionaries(
        st.sampled_from([f"P{i}" for i in range(12)]),
        st.lists(st.one_of(st.none(), st.integers(0, 120)), min_size=0, max_size=12),
        max_size=12,
    ),
    window_days=st.integers(0, 40),
    min_claims=st.integers(1, 5),
)
def test_frequent_patients_match_brute_force(spark, visits, window_days, min_claims):
    records = [
        {"patient_id": p, "visit_date": None if d is None else BASE + dt.timedelta(days=d)}
        for p, days in visits.items()
        for d in days
    ]
    claims = spark.createDataFrame(claims_rows(records), CLAIMS_SCHEMA)
    got = {r[0] for r in frequency_rule.frequent_patients(claims, window_days, min_claims).collect()}
    assert got == bursts_brute_force(visits, window_days, min_claims)


@SLOW
@given(
    groups=st.dictionaries(
        st.sampled_from(["A", "B", "C", "a"]),
        st.lists(
            st.one_of(st.none(), st.integers(-5, 60).map(lambda x: x * 1000.0), st.floats(0, 1e6)),
            min_size=1,
            max_size=25,
        ),
        min_size=1,
        max_size=4,
    ),
    k=st.sampled_from([0.0, 1.5, 3.0]),
)
def test_fences_match_numpy(spark, groups, k):
    records = [
        {"diagnosis_category": g, "claim_amount": a} for g, amounts in groups.items() for a in amounts
    ]
    claims = spark.createDataFrame(claims_rows(records), CLAIMS_SCHEMA)
    got = {r["diagnosis_category"]: r for r in amount_rule.category_bounds(claims, k).collect()}
    for g, amounts in groups.items():
        values = [a for a in amounts if a is not None]
        if not values:
            assert got[g]["q1"] is None
            continue
        q1, q3 = np.percentile(values, [25, 75], method="linear")
        assert abs(got[g]["q1"] - q1) <= 1e-6 * max(1.0, abs(q1))
        assert abs(got[g]["q3"] - q3) <= 1e-6 * max(1.0, abs(q3))
        assert abs(got[g]["upper_bound"] - (q3 + k * (q3 - q1))) <= 1e-6 * max(1.0, abs(q3))
