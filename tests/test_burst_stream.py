"""Burst alerts: late claims update a patient's alert, and the window search matches brute force."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from claimsieve.schema import CLAIMS_SCHEMA
from claimsieve.streaming import bursts
from claimsieve.streaming.sources import stream_parquet
from tests.test_plans import plan_text

BASE = dt.date(2025, 6, 1)


def visit_rows(patient, offsets, start_id):
    names = CLAIMS_SCHEMA.fieldNames()
    rows = []
    for i, o in enumerate(offsets):
        rec = {c: None for c in names}
        rec.update(
            claim_id=f"C{start_id + i}",
            patient_id=patient,
            visit_date=BASE + dt.timedelta(days=o),
            is_injected_fraud=False,
        )
        rows.append(tuple(rec[c] for c in names))
    return rows


def test_late_claims_move_the_alert_earlier(spark, scratch_dir):
    inbox = os.path.join(scratch_dir, "inbox")
    changes = os.path.join(scratch_dir, "changes")
    checkpoint = os.path.join(scratch_dir, "ck")
    os.makedirs(inbox)

    def arrive(rows, name):
        staged = os.path.join(scratch_dir, "staged", name)
        spark.createDataFrame(rows, CLAIMS_SCHEMA).coalesce(1).write.parquet(staged)
        os.makedirs(inbox, exist_ok=True)
        for f in os.listdir(staged):
            if f.endswith(".parquet"):
                os.replace(os.path.join(staged, f), os.path.join(inbox, f"{name}-{f}"))

    def run():
        stream = stream_parquet(spark, inbox, CLAIMS_SCHEMA, max_files_per_trigger=1)
        return {r["patient_id"]: r for r in bursts.run_burst_alerts(spark, stream, changes, checkpoint).collect()}

    assert run() == {}
    arrive(visit_rows("A", [100, 101, 102, 103], 0) + visit_rows("B", [0, 50], 10), "part1")
    first = run()
    assert set(first) == {"A"}
    assert first["A"]["burst_start"] == BASE + dt.timedelta(days=100)
    assert first["A"]["claims_in_window"] == 4
    # Late claims: an earlier window for A, and a first burst for B.
    arrive(visit_rows("A", [10, 12, 14, 15, 16], 20) + visit_rows("B", [1, 2, 3], 30), "part2")
    second = run()
    assert set(second) == {"A", "B"}
    assert second["A"]["burst_start"] == BASE + dt.timedelta(days=10)
    assert second["A"]["burst_end"] == BASE + dt.timedelta(days=16)
    assert second["A"]["claims_in_window"] == 5
    assert second["B"]["claims_in_window"] == 4


def brute_window(days, window_days, min_claims):
    dated = sorted(days)
    for d in sorted(set(dated)):
        inside = [x for x in dated if d <= x <= d + window_days]
        if len(inside) >= min_claims:
            return d, max(inside), len(inside)
    return None


@pytest.mark.parametrize("window_days, min_claims", [(0, 1), (0, 2), (6, 3), (30, 4), (45, 6)])
def test_windows_match_brute_force(spark, window_days, min_claims):
    draw = random.Random(window_days)
    visits = {f"P{p}": [draw.randint(-40, 120) for _ in range(draw.randint(1, 25))] for p in range(200)}
    rows = [row for patient, days in visits.items() for row in visit_rows(patient, days, 0)]
    rows += [row[:1] + (None,) + row[2:] for row in rows[:10]]  # claims without a patient
    claims = spark.createDataFrame(rows, CLAIMS_SCHEMA)
    found = bursts.first_windows(bursts.burst_alert_changes(claims, window_days, min_claims))
    got = {r[0]: ((r[1] - BASE).days, (r[2] - BASE).days, r[3]) for r in found.collect()}
    expected = {patient: brute_window(days, window_days, min_claims) for patient, days in visits.items()}
    assert got == {patient: window for patient, window in expected.items() if window}


def test_a_claim_is_shuffled_once_with_its_day_alone(spark):
    claims = spark.createDataFrame(visit_rows("A", [0, 1, 2, 3], 0), CLAIMS_SCHEMA)
    plan = plan_text(bursts.burst_alert_changes(claims))
    assert "Generate" not in plan and "count" not in plan
