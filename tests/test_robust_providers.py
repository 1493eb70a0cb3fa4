"""The robust provider rule against a plain-Python run of its rounds."""

from __future__ import annotations

import random
import statistics

import pytest

from claimsieve.operators import provider_rule
from claimsieve.schema import CLAIMS_SCHEMA


def test_rounds_match_brute_force(spark):
    draw = random.Random(3)
    means = {f"v{i}": draw.gauss(100, 5) for i in range(40)} | {"high": 400.0, "higher": 5000.0, "raised": 150.0}
    rows = [("c", "p", "e", v, 1, "F", "k", m, None, None, False) for v, m in means.items()]
    left, removed = dict(means), {}
    for round_no in range(1, 10):
        mu, sd = statistics.mean(left.values()), statistics.stdev(left.values())
        out = [v for v, m in left.items() if (m - mu) / sd > 2.5]
        if not out:
            break
        removed |= {v: round_no for v in out}
        left = {v: m for v, m in left.items() if v not in removed}
    assert [removed[v] for v in ("higher", "high", "raised")] == [1, 2, 3]
    found = provider_rule.robust_provider_outliers(spark.createDataFrame(rows, CLAIMS_SCHEMA)).collect()
    assert {r.provider_id: r.round_removed for r in found if r.flagged_provider} == removed
    for r in found:
        assert r.provider_z_score == pytest.approx((means[r.provider_id] - mu) / sd)
