"""Hard negatives against a search through all pairs in plain Python."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimsieve.llm import hard_negatives

VECTORS = "vec_id long, embedding array<double>, label int, rank string"


def all_pairs(rows, positives=5, negatives=10):
    """Expected rows for anchors with an id divisible by 3."""
    usable = {}
    for vec_id, vector, label, _ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[2] or 0)):
        if None in (vec_id, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        usable.setdefault(vec_id, (label, [math.floor(256 * x) for x in vector]))
    found = set()
    for anchor, (label, vector) in usable.items():
        if anchor % 3:
            continue
        scored = [(-sum(a * b for a, b in zip(vector, v)), k, other) for k, (other, v) in usable.items() if k != anchor]
        scored.sort()
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score][:negatives]
            found |= {(anchor, positive, k + 1, n[1], -score, -n[0]) for k, n in enumerate(near)}
    return found


def mined(spark, rows):
    vectors = spark.createDataFrame(rows, VECTORS)
    found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 3 == 0).collect()
    assert len(found) == len(set(found))
    return {tuple(row) for row in found}


@pytest.mark.parametrize("size", [0.4, 3e3, 1e6])  # two fields in a double, one field, and unbounded integers
def test_all_pairs_agree(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "_FEW_CANDIDATES", 20)  # several blocks of candidates
    monkeypatch.setattr(hard_negatives, "_ANCHOR_VALUES", 100)  # and of anchors
    monkeypatch.setattr(hard_negatives, "_SCORES", 40)
    draw = random.Random(5)
    vectors = [[draw.uniform(-size / 4, size) for _ in range(6)] for _ in range(60)]
    rows = [(k, draw.choice(vectors), draw.randrange(3), "x") for k in range(90)]  # many equal vectors tie
    rows += [
        (200, None, 1, "x"), (201, [None] * 6, 1, "x"), (204, [math.nan] * 6, 1, "x"), (207, [math.inf] * 6, 1, "x"),
        (None, vectors[0], 1, "x"), (210, vectors[0], None, "x"), (213, vectors[0][:3], 1, None), rows[3], rows[4],
    ]
    expected = all_pairs(rows)
    assert len(expected) > 300
    assert mined(spark, rows) == expected


def test_few_or_no_vectors(spark):
    assert mined(spark, []) == set()
    assert mined(spark, [(3, [1.0], 1, "x")]) == set()
    assert mined(spark, [(3, [1.0], 1, "x"), (4, [1.0], 1, "x"), (5, [0.5], 2, "x")]) == {(3, 4, 1, 5, 65536, 32768)}


def test_packed_products_are_exact():
    draw = np.random.default_rng(2)
    for top in (2, 300, 40_000, 2**26):
        a, b = (draw.integers(-top, top, (n, 7)) for n in (5, 11))
        expected = a @ b.T
        assert (hard_negatives.packed_products(a.astype(float), b.astype(float)) == expected).all()
