"""Hard negatives against a comparison of all pairs, with vectors made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxledger.llm.hard_negatives import mine_hard_negatives, multiply

VECTORS = "vec_id long, embedding array<float>, label int, rank string, vector int"  # the last two names clash with columns the operator uses


def brute_force(rows, positives, negatives, window):
    best: dict[int, tuple] = {}
    for i, vector, label, *_ in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            best[i] = min(best.get(i, (math.inf,)), (label, [math.floor(256 * float(np.float32(x))) for x in vector]))
    found = set()
    for a, (label, vector) in best.items():
        scored = [(-sum(x * y for x, y in zip(vector, v)), i, own) for i, (own, v) in best.items() if i != a]
        for p, positive, _ in sorted(s for s in scored if s[2] == label)[:positives] if a % 3 == 0 else ():
            near = sorted(s for s in scored if s[2] != label and window[0] * -p <= 100 * -s[0] <= window[1] * -p)
            found |= {(a, positive, k + 1, n, -p, -s) for k, (s, n, _) in enumerate(near[:negatives])}
    return found


@pytest.mark.parametrize("least", [1, 3, 16])
def test_products_are_exact_for_any_shape(least):
    rng = np.random.default_rng(2)
    for m, k, n in ((1, 1, 1), (7, 5, 3), (33, 64, 20), (2, 100, 31)):
        a, b = rng.integers(-(2**27), 2**27, (m, k)), rng.integers(-(2**27), 2**27, (k, n))
        assert np.array_equal(multiply(a, b, least), a @ b)


@pytest.mark.parametrize(("cell_rows", "window"), [(4096, (30, 90)), (7, (30, 90)), (16, (0, 100))])
def test_hard_negatives_match_all_pairs(spark, cell_rows, window):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=6).round(1)], int(rng.integers(4)), "x", 1) for i in range(120)]
    rows += [(i + 200, rows[i][1], 2, "x", 1) for i in range(40)]  # ties
    rows += [(300, None, 1, "x", 1), (303, [1.0, None], 1, "x", 1), (306, [math.nan], 1, "x", 1), (309, [math.inf], 1, "x", 1), (312, [1.0], None, "x", 1),
             (None, [1.0], 1, "x", 1), (315, [], 1, "x", 1), (318, [2.0, 1.0], 99, "x", 1), rows[3], (6, [0.0], 0, "x", 1)]
    found = mine_hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 3 == 0, 3, 4, window, cell_rows=cell_rows)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(rows, 3, 4, window)


def test_no_vectors_and_no_anchors_give_no_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0
    assert mine_hard_negatives(spark.createDataFrame([(1, [1.0], 1, "x", 1)], VECTORS), F.lit(False)).count() == 0
