"""Mined negatives against a plain search of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from retailrecon.llm import hard_negatives

ROWS = "vec_id long, embedding array<float>, label int"


def plain(rows: list[tuple], every: int, k: int) -> set[tuple]:
    usable = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows
              if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    result = set()
    for a, (x, label) in usable.items():
        if a % every:
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y)), i, other) for i, (y, other) in usable.items() if i != a and len(y) == len(x))
        for p, positive, _ in [s for s in scored if s[2] == label][:k]:
            fits = [(n, i) for n, i, other in scored if other != label and 80 * -p <= 100 * -n <= 100 * -p]
            result |= {(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fits[:k], 1)}
    return result


def made_up_rows(n: int, spread: float) -> list[tuple]:
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 12))
    rows = [(i, (centres[i % 6] + spread * rng.normal(size=12)).astype(np.float32).tolist(), i % 6 // 2) for i in range(n)]
    copies = [(n + i, rows[0][1], i % 3) for i in range(40)]
    odd = [(n + 100, None, 1), (n + 200, rows[1][1], None), (n + 300, [float("nan")] * 12, 1), (n + 400, [None] * 12, 1), (None, rows[1][1], 1),
           (n + 500, [0.0] * 12, 1), (n + 600, [float("inf")] * 12, 0), (n + 700, [1.0, 2.0], 0), (n + 701, [1.0, 2.0], 1), (n + 702, [1.0, 2.1], 0), (n + 800, [], 1)]
    return rows + copies + odd


@pytest.mark.parametrize("spread", [0.02, 0.5])
def test_negatives_equal_plain_search(spark, spread):
    rows = made_up_rows(500, spread)
    random.Random(1).shuffle(rows)
    vectors = spark.createDataFrame(rows + rows[:30], ROWS).selectExpr("*", "'x' as vector", "'x' as size", "'x' as held_part")
    want = plain(rows, 20, 5)
    assert len(want) > 100
    assert {tuple(r) for r in hard_negatives.hard_negatives(vectors, 20).collect()} == want
    assert {tuple(r) for r in hard_negatives.hard_negatives(vectors, 20, block_rows=9).collect()} == want


def test_bounds_hold_and_spare_work():
    """Close anchors leave few candidates to score again."""
    rng = np.random.default_rng(3)
    x = np.floor(256 * rng.normal(size=(2000, 16)))
    anchors = np.floor(x[0] + rng.normal(size=(50, 16)))
    scored = 0

    def wanted(at, low, high):
        exact = x @ anchors[at]
        assert (low <= exact).all() and (exact <= high).all()
        return high >= hard_negatives.best_bound(low, 5)

    for at, rows, scores in hard_negatives.walk(hard_negatives.spanning_tree(anchors), anchors, x, wanted):
        assert set(np.argsort(-(x @ anchors[at]))[:5]) <= set(rows) and (scores == x[rows] @ anchors[at]).all()
        scored += len(rows)
    assert scored < 50 * 2000 / 10


def test_large_scores_and_no_rows(spark):
    big = 2.0**21
    rows = [(0, [big, 1.0], 0), (1, [big, 2.0], 0), (2, [big - 1, 1.0], 1), (3, [2.0**60, 0.0], 1)]
    assert {tuple(r) for r in hard_negatives.hard_negatives(spark.createDataFrame(rows, ROWS)).collect()} == plain(rows[:3], 100, 5)
    assert hard_negatives.hard_negatives(spark.createDataFrame([], ROWS)).count() == 0
