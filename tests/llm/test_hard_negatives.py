"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tallykit.llm import hard_negatives
from tallykit.llm.hard_negatives import mine_hard_negatives

DDL = "vec_id long, label int, embedding array<float>, vector string, size string"


def negatives_by_brute_force(rows, step):
    whole = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v, *_ in rows]
    for anchor, own, values in whole:
        if anchor % step:
            continue
        scores = sorted(
            (-sum(a * b for a, b in zip(values, v)), i, label) for i, label, v in whole if i != anchor and len(v) == len(values)
        )
        for positive, name, _ in [s for s in scores if s[2] == own][:5]:
            near = [s for s in scores if s[2] != own and -50 * positive <= -100 * s[0] <= -95 * positive][:3]
            for rank, (negative, other, _) in enumerate(near, 1):
                yield anchor, name, rank, other, -positive, -negative


@pytest.mark.parametrize("cell", [8192, 40])
def test_negatives_match_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", cell)
    monkeypatch.setattr(hard_negatives, "CELL_ANCHORS", cell // 4)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(3, 6))
    rows = [(i, i % 3, (centres[(i + i % 2) % 3] + rng.normal(size=6) * 0.4).tolist(), "x", None) for i in range(240)]
    rows += [(i, i % 2, [0.5, 0.25, 0.0, 1.0, -1.0, 2.0], None, "y") for i in range(240, 300)]  # copies
    rows += [(300, 0, [1e6] * 6, "", ""), (301, 1, [7e5] * 6, "", ""), (302, 0, [9e5] * 6, "", "")]
    rows += [(400, 0, [1.0], "", ""), (401, 0, [1.0], "", ""), (402, 1, [0.75], "", "")]  # shorter vectors
    got = mine_hard_negatives(spark.createDataFrame(rows, DDL), 4).collect()
    assert sorted(map(tuple, got)) == sorted(negatives_by_brute_force(rows, 4))


def test_odd_and_empty_tables(spark):
    good = [(0, 1, [1.0, 1.0], "", ""), (1, 1, [1.0, 0.5], "", ""), (2, 2, [0.5, 0.5], "", "")]
    odd = [
        (3, None, [1.0, 1.0], "", ""), (4, 2, None, "", ""), (5, 2, [None, 1.0], "", ""), (None, 2, [1.0, 0.0], "", ""),
        (6, 2, [math.nan, 1.0], "", ""), (7, 2, [math.inf, 1.0], "", ""), (8, 2, [], "", ""), good[2], (1, 3, [9.0, 9.0], "", ""),
    ]
    got = mine_hard_negatives(spark.createDataFrame(good + odd, DDL)).collect()
    assert list(map(tuple, got)) == [(0, 1, 1, 2, 98304, 65536)]
    assert mine_hard_negatives(spark.createDataFrame([], DDL)).count() == 0
