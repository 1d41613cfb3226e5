import math
import random

import numpy as np
from pyspark.sql import functions as F

from churnwise.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, rank int"


def _expected(rows, positives=5, negatives=3):
    """Row by row, for rows that all take part."""
    held = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows]
    out = []
    for i, v, label in held:
        if i % 50:
            continue
        scored = sorted(((-sum(x * y for x, y in zip(v, w)), j, other) for j, w, other in held if j != i))
        for p, j, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p]
            out += [(i, j, rank + 1, s[1], -p, -s[0]) for rank, s in enumerate(near[:negatives])]
    return sorted(out)


def _vectors(n: int, width: int, seed: int) -> list[tuple]:
    chance = random.Random(seed)
    centres = [[chance.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    # Coarse values make many equal scores.
    return [(i, [round(4 * (c + chance.gauss(0, .7))) / 4 for c in chance.choice(centres)], chance.randrange(5)) for i in range(n)]


def test_products_are_exact_for_any_shape():
    chance = np.random.default_rng(1)
    for shape in ((1, 1, 1), (70, 33, 41), (129, 64, 200), (0, 5, 3), (65, 0, 40)):
        a, b = chance.integers(-2**20, 2**20, shape[:2]), chance.integers(-2**20, 2**20, (shape[2], shape[1]))
        assert (mining.inner_products(a, b, 8) == a @ b.T).all()


def test_negatives_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(mining, "ANCHORS_PER_TILE", 3)
    monkeypatch.setattr(mining, "CANDIDATES_PER_TILE", 90)
    rows = _vectors(420, 9, 2)
    found = mining.hard_negatives(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA), F.col("id") % 50 == 0)
    expected = _expected(rows)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 50


def test_odd_rows_take_no_part(spark):
    """Made up for the test: vectors with nulls, NaN and infinity, a repeated row, short and empty vectors."""
    rows = [(r[0], r[1], r[2]) for r in _vectors(101, 4, 3)]
    odd = [(201, [1.0, None, 1.0, 1.0], 1), (202, [float("nan")] * 4, 1), (203, [float("inf"), 0.0, 0.0, 0.0], 1), (204, None, 1), (205, [9.0] * 4, None),
           (None, [9.0] * 4, 1), (206, [1e30, 0.0, 0.0, 0.0], 1), rows[50], rows[7]]
    short = [(301, [2.0], 1), (302, [], 2)]
    found = mining.hard_negatives(spark.createDataFrame([(*r, 0) for r in rows + odd + short], SCHEMA), F.col("id") % 50 == 0)
    padded = [(i, v + [0.0] * (4 - len(v)), label) for i, v, label in rows + short]
    assert sorted(map(tuple, found.collect())) == _expected(padded)
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("id") % 50 == 0).count() == 0
