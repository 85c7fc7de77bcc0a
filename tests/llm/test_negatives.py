"""Hard negatives, compared with all scores worked out one by one."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from labrador.llm import hard_negatives
from labrador.llm.hard_negatives import Kronecker, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, anchor string, rank int, score int, id string"


def _by_hand(rows: list[tuple]) -> set[tuple]:
    sound = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
             if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for a, va, la in sound:
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, label) for i, v, label in sound)
        for p, pid, _ in [s for s in scored if s[2] == la and s[1] != a][:5]:
            hits = [(i, -s) for s, i, label in scored if label != la and -80 * p <= -100 * s <= -100 * p]
            out |= {(a, pid, k, i, -p, s) for k, (i, s) in enumerate(hits[:5], 1)}
    return out


def test_negatives_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CANDIDATES", 37)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    monkeypatch.setattr(hard_negatives, "CELLS", 100)
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, [float(np.float32(x + rng.gauss(0, 0.4))) for x in centres[i % 4]], i % 4 if i % 7 else (i + 1) % 4) for i in range(250)]
    rows += [(300 + i, rows[5][1], i % 3) for i in range(40)]  # ties
    rows += [(400, None, 1), (401, [1.0, None, 1.0], 1), (402, [math.nan] * 6, 1), (410, [math.inf] * 6, 1), (420, rows[0][1], None), (None, rows[0][1], 1), (430, [1.5], 2), (440, [], 2)]
    df = spark.createDataFrame([(*r, "x", 1, 1, "y") for r in rows], SCHEMA).repartition(3)
    found = [tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == _by_hand(rows)


@pytest.mark.parametrize("largest", [1, 200, 40_000, 2**28])
def test_packed_products_are_exact(largest):
    rng = np.random.default_rng(1)
    a, b = (rng.integers(-largest, largest + 1, (n, 9)).astype(float) for n in (4, 23))
    a[0], b[0] = largest, -largest
    product = Kronecker(largest, 9)
    expected = a.astype(object).astype(np.int64) @ b.astype(np.int64).T
    assert (product.scores(a, b, product.packed(b)) == expected).all()


def test_empty_and_repeated_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(none, F.lit(True)).count() == 0
    rows = [(0, [1.0, 0.0], 1)] * 2 + [(1, [1.0, 0.0], 1), (2, [0.9, 0.0], 2)]
    df = spark.createDataFrame([(*r, "x", 1, 1, "y") for r in rows], SCHEMA)
    found = mine_hard_negatives(df, F.col("vec_id") == 0)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 256 * 256, 256 * 230)]
    assert mine_hard_negatives(df, F.lit(None).cast("boolean")).count() == 0
    with pytest.raises(ValueError):
        mine_hard_negatives(spark.createDataFrame([(1, [3e30], 1, "", 1, 1, "")], SCHEMA), F.lit(True))
