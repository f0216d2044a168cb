"""Hard negatives of made-up vectors against a comparison of all rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokeflow.llm import hard_negatives
from spokeflow.llm.hard_negatives import exact_products, mine_hard_negatives, primes_for, residues


def plain(rows, anchor, positives=5, negatives=3, low=50, high=95, scale=256):
    good = {}
    for i, label, v in rows:
        if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v):
            good[i] = min(good.get(i, (label, v)), (label, v))
    whole = {i: (label, [math.floor(scale * x) for x in v]) for i, (label, v) in good.items()}
    out = []
    for a, (label, v) in whole.items():
        if not anchor(a):
            continue
        scores = [(-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in whole.items() if i != a and len(v) == len(w)]
        scores.sort()
        for p, i in [(-s, i) for s, i, other in scores if other == label][:positives]:
            fit = [(-s, j) for s, j, other in scores if other != label and low * p <= -100 * s <= high * p][:negatives]
            out += [(a, i, k + 1, j, p, s) for k, (s, j) in enumerate(fit)]
    return sorted(out)


@pytest.mark.parametrize("size", [1e2, 1e5, 8e6])
def test_products_are_exact(size):
    r = np.random.default_rng(1)
    a, b = (r.integers(-size, size, (n, 150)) for n in (20, 30))
    a[0], b[0] = size, -size
    primes = primes_for(150 * int(size) ** 2)
    assert (exact_products(residues(a, primes), residues(b, primes), primes) == a @ b.T).all()


@pytest.mark.parametrize(("blocks", "scores"), [((4096, 16384), 1 << 21), ((7, 30), 50)])
def test_equals_comparison_of_all_rows(spark, monkeypatch, blocks, scores):
    for name, value in zip(("ANCHOR_BLOCK", "ROW_BLOCK", "SCORES"), (*blocks, scores)):
        monkeypatch.setattr(hard_negatives, name, value)
    r = np.random.default_rng(2)
    middles = r.normal(size=(4, 12)) * 0.3
    rows = [(i, int(r.integers(3)), np.round(middles[i % 4] + r.normal(size=12) * 0.15, 2).tolist()) for i in range(300)]
    rows += [(1000 + i, 1, rows[0][2]) for i in range(40)] + rows[:9] + [(5, 0, rows[7][2]), (70, 2, rows[8][2])]
    rows += [(2000, None, [1.0] * 12), (None, 1, [1.0] * 12), (2010, 1, None), (2020, 1, []), (2030, 1, [None] + [1.0] * 11), (2040, 1, [math.nan] * 12), (2050, 1, [math.inf] * 12)]
    rows += [(2060, 1, [0.5, 0.5]), (2070, 1, [0.4, 0.5]), (2080, 2, [0.3, 0.5]), (2090, 5, [1.0] * 12), (2100, 1, [0.0] * 12), (2110, 2, [0.0] * 12)]
    vectors = spark.createDataFrame([(*x, "other") for x in rows], "vec_id long, label int, embedding array<double>, vector string")
    found = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain(rows, lambda i: i % 10 == 0)
    assert dict(found.dtypes)["rank"] == "int"


def test_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], "vec_id long, label int, embedding array<float>"), F.lit(True)).collect() == []
