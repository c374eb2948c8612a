"""The forest against a plain search for the best split, and with thousands of cities."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from hazeline.operators import forest


def _sse(y, w):
    return (w * (y - np.average(y, weights=w)) ** 2).sum() if w.sum() else 0.0


def test_root_splits_are_the_best_on_offer(spark):
    rng = np.random.default_rng(3)
    n, kinds, trees = 400, 5, 12
    x, kind, keys = rng.integers(0, 9, (n, 2)), rng.integers(0, kinds, n), rng.integers(-(2**62), 2**62, n)
    y = (3 * x[:, 0] + 20 * (kind == 2) + rng.integers(0, 5, n)).astype(float)
    dense = np.concatenate([x, kind[:, None] == np.arange(kinds)], axis=1).astype(float)
    vectors = [Vectors.dense(v) if i % 2 else Vectors.sparse(2 + kinds, [(int(j), v[j]) for j in np.flatnonzero(v)]) for i, v in enumerate(dense)]
    rows = spark.createDataFrame([(int(k), float(t), v) for k, t, v in zip(keys, y, vectors)], ["key", "label", "features"]).repartition(3)
    cuts = [np.array([1.0, 3.0, 6.0]), np.array([2.0, 4.0])]
    grown = forest.grow_forest(rows, cuts, 2 + kinds, trees, 2, seed=7)
    drawn, offered = forest.draws(keys, trees).astype(float), forest._offered(7, trees, 0, 2 + kinds)
    for t in range(trees):
        met = {(f, c): dense[:, f] <= c for f in (0, 1) for c in cuts[f]} | {(f, None): dense[:, f] == 1 for f in range(2, 2 + kinds)}
        cost = {s: _sse(y[m], drawn[t][m]) + _sse(y[~m], drawn[t][~m]) for s, m in met.items() if offered[t, 0, s[0]]}
        f, c = int(grown.feature[t, 0]), float(grown.threshold[t, 0])
        best = (f, None if np.isnan(c) else c)
        assert cost[best] == pytest.approx(min(cost.values()))
        assert grown.prediction[t, 1] == pytest.approx(np.average(y[met[best]], weights=drawn[t][met[best]]))
