"""Whitened components against numpy on the whole table, and odd rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagwise.llm.whitening import quantised, whiten

SCHEMA = "vec_id long, embedding array<long>, whitened string, data string"


def test_equals_numpy(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(3000, 12)) @ rng.normal(size=(12, 12)) * 40).astype(int) + 1_000_000
    rows = [(i, v.tolist(), "x", None) for i, v in enumerate(vectors)]
    odd = [(9000, None, None, None), (9001, [], None, None), (9002, [1] * 11 + [None], None, None), (9003, [1, 2], None, None)]
    found = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(3), components=5).orderBy("vec_id", "component").collect()
    assert [(r.vec_id, r.component) for r in found] == [(i, c) for i in range(3000) for c in range(1, 6)]
    n, sums = len(vectors), vectors.sum(0)
    values, axes = np.linalg.eigh(np.cov((vectors - 1_000_000).T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    expected = (vectors - sums / n) @ axes[:, :5] / np.sqrt(values[:5])
    whitened = np.array([r.whitened for r in found]).reshape(n, 5)
    signs = np.sign((whitened * expected).sum(0))
    assert np.abs(whitened - signs * expected).max() < 1e-6
    assert [r.deviation for r in found[::5]] == ((n * vectors - sums) ** 2).sum(1).tolist()
    assert [r.explained for r in found[:5]] == pytest.approx((values / values.sum())[:5].tolist())
    assert {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9


def test_directions_without_variance(spark):
    rows = [(i % 7, [i % 5, 3, 2 * (i % 5)], None, None) for i in range(50)] + [(None, [0, 3, 0], None, None)]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 51 * 3
    assert {round(r.explained, 9) for r in found} == {1.0, 0.0}
    assert all(r.whitened == 0 for r in found if r.component > 1) and found[0].identity_error == pytest.approx(1)
    (alone,) = whiten(spark.createDataFrame([(1, [4], None, None)], SCHEMA)).collect()
    assert tuple(alone)[:6] == (1, 1, 1, 0, 0.0, 0.0)


def test_no_rows(spark):
    assert whiten(spark.createDataFrame([(1, None, None, None)], SCHEMA)).collect() == []


def test_quantised(spark):
    rows = [(0, [0.5, -0.01]), (1, [1.0, math.nan]), (2, [math.inf, 0.0]), (3, [None, 1.0]), (4, None)]
    found = spark.createDataFrame(rows, "id long, v array<float>").select("id", quantised(F.col("v"), 64).alias("q")).collect()
    assert {r.id: r.q for r in found} == {0: [32, -1], 1: None, 2: None, 3: None, 4: None}
