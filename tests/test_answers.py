"""Exact medians against Python's own."""

import random
import statistics

import pytest

from tagwise.operators.answers import exact_medians


def test_medians_of_hot_small_and_odd_groups(spark):
    rng = random.Random(3)
    rows = [("hot", float(rng.choice([0, 5, rng.randint(0, 10**9)]))) for _ in range(5001)]
    rows += [("close", 86_400 + rng.randint(0, 10**6) / 10**6) for _ in range(2000)]
    rows += [("one", 7.5), ("two", 0.0), ("two", 10.0**9), ("", 0.0), ("", 0.0), ("same", 3.0), ("same", 3.0), ("same", 3.0)]
    rows += [("apart", v) for v in (1.0, 1.0, 500.0, 500.0)]
    rows += [("hot", None), ("none", None), (None, 4.0)]
    counted = spark.createDataFrame(rows, "tag string, wait double").groupBy("tag", "wait").count()
    found = {r.tag: r.median for r in exact_medians(counted, "tag", "wait", "count").collect()}
    groups = {}
    for tag, wait in rows:
        if wait is not None and tag is not None:
            groups.setdefault(tag, []).append(wait)
    assert found.keys() == groups.keys()
    assert found == {tag: pytest.approx(statistics.median(waits), rel=1e-15) for tag, waits in groups.items()}


def test_no_rows(spark):
    assert exact_medians(spark.createDataFrame([], "tag string, wait double, n long"), "tag", "wait", "n").collect() == []
