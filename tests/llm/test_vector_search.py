"""Nearest neighbours against brute force."""

import math

import numpy as np
import pytest

from tagwise.llm.vector_search import Shard, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, shard string, score string"


def cosine(a, b):
    a, b = np.array(a, np.float32).astype(float), np.array(b, np.float32).astype(float)
    return float(a @ b / math.sqrt(a @ a) / math.sqrt(b @ b))


def brute_force(rows, queries, k):
    usable = [(i, v) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    out = {}
    for i, v in usable:
        if i in queries:
            scores = {(round(-cosine(v, w), 12), j) for j, w in usable if j != i and len(w) == len(v)}
            out[i] = [j for _, j in sorted(scores)[:k]]
    return out


def found_by_query(rows):
    out = {}
    for row in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        out.setdefault(row.query_id, []).append(row.vec_id)
        assert row.rank == len(out[row.query_id])
    return out


def test_odd_vectors_ties_and_copies(spark):
    rng = np.random.default_rng(8)
    rows = [(i, rng.normal(size=6).tolist()) for i in range(40)]
    same = rng.normal(size=6).tolist()
    rows += [(i, same) for i in range(100, 160)] + [(100, same)]
    rows += [(200, None), (201, []), (202, [0.0] * 6), (203, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (204, [math.nan] * 6), (205, [math.inf] + [1.0] * 5),
             (206, [1.0, 2.0]), (207, [2.0, 1.0]), (208, [1.0]), (None, same)]
    frame = spark.createDataFrame([(i, v, "x", "y") for i, v in rows], SCHEMA)
    for shard_rows in (1000, 30):
        found = nearest_neighbours(frame, frame.where("vec_id % 2 = 0"), 5, shard_rows=shard_rows).collect()
        wanted = brute_force(rows, {i for i, _ in rows if i is not None and i % 2 == 0}, 5)
        assert found_by_query(found) == {q: near for q, near in wanted.items() if near}
        vectors = dict(rows)
        assert all(abs(r.score - cosine(vectors[r.query_id], vectors[r.vec_id])) < 1e-12 for r in found)
    assert nearest_neighbours(frame.limit(0), frame.limit(0), 5).collect() == []


@pytest.mark.parametrize("clusters", [10, 20, 30])
def test_no_tight_cluster_is_lost(clusters):
    rng = np.random.default_rng(clusters)
    centres = rng.normal(size=(clusters, 16))
    vectors = centres[rng.integers(clusters, size=2500)] + 0.03 * rng.normal(size=(2500, 16))
    shard = Shard(np.arange(2500), vectors)
    seen = np.zeros(2500, bool)
    shard.graph.reach(shard.graph.entries, seen)
    assert seen.all()
    queries = np.arange(0, 2500, 25)
    found = {}
    for query, near, _ in shard.nearest(queries, vectors[queries], 5, 256):
        found.setdefault(query, set()).add(near)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    scores = unit[queries] @ unit.T
    scores[np.arange(len(queries)), queries] = -2
    hits = [len(found[q] & set(near.tolist())) for q, near in zip(queries.tolist(), np.argsort(-scores, 1)[:, :5])]
    assert min(hits) > 0 and sum(hits) >= 0.98 * 5 * len(queries)


def test_recall(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(3000, 32)).astype(np.float32)
    vectors[2000:] = vectors[:1000] + 0.1 * rng.normal(size=(1000, 32))
    frame = spark.createDataFrame([(i, v.tolist(), None, None) for i, v in enumerate(vectors)], SCHEMA)
    found = found_by_query(nearest_neighbours(frame, frame.where("vec_id % 20 = 0"), 5, shard_rows=1500).collect())
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for query, near in found.items():
        scores = unit @ unit[query]
        scores[query] = -2
        hits += len(set(near) & set(np.argsort(-scores)[:5].tolist()))
    assert len(found) == 150 and hits >= 0.9 * 5 * 150
