"""Approximate nearest neighbours by cosine over robustly pruned graphs.

Vectors are dealt to shards. A task builds the directed graph of its shard: a
greedy search from fixed entries proposes neighbours for each new vector, and
pruning keeps those that no kept neighbour is much closer to, so edges lead in
different directions. The queries then follow the shard's vectors through the
same task and are answered by beam search; the best of all shards are kept.

The entries lie far apart, so that every tight cluster has one, and whatever
no edge leads to becomes an entry itself. No vector is out of reach.

All searches of a block take their steps together, as array operations.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
DEGREE = 24
BUILD_BEAM = 64
QUERY_BEAM = 256
EXPAND = 4
RELAX = 1.2
#: Entries for each unit of the square root of a shard's size.
ENTRIES = 2
BLOCK = 1024


class NeighbourGraph:
    """The graph over distinct unit vectors; ``links`` holds the neighbours of each, -1 for none.

    Pruning leaves up to ``degree`` of them; as many again may link back before
    the next pruning.
    """

    def __init__(self, vectors: np.ndarray, degree: int = DEGREE, beam: int = BUILD_BEAM, relax: float = RELAX):
        self.vectors, self.degree, self.beam, self.relax = vectors, degree, beam, relax
        self.links = np.full((len(vectors), 2 * degree), -1, np.int64)
        self.entries = self.spread(ENTRIES * math.isqrt(len(vectors)))
        order = np.random.default_rng(0).permutation(len(vectors))
        order = np.concatenate((self.entries, order[~np.isin(order, self.entries)]))
        # New vectors come in blocks no larger than what is linked already; then all are linked once more.
        at = len(self.entries)
        while at < len(order):
            size = min(at, BLOCK)
            self.insert(order[at: at + size])
            at += size
        for at in range(0, len(order), BLOCK):
            self.insert(order[at: at + BLOCK])
        seen = np.zeros(len(vectors), bool)
        self.reach(self.entries, seen)
        while not seen.all():
            lost = np.array([seen.argmin()])
            self.entries = np.concatenate((self.entries, lost))
            self.reach(lost, seen)

    def spread(self, n: int) -> np.ndarray:
        """Up to ``n`` vectors: the most central one, then always the farthest from all chosen before."""
        chosen = [int((self.vectors @ self.vectors.mean(0)).argmax())]
        near = self.vectors @ self.vectors[chosen[0]]
        for _ in range(n - 1):
            chosen.append(int(near.argmin()))
            near = np.maximum(near, self.vectors @ self.vectors[chosen[-1]])
        return np.unique(chosen)

    def reach(self, ahead: np.ndarray, seen: np.ndarray) -> None:
        """Mark in ``seen`` the vectors ``ahead`` and all that links lead to from there."""
        while len(ahead):
            seen[ahead] = True
            ahead = np.unique(self.links[ahead])
            ahead = ahead[ahead >= 0]
            ahead = ahead[~seen[ahead]]

    def insert(self, new: np.ndarray) -> None:
        found, _ = self.search(self.vectors[new], self.beam)
        self.links[new, : self.degree] = self.prune(new, np.concatenate([found, self.links[new]], 1))
        self.links[new, self.degree:] = -1
        # Each neighbour links back; those without room for it have their links pruned anew.
        source, target = np.repeat(new, self.degree), self.links[new, : self.degree].ravel()
        source, target = source[target >= 0], target[target >= 0]
        known = (self.links[target] == source[:, None]).any(1)
        source, target = source[~known], target[~known]
        near = np.einsum("ij,ij->i", self.vectors[source], self.vectors[target])
        order = np.lexsort((-near, target))
        source, target = source[order], target[order]
        heads, first, counts = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, counts)
        used = (self.links >= 0).sum(1)[heads]
        full = used + counts > self.links.shape[1]
        easy = ~np.repeat(full, counts)
        self.links[target[easy], (np.repeat(used, counts) + place)[easy]] = source[easy]
        keep = ~easy & (place < self.degree)
        back = np.full((len(heads), self.degree), -1, np.int64)
        back[np.repeat(np.arange(len(heads)), counts)[keep], place[keep]] = source[keep]
        for rows in np.array_split(np.flatnonzero(full), -(-int(full.sum()) // BLOCK) or 1):
            pruned = self.prune(heads[rows], np.concatenate([self.links[heads[rows]], back[rows]], 1))
            self.links[heads[rows]] = np.concatenate([pruned, np.full_like(pruned, -1)], 1)

    def prune(self, own: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """The nearest candidates, without those that are ``relax`` times closer to a kept one than to ``own``."""
        vectors = self.vectors[candidates]
        near = (vectors @ self.vectors[own][:, :, None])[:, :, 0]
        near[(candidates < 0) | (candidates == own[:, None])] = -np.inf
        order = np.argsort(-near, 1, kind="stable")
        candidates, near = np.take_along_axis(candidates, order, 1), np.take_along_axis(near, order, 1)
        vectors = np.take_along_axis(vectors, order[:, :, None], 1)
        apart = self.relax**2 * (1 - vectors @ vectors.transpose(0, 2, 1))
        alive, rows = np.isfinite(near), np.arange(len(own))
        kept = np.full((len(own), self.degree), -1, np.int64)
        for k in range(self.degree):
            pick = alive.argmax(1)
            some = alive[rows, pick]
            if not some.any():
                break
            kept[some, k] = candidates[rows, pick][some]
            alive &= ~(some[:, None] & ((apart[rows, pick] <= (1 - near)) | (candidates == candidates[rows, pick][:, None])))
        return kept

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest vectors found for each query, nearest first (-1: none), and their cosines."""
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)
        seen[:, -1] = True
        ids = np.full((len(queries), beam), -1, np.int64)
        near = np.full((len(queries), beam), -np.inf, np.float32)
        done = np.ones((len(queries), beam), bool)
        first = queries @ self.vectors[self.entries].T
        order = np.argsort(-first, 1, kind="stable")[:, :beam]
        held = order.shape[1]
        ids[:, :held], near[:, :held], done[:, :held] = self.entries[order], np.take_along_axis(first, order, 1), False
        seen[rows, ids[:, :held]] = True
        while not done.all():
            # The beam is sorted, so the first open entries are the nearest.
            pick = np.argsort(done, 1, kind="stable")[:, :EXPAND]
            open_ = ~done[rows, pick]
            done[rows, pick] = True
            new = np.where(open_[:, :, None], self.links[ids[rows, pick]], -1).reshape(len(queries), -1)
            new.sort(1)
            fresh = ~seen[rows, new]
            fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
            new = new[:, fresh.any(0)]
            fresh = fresh[:, fresh.any(0)]
            seen[rows, new] = True
            score = np.where(fresh, (self.vectors[new] @ queries[:, :, None])[:, :, 0], -np.inf)
            ids, near = np.concatenate([ids, new], 1), np.concatenate([near, score], 1)
            done = np.concatenate([done, score == -np.inf], 1)
            best = np.argpartition(-near, beam - 1, 1)[:, :beam]
            best = np.take_along_axis(best, np.argsort(-near[rows, best], 1, kind="stable"), 1)
            ids, near, done = ids[rows, best], near[rows, best], done[rows, best]
        return np.where(np.isfinite(near), ids, -1), near


class Shard:
    """A shard's vectors: one graph node for each distinct vector, with the ids that hold it in order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        self.vectors, node = np.unique(vectors, axis=0, return_inverse=True)
        order = np.argsort(node.ravel(), kind="stable")
        self.ids, self.first = ids[order], np.searchsorted(node.ravel()[order], np.arange(len(self.vectors) + 1))
        self.norms = np.sqrt(np.einsum("ij,ij->i", self.vectors, self.vectors))
        self.graph = NeighbourGraph((self.vectors / self.norms[:, None]).astype(np.float32))

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int, beam: int) -> list[tuple[int, int, float]]:
        """(query_id, vec_id, cosine) for the ``k`` nearest found of each query, itself aside.

        Of equal vectors only the ``k + 1`` smallest ids can be among them.
        """
        norms, found = np.sqrt(np.einsum("ij,ij->i", queries, queries)), []
        nodes, _ = self.graph.search((queries / norms[:, None]).astype(np.float32), max(beam, k + 1))
        for query_id, query, norm, near in zip(query_ids.tolist(), queries, norms, nodes):
            near = near[near >= 0]
            scores = np.einsum("ij,j->i", self.vectors[near], query) / (self.norms[near] * norm)
            hits = []
            for node, score in sorted(zip(near.tolist(), scores.tolist()), key=lambda x: -x[1]):
                if len(hits) >= k and score < hits[k - 1][0]:
                    break
                members = np.unique(self.ids[self.first[node]: self.first[node + 1]])[: k + 1].tolist()
                hits = sorted(hits + [(score, i) for i in members if i != query_id], key=lambda h: (-h[0], h[1]))
            found += [(query_id, i, score) for score, i in hits[:k]]
        return found


def answer(batches: Iterable[pa.RecordBatch], k: int, beam: int) -> Iterator[pa.RecordBatch]:
    """Answers to the queries among rows (shard, size, is_query, id, vector) sorted by the first three."""
    last, held, shard = None, [], None
    for batch in batches:
        keys = list(zip(*(batch.column(i).to_pylist() for i in range(3))))
        cuts = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
        for lo, hi in zip(cuts, cuts[1:]):
            if lo == hi:
                continue
            *this, is_query = keys[lo]
            if this != last:
                last, held, shard = this, [], None
            part = batch.slice(lo, hi - lo)
            ids, vectors = part.column(3).to_numpy(), part.column(4).flatten().to_numpy().reshape(hi - lo, this[1])
            if not is_query:
                held.append((ids, vectors))
                continue
            if shard is None and held:
                shard, held = Shard(*map(np.concatenate, zip(*held))), []
            for at in range(0, len(ids) if shard else 0, BLOCK):
                found = shard.nearest(ids[at: at + BLOCK], vectors[at: at + BLOCK], k, beam)
                if found:
                    yield pa.record_batch([pa.array(c) for c in zip(*found)], names=["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int, vec_id: str = "vec_id", vector: str = "embedding",
                       shard_rows: int = SHARD_ROWS, beam: int = QUERY_BEAM) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries`` the ``k`` nearest rows of ``vectors`` found.

    Score is the cosine of the original vectors in double precision; ranks
    start at 1, and ties go to the smaller vec_id. A row with the query's own
    vec_id is no answer to it. Null ids, and vectors that are null, zero or
    hold a null or a non-finite number, take no part; vectors of different
    lengths are never compared. Queries with fewer than ``k`` candidates get
    all of them. No rows give no rows.

    Every shard answers every query. ``shard_rows`` should grow with executor
    memory, so that their number stays small.
    """

    def usable(rows: DataFrame) -> DataFrame:
        values = F.col(vector).cast("array<double>")
        rows = rows.select(F.col(vec_id).cast("long").alias("id"), values.alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))

    shards = max(1, -(-vectors.count() // shard_rows))
    columns = ["shard", F.size("vector").alias("size"), "is_query", "id", "vector"]
    dealt = usable(vectors).withColumns({"shard": F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"), "is_query": F.lit(False)})
    asked = usable(queries).withColumns({"shard": F.explode(F.sequence(F.lit(0), F.lit(shards - 1))), "is_query": F.lit(True)})
    found = (
        dealt.select(*columns).union(asked.select(*columns))
        .repartitionById(shards, "shard").sortWithinPartitions("shard", "size", "is_query")
        .mapInArrow(lambda b: answer(b, k, beam), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
