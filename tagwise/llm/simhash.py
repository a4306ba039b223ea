"""Near duplicates by SimHash: 64-bit fingerprints that differ in few bits.

Fingerprints are cut into blocks, twice as many as bits may differ. Two close
fingerprints differ in at most half of the blocks, so they agree on some half
of them: each fingerprint is dealt once for every such half, and only those
with equal keys are compared. Within a key a task links each cluster by a
spanning tree, never by all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.llm.components import connected_components
from tagwise.llm.scratch import written
from tagwise.llm.words import ascii_lower, split_words

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
BUCKET_ROWS = 16_384
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text, unsigned: a bit is set if over half of the shingle hashes have it.

    Shingles are runs of words joined by one space, repeats included; a shorter
    text is one shingle, a text without words has fingerprint zero.
    """
    words = split_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - span + 1], ends[span - 1:]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        block = slice(at, at + SHINGLES_AT_ONCE)
        hashes = np.array([digest(joined[i:j], SEED) for i, j in zip(starts[block].tolist(), ends[block].tolist())], np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) for each row, the 64 bits held in a signed long; A-Z count as a-z."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), ascii_lower(F.col(text)).alias("text")).mapInArrow(
        run, "doc_id long, fingerprint long")


def block_masks(max_bits: int) -> list[int]:
    """One mask for each choice of ``max_bits`` out of ``2 * max_bits`` blocks; close fingerprints agree under one."""
    blocks = max(1, 2 * max_bits)
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def spanning_links(values: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links (value, others) that connect each cluster of ``values``, one fewer than it has members."""
    rest = values
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            value = queue.pop()
            near = np.bitwise_count((rest ^ value).view(np.uint64)) <= max_bits
            if near.any():
                yield value, rest[near]
                queue.extend(rest[near])
                rest = rest[~near]


def bucket_links(batches: Iterable[pa.RecordBatch], max_bits: int, bucket_rows: int) -> Iterator[pa.RecordBatch]:
    """Links within each key of rows (mask, key, fingerprint) sorted by these.

    A key with over ``bucket_rows`` fingerprints is not compared here: its rows
    go out with a null partner, for ``crowded_links``.
    """
    held: list[np.ndarray] = []
    last, size, crowded = None, 0, False

    def out(a, b):
        return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    def closed():
        if size > 1 and not crowded:
            for value, others in spanning_links(np.concatenate(held), max_bits):
                yield out(np.full(len(others), value), others)

    for batch in batches:
        mask, key, value = (c.to_numpy() for c in batch.columns)
        cuts = np.flatnonzero((mask[1:] != mask[:-1]) | (key[1:] != key[:-1])) + 1
        bounds = np.concatenate(([0], cuts, [len(key)]))
        # Keys with one fingerprint are most of them; only the ends of a batch and longer runs are looked at.
        runs = np.flatnonzero(np.diff(bounds) > 1)
        for r in np.unique(np.concatenate(([0], runs, [len(bounds) - 2]))):
            lo, hi = bounds[r], bounds[r + 1]
            if (this := (mask[lo], key[lo])) != last:
                yield from closed()
                held, last, size, crowded = [], this, 0, False
            size += hi - lo
            held.append(value[lo:hi])
            if crowded or size > bucket_rows:
                ready = np.concatenate(held)
                held, crowded = [], True
                yield out(ready, [None] * len(ready))
    yield from closed()


def within(max_bits: int) -> list[int]:
    """Every mask of up to ``max_bits`` bits, fewest first."""
    return [sum(1 << b for b in bits) for n in range(max_bits + 1) for bits in combinations(range(BITS), n)]


def crowded_links(values: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect ``values (a)`` where too many share a key to compare them in one task.

    Close fingerprints a and b have a midpoint within half the distance of a
    and the rest of b. Each value is sent to all midpoints around it; at each
    midpoint everything is linked to the nearest value, which takes one pass
    over sorted rows and no memory.
    """
    half = max_bits // 2
    near = np.array([signed(m) for m in within(half)], np.int64)
    far = np.array([signed(m) for m in within(max_bits - half)], np.int64)

    def spread(batches):
        for batch in batches:
            for value in batch.column(0).to_numpy():
                yield pa.record_batch(
                    [pa.array(far ^ value), pa.array(np.arange(len(far)) >= len(near)), pa.array(np.full(len(far), value))],
                    names=["middle", "far", "a"])

    def link(batches):
        last = hub = None
        for batch in batches:
            a, b = [], []
            for middle, is_far, value in zip(*(c.to_pylist() for c in batch.columns)):
                if middle != last:
                    last, hub = middle, None if is_far else value
                elif hub is not None:
                    a.append(hub)
                    b.append(value)
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return (
        values.mapInArrow(spread, "middle long, far boolean, a long")
        .repartition("middle").sortWithinPartitions("middle", "far", "a")
        .mapInArrow(link, "a long, b long")
    )


def near_links(values: DataFrame, max_bits: int = MAX_BITS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Edges (a, b) that connect all distinct ``values (fingerprint)`` within ``max_bits`` of each other."""
    masks = F.array(*(F.lit(signed(m)) for m in block_masks(max_bits)))
    keys = (
        values.select("fingerprint", F.posexplode(masks).alias("mask", "bits"))
        .select("mask", F.col("fingerprint").bitwiseAND(F.col("bits")).alias("key"), "fingerprint")
    )
    links = written(
        keys.repartition("mask", "key").sortWithinPartitions("mask", "key", "fingerprint")
        .mapInArrow(lambda b: bucket_links(b, max_bits, bucket_rows), "a long, b long"),
        "simhash-links",
    )
    crowded = links.where("b is null").select("a").distinct()
    found = links.where("b is not null")
    return found if crowded.isEmpty() else found.union(crowded_links(crowded, max_bits))


def simhash_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = SHINGLE_WORDS,
                   max_bits: int = MAX_BITS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs``.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked, and
    component_id is the smallest doc_id reachable over links. Null, empty and
    blank texts have fingerprint zero and are linked like any other; equal
    fingerprints are always linked. A null doc_id is passed over when the
    smallest is chosen. Other columns are not read; no rows give no rows.
    """
    marked = written(fingerprints(docs, text, doc_id, shingle_words), "fingerprints")
    distinct = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(near_links(distinct, max_bits, bucket_rows)).withColumnRenamed("node", "fingerprint")
    linked = distinct.join(roots, "fingerprint", "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    heads = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = linked.join(heads, "root").select("fingerprint", "component_id")
    return marked.join(classes, "fingerprint").select(F.col("doc_id").alias(doc_id), "fingerprint", "component_id")
