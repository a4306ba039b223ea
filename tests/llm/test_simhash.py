"""SimHash groups against all pairs of fingerprints."""

import random

import numpy as np
import xxhash

from tagwise.llm.components import connected_components
from tagwise.llm.simhash import crowded_links, fingerprint, near_links, simhash_groups

DOCS = "doc_id long, text string, fingerprint string, root string"


def slow_fingerprint(text, n=3):
    words = [w for w in (text or "").encode().lower().split()]
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_pairs(values, max_bits=3):
    """The smallest position reachable from each, over pairs within ``max_bits``."""
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= max_bits and find(i) != find(j):
                root[max(find(i), find(j))] = min(find(i), find(j))
    return [find(i) for i in range(len(values))]


def near_values(seed, centres=12, size=25):
    rng = random.Random(seed)
    values = []
    for _ in range(centres):
        value = rng.getrandbits(64)
        for _ in range(size):
            for b in rng.sample(range(64), rng.randint(0, 4)):
                value ^= 1 << b
            values.append(value)
    return values


def test_fingerprint_bits():
    rng = random.Random(1)
    for n in (0, 1, 2, 3, 4, 50, 400):
        text = " \n".join(rng.choice(["ab", "c", "déf", "g\x1ch"]) for _ in range(n))
        assert fingerprint(text) == slow_fingerprint(text)


def test_links_join_all_close_values(spark):
    values = list(dict.fromkeys(near_values(2)))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    roots = groups_by_pairs(values)
    classes = {}
    for value, root in zip(signed, roots):
        classes.setdefault(root, set()).add(value)
    wanted = sorted(sorted(c) for c in classes.values() if len(c) > 1)
    # Two bucket sizes: all compared in tasks, and all sent to midpoints.
    for bucket_rows in (1000, 1):
        found = {}
        for row in connected_components(near_links(frame, bucket_rows=bucket_rows)).collect():
            found.setdefault(row.root, []).append(row.node)
        assert sorted(sorted(c) for c in found.values()) == wanted
    assert crowded_links(frame.toDF("a").limit(0), 3).collect() == []


def test_groups_of_documents(spark):
    rng = random.Random(3)
    base = [[rng.choice("abcdefgh") * rng.randint(1, 5) for _ in range(300)] for _ in range(5)]
    rows = []
    for i in range(60):
        words = list(base[i % 5])
        if i % 3:
            words[rng.randrange(300)] = "changed"
        rows.append((i + 10, " ".join(words).upper() if i % 2 else "\n".join(words), None, None))
    rows += [(1, None, "x", "y"), (2, "", None, None), (3, " \t", None, None), (4, "one word", None, None), (4, "one word", None, None)]
    found = simhash_groups(spark.createDataFrame(rows, DOCS)).collect()
    rows.sort(key=lambda r: r[0])
    prints = [slow_fingerprint(r[1]) for r in rows]
    roots = groups_by_pairs(prints)
    wanted = sorted((r[0], p, rows[root][0]) for r, p, root in zip(rows, prints, roots))
    assert sorted((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found) == wanted
    assert simhash_groups(spark.createDataFrame([], DOCS)).collect() == []
