"""Runs of repeating words against a search along every lag."""

import hashlib
import random

from tagwise.llm.periodic_runs import find_runs
from tagwise.llm.queries import run_digests

SCHEMA = "doc_id long, text string, runs string, collapsed string"


def all_runs(words):
    found = {}
    for lag in range(1, len(words) // 3 + 1):
        i = 0
        while i < len(words) - lag:
            start = i
            while i < len(words) - lag and words[i] == words[i + lag]:
                i += 1
            if i > start and i + lag - start >= max(24, 3 * lag):
                found.setdefault((start, i + lag - start), lag)
            i += i == start
    return sorted(((start, size, lag) for (start, size), lag in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for start, size, period in runs for i in range(start + period, start + size)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_rows(rng):
    rows = []
    for i in range(600):
        words = [f"w{rng.randrange(rng.choice([1, 2, 3, 60]))}" for _ in range(rng.randint(0, 250))]
        for _ in range(rng.randint(0, 4) if words else 0):
            at, period = rng.randrange(len(words)), rng.choice([rng.randint(1, 9), rng.randint(1, 80)])
            for j in range(at + period, min(len(words), at + rng.randint(0, 5 * period + 20))):
                words[j] = words[j - period]
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(words), "x", None))
    rows += [(700, None, None, None), (701, "", "y", None), (702, " \n\t", None, None), (703, "la " * 23, None, None), (704, "la " * 24, None, None)]
    rows += [(705, "é\x1c b " * 12, None, None), (None, "a b c " * 9, None, None)] + [(706, "twice the same row " * 8, None, None)] * 2
    # Copies of a block in an order that is no period, around blocks that repeat at once.
    a, b = [f"a{i}" for i in range(20)], [f"b{i}" for i in range(30)]
    return rows + [(707, " ".join((a + a + b + b) * 4), None, None), (708, " ".join((a * 4 + b) * 3), None, None)]


def test_every_run_is_found(spark):
    rows = made_up_rows(random.Random(3))
    found = find_runs(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    expected = []
    for doc_id, text, *_ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = all_runs(words)
        expected.append((doc_id, len(words), runs, collapsed(words, runs)))
    assert sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found), key=str) == sorted(expected, key=str)


def test_long_texts(spark):
    unary, long_period = "again " * 50_000, " ".join(f"w{i % 15_000}" for i in range(50_000))
    found = {r.doc_id: r for r in find_runs(spark.createDataFrame([(1, unary), (2, long_period)], "doc_id long, text string")).collect()}
    assert [tuple(r) for r in found[1].runs] == [(0, 50_000, 1)] and found[1].collapsed == "again"
    assert [tuple(r) for r in found[2].runs] == [(0, 50_000, 15_000)]


def test_digests(spark):
    text = " ".join(["x"] + ["a", "b"] * 12 + ["y"] + ["c"] * 24 + ["z"] + ["d"] * 24)
    rows = {r.doc_id: r for r in run_digests(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert tuple(rows[1]) == (1, 3, 26, 24, 1, 24000, digest("1,24,2\n26,24,1\n51,24,1\n"), digest("x a b y c z d"))
    assert tuple(rows[2]) == (2, 0, None, None, None, None, digest(""), digest(""))


def test_no_rows(spark):
    assert find_runs(spark.createDataFrame([], SCHEMA)).collect() == []
