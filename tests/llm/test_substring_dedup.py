"""Removal of repeated passages against a count of all windows."""

import random
from collections import Counter

import pytest

from tagwise.llm.substring_dedup import remove_repeats
from tagwise.llm.suffix_automaton import SuffixAutomaton

SCHEMA = "doc_id long, text string, kept string, anchor string"


def expected(rows, size):
    split = [(row[0], (row[1] or "").encode().split()) for row in rows]
    windows = Counter(tuple(words[i: i + size]) for _, words in split for i in range(len(words) - size + 1))
    out = []
    for doc_id, words in split:
        gone = {j for i in range(len(words) - size + 1) if windows[tuple(words[i: i + size])] > 1 for j in range(i, i + size)}
        out.append((doc_id, len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone).decode()))
    return sorted(out, key=str)


def made_up_corpus(rng):
    prose = lambda n: [rng.choice("abcdefghijklmnopqrst") * rng.randint(1, 3) for _ in range(n)]
    shared, rows = [prose(60) for _ in range(4)], []
    for i in range(120):
        words = prose(rng.randint(0, 150))
        for _ in range(rng.randint(0, 2)):
            passage, at = rng.choice(shared), rng.randint(0, len(words))
            begin = rng.randint(0, 30)
            words[at:at] = passage[begin: begin + rng.randint(5, 60)]
        rows.append((i, (" ", "\n ")[i % 2].join(words), "x", "y"))
    for i in range(200, 230):
        words = rows[i % 7][1].split()
        if words and i % 2:
            words[rng.randrange(len(words))] = "edited"
        rows.append((i, "  ".join(words), None, None))
    rows += [(300, None, None, None), (301, " ", None, None), (302, "again " * 100, None, None), (303, "x y " * 60, None, None), (304, "é\x1c " + "w v u " * 40, None, None)]
    rows += [(400, " ".join(map(str, range(50))), None, None)] * 2 + [(400, "other text " * 3, None, None), (None, " ".join(map(str, range(100, 200))), None, None)]
    rows += [(500, " ".join(f"long{i}" for i in range(30_000)), None, None)]
    return rows


@pytest.mark.parametrize("size, crowded", [(35, 1000), (35, 3), (12, 1000), (5, 20)])
def test_every_repeated_window_goes(spark, size, crowded):
    rows = made_up_corpus(random.Random(size + crowded))
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(4), window_words=size, crowded_passages=crowded).collect()
    assert sorted(map(tuple, found), key=str) == expected(rows, size)


def test_no_rows(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []


def test_automaton_counts_runs():
    rng = random.Random(11)
    for _ in range(200):
        texts = [([rng.choice("ab") for _ in range(rng.randint(1, 12))], rng.randint(1, 2)) for _ in range(rng.randint(1, 5))]
        automaton = SuffixAutomaton()
        for words, weight in texts:
            automaton.add(words, weight)
        automaton.finish()
        size = rng.randint(1, 5)
        runs = Counter()
        for words, weight in texts:
            for i in range(len(words) - size + 1):
                runs[tuple(words[i: i + size])] += weight
        for words, _ in texts:
            assert automaton.repeated(words, size) == [i for i in range(len(words) - size + 1) if runs[tuple(words[i: i + size])] > 1]
