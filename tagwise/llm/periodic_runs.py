"""Stretches of a text that repeat themselves: runs of words with a period, found by seed and extend.

Inside a run of period q the text matches itself q words further on, over at
least two periods and sixteen words. Cut at multiples of a length of at most q,
some piece lies wholly in that match and occurs again q words later. So all
word sequences of that length are indexed, a piece is paired with its later
occurrences at less than twice its length, and each pair is extended to both
sides along its lag. The length doubles from step to step until it exceeds a
third of the text, which covers every period with few pairs each time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.llm.words import split_words

LEAST_WORDS = 24
LEAST_PERIODS = 3
#: The longest piece that every match of a run holds at a multiple of its length: a match has 16 words at least.
LEAST_SEED = 8
DOCS_AT_ONCE = 1000
MIX = np.uint64(0x9E3779B97F4A7C15)

Run = tuple[int, int, int]


def joined(codes: np.ndarray, length: int) -> np.ndarray:
    """Codes of sequences twice as long as those of ``codes``, which have ``length`` words.

    Equal sequences have equal codes. Others hardly ever do, and comparing words
    tells them apart.
    """
    mixed = codes[:-length] * MIX
    return (mixed ^ (mixed >> np.uint64(29))) * MIX + codes[length:]


def seed_codes(words: np.ndarray) -> np.ndarray:
    """Codes of all sequences of ``LEAST_SEED`` words."""
    codes, length = words.astype(np.uint64), 1
    while length < LEAST_SEED:
        codes, length = joined(codes, length), 2 * length
    return codes


def repeats(order: np.ndarray, ranked: np.ndarray, length: int, least_lag: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (place, lag) of equal sequences: from each multiple of ``length`` to later places less than twice that away.

    ``order`` lists the places by code and place, ``ranked`` their codes.
    """
    first = np.flatnonzero(order % length == 0)
    step = 1
    while len(first := first[first + step < len(order)]):
        lag = order[first + step] - order[first]
        near = (ranked[first + step] == ranked[first]) & (lag < 2 * length)
        first, lag = first[near], lag[near]
        yield order[first][lag >= least_lag], lag[lag >= least_lag]
        step += 1


def matching(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading elements of two arrays are equal; looks at few more than those."""
    done, size = 0, 64
    while done < min(len(left), len(right)):
        a, b = left[done: done + size], right[done: done + size]
        differ = a[: len(b)] != b[: len(a)]
        if differ.any():
            return done + int(differ.argmax())
        done, size = done + len(differ), 4 * size
    return done


def periodic_runs(words: np.ndarray) -> list[Run]:
    """Every run (start, length, period) of a sequence of word numbers, by start and period.

    A run keeps its smallest period over ``LEAST_PERIODS`` periods and
    ``LEAST_WORDS`` words at least, and no neighbouring word extends it.
    """
    found: dict[tuple[int, int], int] = {}
    # For each word the run around it that reaches furthest, as its end and period.
    reach, pace = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)
    codes, length, least_lag = seed_codes(words), LEAST_SEED, 1
    while max(LEAST_WORDS, LEAST_PERIODS * least_lag) <= len(words):
        order = np.argsort(codes, kind="stable")
        ranked = codes[order]
        if not (ranked[1:] == ranked[:-1]).any():
            break
        places, lags = (np.concatenate(side) for side in zip(*repeats(order, ranked, length, least_lag)))
        by_place = np.lexsort((lags, places))
        covered: dict[int, int] = {}
        for at, lag in zip(places[by_place].tolist(), lags[by_place].tolist()):
            # Within a known run its multiples would only lead to that run again.
            if at < covered.get(lag, 0) or (at + lag + length <= reach[at] and lag % pace[at] == 0):
                continue
            end = at + matching(words[at:], words[at + lag:])
            start = at - matching(words[:at][::-1], words[: at + lag][::-1])
            covered[lag] = end
            size = end + lag - start
            if size >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                found[start, size] = min(lag, found.get((start, size), lag))
                further = start + np.flatnonzero(reach[start: end + lag] < end + lag)
                reach[further], pace[further] = end + lag, lag
        codes, length, least_lag = joined(codes, length), 2 * length, 2 * length
    return sorted(((start, size, period) for (start, size), period in found.items()), key=lambda r: (r[0], r[2]))


def kept_words(n_words: int, runs: list[Run]) -> np.ndarray:
    """Which words stay if each run keeps its first period only."""
    kept = np.ones(n_words, bool)
    for start, size, period in runs:
        kept[start + period: start + size] = False
    return kept


def suspects(numbers: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The texts, as positions in ``bounds``, in which some sequence of ``LEAST_SEED`` words occurs twice."""
    codes = seed_codes(numbers)
    text = np.searchsorted(bounds, np.arange(len(codes)), "right") - 1
    whole = np.arange(len(codes)) + LEAST_SEED <= bounds[text + 1]
    codes, text = codes[whole] + text[whole].astype(np.uint64) * MIX, text[whole]
    order = np.argsort(codes, kind="stable")
    return np.unique(text[order[1:][codes[order[1:]] == codes[order[:-1]]]])


def find_in_batch(texts: list[str | None]) -> Iterator[tuple[int, list[Run], str]]:
    """For each text its number of words, its runs and the words that stay, joined by one space."""
    split, numbered = [split_words(t) for t in texts], {}
    bounds = np.cumsum([0, *map(len, split)])
    numbers = np.fromiter(map(numbered.setdefault, chain.from_iterable(split), count()), np.int64, int(bounds[-1]))
    repeating = set(suspects(numbers, bounds).tolist()) if len(numbers) >= LEAST_WORDS else set()
    for i, words in enumerate(split):
        runs = periodic_runs(numbers[bounds[i]: bounds[i + 1]]) if i in repeating else []
        if runs:
            kept = kept_words(len(words), runs)
            words = [w for w, stays in zip(words, kept.tolist()) if stays]
        yield int(bounds[i + 1] - bounds[i]), runs, b" ".join(words).decode()


def find_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for each row: the runs of its text, and the text with one period left of each.

    Words are the longest stretches without ASCII white space, numbered from 0.
    ``runs`` is an array of (start, length, period) by start and period: stretches
    of at least 24 words that hold their smallest period three times or more.
    ``collapsed`` holds the words that no run covers after its first period,
    joined by one space. Null, empty and blank texts have no words and no runs.
    Repeated rows stay apart, ids may be null, other columns are not read, and
    no rows give no rows. A text is handled whole, in memory in proportion to it.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), DOCS_AT_ONCE):
                part = batch.slice(at, DOCS_AT_ONCE)
                sizes, runs, texts = zip(*find_in_batch(part.column(1).to_pylist()))
                named = [[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs]
                yield pa.record_batch([part.column(0), pa.array(sizes, pa.int64()), pa.array(named, run_type), pa.array(texts, pa.string())],
                                      names=["doc_id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    schema = f"doc_id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return rows.mapInArrow(run, schema).withColumnRenamed("doc_id", doc_id)
