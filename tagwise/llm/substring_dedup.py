"""Removal of passages that occur more than once anywhere in a corpus.

A window is a run of a set number of words. Each window is named by an anchor,
the run of a few words within it that has the smallest hash, so equal windows
have equal anchors wherever they stand. Neighbouring windows share an anchor;
together they are a passage. Passages with an anchor found nowhere else cannot
repeat and are left out at once.

The passages of an anchor are the reference for each other: a suffix automaton
is built from them, and each is streamed through it to find the windows that
occur more than once. Anchors are dealt to tasks, so automata stay small and no
document meets all the others. An anchor with very many passages would not fit
a task; its windows are counted one by one, by their digests.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.llm.scratch import written
from tagwise.llm.suffix_automaton import SuffixAutomaton
from tagwise.llm.words import split_words

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
CROWDED_PASSAGES = 1000
PLACE_BITS = 28
DOCS_AT_ONCE = 200
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Hashes with their bits spread, so that the smallest of them is a fair choice."""
    values = (values ^ (values >> np.uint64(31))) * MULTIPLIER
    return values ^ (values >> np.uint64(29))


def passages(documents: list[list[bytes]], size: int) -> tuple[np.ndarray, ...]:
    """For each passage of the documents: document, first window, number of windows, anchor."""
    lengths = np.fromiter(map(len, documents), np.int64, len(documents))
    ends = np.cumsum(lengths)
    known: dict[bytes, int] = {}
    digest = xxhash.xxh64_intdigest
    codes = np.fromiter((known[w] if w in known else known.setdefault(w, digest(w)) for words in documents for w in words), np.uint64, int(lengths.sum()))
    span = min(ANCHOR_WORDS, size)
    none = np.zeros(0, np.int64)
    if len(codes) < size:
        return none, none, none, none
    grams = np.zeros(len(codes) - span + 1, np.uint64)
    for i in range(span):
        grams = grams * MULTIPLIER + codes[i: len(codes) - span + 1 + i]
    grams = mixed(grams)
    # The place in the low bits makes the leftmost of equal hashes the smallest.
    low = np.uint64((1 << PLACE_BITS) - 1)
    least, width, wanted = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1, size - span + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < wanted:
        least = np.minimum(least[: len(least) - (wanted - width)], least[wanted - width:])
    place = (least & low).astype(np.int64)
    document = np.searchsorted(ends, np.arange(len(place)), side="right")
    inside = np.flatnonzero(np.arange(len(place)) + size <= ends[document])
    if not len(inside):
        return none, none, none, none
    place, document = place[inside], document[inside]
    first = np.flatnonzero(np.concatenate(([True], (place[1:] != place[:-1]) | (document[1:] != document[:-1]))))
    begins = inside[first] - (ends - lengths)[document[first]]
    return document[first], begins, np.diff(np.append(first, len(place))), grams[place[first]].view(np.int64)


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), DOCS_AT_ONCE):
            yield batch.slice(at, DOCS_AT_ONCE)


def anchored(docs: DataFrame, size: int) -> DataFrame:
    """(anchor, id, copy, place) for every passage; place holds its first window and their number."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            document, begins, windows, anchor = passages([split_words(t.as_py()) for t in batch.column(2)], size)
            rows = pa.array(document)
            yield pa.record_batch([pa.array(anchor), batch.column(0).take(rows), batch.column(1).take(rows), pa.array(begins << 16 | windows)],
                                  names=["anchor", "id", "copy", "place"])

    return docs.mapInArrow(run, "anchor long, id long, copy long, place long")


def cut_passages(suspects: DataFrame, size: int) -> DataFrame:
    """(key, body, id, copy, place, text) for the suspected passages of each document.

    Negative places mark crowded anchors. Their passages give a row for each
    window, without text, as key and body are its digest.
    """

    def rows(batch):
        unpack = zstandard.ZstdDecompressor().decompress
        for doc_id, copy, text, anchors, places in zip(*(c.to_pylist() for c in batch.columns)):
            words = unpack(text).split()
            for anchor, place in zip(anchors, places):
                begin, windows = abs(place) >> 16, abs(place) & 0xFFFF
                if place >= 0:
                    passage = b" ".join(words[begin: begin + windows + size - 1])
                    yield anchor, xxhash.xxh64_intdigest(passage) - (1 << 63), doc_id, copy, begin, passage
                    continue
                for at in range(begin, begin + windows):
                    name = xxhash.xxh128_intdigest(b" ".join(words[at: at + size]))
                    yield (name >> 64) - (1 << 63), (name & ((1 << 64) - 1)) - (1 << 63), doc_id, copy, at, None

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64()] * 5 + [pa.binary()]
        for batch in slices(batches):
            if found := list(rows(batch)):
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), types)], names=["key", "body", "id", "copy", "place", "text"])

    return suspects.mapInArrow(run, "key long, body long, id long, copy long, place long, text binary")


def repeats_of_anchor(passages_: list[tuple[int, bytes, int]], size: int) -> Iterator[tuple[int, int, int]]:
    """(body, first window, number of windows) for the repeated stretches of an anchor's passages (body, text, count)."""
    texts = [text.split(b" ") for _, text, _ in passages_]
    if len(texts) == 1:
        if passages_[0][2] > 1:
            yield passages_[0][0], 0, len(texts[0]) - size + 1
        return
    automaton = SuffixAutomaton()
    for (_, _, count), words in zip(passages_, texts):
        automaton.add(words, count)
    automaton.finish()
    for (body, _, _), words in zip(passages_, texts):
        found = automaton.repeated(words, size)
        first = 0
        for i in range(1, len(found) + 1):
            if i == len(found) or found[i] != found[i - 1] + 1:
                yield body, found[first], i - first
                first = i


def repeated_stretches(cut: DataFrame, size: int) -> DataFrame:
    """(key, body, skip, windows): the repeated windows of each distinct passage of ``cut_passages``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, []
        for batch in batches:
            out = []
            for key, body, text, count in zip(*(c.to_pylist() for c in batch.columns)):
                if key != last:
                    out += [(last, *r) for r in repeats_of_anchor(held, size)] if held else []
                    last, held = key, []
                held.append((body, text, count))
            yield packed(out)
        if held:
            yield packed([(last, *r) for r in repeats_of_anchor(held, size)])

    def packed(rows):
        return pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 4)], names=["key", "body", "skip", "windows"])

    # Anchors that are not crowded have few passages, so these are dealt by anchor once and counted there.
    distinct = cut.where("text is not null").repartition("key").groupBy("key", "body").agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("count"))
    windows = cut.where("text is null").groupBy("key", "body").count().where("count > 1")
    return (
        distinct.sortWithinPartitions("key").mapInArrow(run, "key long, body long, skip long, windows long")
        .union(windows.select("key", "body", F.lit(0).cast("long"), F.lit(1).cast("long")))
    )


def compressed(docs: DataFrame) -> DataFrame:
    """``docs (doc, id, copy, text)`` with compressed texts, which halves what a join has to move."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor().compress
        for batch in slices(batches):
            yield batch.set_column(3, "text", pa.array([pack(t.as_py().encode()) for t in batch.column(3)], pa.binary()))

    return docs.mapInArrow(run, "doc long, id long, copy long, text binary")


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window_words: int = WINDOW_WORDS,
                   crowded_passages: int = CROWDED_PASSAGES) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for each row of ``docs``.

    Removes every word covered by a window of ``window_words`` words whose
    words also stand anywhere else, in the same document or another, the first
    place included. ``kept`` holds the other words joined by one space. Null
    and blank texts have no words. Repeated rows are documents of their own,
    and so repeat each other. A null doc_id counts as an id. Other columns are
    not read; no rows give no rows.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc"), F.coalesce(text, F.lit("")).alias("text"))
    # Null ids get a value, for joins; the hash of the text tells apart documents with one id.
    rows = rows.select("doc", F.coalesce("doc", F.lit(-(2**63) + 1)).alias("id"), F.xxhash64("text").alias("copy"), "text")
    every = written(anchored(rows.select("id", "copy", "text"), window_words), "passages")
    # Written first, the counts leave the join free to split anchors that very many passages have.
    often = written(every.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated-anchors")
    place = F.when(F.col("n") > crowded_passages, -F.col("place")).otherwise(F.col("place"))
    suspected = written(every.join(often, "anchor").select("anchor", "id", "copy", place.alias("place")), "suspected-passages")
    # Repeated rows would list their passages more than once for each of them.
    lists = suspected.distinct().groupBy("id", "copy").agg(F.collect_list("anchor").alias("anchors"), F.collect_list("place").alias("places"))
    asked = compressed(rows).join(lists, ["id", "copy"])
    cut = written(cut_passages(asked.select("id", "copy", "text", "anchors", "places"), window_words), "cut-passages")
    found = repeated_stretches(cut, window_words)
    ranges = written(
        cut.select("key", "body", "id", "copy", "place").join(found, ["key", "body"]).select(
            "id", "copy", (F.col("place") + F.col("skip")).alias("begin"), (F.col("place") + F.col("skip") + F.col("windows") + window_words - 1).alias("end")).distinct(),
        "repeated-ranges",
    )
    lists = ranges.groupBy("id", "copy").agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("ranges"))
    lists = lists.select("id", "copy", F.transform("ranges", lambda r: r["begin"]).alias("begins"), F.transform("ranges", lambda r: r["end"]).alias("ends"))

    def strip(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in slices(batches):
            out = []
            for doc, text, begins, ends in zip(*(c.to_pylist() for c in batch.columns)):
                words, kept, at = unpack(text).split(), [], 0
                for begin, end in zip(begins or (), ends or ()):
                    kept += words[at: begin]
                    at = max(at, end)
                kept += words[at:]
                out.append((doc, len(words), len(words) - len(kept), b" ".join(kept).decode()))
            if out:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(),) * 3 + (pa.string(),))], names=["doc", "n_words", "n_removed", "kept"])

    joined = compressed(rows).join(lists, ["id", "copy"], "left").select("doc", "text", "begins", "ends")
    return joined.mapInArrow(strip, "doc long, n_words long, n_removed long, kept string").withColumnRenamed("doc", doc_id)
