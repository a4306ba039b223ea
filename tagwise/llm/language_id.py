"""Language identification by prediction with partial matching (PPM).

For each language a tree of byte contexts, up to three bytes long, holds how
often each next byte followed. The probability of a byte comes from the longest
context of the tree that ends the text so far; a byte never seen there costs
an escape and is looked up in the next shorter context. The language in which
a text takes the fewest bits is the answer.

The statistics are frozen after training, so every probability is worked out
once: scoring a text is one table look-up per byte and language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
CONTEXT_BYTES = 3
SAMPLE_DOCS = 2048
SAMPLE_PARTS = 64
MIN_CONTEXT_COUNT = 8
BLOCK = 1 << 20
LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class ContextTrees:
    """Frozen statistics of all languages.

    ``symbol`` maps a byte to its number among the ``size`` bytes seen in
    training (0: never seen), ``state`` maps three numbers to the longest known
    context, and ``bits[language, state * size + number]`` is a code length.
    """

    languages: list[str]
    size: int
    symbol: np.ndarray
    state: np.ndarray
    bits: np.ndarray

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that ``text`` takes in each language."""
        data, total = text.encode(), np.zeros(len(self.languages))
        for at in range(0, len(data), BLOCK):
            before = data[max(0, at - CONTEXT_BYTES): at].rjust(CONTEXT_BYTES, b"\0")
            s = self.symbol[np.frombuffer(before + data[at: at + BLOCK], np.uint8)]
            state = self.state[(s[:-3] * self.size + s[1:-2]) * self.size + s[2:-1]]
            cell = state * self.size + s[3:]
            total += [float(bits[cell].sum(dtype=np.float64)) for bits in self.bits]
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        """The best language and its posterior probability, all languages being equally likely before."""
        if not text or not self.languages or not LETTER.search(text):
            return UNKNOWN, 0.0
        lengths = self.code_lengths(text)
        best = int(lengths.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(lengths[best] - lengths, -1000)).sum())


def training_sample(labelled: DataFrame, doc_id: str, text: str, lang: str, sample_docs: int) -> DataFrame:
    """Up to ``sample_docs`` rows (lang, text) of each language, chosen by the hash of their id.

    Each language is dealt to ``SAMPLE_PARTS`` parts that give equally many, so
    that a common language is not ranked in one task.
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    order = Window.partitionBy("lang", F.pmod("place", F.lit(SAMPLE_PARTS))).orderBy("place", "id")
    chosen = (
        known.select(F.col(doc_id).alias("id"), F.col(lang).alias("lang")).withColumn("place", F.xxhash64("id"))
        .withColumn("n", F.row_number().over(order)).where(F.col("n") <= -(-sample_docs // SAMPLE_PARTS)).select("id").distinct()
    )
    rows = known.select(F.col(doc_id).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    # At most sample_docs ids for each language.
    return rows.join(F.broadcast(chosen), "id", "left_semi").select("lang", "text")


def gram_counts(sample: DataFrame) -> DataFrame:
    """(lang, gram, n): how often each run of four bytes occurs, texts being led by zero bytes."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                b = np.frombuffer(b"\0" * CONTEXT_BYTES + text.encode(), np.uint8).astype(np.int64)
                grams, n = np.unique((b[:-3] << 24) | (b[1:-2] << 16) | (b[2:-1] << 8) | b[3:], return_counts=True)
                yield pa.record_batch([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(n)], names=["lang", "gram", "n"])

    return sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def build_trees(languages: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray, min_count: int = MIN_CONTEXT_COUNT) -> ContextTrees:
    """The context trees from counts of four-byte runs; ``lang`` numbers the languages.

    A context needs ``min_count`` occurrences over all languages, and so do
    then its endings. Unseen bytes share what the empty context leaves over.
    """
    parts = np.stack([(gram >> shift) & 255 for shift in (24, 16, 8, 0)])
    seen = np.unique(parts)
    symbol = np.zeros(256, np.int64)
    symbol[seen] = np.arange(1, len(seen) + 1)
    size = len(seen) + 1
    a, b, c, d = symbol[parts]
    # Known contexts by length; a table of each length falls back to the one before.
    keys = [np.zeros(len(d), np.int64), c, b * size + c, (a * size + b) * size + c]
    state, parent, context_of = np.zeros(1, np.int64), [-1], [np.zeros(len(d), np.int64)]
    for length in (1, 2, 3):
        totals = np.bincount(keys[length], n, size**length)
        known = np.flatnonzero(totals >= min_count)
        shorter = np.tile(state, size)
        first = len(parent)
        parent.extend(shorter[known])
        state = shorter.copy()
        state[known] = first + np.arange(len(known))
        context_of.append(np.where(totals[keys[length]] >= min_count, state[keys[length]], -1))
    bits = np.empty((len(languages), len(parent) * size), np.float32)
    parent = np.array(parent)
    depth = np.zeros(len(parent), np.int64)
    for s in range(1, len(parent)):
        depth[s] = depth[parent[s]] + 1
    for k in range(len(languages)):
        counts = np.zeros(len(parent) * size)
        for context in context_of:
            own = (lang == k) & (context >= 0)
            counts += np.bincount(context[own] * size + d[own], n[own], len(counts))
        counts = counts.reshape(len(parent), size)
        total, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
        chance = np.full((len(parent), size), 1 / 256)
        for level in range(4):
            at = depth == level
            shorter = chance[at] if level == 0 else chance[parent[at]]
            whole = np.maximum(total[at] + kinds[at], 1)
            escape = np.where(total[at] > 0, kinds[at] / whole, 1.0)
            chance[at] = np.where(counts[at] > 0, counts[at] / whole, escape * shorter)
        bits[k] = -np.log2(chance).ravel()
    return ContextTrees(languages, size, symbol, state, bits)


def train(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", sample_docs: int = SAMPLE_DOCS) -> ContextTrees:
    """Context trees from at most ``sample_docs`` labelled rows of each language.

    Rows without a text or a language teach nothing. The counts that reach the
    driver are bounded by the sample.
    """
    counts = gram_counts(training_sample(labelled, doc_id, text, lang, sample_docs)).toPandas()
    languages = sorted(counts["lang"].unique())
    number = {name: k for k, name in enumerate(languages)}
    return build_trees(languages, counts["lang"].map(number).to_numpy(np.int64), counts["gram"].to_numpy(np.int64), counts["n"].to_numpy(np.int64))


def predict_language(docs: DataFrame, trees: ContextTrees, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) for each row of ``docs``, from whole texts alone.

    The column ``doc_id`` is only passed on; it may be a struct of whole rows.
    A null text and one without a letter are ``und`` with score 0, and so is
    every text where nothing was learned. Ties go to the language that sorts
    first. Other columns are not read; no rows give no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.column(1)]
            yield pa.record_batch(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=["doc_id", "lang_pred", "score"])

    kind = docs.schema[doc_id].dataType.simpleString()
    found = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
    return found.withColumnRenamed("doc_id", doc_id)
