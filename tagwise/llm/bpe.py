"""Byte-pair encoding of whole texts, and decoding.

Most of a text is made of few words. The most frequent ones are encoded once
and compiled into a transducer (``lexicon``), which every task maps into memory;
the words that it lacks are merged pair by pair. Both give the ids that the
tokenizer file defines.
"""

from __future__ import annotations

import heapq
import json
import os
import tempfile
import unicodedata
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.llm.lexicon import Lexicon, compile_lexicon
from tagwise.llm.scratch import written

LEXICON_WORDS = 65_536
LEAST_IN_BATCH = 8
CACHED_PIECES = 200_000
LONG_PIECE = 200
DOCS_AT_ONCE = 1000
NO_MERGE = 1 << 62
ID_BITS = 24


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordBpe:
    """The rules of a tokenizer file: lower-cased words, byte letters and ranked merges with a word-end mark.

    It covers files with the normalizers NFC, white space to one space and
    lower case, a split pattern that drops what it does not match, and special
    tokens without white space.
    """

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as source:
            rules = json.load(source)
        model, vocab = rules["model"], rules["model"]["vocab"]
        self.end = model["end_of_word_suffix"]
        self.tokens = {i: t for t, i in vocab.items()} | {t["id"]: t["content"] for t in rules["added_tokens"]}
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        letters = byte_letters()
        self.inner = [vocab.get(c) for c in letters]
        self.last = [vocab.get(c + self.end) for c in letters]
        self.merges: dict[int, int] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[vocab[left] << ID_BITS | vocab[right]] = rank << ID_BITS | vocab[left + right]
        self.pattern = rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")
        self.prepare()

    def prepare(self) -> None:
        self.pieces = regex.compile(self.pattern).findall
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.cache: dict[str, list[int]] = {}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("pieces", "specials", "cache")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.prepare()

    def encode_word(self, word: str) -> list[int]:
        """Ids of a stretch of text without ASCII white space."""
        if self.specials and self.specials.search(word):
            return [i for part in self.specials.split(word) if part
                    for i in ([self.special[part]] if part in self.special else self.encode_plain(part))]
        return self.encode_plain(word)

    def encode_plain(self, word: str) -> list[int]:
        # Capital sigma becomes the plain small one at the end of a word, too.
        lower = unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
        ids: list[int] = []
        for piece in self.pieces(lower):
            known = self.cache.get(piece)
            if known is None:
                if len(self.cache) >= CACHED_PIECES:
                    self.cache.clear()
                known = self.cache[piece] = self.merge(piece)
            ids += known
        return ids

    def merge(self, piece: str) -> list[int]:
        """Join the pair with the lowest rank, the leftmost first, until none is left."""
        data = piece.encode()
        ids = [i for i in (*(self.inner[b] for b in data[:-1]), self.last[data[-1]]) if i is not None]
        if len(ids) > LONG_PIECE:
            return self.merge_long(ids)
        rule = self.merges.get
        ranks = [rule(a << ID_BITS | b, NO_MERGE) for a, b in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < NO_MERGE:
            at = ranks.index(best)
            ids[at] = best & ((1 << ID_BITS) - 1)
            del ids[at + 1], ranks[at]
            if at < len(ranks):
                ranks[at] = rule(ids[at] << ID_BITS | ids[at + 1], NO_MERGE)
            if at:
                ranks[at - 1] = rule(ids[at - 1] << ID_BITS | ids[at], NO_MERGE)
        return ids

    def merge_long(self, ids: list[int | None]) -> list[int]:
        """``merge`` with a queue of pairs, for pieces where looking at all pairs each time would take too long."""
        rule, after, before = self.merges.get, [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        queue = [(r, i, ids[i], ids[i + 1]) for i in range(len(ids) - 1) if (r := rule(ids[i] << ID_BITS | ids[i + 1])) is not None]
        heapq.heapify(queue)
        while queue:
            rank, at, left, right = heapq.heappop(queue)
            if ids[at] != left or (other := after[at]) < 0 or ids[other] != right:
                continue
            ids[at], ids[other] = rank & ((1 << ID_BITS) - 1), None
            after[at] = after[other]
            if after[at] >= 0:
                before[after[at]] = at
            for i, j in ((before[at], at), (at, after[at])):
                if i >= 0 and j >= 0 and (r := rule(ids[i] << ID_BITS | ids[j])) is not None:
                    heapq.heappush(queue, (r, i, ids[i], ids[j]))
        return [i for i in ids if i is not None]


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in smaller ones, so that what is made of them stays small, too."""
    for batch in batches:
        for at in range(0, len(batch), DOCS_AT_ONCE):
            yield batch.slice(at, DOCS_AT_ONCE)


def words_of(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Where each text's words begin in the list of all, with its length at the end, and that list."""
    split = pc.ascii_split_whitespace(texts)
    return split.offsets.to_numpy(), split.flatten()


def frequent_words(docs: DataFrame, text: str, count: int) -> list[str]:
    """About ``count`` of the most frequent words of all texts, never more.

    Words that are rare in every batch of rows are not counted. The cut is made
    at a quantile of the counts, so the driver gets no more than the words chosen.
    """

    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pc.value_counts(words_of(batch.column(0))[1])
            often = found.filter(pc.greater_equal(found.field("counts"), LEAST_IN_BATCH))
            yield pa.record_batch([often.field("values"), often.field("counts")], names=["word", "n"])

    texts = docs.select(F.coalesce(text, F.lit("")).alias("text"))
    counts = written(texts.mapInArrow(tally, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    kinds = counts.count()
    if kinds > count:
        least = counts.agg(F.percentile_approx("n", 1 - count / kinds, 10_000).alias("n")).first().n
        counts = counts.where(F.col("n") > least)
    return [row.word for row in counts.select("word").limit(count).collect()]


def publish_lexicon(docs: DataFrame, rules: WordBpe, text: str, count: int) -> str:
    """Compile the lexicon for ``docs`` and hand its file to all executors; returns the file's name."""
    words = {w.encode(): rules.encode_word(w) for w in frequent_words(docs, text, count)}
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    path = os.path.join(tempfile.mkdtemp(), name)
    np.save(path, compile_lexicon(words))
    docs.sparkSession.sparkContext.addFile(path)
    return name


def encode_batch(texts: pa.Array, rules: WordBpe, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, and where each text's begin (with the total at the end)."""
    bounds, words = words_of(texts)
    coded = words.dictionary_encode()
    kinds, which = coded.dictionary, coded.indices.to_numpy()
    _, offsets, data = kinds.buffers()
    offsets = np.frombuffer(offsets, np.int32)[kinds.offset: kinds.offset + len(kinds) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    number = lexicon.find(data, offsets[:-1], np.diff(offsets))
    missing = np.flatnonzero(number < 0)
    merged = [rules.encode_word(w) for w in kinds.take(pa.array(missing)).to_pylist()]
    start, size = np.empty(len(kinds), np.int64), np.empty(len(kinds), np.int64)
    known = number >= 0
    start[known] = lexicon.ends[number[known]]
    size[known] = lexicon.ends[number[known] + 1] - start[known]
    size[missing] = np.fromiter(map(len, merged), np.int64, len(merged))
    start[missing] = len(lexicon.ids) + np.cumsum(size[missing]) - size[missing]
    pool = np.concatenate([lexicon.ids, np.fromiter((i for ids in merged for i in ids), np.int64, int(size[missing].sum()))]).astype(np.uint32)
    sizes = size[which]
    ends = np.concatenate(([0], np.cumsum(sizes)))
    ids = pool[np.repeat(start[which] - ends[:-1], sizes) + np.arange(ends[-1])]
    return ids, ends[bounds]


def encode(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text", lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """(doc_id, n_tokens, ids) for each row: the token ids of the whole text, no special tokens added.

    ``ids`` holds them as little-endian unsigned 32-bit integers. Null and
    blank texts have none. The strings of special tokens within a text become
    those tokens. Other columns are not read; no rows give no rows.
    ``lexicon_words`` bounds the lexicon, and changes the speed but no result.
    """
    rules = WordBpe(tokenizer_file)
    shared = docs.sparkSession.sparkContext.broadcast(rules)
    name = publish_lexicon(docs, rules, text, lexicon_words)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(np.load(SparkFiles.get(name), mmap_mode="r"))
        for batch in slices(batches):
            ids, ends = encode_batch(batch.column(1), shared.value, lexicon)
            binary = [ids[lo:hi].astype("<u4").tobytes() for lo, hi in zip(ends, ends[1:])]
            yield pa.record_batch([batch.column(0), pa.array(np.diff(ends)), pa.array(binary, pa.binary())], names=["doc_id", "n_tokens", "ids"])

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"doc_id {kind}, n_tokens long, ids binary").withColumnRenamed("doc_id", doc_id)


def decode(encoded: DataFrame, tokenizer_file: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with the column ``decoded``: the tokens of ``ids``, special ones too, joined by one space.

    Word-end marks stay, as the tokenizer file names no decoder. Null ids give
    an empty text.
    """
    tokens = WordBpe(tokenizer_file).tokens
    table = [tokens.get(i, "") for i in range(max(tokens, default=-1) + 1)]
    shared = encoded.sparkSession.sparkContext.broadcast(table)
    encoded = encoded.drop("decoded")
    schema = encoded.withColumn("decoded", F.lit("")).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in slices(batches):
            column = batch.column(batch.schema.get_field_index(ids))
            texts = [" ".join(map(token, np.frombuffer(v.as_py() or b"", "<u4").tolist())) for v in column]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    return encoded.mapInArrow(run, schema)
