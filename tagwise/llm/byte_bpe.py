"""Byte-level byte-pair encoding of whole texts by recursive queries, and decoding.

A text is cut into pieces by a pattern. A piece starts as one row for each of its
bytes. A recursive DuckDB query joins neighbouring rows with the table of merges
and contracts the leftmost pair of least rank in every piece, until no piece has a
pair left. Each task runs these queries over its own pieces; those that a Python
worker has seen before are looked up. Decoding joins the ids with the vocabulary
and puts the bytes together in the order of the ids.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern that the rank files are made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DOCS_AT_ONCE = 500
KNOWN_PIECES = 600_000
BYTES_AT_ONCE = 250_000
#: Rows that one recursive query may gather, over all its steps.
ROWS_AT_ONCE = 20_000_000
DUCKDB = {"threads": 1, "memory_limit": "700MB"}

# A pair's rank, the place of its left token and that token's length share one number, so that the least one is the pair to contract.
MERGE = """
WITH RECURSIVE state(step, piece, place, token) AS (
  SELECT 0, piece, place, token FROM tokens
  UNION ALL
  SELECT step + 1, s.piece, s.place, CASE WHEN s.place = (best >> 6) & 4294967295 THEN (best >> 38)::INT ELSE token END
  FROM state s JOIN (
    SELECT piece, min((rank << 38) | (place::BIGINT << 6) | left_bytes) AS best
    FROM (SELECT piece, place, (token::BIGINT << 32) | lead(token) OVER (ORDER BY piece, place) AS pair,
                 lead(piece) OVER (ORDER BY piece, place) AS next_piece FROM state)
    JOIN merges USING (pair) WHERE next_piece = piece GROUP BY piece) b ON b.piece = s.piece
  WHERE s.place <> ((best >> 6) & 4294967295) + (best & 63) AND step < $steps)
SELECT piece, step, list(token ORDER BY place) AS ids
FROM state JOIN (SELECT piece, max(step) AS step FROM state GROUP BY piece) USING (piece, step) GROUP BY piece, step
"""

DECODE = """
SELECT doc, list(bytes ORDER BY place) AS parts
FROM (SELECT doc, unnest(ids) AS id, generate_subscripts(ids, 1) AS place FROM encoded) JOIN vocabulary USING (id) GROUP BY doc
"""


def read_ranks(file: str) -> dict[bytes, int]:
    """The tokens of a rank file, each line of which holds a token in Base64 and its rank."""
    with open(file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merger:
    """Token ids of pieces of text, by the ranks of a file's content."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.known = ranks, {}
        self.split = regex.compile(PATTERN.replace(r"\S", r"\P{White_Space}").replace(r"\s", r"\p{White_Space}")).findall
        self.first = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int32)
        self.sizes[list(ranks.values())] = [len(token) for token in ranks]
        pairs = [(ranks[t[:i]] << 32 | ranks[t[i:]], rank, i) for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.db = duckdb.connect(config=DUCKDB)
        self.db.register("pairs", pa.table(np.array(pairs, np.int64).reshape(-1, 3).T.copy().tolist(), names=["pair", "rank", "left_bytes"]))
        self.db.execute("CREATE TABLE merges AS FROM pairs")

    def merge(self, tokens: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The ids of pieces as bytes of 32-bit integers; ``tokens`` has those of their bytes, ``counts`` for each piece."""
        done, numbers = [b""] * len(counts), np.arange(len(counts), dtype=np.int32)
        while len(numbers):
            starts, before = np.cumsum(counts) - counts, np.cumsum(self.sizes[tokens]) - self.sizes[tokens]
            places = before - np.repeat(before[starts], counts)
            self.db.register("tokens", pa.table({"piece": np.repeat(numbers, counts), "place": places.astype(np.int32), "token": tokens}))
            steps = max(1, ROWS_AT_ONCE // len(tokens))
            found = self.db.sql(MERGE, params={"steps": steps}).to_arrow_table().combine_chunks()
            ids, late = found["ids"].combine_chunks(), found["step"].to_numpy() >= steps
            values, bounds = ids.values.to_numpy(), ids.offsets.to_numpy()
            data, cuts = values.tobytes(), (4 * bounds).tolist()
            for piece, lo, hi in zip(found["piece"].to_pylist(), cuts, cuts[1:]):
                done[piece] = data[lo:hi]
            # Pieces that the query left before their end go on in the next one.
            numbers, counts = found["piece"].to_numpy()[late], np.diff(bounds)[late]
            tokens = values[np.repeat(late, np.diff(bounds))]
        return done

    def learn(self, pieces: list[str]) -> None:
        """Add the ids of ``pieces`` to the known ones."""
        todo, data, size = [], [], 0
        for piece, content in zip(pieces, map(str.encode, pieces)):
            if content in self.ranks:
                self.known[piece] = np.int32(self.ranks[content]).tobytes()
                continue
            todo.append(piece)
            data.append(content)
            size += len(content)
            if size > BYTES_AT_ONCE:
                self.add(todo, data)
                todo, data, size = [], [], 0
        if todo:
            self.add(todo, data)

    def add(self, pieces: list[str], data: list[bytes]) -> None:
        counts = np.fromiter(map(len, data), np.int64, len(data))
        self.known.update(zip(pieces, self.merge(self.first[np.frombuffer(b"".join(data), np.uint8)], counts)))

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The ids of each text."""
        split = [self.split(text) for text in texts]
        new = [piece for piece in set().union(*split) if piece not in self.known]
        self.learn(new)
        joined = [b"".join(map(self.known.__getitem__, found)) for found in split]
        if len(self.known) > KNOWN_PIECES:
            # Frequent pieces come early, so the first ones stay.
            for piece in new:
                del self.known[piece]
        bounds = np.cumsum([0, *(len(j) // 4 for j in joined)])
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(joined), np.int32)))


class Decoder:
    """The bytes of token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.db = duckdb.connect(config=DUCKDB)
        self.db.register("tokens", pa.table({"id": pa.array(ranks.values(), pa.int32()), "bytes": pa.array(ranks, pa.binary())}))
        self.db.execute("CREATE TABLE vocabulary AS FROM tokens")

    def decode(self, ids: pa.Array) -> list[bytes]:
        self.db.register("encoded", pa.table({"doc": pa.array(np.arange(len(ids))), "ids": ids}))
        texts = [b""] * len(ids)
        for batch in self.db.sql(DECODE).to_arrow_reader():
            # The parts of a text lie one after the other, so its bytes are one stretch of the buffer.
            parts = batch.column(1)
            offsets, data = np.frombuffer(parts.values.buffers()[1], np.int32), parts.values.buffers()[2]
            bounds = offsets[parts.offsets.to_numpy() + parts.values.offset].tolist()
            for doc, lo, hi in zip(batch.column(0).to_pylist(), bounds, bounds[1:]):
                texts[doc] = data[lo:hi].to_pybytes()
        return texts


@lru_cache(2)
def kept(kind: type, shared) -> Merger | Decoder:
    """One merger or decoder for each Python worker, which keeps it from task to task."""
    return kind(shared.value)


def encode(docs: DataFrame, rank_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids) for each row: the token ids of the whole text, without special tokens.

    Each match of the split pattern is encoded on its own. Null and empty texts
    have no ids. The strings of special tokens are ordinary text. Repeated rows
    and null ids stay; other columns are not read; no rows give no rows. A
    stretch of very many letters without a break takes time with the square of its length.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = kept(Merger, shared)
        for batch in batches:
            for at in range(0, len(batch), DOCS_AT_ONCE):
                part = batch.slice(at, DOCS_AT_ONCE)
                ids = merger.encode(part.column(1).to_pylist())
                yield pa.record_batch([part.column(0), ids.value_lengths().cast(pa.int64()), ids], names=["doc_id", "n_tokens", "ids"])

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"doc_id {kind}, n_tokens long, ids array<int>").withColumnRenamed("doc_id", doc_id)


def decode(encoded: DataFrame, rank_file: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with the binary column ``decoded``: the bytes of all ``ids`` in order.

    Null ids and those that the file does not name give no bytes. A text cut
    between two tokens may end within a character, so these are bytes, not text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    encoded = encoded.drop("decoded")
    schema = encoded.withColumn("decoded", F.lit(b"")).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = kept(Decoder, shared)
        for batch in batches:
            for at in range(0, len(batch), DOCS_AT_ONCE):
                part = batch.slice(at, DOCS_AT_ONCE)
                texts = decoder.decode(part.column(part.schema.get_field_index(ids)))
                yield part.append_column("decoded", pa.array(texts, pa.binary()))

    return encoded.mapInArrow(run, schema)
