"""Exact duplicates by Grace hashing: spill files until each bucket fits one table of contents.

Each task first groups its own rows, so that copies of one text leave it as a
single row, however many there are. Those rows are shuffled by the hash of the
text and grouped again. A group is found by comparing complete contents; the
hash only chooses the bucket. Copies leave the first pass as they are read, so
a task's memory does not grow with their number.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwise.llm.scratch import written

TABLE_BYTES = 64 << 20
FANOUT_BITS = 4
ROWS_OUT = 4096

#: (hash, id, row, name, n, text): ``name`` is what others call the record, ``row`` the input row that has the id.
Record = tuple[int, "int | None", int, int, int, str]
#: (id, row, head, n, text), see ``same_content``.
Grouped = tuple["int | None", int, int, "int | None", "str | None"]


class ContentTable:
    """An open-addressing hash table from complete contents to their groups."""

    def __init__(self, capacity: int = 1024):
        self.slots = [-1] * capacity
        self.hashes: list[int] = []
        self.texts: list[str] = []
        self.heads: list[int] = []
        self.sizes: list[int] = []
        self.best: list[tuple] = []
        self.bytes = 0

    def find(self, key: int, text: str) -> int:
        """The slot that holds ``text``, or the free slot where it belongs."""
        mask = len(self.slots) - 1
        at = (key ^ (key >> 32)) & mask
        while (entry := self.slots[at]) >= 0:
            if self.hashes[entry] == key and self.texts[entry] == text:
                return at
            at = (at + 1) & mask
        return at

    def insert(self, at: int, key: int, text: str, head: int) -> int:
        entry = self.slots[at] = len(self.texts)
        self.hashes.append(key)
        self.texts.append(text)
        self.heads.append(head)
        self.sizes.append(0)
        self.best.append(())
        self.bytes += len(text) + 200
        if 2 * len(self.texts) > len(self.slots):
            self.grow()
        return entry

    def grow(self) -> None:
        self.slots = [-1] * (2 * len(self.slots))
        mask = len(self.slots) - 1
        for entry, key in enumerate(self.hashes):
            at = (key ^ (key >> 32)) & mask
            while self.slots[at] >= 0:
                at = (at + 1) & mask
            self.slots[at] = entry


class SpillFiles:
    """Records that did not fit, dealt to files by the next bits of their hash."""

    SCHEMA = pa.schema([("hash", pa.int64()), ("id", pa.int64()), ("row", pa.int64()),
                        ("name", pa.int64()), ("n", pa.int64()), ("text", pa.large_string())])

    def __init__(self, folder: str, depth: int):
        self.folder, self.depth = folder, depth
        self.waiting: dict[int, list[Record]] = {}
        self.sizes: dict[int, int] = {}
        self.files: dict[int, tuple] = {}

    def add(self, record: Record) -> None:
        bucket = (record[0] >> (FANOUT_BITS * self.depth)) % (1 << FANOUT_BITS)
        self.waiting.setdefault(bucket, []).append(record)
        self.sizes[bucket] = self.sizes.get(bucket, 0) + len(record[5]) + 100
        if self.sizes[bucket] > 1 << 20:
            self.flush(bucket)

    def flush(self, bucket: int) -> None:
        if bucket not in self.files:
            path = tempfile.mkstemp(dir=self.folder)[1]
            self.files[bucket] = path, pa.ipc.new_file(path, self.SCHEMA)
        columns = zip(*self.waiting.pop(bucket))
        self.files[bucket][1].write_batch(pa.record_batch(
            [pa.array(c, t) for c, t in zip(columns, self.SCHEMA.types)], schema=self.SCHEMA))
        self.sizes[bucket] = 0

    def buckets(self) -> Iterator[Iterator[Record]]:
        for bucket in list(self.waiting):
            self.flush(bucket)
        for _, writer in self.files.values():
            writer.close()
        for path, _ in self.files.values():
            with pa.memory_map(path) as source:
                yield self.read(source)
            os.remove(path)

    @staticmethod
    def read(source) -> Iterator[Record]:
        file = pa.ipc.open_file(source)
        for i in range(file.num_record_batches):
            yield from zip(*(c.to_pylist() for c in file.get_batch(i).columns))


def same_content(records: Iterable[Record], table_bytes: int, folder: str, depth: int = 0) -> Iterator[Grouped]:
    """Rows (id, name, head, null, null) for each record, and one (id, row, head, n, text) for each distinct text.

    ``head`` is the name of the text's first record. A text's own row comes
    after those of its records, with its best id, that id's row and its size.

    The table takes new texts until it is full. Later records of a text that
    it holds still join their group; all others go to spill files, which are
    handled the same way by the next bits of the hash. Every level takes at
    least one text, so this ends even where all hashes are equal.
    """
    table, spill = ContentTable(), None
    for record in records:
        key, doc, row, name, n, text = record
        at = table.find(key, text)
        entry = table.slots[at]
        if entry < 0:
            if table.bytes and table.bytes + len(text) > table_bytes:
                spill = spill or SpillFiles(folder, depth)
                spill.add(record)
                continue
            entry = table.insert(at, key, text, name)
        table.sizes[entry] += n
        table.best[entry] = max(table.best[entry], preference(doc, row))
        yield doc, name, table.heads[entry], None, None
    for (known, doc, row), head, n, text in zip(table.best, table.heads, table.sizes, table.texts):
        yield doc if known else None, -row, head, n, text
    del table
    if spill:
        for bucket in spill.buckets():
            yield from same_content(bucket, table_bytes, folder, depth + 1)


def preference(doc: int | None, row: int) -> tuple[bool, int, int]:
    """The greatest stays: that with the largest id. A missing id is the smallest, ties go to the first row."""
    return doc is not None, doc or 0, -row


def first_pass(batches: Iterable[pa.RecordBatch], table_bytes: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The rows of ``same_content``, each record being named by its row."""
    start = TaskContext.get().partitionId() << 40

    def records():
        row = start
        for batch in batches:
            for key, doc, text in zip(*(c.to_pylist() for c in batch.columns)):
                yield key, doc, row, row, 1, text
                row += 1

    with tempfile.TemporaryDirectory() as folder:
        yield from in_batches(same_content(records(), table_bytes, folder), schema)


def second_pass(batches: Iterable[pa.RecordBatch], table_bytes: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows (head, keep_row, keep_id, group_size, text_sha256) for each head of the first pass.

    A text has one head for each task of that pass at most.
    """
    records = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns)))

    def rows(folder):
        heads: dict[int, list[int]] = {}
        for doc, row, head, size, text in same_content(records, table_bytes, folder):
            if text is None:
                heads.setdefault(head, []).append(row)
                continue
            digest = hashlib.sha256(text.encode()).hexdigest()
            for first in heads.pop(head):
                yield first, row, doc, size, digest

    with tempfile.TemporaryDirectory() as folder:
        yield from in_batches(rows(folder), schema)


def in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """``rows`` as record batches of bounded length."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS_OUT:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def exact_duplicates(docs: DataFrame, content: Column, doc_id: str = "doc_id", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per row of ``docs``: which copy of its content stays.

    Returns doc_id, keep_id (largest doc_id with the same content), group_size,
    kept and text_sha256 (of ``content`` in UTF-8). Null content counts as
    empty, and empty texts are copies of each other. A null doc_id is smaller
    than any other. Of repeated rows with one doc_id and content, exactly one
    is kept. Other columns of ``docs`` are not read. No rows give no rows.

    ``table_bytes`` bounds the text that a task holds in memory.
    """
    text = F.coalesce(content, F.lit(""))
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), text.alias("text"))
    first = pa.schema([("id", pa.int64()), ("row", pa.int64()), ("head", pa.int64()), ("n", pa.int64()), ("text", pa.string())])
    grouped = written(
        rows.select(F.xxhash64("text").alias("hash"), "id", "text")
        .mapInArrow(lambda b: first_pass(b, table_bytes, first), "id long, row long, head long, n long, text string"),
        "exact-dedup",
    )
    second = pa.schema([("head", pa.int64()), ("keep_row", pa.int64()), ("keep_id", pa.int64()), ("group_size", pa.int64()), ("text_sha256", pa.string())])
    heads = (
        grouped.where("text is not null")
        .select(F.xxhash64("text").alias("hash"), "id", "row", "head", "n", "text")
        .repartition("hash")
        .mapInArrow(lambda b: second_pass(b, table_bytes, second), "head long, keep_row long, keep_id long, group_size long, text_sha256 string")
    )
    return grouped.where("text is null").drop("text", "n").join(heads, "head").select(
        F.col("id").alias(doc_id), "keep_id", "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256",
    )
