"""Exact duplicates against a dictionary of complete texts."""

import hashlib
import tracemalloc

import pytest
from pyspark.sql import functions as F

from tagwise.llm.exact_dedup import exact_duplicates, same_content
from tagwise.llm.words import ascii_lower

SCHEMA = "doc_id long, text string, hash int, keep_id string"


def expected(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        groups.setdefault(text, []).append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = max(ids, key=lambda i: (i is not None, i or 0))
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, keep, len(ids), digest) for i in ids]
    return sorted(out, key=str)


@pytest.mark.parametrize("table_bytes", [1, 3000, 1 << 26])
def test_groups_of_equal_texts(spark, table_bytes):
    rows = [(i, f"Text {i % 37}", i, "x") for i in range(300)]
    rows += [(1000 + i, "HOT copy", None, None) for i in range(200)]
    rows += [(2000, None, None, None), (2001, "", None, None), (2002, " ", None, None), (2003, "É", None, None), (2004, "é", None, None)]
    rows += [(3000, "long " * 50_000, None, None), (3001, "LONG " * 50_000, None, None), (7, "Text 7", 7, "x"), (None, "Text 7", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = exact_duplicates(docs, ascii_lower(F.col("text")), table_bytes=table_bytes).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=str) == expected(rows)
    kept = [r.text_sha256 for r in found if r.kept]
    assert len(kept) == len(set(kept)) == len({e[3] for e in expected(rows)})


def test_no_rows(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA), F.col("text")).collect() == []


def test_equal_hashes_are_told_apart_by_content(tmp_path):
    records = [(5, i, i, i, 1, f"text {i % 3}") for i in range(30)]
    found = list(same_content(records, 1, str(tmp_path)))
    texts = {head: text for _, _, head, _, text in found if text is not None}
    members = {text: sorted(i for i, _, h, _, own in found if own is None and h == head) for head, text in texts.items()}
    assert members == {f"text {k}": list(range(k, 30, 3)) for k in range(3)}
    assert sorted((text, best, row, n) for best, row, _, n, text in found if text is not None) == [
        (f"text {k}", 27 + k, 27 + k, 10) for k in range(3)]


def test_memory_does_not_grow_with_copies(tmp_path):
    tracemalloc.start()
    copies = ((5, i, i, i, 1, "") for i in range(200_000))
    assert sum(text is None for *_, text in same_content(copies, 1 << 20, str(tmp_path))) == 200_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1 << 20
