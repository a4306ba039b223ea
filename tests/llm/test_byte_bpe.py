"""Byte-level token ids against the tiktoken library, and the way back."""

import hashlib
import os
import random

import pytest
import tiktoken

from tagwise.llm import byte_bpe

SCHEMA = "doc_id long, text string, ids string, decoded string"


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def made_up_texts():
    rng = random.Random(2)
    alphabet = "etaoin shrdlu\n\t'.,;!?0123456789ÄöüßéñçÉΣς́中文字かなهم\U0001f600½²\x1c\x85\xa0 　"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 200))) for _ in range(400)]
    texts += ["", None, " ", "  \n ", "<|endoftext|>", "it's they'll I'D we've", "word " * 3000, "a" * 500, "x" * 31 + " " * 40 + "y"]
    texts += ["".join(rng.choice("abcdefghijklmnopqrstuvwxyzéüñ") for _ in range(1500)), "same text twice", "same text twice"]
    return texts


def test_equals_tiktoken(spark, ranks):
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})
    texts = made_up_texts()
    rows = [(None if i == 5 else i, t, "x", None) for i, t in enumerate(texts)]
    encoded = byte_bpe.encode(spark.createDataFrame(rows, SCHEMA).repartition(3), ranks)
    found = byte_bpe.decode(encoded, ranks).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[5 if row.doc_id is None else row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text) and row.n_tokens == len(row.ids)
        assert bytes(row.decoded).decode() == text


def test_pieces_that_need_several_queries(ranks, monkeypatch):
    merger = byte_bpe.Merger(byte_bpe.read_ranks(ranks))
    texts = ["internationalisation of antidisestablishmentarianism", "b" * 90]
    whole = merger.encode(texts).to_pylist()
    monkeypatch.setattr(byte_bpe, "ROWS_AT_ONCE", 1)
    monkeypatch.setattr(byte_bpe, "KNOWN_PIECES", 2)
    assert merger.encode(texts).to_pylist() == whole


def test_odd_ids_and_no_rows(spark, ranks):
    rows = spark.createDataFrame([(1, None), (2, []), (3, [10**6, None])], "doc_id long, ids array<int>")
    assert [bytes(r.decoded) for r in byte_bpe.decode(rows, ranks).collect()] == [b""] * 3
    assert byte_bpe.decode(byte_bpe.encode(spark.createDataFrame([], SCHEMA), ranks), ranks).collect() == []
