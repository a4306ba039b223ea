"""Token ids against the tokenizers library, and the lexicon against a dictionary."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tagwise.llm import bpe
from tagwise.llm.lexicon import Lexicon, compile_lexicon
from tagwise.llm.queries import word_tokenizer

ODD = [
    None, "", "  \n", "Plain words, and a number 12a3.", "I'll say it's DON'T 's't", "<|endoftext|>x<|startoftext|> y <|endoftext |>",
    "ΑΣ ΑΣ. İstanbul ẞß", "a\x1cb\x85c　d e", "漢字かな ﬁ ² é é ̀a", "😀😀 ﻿ ​ \x00 \x7f", "a" * 3000, "ab!" * 2000,
    "long text " * 30_000,
]


@pytest.mark.parametrize("lexicon_words", [0, 50])
def test_same_ids_and_text_as_the_library(spark, lexicon_words):
    rng = random.Random(4)
    texts = ODD + [" ".join("".join(rng.choice("aeinrst.'É1") for _ in range(rng.randint(1, 9))) for _ in range(400)) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, "null id", None, None)], "doc_id long, text string, ids string, decoded string")
    encoded = bpe.encode(docs, word_tokenizer(), lexicon_words=lexicon_words)
    found = bpe.decode(encoded, word_tokenizer()).collect()
    library = Tokenizer.from_file(word_tokenizer())
    library.no_truncation()
    library.no_padding()
    assert len(found) == len(texts) + 1
    for row in found:
        ids = library.encode((texts[row.doc_id] if row.doc_id is not None else "null id") or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode(docs.limit(0), word_tokenizer()).collect() == []


def test_long_pieces_merge_alike():
    rules, rng = bpe.WordBpe(word_tokenizer()), random.Random(5)
    for _ in range(200):
        piece = "".join(rng.choice("abehilnorst") for _ in range(rng.randint(1, 150)))
        data = piece.encode()
        assert rules.merge_long([*(rules.inner[b] for b in data[:-1]), rules.last[data[-1]]]) == rules.merge(piece)


def test_lexicon_finds_its_words_only(tmp_path):
    rng = random.Random(6)
    words = {bytes(rng.choice(b"abc\xc3") for _ in range(rng.randint(1, 7))): [rng.randrange(99) for _ in range(rng.randint(0, 3))] for _ in range(800)}
    np.save(tmp_path / "words.npy", compile_lexicon(words))
    lexicon = Lexicon(np.load(os.path.join(tmp_path, "words.npy"), mmap_mode="r"))
    asked = list(words) + [bytes(rng.choice(b"abcd") for _ in range(rng.randint(0, 9))) for _ in range(800)]
    ends = np.cumsum([0, *map(len, asked)])
    numbers = lexicon.find(np.frombuffer(b"".join(asked), np.uint8), ends[:-1], np.diff(ends))
    for word, number in zip(asked, numbers):
        found = lexicon.ids[lexicon.ends[number]: lexicon.ends[number + 1]].tolist() if number >= 0 else None
        assert found == words.get(word)
    assert len(lexicon.final) < sum(map(len, words)) / 3
    assert Lexicon(compile_lexicon({})).find(np.zeros(1, np.uint8), np.array([0]), np.array([1])).tolist() == [-1]
