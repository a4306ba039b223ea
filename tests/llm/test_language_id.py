"""Language identification: held-out accuracy, exact code lengths, odd texts."""

import math
import random

import numpy as np

from tagwise.llm.language_id import build_trees, predict_language, train

SCHEMA = "doc_id long, text string, lang string, score string"
SYLLABLES = {"aa": ["ti", "on", "er", "the"], "bb": ["ich", "ung", "er", "sch"], "cc": ["ión", "ar", "es", "lla"]}


def made_up_text(rng, lang, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def test_held_out_texts_and_odd_ones(spark):
    rng = random.Random(7)
    known = [(i, made_up_text(rng, lang, 40), lang, "x") for i, lang in enumerate(list(SYLLABLES) * 30)]
    known += [(900, None, "aa", None), (901, "no language", None, None), (901, "no language", None, None), (902, "", "bb", None)]
    trees = train(spark.createDataFrame(known, SCHEMA))
    assert trees.languages == ["aa", "bb", "cc"]
    asked = [(i, made_up_text(rng, lang, 8), lang, None) for i, lang in enumerate(list(SYLLABLES) * 50)]
    odd = [(1000, None, None, None), (1001, "", None, None), (1002, "12 _ +3!", None, None), (1003, "漢字", None, None),
           (1004, made_up_text(rng, "cc", 200_000), None, None), (None, "the the", None, None), (1005, "½ 10²", None, None), (1006, "Ⅳ", None, None)]
    found = {r.doc_id: r for r in predict_language(spark.createDataFrame(asked + odd, SCHEMA), trees).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang, _ in asked) >= 0.98 * len(asked)
    assert [found[i].lang_pred for i in (1000, 1001, 1002, 1005, 1006)] == ["und"] * 5
    assert found[1003].lang_pred in trees.languages and found[1004].lang_pred == "cc" and found[None].lang_pred == "aa"
    assert all(0 <= r.score <= 1 for r in found.values())


def test_nothing_learned(spark):
    trees = train(spark.createDataFrame([(1, "text", None, None)], SCHEMA))
    assert [r.lang_pred for r in predict_language(spark.createDataFrame([(1, "text", "aa", None)], SCHEMA), trees).collect()] == ["und"]
    assert predict_language(spark.createDataFrame([], SCHEMA), trees).collect() == []


def test_code_length_is_that_of_the_context_tree():
    text = b"\0\0\0abracadabra abracadabra"
    grams = [text[i:i + 4] for i in range(len(text) - 3)]
    trees = build_trees(["x"], np.zeros(len(grams), np.int64), np.array([int.from_bytes(g) for g in grams]), np.ones(len(grams), np.int64), min_count=2)

    def chance(context, byte):
        follows = [g[3] for g in grams if g[:3].endswith(context)]
        if len(follows) < 2:
            return chance(context[1:], byte)
        kinds = len(set(follows))
        if byte in follows:
            return follows.count(byte) / (len(follows) + kinds)
        return kinds / (len(follows) + kinds) * (chance(context[1:], byte) if context else 1 / 256)

    asked = b"\0\0\0bar cab"
    wanted = -sum(math.log2(chance(asked[i:i + 3], asked[i + 3])) for i in range(len(asked) - 3))
    assert abs(trees.code_lengths("bar cab")[0] - wanted) < 1e-3
