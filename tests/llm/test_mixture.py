"""Mixture budgets worked out by hand, and prefixes of seeded passes."""

import math

from pyspark.sql import functions as F

from tagwise.llm.mixture import Level, leaf_budgets, mix_sources

SCHEMA = "doc_id long, text string, lang string, source string, budget string, bucket string"


def levels(weights=None):
    weight = F.coalesce(*(F.when(F.col("source_") == s, F.lit(float(w))) for s, w in (weights or {}).items()), F.lit(1.0))
    return [Level("lang_", F.col("lang"), F.lit(1.0)), Level("source_", F.col("source"), weight)]


def budgets(spark, supplies, share, epochs=1, weights=None):
    leaves = spark.createDataFrame([(l, s, float(n), 1) for (l, s), n in supplies.items()], "lang_ string, source_ string, supply double, docs long")
    return {(r.lang_, r.source_): round(r.budget, 6) for r in leaf_budgets(leaves, levels(weights), share, epochs).collect()}


def test_shortage_goes_to_siblings_before_ancestors(spark):
    # 100 tokens, half to each language: p lacks 15 of its 25, which q takes, though r would have room, too.
    supplies = {("a", "p"): 10, ("a", "q"): 90, ("b", "r"): 100}
    assert budgets(spark, supplies, 0.5) == {("a", "p"): 10, ("a", "q"): 40, ("b", "r"): 50}
    # Where the language as a whole is short, the other one takes the rest.
    supplies = {("a", "p"): 10, ("a", "q"): 20, ("b", "r"): 170}
    assert budgets(spark, supplies, 0.5) == {("a", "p"): 10, ("a", "q"): 20, ("b", "r"): 70}


def test_weights_epochs_and_limits(spark):
    supplies = {("a", "p"): 100, ("a", "q"): 100, ("a", "z"): 100}
    assert budgets(spark, supplies, 0.4, weights={"p": 3, "z": 0}) == {("a", "p"): 90, ("a", "q"): 30, ("a", "z"): 0}
    assert budgets(spark, supplies, 9.0, epochs=2, weights={"z": -1}) == {("a", "p"): 200, ("a", "q"): 200, ("a", "z"): 0}


def test_prefixes_fill_the_budget(spark):
    rows = [(i, "x" * (i % 7), "a", f"s{i % 3}" if i % 5 else None, "n", "n") for i in range(600)]
    rows += [(600, None, None, None, None, None), (601, "", "a", "s1", None, None), (1, "x", "a", "s1", "n", "n"), (None, "xx", "a", "s1", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    runs = {}
    for buckets in (10_000, 7, None):
        found = mix_sources(docs, levels(), F.length("text"), 0.5, seed=3, bucket_docs=buckets).collect()
        runs[buckets] = sorted(((r.doc_id, r.source_, r.epoch) for r in found), key=str)
        total = sum(len(r[1] or "") for r in rows)
        # Four sources, each short of its budget by less than one document.
        assert 0.5 * total - 4 * 7 <= sum(r.n_tokens for r in found) <= 0.5 * total
    assert runs[7] == runs[10_000] == runs[None]
    twice = mix_sources(docs, levels(), F.length("text"), 1.5, epochs=2, seed=3).collect()
    assert {r.epoch for r in twice} == {0, 1}
    assert mix_sources(docs.limit(0), levels(), F.length("text"), 0.5).collect() == []


def test_a_source_taken_whole_keeps_its_last_document(spark):
    # Lengths that come out smaller when divided by their square root and multiplied again.
    lengths = [n for n in range(2, 500) if n / math.sqrt(n) * math.sqrt(n) < n][:5]
    docs = spark.createDataFrame([(n, "x" * n, f"l{n}", "s", None, None) for n in lengths], SCHEMA)
    tree = [Level("lang_", F.col("lang"), F.lit(1.0)), Level("source_", F.col("source"), F.sqrt("supply"))]
    assert sorted(r.doc_id for r in mix_sources(docs, tree, F.length("text"), 1.0).collect()) == lengths
