"""The corpus pipeline on made-up documents with nulls, copies and clashing columns."""

import random

import corpus_pipeline
from tagwise.session import new_run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `row` string, score double, kept string, component_id long, domain string, bucket int"


def frame(spark, rows):
    return spark.createDataFrame([(*r, None, None, "x", 1.0, "x", 7, "x", 7) for r in rows], SCHEMA.replace("n_chars long", "n_chars long, more string"))


def made_up_documents():
    rng = random.Random(12)
    prose = lambda: " ".join("".join(rng.choice(["ti", "on", "er", "the", "a"]) for _ in range(rng.randint(1, 4))) for _ in range(120))
    clean = [(i, prose(), "aa", f"s{i % 3}") for i in range(40)]
    copies = [(100 + i, clean[0][1].upper() if i % 2 else clean[0][1], None, None) for i in range(5)]
    near = [(200 + i, clean[1][1] + "." * i, None, "s1") for i in range(1, 4)]
    return clean, copies, near


def test_each_stage_drops_what_it_should(spark):
    clean, copies, near = made_up_documents()
    junk = [(300, None, None, None), (301, "", "aa", None), (302, "123 --", "aa", "s1")]
    docs = frame(spark, clean + copies + near + junk + [copies[0]])
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, None)
        assert found.columns == docs.columns, name
        left[name] = sorted(r.doc_id for r in found.select("doc_id").collect())
        docs = spark.createDataFrame(found.collect(), docs.schema)
    first = [r[0] for r in clean]
    assert left["language"] == sorted(first + [r[0] for r in copies + near] + [100])
    assert left["exact copies"] == sorted(first[1:] + [104] + [r[0] for r in near])
    assert left["near copies"] == sorted(first[1:] + [104])
    assert set(left["mixture"]) < set(left["near copies"]) and len(left["mixture"]) > 20
    ids = corpus_pipeline.token_ids(spark, docs, None).collect()
    assert sorted(r.doc_id for r in ids) == left["mixture"] and all(r.n_tokens == len(r.ids) // 4 > 0 for r in ids)


def test_empty_and_unlabelled_tables(spark):
    empty = frame(spark, []).limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, None).collect() == [], name
    nulls = frame(spark, [(None, None, None, None), (1, None, None, None), (2, "text", None, None)])
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, nulls, None).count() <= 3, name
    assert [r.doc_id for r in corpus_pipeline.known_language(spark, nulls, None).collect()] == [2]


def test_missing_languages_are_filled(spark):
    clean, copies, _ = made_up_documents()
    named = [(i, text, "aa" if i % 2 else "bb", source) for i, text, _, source in clean]
    found = corpus_pipeline.known_language(spark, frame(spark, named + copies), None).collect()
    assert {r.doc_id: r.lang for r in found if r.doc_id < 100} == {r[0]: r[2] for r in named}
    assert len(found) == len(named + copies) and all(r.lang in ("aa", "bb") for r in found)


def test_run_reads_the_documents_table(spark):
    folder = new_run_dir(spark, "pipeline-test")
    clean, copies, _ = made_up_documents()
    frame(spark, clean + copies).write.parquet(f"{folder}/documents.parquet")
    assert 20 < corpus_pipeline.run(spark, folder).count() < 40
