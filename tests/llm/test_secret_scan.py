"""Secret scanning on held-out findings. All credentials are made up for the test."""

import random

from pyspark.sql import functions as F

from tagwise.llm import secret_scan
from tagwise.llm.queries import reviewed_candidates
from tagwise.llm.secret_scan import findings, scan_secrets

SCHEMA = "doc_id long, text string, source string, candidate string, length string"
WORDS = "the station master looked over counting tickets and wondering whether international understanding matters".split()


def made_up_docs(rng, first, count):
    """Documents with one candidate each; even ids hold a secret, odd ones a long word or a checksum."""
    rows = []
    for i in range(first, first + count):
        prose = lambda: " ".join(rng.choice(WORDS) for _ in range(30))
        code = "".join(rng.choice("0123456789abcdefXYZ") for _ in range(rng.randint(24, 44)))
        if i % 2 == 0:
            middle = f'{rng.choice(["api_key", "token", "password"])} = "{code}"'
        else:
            middle = rng.choice([f"sha256 checksum {code}", "-".join(rng.choice(WORDS) for _ in range(4)) + "-understanding"])
        rows.append((i, f"{prose()} {middle} {prose()}", "lib/a.py", "x", "y"))
    return rows


def test_held_out_findings(spark):
    rng = random.Random(10)
    known = spark.createDataFrame(made_up_docs(rng, 0, 300), SCHEMA)
    labelled = findings(known).withColumn("label", (F.col("doc_id") % 2 == 0).cast("int"))
    rows = made_up_docs(rng, 1000, 200)
    odd = [(1, None, None, None, None), (2, "", "", None, None), (3, "short words", None, None, None), (None, "a" * 100_000, None, None, None),
           (4, f"{'b' * 25} {'b' * 25}", None, None, None), (4, f"{'b' * 25} {'b' * 25}", None, None, None)]
    found = scan_secrets(spark.createDataFrame(rows + odd, SCHEMA), labelled).collect()
    judged = {r.doc_id: r.is_secret for r in found if r.doc_id and r.doc_id >= 1000}
    assert len(judged) == 200
    assert sum(secret == (i % 2 == 0) for i, secret in judged.items()) >= 195
    assert len([r for r in found if r.doc_id == 4]) == 4 and len([r for r in found if r.doc_id is None]) == 1
    assert not [r for r in found if r.doc_id in (1, 2, 3)]


def test_without_labels_everything_is_reported(spark):
    docs = spark.createDataFrame([(1, "c" * 30, None, None, None)], SCHEMA)
    labelled = findings(docs).withColumn("label", F.lit(None).cast("int"))
    assert [(r.score, r.is_secret) for r in scan_secrets(docs, labelled).collect()] == [(1.0, True)]
    assert scan_secrets(docs.limit(0), labelled).collect() == []


def test_short_values_with_signs_are_candidates(spark):
    cases = {
        'password = "tr0ub4d!"': ["tr0ub4d!"], "db_password: p@ss$w0rd, next": ["p@ss$w0rd"], "see https://ann:s3c:r3t!@host.example/x now": ["s3c:r3t!"],
        "DB_PASS=x9!k2;user=ann": ["x9!k2"], """{"auth": {"password": "it's5o"}}""": ["it's5o"], '{"auth":{"token":"a,b;c9"}}': ["a,b;c9"],
        "Authorization: Basic YW5uOnB3": ["Basic", "YW5uOnB3"], f'secret = "{"k7!" * 9}"': ["k7!" * 9], "password=a&url=ftp://b:c@d": ["a", "c"],
        "colour = blue at 10:30 and user@host.example": [], "a password is needed: yes": [], f"x={'d' * 30},{'d' * 30}": ["x=" + "d" * 30, "d" * 30],
    }
    docs = spark.createDataFrame([(i, text, None, None, None) for i, text in enumerate(cases)], SCHEMA)
    found = {i: [] for i in range(len(cases))}
    for r in findings(docs).orderBy("doc_id", "word").collect():
        found[r.doc_id].append(r.candidate)
    assert found == dict(enumerate(cases.values()))


def test_rare_secrets_are_learned(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "TRAINING_FINDINGS", 40)
    rng = random.Random(11)
    rows = [r for r in made_up_docs(rng, 0, 2000) if r[0] % 2 or r[0] < 16]
    labelled = findings(spark.createDataFrame(rows, SCHEMA)).withColumn("label", (F.col("doc_id") % 2 == 0).cast("int"))
    found = scan_secrets(spark.createDataFrame(made_up_docs(rng, 5000, 100), SCHEMA), labelled).collect()
    assert sum(r.is_secret for r in found if r.doc_id % 2 == 0) >= 48
    assert sum(r.is_secret for r in found if r.doc_id % 2) <= 5


def test_reviewed_pieces_label_the_candidates(spark):
    code = "0f3a9c" * 6
    texts = {1: f'token = "{code}" and password = hunter2!', 2: f"commit {code}", 3: None}
    snippets = spark.createDataFrame(list(texts.items()), "snippet_id long, text string")
    pieces = [(1, code, True), (1, "hunter2!", False), (1, "and", True), (2, code, False)]
    reviews = [(i, n, texts[n].index(piece), len(piece), secret) for i, (n, piece, secret) in enumerate(pieces)]
    frame = spark.createDataFrame(reviews, "review_id long, snippet_id long, start_pos long, n_chars long, is_secret boolean")
    found = reviewed_candidates(snippets, frame.withColumn("reviewed_at", F.timestamp_seconds("review_id"))).collect()
    assert {(r.doc_id, r.candidate, r.label) for r in found} == {(1, code, 1), (1, "hunter2!", 0), (2, code, 0)}
    assert len({r.held_out for r in found if r.candidate == code}) == 1
