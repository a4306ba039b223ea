"""The corpus operators applied to whole tables, each a function of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.llm import bpe, byte_bpe, exact_dedup, language_id, mixture, periodic_runs, secret_scan, simhash, substring_dedup, vector_search, warc
from tagwise.llm.words import ascii_lower
from tagwise.operators.findings import labelled_findings
from tagwise.plans.from_tables import table
from tagwise.session import new_run_dir

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
MIX_SHARE = 0.8
LANGUAGE_WEIGHTS = {"en": 5, "de": 2, "fr": 2, "es": 2}
FORM_WEIGHTS = {"note": 1, "article": 4, "book": 3}


def word_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def hex_bits(value: Column) -> Column:
    """A long's 64 bits as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document the copy that stays: texts are equal if they differ in the case of A-Z at most."""
    docs = table(spark, tables_dir, "documents")
    return exact_dedup.exact_duplicates(docs, ascii_lower(F.col("text")))


def simhash_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest doc_id among its near duplicates."""
    groups = simhash.simhash_groups(table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", hex_bits(F.col("fingerprint")))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's token count, and digests of its token ids and of the text decoded from them."""
    encoded = bpe.encode(table(spark, tables_dir, "documents"), word_tokenizer())
    return bpe.decode(encoded, word_tokenizer()).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def byte_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's byte-level token count, and digests of its ids and of the bytes decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_RANKS)
    encoded = byte_bpe.encode(table(spark, tables_dir, "documents"), ranks)
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def text_form(text: Column) -> Column:
    """The domain of a document by its length: note, article or book."""
    length = F.length(F.coalesce(text, F.lit("")))
    return F.when(length < 500, "note").when(length < 20_000, "article").otherwise("book")


def mixture_levels() -> list[mixture.Level]:
    """Domains and languages by fixed weights, sources by the square root of what they hold."""

    def fixed(column: str, weights: dict[str, int]) -> Column:
        return F.coalesce(*(F.when(F.col(column) == name, F.lit(float(w))) for name, w in weights.items()), F.lit(1.0))

    return [
        mixture.Level("domain", text_form(F.col("text")), fixed("domain", FORM_WEIGHTS)),
        mixture.Level("language", F.col("lang"), fixed("language", LANGUAGE_WEIGHTS)),
        mixture.Level("origin", F.col("source"), F.sqrt("supply")),
    ]


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents chosen for the training mixture; small sources may be read up to twice."""
    return mixture.mix_sources(table(spark, tables_dir, "documents"), mixture_levels(), estimated_tokens(F.col("text")), MIX_SHARE, epochs=2)


def estimated_tokens(text: Column) -> Column:
    """Tokens of a text, taken as one for every four bytes begun."""
    return F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: the CRC-32 of its id as text leaves 2 when divided by 4."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's predicted language; held-out documents tell how well the prediction does."""
    docs = table(spark, tables_dir, "documents")
    trees = language_id.train(docs.where(~held_out(F.col("doc_id"))))
    return language_id.predict_language(docs, trees).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page as its record in the web archives says, written and read back."""
    path = new_run_dir(spark, "warc")
    warc.write_archives(table(spark, tables_dir, "pages"), path)
    return warc.page_records(warc.read_archives(spark, path))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors for every fiftieth one."""
    vectors = table(spark, tables_dir, "embeddings")
    return vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), 5)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages of 35 words found elsewhere, and a digest of the rest."""
    stripped = substring_dedup.remove_repeats(table(spark, tables_dir, "documents"))
    return stripped.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """How many runs of repeating words each document has, the one with most periods, and digests of all and of the text without them.

    The run with the greatest length in periods wins; ties go to the smallest
    start, then to the smallest period. Without a run its four columns are null.
    """
    found = periodic_runs.find_runs(docs)
    ranked = F.transform("runs", lambda r: F.struct((-r.length / r.period).alias("order"), r.start.alias("start"), r.period.alias("period"), r.length.alias("length")))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(r.start, F.lit(","), r.length, F.lit(","), r.period, F.lit("\n"))), "")
    return found.withColumn("best", F.array_min(ranked)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def reviewed_candidates(snippets: DataFrame, reviews: DataFrame) -> DataFrame:
    """The scan's candidates in pasted code that reviewers judged, with ``label`` 1 for a secret, and ``held_out``.

    A reviewed piece that the scan cuts differently is no candidate and is left out.
    """
    judged = labelled_findings(snippets, reviews).groupBy("snippet_id", "candidate").agg(
        F.max(F.col("is_secret").cast("int")).alias("label"), F.first("held_out").alias("held_out"))
    found = secret_scan.findings(snippets.withColumn("path", F.lit("")), "snippet_id", path="path")
    return found.join(judged.withColumnRenamed("snippet_id", "doc_id"), ["doc_id", "candidate"])


def scanned_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate for a secret in all documents, judged by a forest that learned from reviewers' verdicts on pasted code."""
    known = reviewed_candidates(table(spark, tables_dir, "snippets"), table(spark, tables_dir, "secret_reviews"))
    return secret_scan.scan_secrets(table(spark, tables_dir, "documents"), known.where(~F.col("held_out")))
