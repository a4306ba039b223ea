"""From raw documents to token ids: language, exact copies, near copies, mixture, encoding.

Every stage takes the session, the documents that are left and the folder of
tables, and returns the documents that stay, with their columns; the last one
returns their token ids. Between stages the documents are written to the
shared folder and read again, so a lost executor costs one stage at most.

No stage looks at other columns than those of ``documents``. A document
without a doc_id goes at the first stage that compares documents, since no
result can refer to it. No documents give no documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.llm import bpe, exact_dedup, language_id, mixture, queries, simhash
from tagwise.llm.scratch import written
from tagwise.llm.words import ascii_lower
from tagwise.plans.from_tables import table

#: The characters that language identification takes for letters, as Spark's regular expressions name them.
LETTER = r"\p{L}"


def staying(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``kept``."""
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language, whose text is missing or has no letter, and name the language of the others.

    A missing ``lang`` becomes the predicted one. Where no document names its
    language, nothing can be learned and it stays missing.
    """
    trees = language_id.train(docs)
    if not trees.languages:
        return docs.where(F.col("text").rlike(LETTER))
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = language_id.predict_language(rows, trees, doc_id="row")
    named = F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).select(named.alias("row")).select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text, the case of A-Z aside: that with the largest doc_id."""
    copies = exact_dedup.exact_duplicates(docs, ascii_lower(F.col("text")))
    return staying(docs, copies.where("kept")).dropDuplicates(["doc_id", "text"])


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group with close fingerprints: that with the smallest doc_id."""
    return staying(docs, simhash.simhash_groups(docs).where("doc_id = component_id"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents of a mixture by weights of form, language and source, each once at most."""
    chosen = mixture.mix_sources(docs, queries.mixture_levels(), queries.estimated_tokens(F.col("text")), queries.MIX_SHARE)
    return staying(docs, chosen)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's token ids, with the digest of the text that they decode to.

    The ids are written before they are decoded, so that an executor holds the
    Python workers of one of the two steps at a time.
    """
    encoded = written(bpe.encode(docs, queries.word_tokenizer()), "token-ids")
    return bpe.decode(encoded, queries.word_tokenizer()).select("doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mixture", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to the documents of ``tables_dir``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
