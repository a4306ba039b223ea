"""Secret scanning with a random forest that removes false positives.

Long unbroken strings are the candidates, and values of any length that are
assigned to a telling name or stand in a URL's user part. The forest judges
each by its length, how often the kind of character changes, how much of it
looks like the corpus's own words, the path that it was found under and the
words beside it. It learns from findings that people have labelled. All steps
are DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwise.llm.scratch import written

LEAST_LENGTH = 20
CANDIDATE = rf"[A-Za-z0-9+/_=.~-]{{{LEAST_LENGTH},}}"
DICTIONARY_WORDS = 20_000
TRAINING_FINDINGS = 20_000
THRESHOLD = 0.5
#: Words that often stand before a secret, and those that tell an example from a real one.
NAMING = r"(?i)(token|secret|passw|passphrase|pass(?![a-z])|pwd|api.?key|auth|credential|private|bearer)"
HARMLESS = r"(?i)(example|sample|dummy|test|placeholder|checksum|digest|commit|sha)"
#: A value in the last word that is assigned to such a name: up to its closing quote, or without quotes to the next field or closing bracket.
ASSIGNED = (NAMING + r"""([\w.\-\[\]"'`\\]{0,60} ?(?:=>|[:=]{1,3}) ?(?:(?:bearer|basic) )?\\?["'`]?)(?=[^ ]+$)"""
            r"""((?<=")[^\s"]+|(?<=')[^\s']+|(?<=`)[^\s`]+"""
            r"""|(?<!["'`])(?![{\[(]+\\?["'`])[^\s"'`=]\S*?(?=[;&,]\w{1,40}[=:]|[,;)\]}>"'`]{0,3}(?:\s|$)))""")
#: The password of a URL, or its user where it has no password.
URL_USER = r"(://(?:[^\s/:@]*:)?)([^\s/]+)(?=@)"
#: Blanks that mark where such a value begins and ends; words hold none.
BEGIN, END = "\n", "\t"
FEATURES = ["length", "transitions", "digit_share", "upper_share", "distinct_share", "coverage",
            "path_depth", "path_harmless", "named", "assigned", "quoted", "in_url", "harmless"]


def findings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """(doc_id, path, word, candidate, before, next_word) for every candidate of every text.

    ``word`` counts the words before it, from 0; ``before`` holds the two words
    ahead with what precedes the candidate in its own. A value with blanks is
    found by its first word. Null texts have none.
    """
    def places(words: Column) -> Column:
        near = lambda i: F.coalesce(F.get(words, i), F.lit(""))
        ahead = lambda i: F.concat_ws(" ", near(i - 2), near(i - 1))
        long = lambda i: (F.length(near(i)) >= LEAST_LENGTH) & near(i).rlike(CANDIDATE)
        told = lambda i: F.concat_ws(" ", ahead(i), near(i)).rlike(NAMING) | near(i).rlike(URL_USER)
        # A value follows its sign by two words at most, so only the words around signs are looked at closely.
        signs = F.transform(words, lambda w, i: F.when(w.contains("=") | w.contains(":") | (F.length(w) >= LEAST_LENGTH), i))
        around = F.transform(F.filter(signs, lambda i: i.isNotNull()), lambda i: F.array(i, i + 1, i + 2))
        chosen = F.filter(F.array_distinct(F.flatten(around)), lambda i: long(i) | told(i))
        return F.transform(chosen, lambda i: F.struct(i.alias("word"), ahead(i).alias("ahead"), near(i).alias("own"), near(i + 1).alias("next_word")))

    # Within a function of the array, the text is split once, not for each look at a word.
    words = F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+")
    found = F.flatten(F.transform(F.array(words), places))
    marked = F.regexp_replace(F.concat_ws(" ", "ahead", "own"), URL_USER, f"$1{BEGIN}$2{END}")
    marked = F.substring_index(F.regexp_replace(marked, ASSIGNED, f"$1$2{BEGIN}$3{END}"), " ", -1)
    unmarked = lambda c: F.translate(c, BEGIN + END, "")
    return (
        docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"), F.explode_outer(found).alias("place"))
        .where("place is not null").select("doc_id", "path", "place.*").withColumn("own", marked)
        .select("*", F.explode(F.regexp_extract_all("own", F.lit(rf"{BEGIN}[^{BEGIN}{END}]+|{CANDIDATE}"), 0)).alias("found"))
        .select("doc_id", "path", "word", unmarked(F.col("found")).alias("candidate"),
                F.concat_ws(" ", "ahead", unmarked(F.expr("substring_index(own, found, 1)"))).alias("before"), "next_word")
    )


def letter_triples(word: Column) -> Column:
    """The runs of three letters within the lower-cased ``word``."""
    lower = F.lower(word)
    every = F.transform(F.sequence(F.lit(1), F.greatest(F.length(word) - 2, F.lit(1))), lambda i: F.substr(lower, i, F.lit(3)))
    return F.filter(every, lambda t: t.rlike("^[a-z]{3}$"))


def dictionary(docs: DataFrame, text: str = "text", words: int = DICTIONARY_WORDS) -> DataFrame:
    """(triple): the runs of three letters a-z in the most frequent words of all texts, so 17,576 rows at most."""
    found = docs.select(F.explode(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+")).alias("word"))
    plain = found.where((F.length("word") > 2) & (F.length("word") < LEAST_LENGTH) & F.col("word").rlike("^[a-z]+$"))
    top = plain.groupBy("word").count().orderBy(F.desc("count"), "word").limit(words)
    return top.select(F.explode(letter_triples(F.col("word"))).alias("triple")).distinct()


def share(pattern: str) -> Column:
    return F.regexp_count("candidate", F.lit(pattern)) / F.col("length")


def with_features(found: DataFrame, triples: DataFrame) -> DataFrame:
    """``found`` with the forest's features; candidates are measured once for all their places."""
    kinds = found.select("candidate").distinct()
    parts = kinds.select("candidate", F.explode(letter_triples(F.col("candidate"))).alias("triple"))
    known = parts.join(F.broadcast(triples.withColumn("known", F.lit(1))), "triple", "left")
    covered = known.groupBy("candidate").agg(F.sum("known").alias("covered"))
    changes = r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Za-z])|(?<=[0-9])(?=[^0-9])|(?<=[^A-Za-z0-9])(?=[A-Za-z0-9])"
    measured = (
        kinds.join(covered, "candidate", "left").withColumn("length", F.length("candidate").cast("double"))
        .select(
            "candidate", "length", share(changes).alias("transitions"), share("[0-9]").alias("digit_share"), share("[A-Z]").alias("upper_share"),
            (F.size(F.array_distinct(F.split("candidate", ""))) / F.col("length")).alias("distinct_share"),
            (F.coalesce("covered", F.lit(0)) / F.greatest(F.col("length") - 2, F.lit(1))).alias("coverage"))
    )
    flag = lambda condition: condition.cast("double")
    return found.join(measured, "candidate").withColumns({
        "path_depth": F.regexp_count("path", F.lit("/")).cast("double"), "path_harmless": flag(F.col("path").rlike(HARMLESS)),
        "named": flag(F.col("before").rlike(NAMING)), "assigned": flag(F.col("before").rlike(r"[=:]\W*$")),
        "quoted": flag(F.col("before").rlike("[\"'`]$")), "in_url": flag(F.col("before").rlike(r"://\S*$")),
        "harmless": flag(F.concat_ws(" ", "before", "next_word").rlike(HARMLESS)),
    })


def training_sample(labelled: DataFrame) -> DataFrame:
    """Findings to learn from: up to half of ``TRAINING_FINDINGS`` of each label, chosen by hash.

    Secrets are rare among candidates, so each label is drawn by itself.
    Findings without a label teach nothing.
    """
    order = F.xxhash64("doc_id", "word", "candidate")
    drawn = [labelled.where(F.col("label") == kind).orderBy(order).limit(TRAINING_FINDINGS // 2) for kind in (0, 1)]
    return drawn[0].union(drawn[1]).withColumn("label", F.col("label").cast("double"))


def train(sample: DataFrame, triples: DataFrame, sizes: dict[float, int], seed: int = 0) -> PipelineModel:
    """A forest from findings with a ``label`` of 1 for a secret and 0 for a false positive.

    ``sizes`` has the number of findings of each label; both labels weigh the same in total.
    """
    weight = F.when(F.col("label") == 1, sum(sizes.values()) / (2 * sizes[1.0])).otherwise(sum(sizes.values()) / (2 * sizes[0.0]))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=40, maxDepth=6, seed=seed, featureSubsetStrategy="sqrt", weightCol="weight")
    return Pipeline(stages=[assembled, forest]).fit(written(with_features(sample, triples).withColumn("weight", weight), "labelled-findings"))


def scan_secrets(docs: DataFrame, labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """Every candidate of every text: doc_id, path, word, candidate, score and is_secret.

    ``score`` is the forest's share of votes for a secret. A text's repeated
    candidates are all listed. Null texts, ids and paths are allowed; texts
    without candidates give no rows. Without labelled findings of both kinds
    nothing can be told apart: every candidate is then reported, with score 1.
    """
    found = written(findings(docs, doc_id, text, path), "findings")
    out = [F.col("doc_id").alias(doc_id), F.col("path").alias(path), "word", "candidate"]
    sample = written(training_sample(written(labelled.where("label in (0, 1)"), "labels")), "training-sample")
    sizes = {row.label: row["count"] for row in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return found.select(*out, F.lit(1.0).alias("score"), F.lit(True).alias("is_secret"))
    triples = written(dictionary(docs, text), "dictionary")
    judged = train(sample, triples, sizes).transform(with_features(found, triples))
    score = vector_to_array("probability")[1]
    return judged.select(*out, score.alias("score"), (score >= THRESHOLD).alias("is_secret"))
