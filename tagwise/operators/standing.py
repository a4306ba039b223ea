"""Site-wide standing of users: answering people who answer many counts for more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.operators.posts import is_question
from tagwise.session import new_run_dir

DAMPING = 0.85
TOLERANCE = 1e-5
MAX_ROUNDS = 200


def answer_links(posts: DataFrame) -> DataFrame:
    """(asker, answerer, n): how many answers each user gave to each other; copies of a post count once."""
    answers = posts.filter(F.col("post_type_id") == "2").select("id", F.col("parent_id").alias("question"), F.col("owner_user_id").alias("answerer")).dropDuplicates(["id"])
    questions = posts.filter(is_question()).select(F.col("id").alias("question"), F.col("owner_user_id").alias("asker")).dropDuplicates(["question"])
    pairs = answers.join(questions, "question").filter("asker <> '' AND answerer <> '' AND asker <> answerer")
    return pairs.groupBy("asker", "answerer").agg(F.count(F.lit(1)).alias("n"))


def expert_rank(posts: DataFrame) -> DataFrame:
    """(user_id, score, n_answers) for every user who answered another or was answered; scores sum to 1.

    Each round passes a user's score on to those who answered them, by the
    number of answers; users whom nobody answered spread theirs evenly. Rounds
    end when no score changes by more than ``TOLERANCE`` of itself. The
    driver only sees totals.
    """
    spark = posts.sparkSession
    folder = new_run_dir(spark, "expert-rank")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    links = answer_links(posts)
    totals = links.groupBy("asker").agg(F.sum("n").alias("total"))
    shares = saved(links.join(totals, "asker").select("asker", "answerer", "n", (F.col("n") / F.col("total")).alias("share")), "links")
    ends = shares.select(F.col("asker").alias("user_id"), F.lit(0).cast("long").alias("n"), F.lit(True).alias("asks")).union(
        shares.select("answerer", "n", F.lit(False)))
    users = saved(ends.groupBy("user_id").agg(F.sum("n").alias("n_answers"), F.max("asks").alias("asks")), "users")
    count = users.count()
    scores = users.withColumn("score", F.lit(1.0 / max(count, 1)))
    for number in range(MAX_ROUNDS if count else 0):
        idle = scores.filter(~F.col("asks")).agg(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
        given = shares.join(scores.select(F.col("user_id").alias("asker"), "score"), "asker").groupBy(F.col("answerer").alias("user_id")).agg(
            F.sum(F.col("score") * F.col("share")).alias("given"))
        new = (1 - DAMPING) / count + DAMPING * (F.coalesce("given", F.lit(0.0)) + idle / count)
        scores = saved(
            scores.join(given, "user_id", "left").select("user_id", "n_answers", "asks", new.alias("score"), (F.abs(new - F.col("score")) / new).alias("change")),
            f"round-{number}")
        if scores.agg(F.max("change")).first()[0] < TOLERANCE:
            break
    return scores.select("user_id", "score", "n_answers")
