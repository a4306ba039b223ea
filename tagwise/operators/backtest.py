"""How well routing to experts would have worked on past questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagwise.operators.experts import DEFAULT_THRESHOLD
from tagwise.operators.posts import is_question


def solved_questions(posts: DataFrame, users: DataFrame) -> DataFrame:
    """(id, asked_at, solver, answered_at, tags) for questions whose accepted answer has a known author.

    Copies of a post count once, tags are distinct, and untagged questions have ''.
    """
    own = F.when(F.size("tag_list") > 0, F.array_distinct("tag_list")).otherwise(F.array(F.lit("")))
    asked = posts.filter(is_question() & F.col("creation_date").isNotNull() & F.col("accepted_answer_id").isNotNull()).select(
        "id", F.col("creation_date").alias("asked_at"), F.col("accepted_answer_id").alias("answer_id"), own.alias("tags")).dropDuplicates(["id"])
    answers = posts.select(F.col("id").alias("answer_id"), F.col("owner_user_id").alias("solver"), F.col("creation_date").alias("answered_at")).dropDuplicates(["answer_id"])
    known = users.select(F.col("id").alias("solver"))
    return asked.join(answers, "answer_id").join(known, "solver", "left_semi").drop("answer_id")


def backtest_routing(posts: DataFrame, users: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """(year, n_questions, n_routed, n_hits): questions that had an expert when asked, and whose solver was one.

    An expert has solved more than ``threshold`` other questions of a tag by
    answers given before. So a user becomes one with a certain answer, and it
    is enough to know that time for each tag and user, and the two earliest
    of each tag. A solver whose answer is older than the question needs one
    more, as the question itself does not count.
    """
    rows = solved_questions(posts, users).select("id", "asked_at", "solver", "answered_at", F.explode("tags").alias("tag"))
    need = threshold + 1
    nth = F.row_number().over(Window.partitionBy("tag", "solver").orderBy("answered_at", "id"))
    times = rows.filter(F.col("answered_at").isNotNull()).withColumn("nth", nth).filter(F.col("nth") <= need + 1)
    since = times.groupBy("tag", "solver").agg(
        F.max(F.when(F.col("nth") == need, F.col("answered_at"))).alias("since"),
        F.max(F.when(F.col("nth") == need + 1, F.col("answered_at"))).alias("next")).filter(F.col("since").isNotNull())
    place = F.row_number().over(Window.partitionBy("tag").orderBy("since", "solver"))
    first = since.withColumn("place", place).filter(F.col("place") <= 2).groupBy("tag").agg(
        *(F.max(F.when(F.col("place") == k, F.struct("since", "solver"))).alias(f"expert_{k}") for k in (1, 2)))
    own = F.when(F.col("answered_at") < F.col("asked_at"), F.col("next")).otherwise(F.col("since"))
    hit = F.coalesce(own < F.col("asked_at"), F.lit(False))
    others = [F.coalesce((F.col(f"expert_{k}.solver") != F.col("solver")) & (F.col(f"expert_{k}.since") < F.col("asked_at")), F.lit(False)) for k in (1, 2)]
    judged = rows.join(since, ["tag", "solver"], "left").join(first, "tag", "left").groupBy("id").agg(
        F.first("asked_at").alias("asked_at"), F.max(hit).alias("hit"), F.max(hit | others[0] | others[1]).alias("routed"))
    return judged.groupBy(F.year("asked_at").alias("year")).agg(
        F.count(F.lit(1)).alias("n_questions"), F.count_if("routed").alias("n_routed"), F.count_if("hit").alias("n_hits"))


# Reference SQL (DuckDB) over tables registered under their own names.
BACKTEST_ROUTING_SQL = """
WITH p AS (SELECT DISTINCT ON (id) * FROM posts),
s AS (SELECT q.id, q.creation_date AS t, a.owner_user_id AS solver, a.creation_date AS a_t,
             CASE WHEN len(q.tag_list) = 0 THEN [''] ELSE list_distinct(q.tag_list) END AS tags
      FROM p q JOIN p a ON a.id = q.accepted_answer_id
      WHERE q.post_type_id = '1' AND q.creation_date IS NOT NULL AND a.owner_user_id IN (SELECT id FROM users)),
r AS (SELECT * EXCLUDE (tags), unnest(tags) AS tag FROM s),
e AS (SELECT q.id, o.solver = q.solver AS own
      FROM r q JOIN r o ON o.tag = q.tag AND o.id <> q.id AND o.a_t < q.t
      GROUP BY q.id, q.tag, q.solver, o.solver HAVING count(*) > 10)
SELECT year(t AT TIME ZONE 'UTC')::INT AS year, count(*) AS n_questions,
       count(*) FILTER (id IN (SELECT id FROM e)) AS n_routed, count(*) FILTER (id IN (SELECT id FROM e WHERE own)) AS n_hits
FROM s GROUP BY 1
"""
