"""Experts: the authors of accepted answers, counted per tag.

Row-level pairs (``accepted_answers``, ``accepted_answer_owners``) are joins on
the answer id and on the user id. The expert counts never build those pairs:
each side is first reduced to counts per join key, the counts are multiplied
across each join, and only then grouped by (tag, name). A prolific author or a
tag holding a large share of posts therefore costs a handful of rows per key,
not one row per answer, in every shuffle. Join strategy and skew splitting
are left to adaptive query execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.functions.columns import join_names
from tagwise.operators.posts import only_tags, post_tags, tag_rows_per_post

DEFAULT_THRESHOLD = 10


def _answer_authors(posts: DataFrame) -> DataFrame:
    """Every post as a possible accepted answer: (answer_id, expert_id, copies).

    ``copies`` is the post's number of post-and-tag rows, so that an answer with
    k tags, or stored k times, counts k times, as at post-and-tag grain.
    """
    return posts.select(
        F.col("id").alias("answer_id"),
        F.col("owner_user_id").alias("expert_id"),
        tag_rows_per_post().alias("copies"),
    )


def accepted_answers(posts: DataFrame) -> DataFrame:
    """Each answered post-and-tag row paired with the author of its accepted answer.

    Columns: id, creation_date, view_count, title, tag, expert_id. Accepted ids
    naming no post give nothing; '' owners are kept.
    """
    asked = post_tags(posts.filter(F.col("accepted_answer_id").isNotNull())).select(
        "id", "creation_date", "view_count", "title", F.col("tags").alias("tag"),
        F.col("accepted_answer_id").alias("answer_id"),
    )
    pairs = asked.join(_answer_authors(posts), "answer_id")
    return pairs.select(
        "id", "creation_date", "view_count", "title", "tag", "expert_id",
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy"),
    ).drop("_copy")


def accepted_answer_owners(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Accepted answers with their authors' display names: (id, tag, expert_id, expert_name).

    Answers without an owner, or whose owner names no user, give nothing; a
    user stored twice doubles the rows.
    """
    names = users.select(F.col("id").alias("expert_id"), F.col("display_name").alias("expert_name"))
    answers = accepted_answers(posts).filter(F.col("expert_id") != "")
    return answers.join(names, "expert_id").select("id", "tag", "expert_id", "expert_name")


def accepted_answer_counts(posts: DataFrame, tags: DataFrame | None = None) -> DataFrame:
    """Accepted answers per (tag, expert_id) with an owner, as counts (n)."""
    asked = (
        only_tags(post_tags(posts.filter(F.col("accepted_answer_id").isNotNull())), tags)
        .groupBy(F.col("accepted_answer_id").alias("answer_id"), F.col("tags").alias("tag"))
        .agg(F.count(F.lit(1)).alias("q_rows"))
    )
    authors = _answer_authors(posts).filter(F.col("expert_id") != "")
    return (
        asked.join(authors, "answer_id")
        .groupBy("tag", "expert_id")
        .agg(F.sum(F.col("q_rows") * F.col("copies")).alias("n"))
    )


def _user_names(users: DataFrame) -> DataFrame:
    """(expert_id, expert_name, user_rows) with one row per distinct user row."""
    return users.groupBy(
        F.col("id").alias("expert_id"), F.col("display_name").alias("expert_name")
    ).agg(F.count(F.lit(1)).alias("user_rows"))


def tag_experts(posts: DataFrame, users: DataFrame, threshold: int = DEFAULT_THRESHOLD, tags: DataFrame | None = None) -> DataFrame:
    """Display names with more than ``threshold`` accepted answers in a tag.

    Columns: tag, expert_name, ans_count. Namesakes merge; names and tags
    compare exactly. With ``tags (name)``, a few rows, only those tags are counted.
    """
    counts = accepted_answer_counts(posts, tags).join(_user_names(users), "expert_id")
    return (
        counts.groupBy("tag", "expert_name")
        .agg(F.sum(F.col("n") * F.col("user_rows")).alias("ans_count"))
        .filter(F.col("ans_count") > threshold)
        .select("tag", "expert_name", F.col("ans_count").cast("long"))
    )


def tag_experts_by_id(posts: DataFrame, users: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Experts per tag counted by user id, so namesakes stay apart.

    Columns: tag, expert_id, expert_name (the least name of the user's rows),
    ans_count.
    """
    people = users.groupBy(F.col("id").alias("expert_id")).agg(
        F.min("display_name").alias("expert_name"), F.count(F.lit(1)).alias("user_rows")
    )
    counts = accepted_answer_counts(posts).join(people, "expert_id")
    return (
        counts.select(
            "tag", "expert_id", "expert_name",
            (F.col("n") * F.col("user_rows")).cast("long").alias("ans_count"),
        )
        .filter(F.col("ans_count") > threshold)
    )


def expert_lists(experts: DataFrame) -> DataFrame:
    """Each tag's distinct expert names, ascending: (tag, names)."""
    return experts.groupBy("tag").agg(F.array_sort(F.collect_set("expert_name")).alias("names"))


def tag_expert_lists(experts: DataFrame) -> DataFrame:
    """Each tag's expert names as one text, ready to attach to questions.

    Columns: tag, experts (names ascending, joined by ','), n_experts.
    """
    return expert_lists(experts).select(
        "tag", join_names("names", ",").alias("experts"), F.size("names").cast("long").alias("n_experts")
    )


# Reference SQL (DuckDB) over tables registered under their own names.
_POST_TAGS = """
  SELECT id, creation_date, view_count, title, accepted_answer_id, owner_user_id,
         unnest(CASE WHEN len(tag_list) = 0 THEN [''] ELSE tag_list END) AS tags
  FROM posts"""

ACCEPTED_ANSWERS_SQL = f"""
WITH pt AS ({_POST_TAGS})
SELECT q.id, q.creation_date, q.view_count, q.title, q.tags AS tag, a.owner_user_id AS expert_id
FROM pt q JOIN pt a ON a.id = q.accepted_answer_id
WHERE q.accepted_answer_id IS NOT NULL
"""

ACCEPTED_ANSWER_OWNERS_SQL = f"""
WITH aa AS ({ACCEPTED_ANSWERS_SQL})
SELECT aa.id, aa.tag, aa.expert_id, u.display_name AS expert_name
FROM aa JOIN users u ON u.id = aa.expert_id WHERE aa.expert_id <> ''
"""

TAG_EXPERTS_SQL = f"""
WITH o AS ({ACCEPTED_ANSWER_OWNERS_SQL})
SELECT tag, expert_name, count(*)::BIGINT AS ans_count
FROM o GROUP BY tag, expert_name HAVING count(*) > 10
"""

TAG_EXPERTS_BY_ID_SQL = f"""
WITH o AS ({ACCEPTED_ANSWER_OWNERS_SQL})
SELECT tag, expert_id, min(expert_name) AS expert_name, count(*)::BIGINT AS ans_count
FROM o GROUP BY tag, expert_id HAVING count(*) > 10
"""

TAG_EXPERT_LISTS_SQL = f"""
WITH e AS ({TAG_EXPERTS_SQL})
SELECT tag, string_agg(DISTINCT expert_name, ',' ORDER BY expert_name) AS experts,
       count(DISTINCT expert_name)::BIGINT AS n_experts
FROM e GROUP BY tag
"""
