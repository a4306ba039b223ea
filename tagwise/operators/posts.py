"""Posts at post-and-tag grain, the filters every analysis starts from, and stage counts.

Posts are stored once per post with their tags as an array; the analyses read
the exploded view, one row per (post, tag). The explode runs after column
pruning, so no analysis carries the body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POST_TAG_COLUMNS = [
    "id", "post_type_id", "parent_id", "accepted_answer_id", "owner_user_id",
    "creation_date", "closed_date", "title", "score", "view_count", "answer_count",
    "comment_count", "favorite_count", "tags",
]
QUESTION_TAG_COLUMNS = [
    "id", "post_type_id", "accepted_answer_id", "owner_user_id", "creation_date",
    "title", "view_count", "tags",
]
UNANSWERED_COLUMNS = ["id", "creation_date", "title", "view_count", "answer_count", "tags"]
ANSWERED_COLUMNS = [
    "id", "post_type_id", "accepted_answer_id", "creation_date", "title", "view_count", "tags",
]


def is_question() -> Column:
    return F.col("post_type_id") == "1"


def tag_rows_per_post() -> Column:
    """How many post-and-tag rows a post row yields: one per tag, at least one."""
    return F.greatest(F.size("tag_list"), F.lit(1)).cast("long")


def stored_tags() -> Column:
    """A post's tags as stored; an untagged post has ''."""
    return F.when(F.size("tag_list") > 0, F.col("tag_list")).otherwise(F.array(F.lit("")))


def post_tags(posts: DataFrame) -> DataFrame:
    """One row per element of each post's tag list; an untagged post keeps one row with ''.

    Tags are kept as stored: no trimming, case folding or deduplication.
    """
    return posts.select(*POST_TAG_COLUMNS[:-1], F.explode(stored_tags()).alias("tags"))


def only_tags(tagged: DataFrame, tags: DataFrame | None) -> DataFrame:
    """The rows of ``tagged`` with a tag in ``tags (name)``, a table of a few rows; all rows without it."""
    if tags is None:
        return tagged
    return tagged.join(F.broadcast(tags.select(F.col("name").alias("tags"))), "tags", "left_semi").select(*tagged.columns)


def question_tags(posts: DataFrame) -> DataFrame:
    """Question rows (post type exactly '1') at post-and-tag grain."""
    return post_tags(posts.filter(is_question())).select(*QUESTION_TAG_COLUMNS)


def unanswered_questions(posts: DataFrame) -> DataFrame:
    """Questions whose accepted answer id is null ('' is not null), at post-and-tag grain."""
    rows = posts.filter(is_question() & F.col("accepted_answer_id").isNull())
    return post_tags(rows).select(*UNANSWERED_COLUMNS)


def answered_posts(posts: DataFrame) -> DataFrame:
    """Posts of any type that name an accepted answer ('' included), at post-and-tag grain."""
    rows = posts.filter(F.col("accepted_answer_id").isNotNull())
    return post_tags(rows).select(*ANSWERED_COLUMNS)


def accepted_answer_row_count(posts: DataFrame) -> DataFrame:
    """The number of accepted-answer pairs, as one row (n_rows).

    Each side is first reduced to a count per answer id, so the join moves one
    row per id instead of one per post.
    """
    asked = (
        posts.filter(F.col("accepted_answer_id").isNotNull())
        .groupBy(F.col("accepted_answer_id").alias("answer_id"))
        .agg(F.sum(tag_rows_per_post()).alias("q_rows"))
    )
    answers = posts.groupBy(F.col("id").alias("answer_id")).agg(
        F.sum(tag_rows_per_post()).alias("a_rows")
    )
    return asked.join(answers, "answer_id").agg(
        F.coalesce(F.sum(F.col("q_rows") * F.col("a_rows")), F.lit(0)).cast("long").alias("n_rows")
    )


def stage_counts(posts: DataFrame, users: DataFrame, tags: DataFrame) -> DataFrame:
    """Row counts at each stage of the batch analysis: (stage, n_rows).

    Post stages count at post-and-tag grain, computed from tag-list sizes in a
    single scan rather than by exploding.
    """
    k = tag_rows_per_post()
    question = is_question()
    null_accepted = F.col("accepted_answer_id").isNull()
    grain = posts.agg(
        F.sum(k).alias("posts"),
        F.sum(F.when(question, k)).alias("questions"),
        F.sum(F.when(question & null_accepted, k)).alias("unanswered"),
        F.sum(F.when(~null_accepted, k)).alias("answered"),
    )
    grain = grain.unpivot([], ["posts", "questions", "unanswered", "answered"], "stage", "n_rows")
    parts = [
        tags.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("tags").alias("stage"), "n_rows"),
        users.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("users").alias("stage"), "n_rows"),
        grain.select("stage", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")),
        accepted_answer_row_count(posts).select(F.lit("accepted_answers").alias("stage"), "n_rows"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("stage", F.col("n_rows").cast("long"))


# Reference SQL (DuckDB) over tables registered under their own names.
POST_TAGS_SQL = """
SELECT id, post_type_id, parent_id, accepted_answer_id, owner_user_id, creation_date,
       closed_date, title, score, view_count, answer_count, comment_count, favorite_count,
       unnest(CASE WHEN len(tag_list) = 0 THEN [''] ELSE tag_list END) AS tags
FROM posts
"""

QUESTION_TAGS_SQL = f"""
WITH post_tags AS ({POST_TAGS_SQL})
SELECT id, post_type_id, accepted_answer_id, owner_user_id, creation_date, title, view_count, tags
FROM post_tags WHERE post_type_id = '1'
"""

UNANSWERED_QUESTIONS_SQL = f"""
WITH post_tags AS ({POST_TAGS_SQL})
SELECT id, creation_date, title, view_count, answer_count, tags
FROM post_tags WHERE post_type_id = '1' AND accepted_answer_id IS NULL
"""

ANSWERED_POSTS_SQL = f"""
WITH post_tags AS ({POST_TAGS_SQL})
SELECT id, post_type_id, accepted_answer_id, creation_date, title, view_count, tags
FROM post_tags WHERE accepted_answer_id IS NOT NULL
"""

STAGE_COUNTS_SQL = f"""
WITH post_tags AS ({POST_TAGS_SQL}),
q AS (SELECT * FROM post_tags WHERE accepted_answer_id IS NOT NULL)
SELECT 'tags' AS stage, count(*)::BIGINT AS n_rows FROM tags
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'posts', count(*) FROM post_tags
UNION ALL SELECT 'questions', count(*) FROM post_tags WHERE post_type_id = '1'
UNION ALL SELECT 'unanswered', count(*) FROM post_tags
          WHERE post_type_id = '1' AND accepted_answer_id IS NULL
UNION ALL SELECT 'answered', count(*) FROM q
UNION ALL SELECT 'accepted_answers', count(*) FROM q JOIN post_tags a ON a.id = q.accepted_answer_id
"""
