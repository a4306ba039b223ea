"""Frequently viewed questions per tag.

For each tag, the candidate posts whose view count is among the tag's five
greatest distinct view counts. The rank is a ``dense_rank`` over a window per
tag; Spark plans it with a group limit on both sides of the shuffle, so even
a tag holding a large share of all posts sends only its best candidates from
each map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagwise.functions.columns import epoch_seconds
from tagwise.operators.posts import answered_posts, only_tags, unanswered_questions


def top_distinct_views(candidates: DataFrame, ranks: int = 5) -> DataFrame:
    """Per tag, the rows holding the ``ranks`` greatest distinct view counts.

    Ties may give more than ``ranks`` rows; repeated (tags, view_count, id)
    rows collapse to one.
    """
    if not isinstance(ranks, int) or ranks < 1:
        raise ValueError("ranks must be a positive integer")
    by_views = Window.partitionBy("tags").orderBy(F.desc("view_count"))
    ranked = candidates.select(
        "id", "tags", "creation_date", "view_count", "title",
        F.dense_rank().over(by_views).alias("_rank"),
    )
    kept = ranked.filter(F.col("_rank") <= ranks).dropDuplicates(["tags", "view_count", "id"])
    return kept.select(
        "id", "tags", "creation_date",
        epoch_seconds("creation_date").alias("cdate"), "view_count", "title",
    )


def faq_answered(posts: DataFrame, ranks: int = 5, tags: DataFrame | None = None) -> DataFrame:
    """Most viewed posts of any type that name an accepted answer, per tag.

    With ``tags (name)``, a few rows, only those tags are ranked.
    """
    return top_distinct_views(only_tags(answered_posts(posts), tags), ranks)


def faq_unanswered(posts: DataFrame, ranks: int = 5, tags: DataFrame | None = None) -> DataFrame:
    """Most viewed questions without an accepted answer, per tag; ``tags`` as in ``faq_answered``."""
    return top_distinct_views(only_tags(unanswered_questions(posts), tags), ranks)


# Reference SQL (DuckDB) over tables registered under their own names.
def _faq_sql(condition: str) -> str:
    return f"""
WITH c AS (
  SELECT id, creation_date, view_count, title,
         unnest(CASE WHEN len(tag_list) = 0 THEN [''] ELSE tag_list END) AS tags
  FROM posts WHERE {condition}),
r AS (SELECT *, dense_rank() OVER (PARTITION BY tags ORDER BY view_count DESC) AS rk FROM c)
SELECT DISTINCT ON (tags, view_count, id)
       id, tags, creation_date, floor(epoch(creation_date))::BIGINT AS cdate, view_count, title
FROM r WHERE rk <= 5
"""


FAQ_ANSWERED_SQL = _faq_sql("accepted_answer_id IS NOT NULL")
FAQ_UNANSWERED_SQL = _faq_sql("post_type_id = '1' AND accepted_answer_id IS NULL")
