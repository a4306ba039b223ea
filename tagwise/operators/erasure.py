"""People who asked to be forgotten: gone from the users, and no longer named as authors."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.operators.experts import TAG_EXPERTS_SQL
from tagwise.operators.live import ROUTE_LIVE_QUESTIONS_SQL


def without_users(users: DataFrame, user_ids: list[str]) -> DataFrame:
    """``users`` without those of ``user_ids``."""
    return users.where(~F.col("id").isin(user_ids))


def without_authors(posts: DataFrame, user_ids: list[str]) -> DataFrame:
    """``posts`` with the author '' where it was one of ``user_ids``, as for deleted users; texts stay."""
    owner = F.when(F.col("owner_user_id").isin(user_ids), F.lit("")).otherwise(F.col("owner_user_id"))
    return posts.withColumn("owner_user_id", owner)


def touched(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """(n_removed, n_changed): rows of ``old`` that ``new`` lacks by ``key``, and those with another value in any column."""
    def whole(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*key, F.struct(*old.columns).alias(name))

    both = whole(old, "old").join(whole(new, "new"), key, "left")
    changed = F.col("new").isNotNull() & ~F.col("new").eqNullSafe(F.col("old"))
    return both.agg(F.count_if(F.col("new").isNull()).alias("n_removed"), F.count_if(changed).alias("n_changed"))


def erased_rows(users: DataFrame, posts: DataFrame, user_ids: list[str]) -> dict[str, DataFrame]:
    """(n_removed, n_changed) for the users and the posts, copies counted each."""
    none = F.lit(0).cast("long")
    return {
        "users": users.agg(F.count_if(F.col("id").isin(user_ids)).alias("n_removed"), none.alias("n_changed")),
        "posts": posts.agg(none.alias("n_removed"), F.count_if(F.col("owner_user_id").isin(user_ids)).alias("n_changed")),
    }


def report(parts: dict[str, DataFrame]) -> DataFrame:
    """The counts (n_removed, n_changed) of several tables, named."""
    return reduce(DataFrame.unionByName, (df.select(F.lit(name).alias("table_name"), "n_removed", "n_changed") for name, df in parts.items()))


def _after(sql: str) -> str:
    """``sql`` over the tables without user 3."""
    return re.sub(r"\b(posts|users)\b", r"clean_\1", sql)


# Reference SQL (DuckDB): user 3 is forgotten.
ERASE_USERS_SQL = f"""
WITH clean_users AS (SELECT * FROM users WHERE id <> '3'),
clean_posts AS (SELECT * REPLACE (CASE WHEN owner_user_id = '3' THEN '' ELSE owner_user_id END AS owner_user_id) FROM posts),
e AS ({TAG_EXPERTS_SQL}), f AS ({_after(TAG_EXPERTS_SQL)}), r AS ({ROUTE_LIVE_QUESTIONS_SQL}), s AS ({_after(ROUTE_LIVE_QUESTIONS_SQL)})
SELECT 'users' AS table_name, count(*) AS n_removed, 0::BIGINT AS n_changed FROM users WHERE id = '3'
UNION ALL SELECT 'posts', 0, count(*) FROM posts WHERE owner_user_id = '3'
UNION ALL SELECT 'tag_experts', count(*) FILTER (f.tag IS NULL), count(*) FILTER (f.ans_count <> e.ans_count) FROM e LEFT JOIN f USING (tag, expert_name)
UNION ALL SELECT 'live_posts_experts_by_hour', count(*) FILTER (s.id IS NULL),
                 count(*) FILTER (s.id IS NOT NULL AND (s.title, s.tags, s.experts) IS DISTINCT FROM (r.title, r.tags, r.experts))
          FROM r LEFT JOIN s USING (group_hour, creation_date, id)
"""
