"""Serving figures brought up to date from what changed in posts and users, without counting the rest again.

A change is a row with the difference in how often it occurs: -1 for a row that is
gone, 1 for a new one. Counts are sums, so the changes' own counts are what to add.
The experts' counts are products of three tables. Their difference is a sum of three
products, each with one table's changes in it, so every join has a small side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwise.operators.posts import is_question, stored_tags, tag_rows_per_post

POST_COLUMNS = ["id", "post_type_id", "accepted_answer_id", "owner_user_id", "creation_date", "tag_list"]
USER_COLUMNS = ["id", "display_name"]
MONTH_KEYS = ["year", "month", "name"]
EXPERT_KEYS = ["tag", "expert_name"]


def row_changes(old: DataFrame, new: DataFrame, columns: list[str], touched: DataFrame) -> DataFrame:
    """Rows whose number differs between two versions of a table, with the difference as ``change``.

    ``touched (id)`` names every id that may differ; other rows are not compared.
    """
    def signed(rows: DataFrame, sign: int) -> DataFrame:
        return rows.select(*columns).join(touched, "id", "left_semi").select(*columns, F.lit(sign).cast("long").alias("change"))

    both = signed(old, -1).unionByName(signed(new, 1))
    return both.groupBy(*columns).agg(F.sum("change").alias("change")).where(F.col("change") != 0)


def month_changes(posts: DataFrame) -> DataFrame:
    """By how much each monthly tag count (year, month, name) changes with changed ``posts``."""
    dated = posts.where(is_question() & F.col("creation_date").isNotNull())
    rows = dated.select(F.year("creation_date").alias("year"), F.month("creation_date").alias("month"), F.explode(stored_tags()).alias("name"), "change")
    return rows.groupBy(*MONTH_KEYS).agg(F.sum("change").alias("change")).where(F.col("change") != 0)


def _asked(posts: DataFrame, times: Column) -> DataFrame:
    return posts.where(F.col("accepted_answer_id").isNotNull()).select(F.col("accepted_answer_id").alias("answer_id"), "tag_list", times.alias("asked"))


def _authors(posts: DataFrame, times: Column) -> DataFrame:
    return posts.where(F.col("owner_user_id") != "").select(
        F.col("id").alias("answer_id"), F.col("owner_user_id").alias("expert_id"), (tag_rows_per_post() * times).alias("copies"))


def _names(users: DataFrame, times: Column) -> DataFrame:
    return users.select(F.col("id").alias("expert_id"), F.col("display_name").alias("expert_name"), times.alias("user_rows"))


def _answers(asked: DataFrame, authors: DataFrame, names: DataFrame) -> DataFrame:
    """Accepted answers (tag, expert_name, change) from questions, the authors of answers and their names."""
    tagged = asked.join(authors, "answer_id").select("expert_id", F.explode(stored_tags()).alias("tag"), (F.col("asked") * F.col("copies")).alias("n"))
    counted = tagged.groupBy("tag", "expert_id").agg(F.sum("n").alias("n"))
    return counted.join(names, "expert_id").select(*EXPERT_KEYS, (F.col("n") * F.col("user_rows")).alias("change"))


def expert_changes(old_posts: DataFrame, new_posts: DataFrame, posts: DataFrame, old_users: DataFrame, new_users: DataFrame, users: DataFrame) -> DataFrame:
    """By how much each expert's accepted answers in a tag change with changed ``posts`` and ``users``."""
    once, change = F.lit(1).cast("long"), F.col("change")
    renamed = _authors(old_posts, once).join(users.select(F.col("id").alias("expert_id")), "expert_id", "left_semi")
    parts = [
        _answers(_asked(posts, change), _authors(new_posts, once), _names(new_users, once)),
        _answers(_asked(old_posts, once), _authors(posts, change), _names(new_users, once)),
        _answers(_asked(old_posts, once), renamed, _names(users, change)),
    ]
    both = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return both.groupBy(*EXPERT_KEYS).agg(F.sum("change").alias("change")).where(F.col("change") != 0)


def changed_figures(old: DataFrame, changes: DataFrame, keys: list[str], figure: str) -> DataFrame:
    """(keys, old_count, new_count) for each figure of ``old`` that changes, 0 where there is no such row."""
    before = F.coalesce(figure, F.lit(0)).cast("long")
    return changes.join(old, keys, "left").select(*keys, before.alias("old_count"), (before + F.col("change")).alias("new_count"))


def with_figures(old: DataFrame, changed: DataFrame, keys: list[str], figure: str) -> DataFrame:
    """``old`` with the new counts of ``changed``; rows that fall to 0 go."""
    kept = old.join(changed.select(*keys), keys, "left_anti").select(*keys, figure)
    return kept.unionByName(changed.where(F.col("new_count") > 0).select(*keys, F.col("new_count").alias(figure)))
