"""Tag popularity: all time as the dump states it, and questions per calendar month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.functions.columns import month_key, year_of_key
from tagwise.operators.posts import is_question, post_tags

MONTHLY_TABLE = "tag_counts_by_month"

# The run time stamped on tag counts when a caller gives none, for repeatable runs.
DEFAULT_RUN_TS = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def tag_counts(tags: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """All-time popularity from the dump's own figures: (rundate, id, name, count).

    Posts are not counted. Rows repeating (name, count) collapse to one, keeping
    the least id, since the serving table is keyed by them.
    """
    stamp = F.lit(run_ts).cast("timestamp") if run_ts is not None else F.current_timestamp()
    return tags.groupBy("name", "count").agg(F.min("id").alias("id")).select(
        stamp.alias("rundate"), "id", "name", "count"
    )


def _dated_questions(posts: DataFrame) -> DataFrame:
    return posts.filter(is_question() & F.col("creation_date").isNotNull())


def tag_counts_by_month(posts: DataFrame) -> DataFrame:
    """Questions per (year, month, tag) of the UTC creation date; untagged ones under ''."""
    rows = post_tags(_dated_questions(posts))
    return (
        rows.groupBy(
            F.year("creation_date").alias("year"),
            F.month("creation_date").alias("month"),
            F.col("tags").alias("name"),
        )
        .agg(F.count(F.lit(1)).alias("count"))
        .select("year", "month", "name", "count")
    )


def month_index(posts: DataFrame) -> DataFrame:
    """Months holding monthly tag counts, as period index rows (table_name, group_val).

    Every dated question yields at least one monthly row, so the months are
    taken from the questions directly, without exploding tags.
    """
    return months_of(_dated_questions(posts).select(
        F.year("creation_date").alias("year"), F.month("creation_date").alias("month")
    ))


def months_of(monthly: DataFrame) -> DataFrame:
    """The months (year, month) of a table as period index rows."""
    return monthly.select("year", "month").distinct().select(
        F.lit(MONTHLY_TABLE).alias("table_name"), month_key("year", "month").alias("group_val")
    )


def year_range(months: DataFrame) -> DataFrame:
    """Every year from the newest indexed month down to the oldest, gaps included: (rank, year)."""
    bounds = months.agg(
        F.max(year_of_key("group_val")).alias("hi"), F.min(year_of_key("group_val")).alias("lo")
    )
    years = bounds.select(
        F.posexplode(F.sequence("hi", "lo", F.lit(-1))).alias("pos", "year")
    )
    return years.select((F.col("pos") + 1).cast("int").alias("rank"), F.col("year").cast("int"))


# Reference SQL (DuckDB) over tables registered under their own names.
TAG_COUNTS_SQL = """
SELECT TIMESTAMPTZ '2025-01-01 00:00:00+00' AS rundate, min(id) AS id, name, count
FROM tags GROUP BY name, count
"""

TAG_COUNTS_BY_MONTH_SQL = """
WITH q AS (
  SELECT creation_date AT TIME ZONE 'UTC' AS t,
         unnest(CASE WHEN len(tag_list) = 0 THEN [''] ELSE tag_list END) AS name
  FROM posts WHERE post_type_id = '1' AND creation_date IS NOT NULL)
SELECT year(t)::INT AS year, month(t)::INT AS month, name, count(*)::BIGINT AS count
FROM q GROUP BY ALL
"""

MONTH_INDEX_SQL = """
SELECT DISTINCT 'tag_counts_by_month' AS table_name,
       strftime(creation_date AT TIME ZONE 'UTC', '%Y_%m') AS group_val
FROM posts WHERE post_type_id = '1' AND creation_date IS NOT NULL
"""

YEAR_RANGE_SQL = f"""
WITH m AS ({MONTH_INDEX_SQL}),
b AS (SELECT max(split_part(group_val, '_', 1)::INT) AS hi,
             min(split_part(group_val, '_', 1)::INT) AS lo FROM m)
SELECT (hi - y + 1)::INT AS rank, y::INT AS year
FROM b, range(lo, hi + 1) AS r(y) WHERE hi IS NOT NULL
"""
