"""Answers as askers and experts see them: waiting times per tag, and open questions for each expert."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagwise.operators.experts import TAG_EXPERTS_BY_ID_SQL
from tagwise.operators.posts import is_question
from tagwise.session import new_run_dir

MICROS = 1_000_000
#: Ranges of values between a number and its double, when a median is searched.
RANGES_PER_DOUBLING = 1024


def _own_tags():
    """A question's tags, each once; an untagged one has ''."""
    return F.when(F.size("tag_list") > 0, F.array_distinct("tag_list")).otherwise(F.array(F.lit("")))


def _distinct_questions(posts: DataFrame, *columns: str) -> DataFrame:
    """Questions with the given columns, copies of a post once."""
    rows = posts.filter(is_question()).select("id", *columns)
    return rows.groupBy("id").agg(*(F.first(c).alias(c) for c in columns))


def exact_medians(counted: DataFrame, key: str, value: str, n: str) -> DataFrame:
    """(key, median) of the non-negative numbers in ``value``, each of which occurs ``n`` times in its row.

    Null keys and values don't count, and keys without values have no row.
    Values are counted by range first, and only the ranges that hold the middle
    are sorted, so no task gets all values of a key. A range spans less than a
    thousandth of its values. ``counted`` is read twice.
    """
    counts = counted.filter(F.col(value).isNotNull()).select(F.col(key).alias("key"), F.col(value).alias("value"), F.col(n).alias("n"))
    counts = counts.withColumn("range", F.floor(F.log2(F.col("value") + 1 / MICROS) * RANGES_PER_DOUBLING))
    whole = Window.partitionBy("key")
    upto = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # For an even number the two middle values count, for an odd one the same value twice.
    low, high = F.expr("(total + 1) div 2"), F.expr("total div 2 + 1")
    middle = (
        counts.groupBy("key", "range").agg(F.sum("n").alias("held"))
        .withColumns({"total": F.sum("held").over(whole), "before": F.sum("held").over(upto) - F.col("held")})
        .filter((F.col("before") < high) & (F.col("before") + F.col("held") >= low))
        .select("key", "range", "before", low.alias("low"), high.alias("high"))
    )
    within = Window.partitionBy("key", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counts.join(middle, ["key", "range"]).withColumn("last", F.col("before") + F.sum("n").over(within))
    at = lambda place: F.min(F.when(F.col("last") >= F.col(place), F.col("value")))
    return placed.groupBy("key").agg((0.5 * at("low") + 0.5 * at("high")).alias("median")).withColumnRenamed("key", key)


def tag_answer_times(posts: DataFrame) -> DataFrame:
    """(tag, n_questions, n_answered, n_accepted, median_wait_s) for each tag of questions.

    A question waits from its creation to the first answer created at or after
    it. Answers are joined to their question as one row for each (question,
    time, id), and reduced to one row per question before tags are looked at.
    Equal waits of a tag are one row of a table in the shared folder, from which
    totals and medians come.
    """
    questions = _distinct_questions(posts, "creation_date", "accepted_answer_id", "tag_list")
    answers = posts.filter(F.col("post_type_id") == "2").select(
        F.col("parent_id").alias("id"), F.col("id").alias("answer_id"), F.col("creation_date").alias("answered_at")).distinct()
    later = F.when(F.col("answered_at") >= F.col("creation_date"), F.col("answered_at"))
    found = questions.select("id", "creation_date", "accepted_answer_id").join(answers, "id").groupBy("id").agg(
        F.min(later).alias("first_at"), F.max(F.col("answer_id") == F.col("accepted_answer_id")).alias("accepted"))
    wait = (F.unix_micros("first_at") - F.unix_micros("creation_date")) / MICROS
    rows = questions.join(found.withColumn("answered", F.lit(1)), "id", "left").select(
        F.explode(_own_tags()).alias("tag"), "answered", F.col("accepted").cast("int").alias("accepted"), wait.alias("wait"))
    spark, path = posts.sparkSession, new_run_dir(posts.sparkSession, "waits")
    rows.groupBy("tag", "wait").agg(
        F.count(F.lit(1)).alias("n"), F.count("answered").alias("answered"), F.coalesce(F.sum("accepted"), F.lit(0)).alias("accepted"),
    ).write.parquet(path)
    waits = spark.read.parquet(path)
    totals = waits.groupBy("tag").agg(
        F.sum("n").alias("n_questions"), F.sum("answered").alias("n_answered"), F.sum("accepted").alias("n_accepted"))
    return totals.join(exact_medians(waits, "tag", "wait", "n").withColumnRenamed("median", "median_wait_s"), "tag", "left")


def expert_digest(posts: DataFrame, experts: DataFrame, n: int = 10) -> DataFrame:
    """For each of ``experts (tag, expert_id, expert_name)`` the ``n`` most viewed open questions in their tags.

    Experts get no questions of their own. Questions are cut to the most viewed
    of each tag before they meet the experts.
    """
    if not isinstance(n, int) or n < 1:
        raise ValueError("n must be a positive integer")
    opened = _distinct_questions(posts.filter(F.col("accepted_answer_id").isNull()), "owner_user_id", "title", "view_count", "tag_list")
    tagged = opened.select("id", "owner_user_id", "view_count", F.explode(_own_tags()).alias("tag"))
    # Of one owner's questions in a tag only the first n can reach a digest. With those alone, the first
    # 2 n of the tag hold n questions for every expert, as at most n of them are the expert's own.
    order = [F.desc("view_count"), F.asc("id")]
    before = Window.partitionBy("tag").orderBy(*order)
    own = Window.partitionBy("tag", "owner_user_id").orderBy(*order)
    best = (
        tagged.withColumn("mine", F.row_number().over(own)).filter(F.col("mine") <= n)
        .withColumn("place", F.row_number().over(before)).filter(F.col("place") <= 2 * n)
    )
    pairs = experts.select("tag", "expert_id", "expert_name").join(best, "tag").filter(F.col("owner_user_id") != F.col("expert_id"))
    suited = pairs.groupBy("expert_id", "id").agg(F.first("expert_name").alias("expert_name"), F.first("view_count").alias("view_count"))
    ranked = suited.withColumn("rank", F.row_number().over(Window.partitionBy("expert_id").orderBy(*order))).filter(F.col("rank") <= n)
    # A question may be cut from one of its tags and stay in another, so the tags are matched anew.
    details = ranked.join(opened.select("id", "title", _own_tags().alias("own_tags")), "id")
    tags = experts.groupBy("expert_id").agg(F.collect_set("tag").alias("known_tags"))
    return details.join(tags, "expert_id").select(
        "expert_id", "rank", "expert_name", "id", "title", "view_count",
        F.array_sort(F.array_intersect("own_tags", "known_tags")).alias("matched_tags"))


# Reference SQL (DuckDB) over tables registered under their own names.
TAG_ANSWER_TIMES_SQL = """
WITH p AS (SELECT DISTINCT ON (id) * FROM posts),
q AS (SELECT *, CASE WHEN len(tag_list) = 0 THEN [''] ELSE list_distinct(tag_list) END AS tags FROM p WHERE post_type_id = '1'),
a AS (SELECT id, parent_id, creation_date FROM p WHERE post_type_id = '2'),
w AS (SELECT q.id, q.tags, count(a.id) > 0 AS answered, coalesce(bool_or(a.id = q.accepted_answer_id), false) AS accepted,
             (epoch_us(min(a.creation_date) FILTER (a.creation_date >= q.creation_date)) - epoch_us(any_value(q.creation_date))) / 1e6 AS wait
      FROM q LEFT JOIN a ON a.parent_id = q.id GROUP BY q.id, q.tags)
SELECT tag, count(*) AS n_questions, count(*) FILTER (answered) AS n_answered, count(*) FILTER (accepted) AS n_accepted,
       median(wait) AS median_wait_s
FROM (SELECT unnest(tags) AS tag, * EXCLUDE (tags) FROM w) GROUP BY tag
"""

EXPERT_DIGEST_SQL = f"""
WITH e AS ({TAG_EXPERTS_BY_ID_SQL}),
q AS (SELECT DISTINCT ON (id) id, title, view_count, owner_user_id,
             CASE WHEN len(tag_list) = 0 THEN [''] ELSE list_distinct(tag_list) END AS tags
      FROM posts WHERE post_type_id = '1' AND accepted_answer_id IS NULL),
m AS (SELECT e.expert_id, any_value(e.expert_name) AS expert_name, t.id, any_value(t.title) AS title,
             any_value(t.view_count) AS view_count, list_sort(list(DISTINCT e.tag)) AS matched_tags
      FROM e JOIN (SELECT *, unnest(tags) AS tag FROM q) t ON t.tag = e.tag AND t.owner_user_id <> e.expert_id
      GROUP BY e.expert_id, t.id),
r AS (SELECT *, row_number() OVER (PARTITION BY expert_id ORDER BY view_count DESC, id) AS rank FROM m)
SELECT expert_id, rank::INT AS rank, expert_name, id, title, view_count, matched_tags FROM r WHERE rank <= 10
"""
