"""Read-side queries over the serving results: ranked lists and JSON documents.

Each takes an optional limit ``n``. With a limit, Spark plans a top-k
(``TakeOrderedAndProject``) that keeps only ``n`` rows per task. Without one,
all rows are ranked by a range-partitioned sort whose partition offsets are
summed on a tiny side table, so no single task has to hold the whole result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwise.functions.columns import feed_time_text, join_names, preview
from tagwise.session import shared_root
from tagwise.operators.experts import TAG_EXPERTS_SQL
from tagwise.operators.faq import FAQ_ANSWERED_SQL, FAQ_UNANSWERED_SQL
from tagwise.operators.trends import TAG_COUNTS_BY_MONTH_SQL

HOURLY_TABLE = "live_posts_experts_by_hour"


def matching(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly.

    ``value`` is a literal, or a DataFrame whose first column holds the wanted
    values (such as a one-row top-1 result), applied as a semi-join.
    """
    if isinstance(value, DataFrame):
        wanted = value.select(F.col(value.columns[0]).alias(column))
        return df.join(wanted, column, "left_semi")
    return df.filter(F.col(column) == F.lit(value))


def check_limit(n: int | None) -> None:
    if n is not None and (isinstance(n, bool) or not isinstance(n, int) or n < 1):
        raise ValueError("n must be a positive integer")


def ranked(df: DataFrame, order: list[Column], n: int | None = None) -> DataFrame:
    """``df`` sorted by ``order`` with ``rank`` = position from 1, first ``n`` rows.

    ``order`` must be a total order on the rows for the ranks to be repeatable.
    """
    check_limit(n)
    if n is not None:
        top = df.orderBy(*order).limit(n)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{shared_root(df.sparkSession)}/tagwise/checkpoints")
    spread = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    spread = spread.withColumn("_part", F.spark_partition_id())
    within = spread.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    sizes = spread.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition, so its size is bounded by the partition count.
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    out = within.join(F.broadcast(offsets), "_part")
    return out.withColumn("rank", (F.col("_offset") + F.col("_pos")).cast("int")).drop(
        "_part", "_pos", "_offset"
    )


def top_tags(tag_counts: DataFrame, n: int | None = None) -> DataFrame:
    """Most used tags of all time: (rank, id, name, count); name ties sort descending."""
    r = ranked(tag_counts, [F.desc("count"), F.desc("name")], n)
    return r.select("rank", "id", "name", "count")


def tag_lookup(tag_counts: DataFrame, name: str, n: int | None = None) -> DataFrame:
    """One tag's all-time figure by exact name: (id, name, count), count descending."""
    check_limit(n)
    rows = matching(tag_counts, "name", name).select("id", "name", "count")
    rows = rows.orderBy(F.desc("count"), "id")
    return rows.limit(n) if n is not None else rows


def top_tags_for_month(monthly: DataFrame, year, month: int | None = None, n: int | None = None) -> DataFrame:
    """Most asked-about tags in one month: (rank, name, count).

    ``year`` and ``month`` are integers, or ``year`` is a DataFrame of
    (year, month) rows naming the month.
    """
    if isinstance(year, DataFrame):
        rows = monthly.join(year.select("year", "month"), ["year", "month"], "left_semi")
    else:
        rows = monthly.filter((F.col("year") == year) & (F.col("month") == month))
    return ranked(rows, [F.desc("count"), F.desc("name")], n).select("rank", "name", "count")


def _top_faq(faq: DataFrame, tag: str, n: int | None) -> DataFrame:
    rows = matching(faq, "tags", tag)
    r = ranked(rows, [F.desc("view_count"), F.asc("id")], n)
    return r.select(
        "rank", "id", F.col("title").alias("name"), "creation_date", F.col("view_count").alias("count")
    )


def top_answered(faq_answered: DataFrame, tag: str, n: int | None = None) -> DataFrame:
    """A tag's most viewed answered posts: (rank, id, name, creation_date, count)."""
    return _top_faq(faq_answered, tag, n)


def top_unanswered(faq_unanswered: DataFrame, tag: str, n: int | None = None) -> DataFrame:
    """A tag's most viewed questions without an accepted answer."""
    return _top_faq(faq_unanswered, tag, n)


def top_experts(experts: DataFrame, tag: str, n: int | None = None) -> DataFrame:
    """A tag's experts by accepted answers: (rank, name, count); name ties descending."""
    rows = matching(experts, "tag", tag)
    r = ranked(rows, [F.desc("ans_count"), F.desc("expert_name")], n)
    return r.select("rank", F.col("expert_name").alias("name"), F.col("ans_count").alias("count"))


def list_periods(index: DataFrame, table_name: str, n: int | None = None) -> DataFrame:
    """Periods available for a serving table, newest first: (rank, group_val)."""
    rows = index.filter(F.col("table_name") == F.lit(table_name)).select("group_val").distinct()
    return ranked(rows, [F.desc("group_val")], n).select("rank", "group_val")


def top_live_tags(live_counts: DataFrame, n: int | None = None) -> DataFrame:
    """Top tags of the current trending snapshot: (rank, name, count)."""
    return ranked(live_counts, [F.desc("count"), F.desc("name")], n).select("rank", "name", "count")


def latest_routed(routed: DataFrame, index: DataFrame, n: int | None = None) -> DataFrame:
    """Newest routed questions of the newest indexed hour only, with an expert preview.

    Columns: rank, id, creation_date, title, experts, experts_preview, tags.
    An empty index gives no rows.
    """
    newest = index.filter(F.col("table_name") == HOURLY_TABLE).agg(
        F.max("group_val").alias("group_hour")
    )
    rows = routed.join(newest, "group_hour", "left_semi")
    r = ranked(rows, [F.desc("creation_date"), F.desc("id")], n)
    return r.select(
        "rank", "id", "creation_date", "title", "experts",
        preview("experts").alias("experts_preview"), "tags",
    )


def latest_archived(archive: DataFrame, day: str, n: int | None = None) -> DataFrame:
    """Newest archived live posts of one day: (rank, id, creation_date, post_type_id, parent_id, title, tags)."""
    rows = matching(archive, "group_day", day)
    r = ranked(rows, [F.desc("creation_date"), F.desc("id")], n)
    return r.select("rank", "id", "creation_date", "post_type_id", "parent_id", "title", "tags")


def _ranked_within_tags(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    w = Window.partitionBy("tag").orderBy(*order)
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n)


def tag_profiles(
    tag_counts: DataFrame,
    faq_answered: DataFrame,
    faq_unanswered: DataFrame,
    experts: DataFrame,
    tags: int = 20,
    n: int = 10,
) -> DataFrame:
    """One dashboard row per top tag: (tag_rank, tag, answered, unanswered, experts).

    ``answered`` and ``unanswered`` are the ids of the tag's top ``n`` FAQ posts
    in rank order; ``experts`` the names of its top ``n`` experts joined by ', '.
    The top tags are at most ``tags`` rows, so the other sides are cut to them
    with a broadcast semi-join before any ranking.
    """
    check_limit(tags)
    check_limit(n)
    top = top_tags(tag_counts, tags).select(F.col("rank").alias("tag_rank"), F.col("name").alias("tag"))
    names = F.broadcast(top.select("tag").distinct())

    def ids(faq: DataFrame, alias: str) -> DataFrame:
        rows = faq.withColumnRenamed("tags", "tag").join(names, "tag", "left_semi")
        rows = _ranked_within_tags(rows, [F.desc("view_count"), F.asc("id")], n)
        lists = rows.groupBy("tag").agg(F.sort_array(F.collect_list(F.struct("_r", "id"))).alias("_l"))
        return lists.select("tag", F.col("_l.id").alias(alias))

    best = _ranked_within_tags(
        experts.join(names, "tag", "left_semi"), [F.desc("ans_count"), F.desc("expert_name")], n
    )
    expert_names = best.groupBy("tag").agg(
        F.sort_array(F.collect_list(F.struct("_r", "expert_name"))).alias("_l")
    ).select("tag", join_names(F.col("_l.expert_name"), ", ").alias("experts"))

    empty = F.array().cast("array<string>")
    return (
        top.join(ids(faq_answered, "answered"), "tag", "left")
        .join(ids(faq_unanswered, "unanswered"), "tag", "left")
        .join(expert_names, "tag", "left")
        .select(
            F.col("tag_rank").cast("int"), "tag",
            F.coalesce("answered", empty).alias("answered"),
            F.coalesce("unanswered", empty).alias("unanswered"),
            F.coalesce("experts", F.lit("")).alias("experts"),
        )
    )


def json_document(rows: DataFrame, member: str, fields: list[str]) -> DataFrame:
    """Ranked rows as one JSON object ``{member: [ {field: value, ...}, ... ]}`` in rank order.

    Always exactly one row (column ``json``); no rows give an empty array.
    Times become ``yyyy-MM-dd HH:mm:ss.SSS`` UTC text; missing values stay as null.
    """
    values = []
    for name in fields:
        kind = dict(rows.dtypes)[name]
        values.append(feed_time_text(name).alias(name) if kind == "timestamp" else F.col(name))
    items = rows.select("rank", *values).agg(
        F.sort_array(F.collect_list(F.struct("rank", *fields))).alias("_items")
    )
    body = F.transform("_items", lambda s: F.struct(*[s[f].alias(f) for f in fields]))
    return items.select(F.to_json(F.struct(body.alias(member)), {"ignoreNullFields": "false"}).alias("json"))


def month_tags_json(monthly: DataFrame, year, month: int | None = None, n: int | None = None) -> DataFrame:
    """The monthly top-tags answer of the web API: ``{"tags": [{name, count}, ...]}``."""
    return json_document(top_tags_for_month(monthly, year, month, n), "tags", ["name", "count"])


# Web API endpoints: the member holding the array and the fields of each item.
API_ENDPOINTS = {
    "tags": ("tags", ["id", "name", "count"]),
    "tag": ("tags", ["id", "name", "count"]),
    "answered": ("faq", ["name", "creation_date", "count"]),
    "unanswered": ("faq", ["name", "creation_date", "count"]),
    "experts": ("expert", ["name", "count"]),
    "periods": ("table_data", ["group_val"]),
    "live_tags": ("tags", ["name", "count"]),
    "live_posts": ("posts", ["id", "creation_date", "title", "experts", "tags"]),
}


def api_json(
    endpoint: str,
    *,
    tag_counts: DataFrame | None = None,
    faq_answered: DataFrame | None = None,
    faq_unanswered: DataFrame | None = None,
    experts: DataFrame | None = None,
    index: DataFrame | None = None,
    routed: DataFrame | None = None,
    live_counts: DataFrame | None = None,
    arg: str | None = None,
    n: int | None = None,
) -> DataFrame:
    """One web API answer as a JSON document, from the serving results it reads."""
    if endpoint not in API_ENDPOINTS:
        raise ValueError(f"unknown endpoint {endpoint!r}")
    member, fields = API_ENDPOINTS[endpoint]
    if endpoint == "tags":
        rows = top_tags(tag_counts, n)
    elif endpoint == "tag":
        found = tag_lookup(tag_counts, arg, n)
        rows = ranked(found, [F.desc("count"), F.asc("id")], None if n is None else n)
    elif endpoint == "answered":
        rows = top_answered(faq_answered, arg, n)
    elif endpoint == "unanswered":
        rows = top_unanswered(faq_unanswered, arg, n)
    elif endpoint == "experts":
        rows = top_experts(experts, arg, n)
    elif endpoint == "periods":
        rows = list_periods(index, arg, n)
    elif endpoint == "live_tags":
        rows = top_live_tags(live_counts, n)
    else:
        rows = latest_routed(routed, index, n)
    return json_document(rows, member, fields)


# Reference SQL (DuckDB) over tables registered under their own names.
TOP_TAGS_SQL = """
WITH c AS (SELECT min(id) AS id, name, count FROM tags GROUP BY name, count)
SELECT (row_number() OVER (ORDER BY count DESC, name DESC))::INT AS rank, id, name, count
FROM c ORDER BY count DESC, name DESC LIMIT 10
"""

_TOP_TAG = """(SELECT name FROM (SELECT name, count FROM tags GROUP BY name, count)
   ORDER BY count DESC, name DESC LIMIT 1)"""

TAG_LOOKUP_SQL = f"""
SELECT min(id) AS id, name, count FROM tags WHERE name = {_TOP_TAG}
GROUP BY name, count ORDER BY count DESC LIMIT 10
"""


def _top_faq_sql(faq_sql: str) -> str:
    return f"""
WITH f AS ({faq_sql})
SELECT (row_number() OVER (ORDER BY view_count DESC, id ASC))::INT AS rank, id, title AS name,
       creation_date, view_count AS count
FROM f WHERE tags = {_TOP_TAG} ORDER BY view_count DESC, id ASC LIMIT 10
"""


def _top_experts_sql(experts_sql: str) -> str:
    return f"""
WITH e AS ({experts_sql})
SELECT (row_number() OVER (ORDER BY ans_count DESC, expert_name DESC))::INT AS rank,
       expert_name AS name, ans_count AS count
FROM e WHERE tag = {_TOP_TAG} ORDER BY ans_count DESC, expert_name DESC LIMIT 10
"""


def _top_tags_for_month_sql(monthly_sql: str) -> str:
    return f"""
WITH m AS ({monthly_sql}),
newest AS (SELECT year, month FROM m ORDER BY year DESC, month DESC LIMIT 1)
SELECT (row_number() OVER (ORDER BY count DESC, name DESC))::INT AS rank, name, count
FROM m JOIN newest USING (year, month) ORDER BY count DESC, name DESC LIMIT 10
"""


def _tag_profiles_sql(faq_answered_sql: str, faq_unanswered_sql: str, experts_sql: str) -> str:
    return f"""
WITH c AS (SELECT min(id) AS id, name, count FROM tags GROUP BY name, count),
top AS (SELECT (row_number() OVER (ORDER BY count DESC, name DESC))::INT AS tag_rank, name AS tag
        FROM c ORDER BY count DESC, name DESC LIMIT 20),
fa AS (SELECT tags AS tag, id, row_number() OVER (PARTITION BY tags ORDER BY view_count DESC, id) AS r
       FROM ({faq_answered_sql})),
fu AS (SELECT tags AS tag, id, row_number() OVER (PARTITION BY tags ORDER BY view_count DESC, id) AS r
       FROM ({faq_unanswered_sql})),
ex AS (SELECT tag, expert_name,
              row_number() OVER (PARTITION BY tag ORDER BY ans_count DESC, expert_name DESC) AS r
       FROM ({experts_sql}))
SELECT tag_rank, tag,
  coalesce((SELECT list(id ORDER BY r) FROM fa WHERE fa.tag = top.tag AND r <= 10), []) AS answered,
  coalesce((SELECT list(id ORDER BY r) FROM fu WHERE fu.tag = top.tag AND r <= 10), []) AS unanswered,
  coalesce((SELECT string_agg(expert_name, ', ' ORDER BY r) FROM ex
            WHERE ex.tag = top.tag AND r <= 10), '') AS experts
FROM top
"""


TOP_ANSWERED_SQL = _top_faq_sql(FAQ_ANSWERED_SQL)
TOP_UNANSWERED_SQL = _top_faq_sql(FAQ_UNANSWERED_SQL)
TOP_EXPERTS_SQL = _top_experts_sql(TAG_EXPERTS_SQL)
TOP_TAGS_FOR_MONTH_SQL = _top_tags_for_month_sql(TAG_COUNTS_BY_MONTH_SQL)
TAG_PROFILES_SQL = _tag_profiles_sql(FAQ_ANSWERED_SQL, FAQ_UNANSWERED_SQL, TAG_EXPERTS_SQL)

MONTH_TAGS_JSON_SQL = f"""
WITH r AS ({TOP_TAGS_FOR_MONTH_SQL})
SELECT to_json({{'tags': coalesce((SELECT list({{'name': name, 'count': count}} ORDER BY rank) FROM r),
                               [])}})::VARCHAR AS json
"""

API_TAGS_JSON_SQL = f"""
WITH r AS ({TOP_TAGS_SQL})
SELECT to_json({{'tags': coalesce((SELECT list({{'id': id, 'name': name, 'count': count}} ORDER BY rank)
                                 FROM r), [])}})::VARCHAR AS json
"""
