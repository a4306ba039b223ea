"""Live post logic: decoding feed messages, archiving, expert routing and trending snapshots.

Every function here works on a static DataFrame and on a streaming one (or on
one micro-batch inside ``foreachBatch``), so the live job and its batch
replays share one definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagwise.functions.columns import day_key, feed_time, hour_key, split_fields
from tagwise.operators.experts import TAG_EXPERTS_SQL
from tagwise.operators.lookups import HOURLY_TABLE
from tagwise.operators.trends import MONTH_INDEX_SQL

ARCHIVE_COLUMNS = [
    "group_day", "id", "creation_date", "post_type_id", "accepted_answer_id", "parent_id", "title", "tags",
]
REJECT_COLUMNS = ["source_partition", "source_offset", "arrival_ts", "raw"]

WINDOW = "20 seconds"
SLIDE = "10 seconds"
LATENESS = "10 seconds"
# The end, in microseconds, of an expert list that holds until further notice.
LAST = 1 << 62


def decode_post_events(feed: DataFrame) -> DataFrame:
    """Feed messages as typed live posts, one row per feed row, with ``is_valid``.

    Trailing commas are dropped and the rest split at every comma, with no
    quoting or trimming. A message is valid with at least six fields and a
    readable UTC time in field 4; field 7 is null when missing. Invalid rows
    keep ``raw`` and carry nulls in the seven fields.

    The split and the time are produced by a generator, which filters on
    the decoded fields cannot be pushed below, so each row is split and
    parsed once however many fields and filters use them.
    """
    meta = ["source_partition", "source_offset", "arrival_ts"]
    fields = split_fields("line")
    parsed = F.struct(fields.alias("_f"), feed_time(F.get(fields, 3)).alias("_t"))
    timed = feed.select(*meta, F.col("line").alias("raw"), F.inline(F.array(parsed)))
    flagged = timed.select(
        *meta, "raw", "_f", "_t",
        F.coalesce((F.size("_f") >= 6) & F.col("_t").isNotNull(), F.lit(False)).alias("is_valid"),
    )
    valid = F.col("is_valid")
    return flagged.select(
        *meta, "raw", "is_valid",
        F.when(valid, F.get("_f", 0)).alias("id"),
        F.when(valid, F.get("_f", 1)).alias("post_type_id"),
        F.when(valid, F.get("_f", 2)).alias("parent_id"),
        F.when(valid, F.col("_t")).alias("creation_date"),
        F.when(valid, F.get("_f", 4)).alias("tags"),
        F.when(valid, F.get("_f", 5)).alias("title"),
        F.when(valid, F.get("_f", 6)).alias("accepted_answer_id"),
    )


def live_rejects(decoded: DataFrame) -> DataFrame:
    """Messages that cannot be decoded, exactly as delivered."""
    return decoded.filter(~F.col("is_valid")).select(*REJECT_COLUMNS)


def live_questions(decoded: DataFrame) -> DataFrame:
    """Valid messages of post type '1'."""
    return decoded.filter(F.col("is_valid") & (F.col("post_type_id") == "1"))


def archive_rows(decoded: DataFrame) -> DataFrame:
    """Valid posts under their UTC creation day, with the arrival fields used to resolve repeats."""
    return decoded.filter("is_valid").select(
        day_key("creation_date").alias("group_day"),
        "id", "creation_date", "post_type_id", "accepted_answer_id", "parent_id", "title", "tags",
        "arrival_ts", "source_partition", "source_offset",
    )


ARRIVAL_COLUMNS = ["arrival_ts", "source_partition", "source_offset"]


def merge_archive(rows: DataFrame) -> DataFrame:
    """Stored archive rows merged to one per (group_day, creation_date, id), arrival fields kept."""
    others = [c for c in ARCHIVE_COLUMNS[3:]] + ARRIVAL_COLUMNS
    newest = F.max_by(F.struct(*others), F.struct(*ARRIVAL_COLUMNS))
    return (
        rows.groupBy("group_day", "creation_date", "id")
        .agg(newest.alias("_v"))
        .select("group_day", "id", "creation_date", *[F.col(f"_v.{c}").alias(c) for c in others])
    )


def resolve_archive(rows: DataFrame) -> DataFrame:
    """One row per (group_day, creation_date, id): the latest arrival supplies the other columns."""
    return merge_archive(rows).select(*ARCHIVE_COLUMNS)


def archive_live_posts(decoded: DataFrame) -> DataFrame:
    """Every valid live post, questions and answers, once per key under its creation day."""
    return resolve_archive(archive_rows(decoded))


def match_experts(decoded: DataFrame, experts: DataFrame) -> DataFrame:
    """Each live question paired with every expert of its tag, by exact match.

    Columns: id, creation_date, title, tags, expert_name.
    """
    names = experts.select(F.col("tag").alias("tags"), "expert_name")
    return live_questions(decoded).join(names, "tags").select(
        "id", "creation_date", "title", "tags", "expert_name"
    )


def _question_lists(decoded: DataFrame, lists: DataFrame) -> DataFrame:
    """Questions with ``list_id``, which names the expert list of their tag (one row per tag, from ``expert_lists``).

    The names themselves stay behind: they would be repeated for every question.
    Lists with the columns ``since`` and ``until`` hold for questions that arrive
    between the two, in microseconds. Without an arrival time the newest list counts.
    """
    times = [c for c in ("since", "until") if c in lists.columns]
    tagged = _identified(lists).select(F.col("tag").alias("tags"), "list_id", *times)
    # One short row for each tag that has experts.
    matched = live_questions(decoded).join(F.broadcast(tagged), "tags")
    if not times:
        return matched
    arrival = F.coalesce(F.unix_micros("arrival_ts"), F.col("until") - 1)
    newest = F.col("arrival_ts").isNotNull() | (F.col("until") == LAST)
    return matched.where((arrival >= F.col("since")) & (arrival < F.col("until")) & newest)


def _identified(lists: DataFrame) -> DataFrame:
    """``lists`` with ``list_id``; where there is one list for each tag, the tag will do."""
    return lists if "list_id" in lists.columns else lists.withColumn("list_id", F.col("tag"))


def list_texts(questions: DataFrame, lists: DataFrame) -> DataFrame:
    """(list_ids, experts) for each distinct ``list_ids`` of the questions: all names of those lists, ascending, joined by ','."""
    wanted = questions.select("list_ids").distinct().select("list_ids", F.explode("list_ids").alias("list_id"))
    names = F.array_sort(F.array_distinct(F.flatten(F.collect_list("names"))))
    found = wanted.join(_identified(lists).select("list_id", "names"), "list_id")
    return found.groupBy("list_ids").agg(F.array_join(names, ",").alias("experts"))


def name_experts(questions: DataFrame, lists: DataFrame) -> DataFrame:
    """``questions`` with ``experts`` in place of ``list_ids``.

    The names are joined last, once for each distinct set of lists. What is
    grouped and shuffled before grows with the questions, not with their experts.
    """
    return questions.join(list_texts(questions, lists), "list_ids").drop("list_ids")


def route_questions(decoded: DataFrame, lists: DataFrame) -> DataFrame:
    """One row per question id with the union of its experts.

    The least (creation_date, title, tags) of the id's matched rows supplies
    those columns; ``experts`` is every distinct name, ascending, joined by ','.
    ``lists`` holds one row per tag (``expert_lists``), so the join never fans a
    question out to one row per expert.
    """
    per_id = _question_lists(decoded, lists).groupBy("id").agg(
        F.min(F.struct("creation_date", "title", "tags")).alias("_first"),
        F.array_sort(F.collect_set("list_id")).alias("list_ids"),
    )
    first = per_id.select(
        hour_key("_first.creation_date").alias("group_hour"),
        "id", "_first.creation_date", "_first.title", "_first.tags", "list_ids",
    )
    return name_experts(first, lists)


def route_questions_top_experts(decoded: DataFrame, experts: DataFrame, n: int = 3) -> DataFrame:
    """Each live question id with the ``n`` best experts of its tag, best first.

    Experts rank by accepted answers, then name descending. The cut is a
    per-tag window limit, so the join sees at most ``n`` names per tag; the
    least (creation_date, title, tags) of an id's rows supplies those columns.
    Columns: group_hour, id, creation_date, title, tags, experts (joined by ',').
    """
    if not isinstance(n, int) or n < 1:
        raise ValueError("n must be a positive integer")
    order = Window.partitionBy("tag").orderBy(F.desc("ans_count"), F.desc("expert_name"))
    best = (
        experts.withColumn("_r", F.row_number().over(order))
        .filter(F.col("_r") <= n)
        .groupBy(F.col("tag").alias("tags"))
        .agg(F.sort_array(F.collect_list(F.struct("_r", "expert_name"))).alias("_l"))
        .select("tags", F.col("_l.expert_name").alias("names"))
    )
    first = live_questions(decoded).join(best, "tags").groupBy("id").agg(
        F.min(F.struct("creation_date", "title", "tags", "names")).alias("_q")
    )
    return first.select(
        hour_key("_q.creation_date").alias("group_hour"),
        "id", "_q.creation_date", "_q.title", "_q.tags",
        F.array_join("_q.names", ",").alias("experts"),
    )


def listed_questions(decoded: DataFrame, lists: DataFrame) -> DataFrame:
    """Questions with experts keyed by (group_hour, creation_date, id), with the ids of the lists they met.

    This is the form the hourly routed table stores; ``merge_listed`` merges rows
    sharing a key, whichever micro-batches they came from, and ``name_experts``
    puts in the names.
    """
    return _question_lists(decoded, lists).select(
        hour_key("creation_date").alias("group_hour"),
        "id", "creation_date", "title", "tags", F.array("list_id").alias("list_ids"),
    )


def _merged(rows: DataFrame, union: str) -> DataFrame:
    """One row per (group_hour, creation_date, id): least (title, tags), and the union of an array column."""
    merged = rows.groupBy("group_hour", "creation_date", "id").agg(
        F.min(F.struct("title", "tags")).alias("_first"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(union)))).alias(union),
    )
    return merged.select("group_hour", "id", "creation_date", "_first.title", "_first.tags", union)


def merge_listed(rows: DataFrame) -> DataFrame:
    """Stored routed rows merged to one per (group_hour, creation_date, id), with all lists they met."""
    return _merged(rows, "list_ids")


def routed_rows(decoded: DataFrame, lists: DataFrame) -> DataFrame:
    """``listed_questions`` with the names as arrays, for merging rows of unrelated lists (``resolve_routed``)."""
    names = _identified(lists).select(F.array("list_id").alias("list_ids"), "names")
    return listed_questions(decoded, lists).join(names, "list_ids").drop("list_ids")


def resolve_routed(rows: DataFrame) -> DataFrame:
    """One row per (group_hour, creation_date, id): least (title, tags), union of expert names."""
    return _merged(rows, "names").withColumn("experts", F.array_join("names", ",")).drop("names")


def route_live_questions(decoded: DataFrame, lists: DataFrame) -> DataFrame:
    """The hourly routed table over a whole feed, as the live job leaves it."""
    return name_experts(merge_listed(listed_questions(decoded, lists)), lists)


def hour_index(routed: DataFrame) -> DataFrame:
    """Hours holding routed questions, as period index rows."""
    return routed.select(
        F.lit(HOURLY_TABLE).alias("table_name"), F.col("group_hour").alias("group_val")
    ).distinct()


def period_index(*indexes: DataFrame) -> DataFrame:
    """The shared period index: the set union of its writers' rows."""
    out = indexes[0].select("table_name", "group_val")
    for more in indexes[1:]:
        out = out.unionByName(more.select("table_name", "group_val"))
    return out.distinct()


def question_times(decoded: DataFrame, time_col: str = "creation_date") -> DataFrame:
    """Questions as (event_time, tags)."""
    return live_questions(decoded).select(F.col(time_col).alias("event_time"), "tags")


def named_events(questions: DataFrame, tag_sep: str | None = None) -> DataFrame:
    """Questions (event_time, tags) as (event_time, name) for trending.

    With ``tag_sep`` the tags field is split at that separator, empty pieces
    dropped, and each distinct piece counts once.
    """
    if tag_sep is None:
        return questions.select("event_time", F.col("tags").alias("name"))
    pieces = F.array_distinct(
        F.filter(F.split("tags", _regex_literal(tag_sep), -1), lambda p: p != "")
    )
    return questions.select("event_time", F.explode(pieces).alias("name"))


def question_events(decoded: DataFrame, time_col: str = "creation_date", tag_sep: str | None = None) -> DataFrame:
    """Questions of a decoded feed as (event_time, name)."""
    return named_events(question_times(decoded, time_col), tag_sep)


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def window_counts(events: DataFrame, window: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """Every sliding window's question count per tag over a static frame.

    Windows are half-open and aligned to multiples of ``slide`` since 1970.
    This counts all rows; the live job's watermark decides what it emits.
    """
    w = F.window("event_time", window, slide)
    return (
        events.groupBy(w.alias("w"), "name")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "name", "count")
    )


def live_tag_counts(windows: DataFrame, include_zero: bool = False, seen: DataFrame | None = None) -> DataFrame:
    """The trending snapshot: tag counts of the newest reported window.

    Columns: rundate (the window's end), name, count. With ``include_zero``
    every tag of ``seen`` (default: the tags of all given windows) missing from
    the newest window is added at count 0. The newest window end is read as
    one value first, so the snapshot is a plain filter of the windows. It travels
    in microseconds, which mean the same in every time zone.
    """
    newest = windows.agg(F.unix_micros(F.max("window_end")).alias("end")).first()["end"]
    end = F.timestamp_micros(F.lit(newest).cast("long"))
    rundate = end.alias("rundate")
    current = windows.filter(F.col("window_end") == end).select(
        rundate, "name", F.col("count").cast("long")
    )
    if not include_zero:
        return current
    names = (seen if seen is not None else windows).select("name").distinct()
    zeros = names.join(current.select("name"), "name", "left_anti").select(
        rundate, "name", F.lit(0).cast("long").alias("count")
    )
    return current.unionByName(zeros)


# Reference SQL (DuckDB) over tables registered under their own names.
DECODE_SQL = r"""
WITH s AS (
  SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM post_feed),
t AS (
  SELECT *, CASE WHEN regexp_matches(f[4], '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$')
                 THEN try_cast(f[4] || '+00' AS TIMESTAMPTZ) END AS ts FROM s),
d AS (SELECT *, coalesce(len(f) >= 6 AND ts IS NOT NULL, false) AS ok FROM t)
SELECT source_partition, source_offset, arrival_ts, line AS raw, ok AS is_valid,
       CASE WHEN ok THEN f[1] END AS id, CASE WHEN ok THEN f[2] END AS post_type_id,
       CASE WHEN ok THEN f[3] END AS parent_id, CASE WHEN ok THEN ts END AS creation_date,
       CASE WHEN ok THEN f[5] END AS tags, CASE WHEN ok THEN f[6] END AS title,
       CASE WHEN ok THEN f[7] END AS accepted_answer_id
FROM d
"""

LIVE_REJECTS_SQL = f"""
WITH d AS ({DECODE_SQL})
SELECT source_partition, source_offset, arrival_ts, raw FROM d WHERE NOT is_valid
"""

ARCHIVE_LIVE_POSTS_SQL = f"""
WITH d AS ({DECODE_SQL}),
r AS (SELECT *, row_number() OVER (
        PARTITION BY strftime(creation_date AT TIME ZONE 'UTC', '%Y.%m.%d'), creation_date, id
        ORDER BY arrival_ts DESC, source_partition DESC, source_offset DESC) AS rn
      FROM d WHERE is_valid)
SELECT strftime(creation_date AT TIME ZONE 'UTC', '%Y.%m.%d') AS group_day, id, creation_date,
       post_type_id, accepted_answer_id, parent_id, title, tags
FROM r WHERE rn = 1
"""

MATCH_EXPERTS_SQL = f"""
WITH d AS ({DECODE_SQL}), e AS ({TAG_EXPERTS_SQL})
SELECT d.id, d.creation_date, d.title, d.tags, e.expert_name
FROM d JOIN e ON e.tag = d.tags WHERE d.is_valid AND d.post_type_id = '1'
"""

ROUTE_QUESTIONS_SQL = f"""
WITH m AS ({MATCH_EXPERTS_SQL}),
f AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY creation_date, title, tags) AS rn FROM m),
x AS (SELECT id, string_agg(DISTINCT expert_name, ',' ORDER BY expert_name) AS experts FROM m GROUP BY id)
SELECT strftime(f.creation_date AT TIME ZONE 'UTC', '%Y.%m.%d %H') AS group_hour,
       f.id, f.creation_date, f.title, f.tags, x.experts
FROM f JOIN x USING (id) WHERE rn = 1
"""

ROUTE_LIVE_QUESTIONS_SQL = f"""
WITH m AS ({MATCH_EXPERTS_SQL}),
f AS (SELECT *, row_number() OVER (PARTITION BY creation_date, id ORDER BY title, tags) AS rn FROM m),
x AS (SELECT creation_date, id, string_agg(DISTINCT expert_name, ',' ORDER BY expert_name) AS experts
      FROM m GROUP BY creation_date, id)
SELECT strftime(f.creation_date AT TIME ZONE 'UTC', '%Y.%m.%d %H') AS group_hour,
       f.id, f.creation_date, f.title, f.tags, x.experts
FROM f JOIN x USING (creation_date, id) WHERE rn = 1
"""

HOUR_INDEX_SQL = f"""
SELECT DISTINCT 'live_posts_experts_by_hour' AS table_name, group_hour AS group_val
FROM ({ROUTE_LIVE_QUESTIONS_SQL})
"""


def _windows_sql(time_col: str, split: bool) -> str:
    name = (
        "unnest(list_distinct(list_filter(string_split(tags, ';'), lambda x: x <> '')))"
        if split else "tags"
    )
    return f"""
WITH d AS ({DECODE_SQL}),
a AS (SELECT {time_col} AS t, tags FROM d WHERE is_valid AND post_type_id = '1'),
q AS (SELECT t, {name} AS name FROM a),
b AS (SELECT to_timestamp((epoch_us(t) // 10000000) * 10) AS s, name FROM q),
w AS (SELECT s AS window_start, name FROM b
      UNION ALL SELECT s - INTERVAL 10 SECOND, name FROM b),
lim AS (SELECT max(t) - INTERVAL 10 SECOND AS hi FROM a)
SELECT window_start, window_start + INTERVAL 20 SECOND AS window_end, name, count(*)::BIGINT AS count
FROM w, lim WHERE window_start + INTERVAL 20 SECOND <= hi
GROUP BY window_start, name
"""


TRENDING_TAGS_SQL = _windows_sql("creation_date", split=False)
TRENDING_TAGS_ARRIVAL_TIME_SQL = _windows_sql("arrival_ts", split=False)
TRENDING_TAGS_SPLIT_TAGS_SQL = _windows_sql("creation_date", split=True)

LIVE_TAG_COUNTS_SQL = f"""
WITH w AS ({TRENDING_TAGS_SQL}), e AS (SELECT max(window_end) AS rundate FROM w)
SELECT e.rundate, w.name, w.count FROM w JOIN e ON w.window_end = e.rundate
"""

LIVE_TAG_COUNTS_WITH_ZERO_SQL = f"""
WITH w AS ({TRENDING_TAGS_SQL}), e AS (SELECT max(window_end) AS rundate FROM w),
cur AS (SELECT e.rundate, w.name, w.count FROM w JOIN e ON w.window_end = e.rundate)
SELECT * FROM cur
UNION ALL
SELECT DISTINCT e.rundate, w.name, 0::BIGINT FROM w, e WHERE w.name NOT IN (SELECT name FROM cur)
"""

TOP_LIVE_TAGS_SQL = f"""
WITH c AS ({LIVE_TAG_COUNTS_SQL})
SELECT (row_number() OVER (ORDER BY count DESC, name DESC))::INT AS rank, name, count
FROM c ORDER BY count DESC, name DESC LIMIT 10
"""

LATEST_ROUTED_SQL = f"""
WITH r AS ({ROUTE_LIVE_QUESTIONS_SQL}), h AS (SELECT max(group_hour) AS g FROM r)
SELECT (row_number() OVER (ORDER BY creation_date DESC, id DESC))::INT AS rank, id, creation_date, title,
       experts, left(experts, 50) AS experts_preview, tags
FROM r JOIN h ON r.group_hour = h.g ORDER BY creation_date DESC, id DESC LIMIT 10
"""

LATEST_ARCHIVED_SQL = f"""
WITH a AS ({ARCHIVE_LIVE_POSTS_SQL}), d AS (SELECT max(group_day) AS g FROM a)
SELECT (row_number() OVER (ORDER BY creation_date DESC, id DESC))::INT AS rank, id, creation_date,
       post_type_id, parent_id, title, tags
FROM a JOIN d ON a.group_day = d.g ORDER BY creation_date DESC, id DESC LIMIT 10
"""

COMPACT_LIVE_ARCHIVE_SQL = f"""
WITH a AS ({ARCHIVE_LIVE_POSTS_SQL})
SELECT * FROM a WHERE group_day = (SELECT max(group_day) FROM a)
"""

PERIOD_INDEX_SQL = f"""
SELECT * FROM ({MONTH_INDEX_SQL}) UNION SELECT * FROM ({HOUR_INDEX_SQL})
"""

LIST_PERIODS_SQL = f"""
WITH p AS ({MONTH_INDEX_SQL})
SELECT (row_number() OVER (ORDER BY group_val DESC))::INT AS rank, group_val
FROM p ORDER BY group_val DESC LIMIT 10
"""


def replay_sql(publish_sql: str) -> str:
    """Routing of published posts replayed as a feed, arrival time being the creation time."""
    routed = ROUTE_LIVE_QUESTIONS_SQL.replace("FROM post_feed", "FROM replayed_feed")
    return f"""
WITH replayed_feed AS (
  SELECT line, to_timestamp(0) AS arrival_ts, 0 AS source_partition, 0 AS source_offset
  FROM ({publish_sql})),
{routed.strip().removeprefix("WITH ")}
"""

ROUTE_QUESTIONS_TOP_EXPERTS_SQL = f"""
WITH d AS ({DECODE_SQL}), e AS ({TAG_EXPERTS_SQL}),
b AS (SELECT tag, string_agg(expert_name, ',' ORDER BY ans_count DESC, expert_name DESC) AS experts
      FROM (SELECT *, row_number() OVER (PARTITION BY tag ORDER BY ans_count DESC, expert_name DESC) AS r
            FROM e) WHERE r <= 3 GROUP BY tag),
q AS (SELECT d.id, d.creation_date, d.title, d.tags, b.experts,
             row_number() OVER (PARTITION BY d.id ORDER BY d.creation_date, d.title, d.tags) AS rn
      FROM d JOIN b ON b.tag = d.tags WHERE d.is_valid AND d.post_type_id = '1')
SELECT strftime(creation_date AT TIME ZONE 'UTC', '%Y.%m.%d %H') AS group_hour, id, creation_date,
       title, tags, experts
FROM q WHERE rn = 1
"""
