"""Schemas of the lake tables, the feed and the live post records."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, TS = T.StringType(), T.LongType(), T.TimestampType()

POSTS_SCHEMA = T.StructType([
    T.StructField("id", S), T.StructField("post_type_id", S), T.StructField("parent_id", S),
    T.StructField("accepted_answer_id", S), T.StructField("owner_user_id", S),
    T.StructField("creation_date", TS), T.StructField("closed_date", TS),
    T.StructField("title", S), T.StructField("body", S),
    T.StructField("tag_list", T.ArrayType(S)),
    T.StructField("score", L), T.StructField("view_count", L), T.StructField("answer_count", L),
    T.StructField("comment_count", L), T.StructField("favorite_count", L),
])

USERS_SCHEMA = T.StructType([
    T.StructField("id", S), T.StructField("display_name", S), T.StructField("location", S),
    T.StructField("creation_date", TS), T.StructField("reputation", L), T.StructField("views", L),
    T.StructField("upvotes", L), T.StructField("downvotes", L),
])

TAGS_SCHEMA = T.StructType([T.StructField("id", S), T.StructField("name", S), T.StructField("count", L)])

# Messages as the bus delivers them: text, arrival time and position.
FEED_SCHEMA = T.StructType([
    T.StructField("line", S), T.StructField("arrival_ts", TS),
    T.StructField("source_partition", T.IntegerType()), T.StructField("source_offset", L),
])

PERIOD_INDEX_SCHEMA = T.StructType([T.StructField("table_name", S), T.StructField("group_val", S)])
