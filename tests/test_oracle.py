"""Each analysis against its reference SQL in DuckDB, on the dirty tables and a small scale."""

import pytest
from helpers import data_dir, diff, duckdb_rows, spark_rows

from tagwise.operators import  erasure, experts, live
from tagwise.plans import from_tables as ft
from tagwise.sources import feed

LIVE = {
    "run_live_job": (ft.run_live_job, live.ROUTE_LIVE_QUESTIONS_SQL),
    "archive_live_posts": (ft.archive_live_posts, live.ARCHIVE_LIVE_POSTS_SQL),
    "live_rejects": (ft.live_rejects, live.LIVE_REJECTS_SQL),
    "hour_index": (ft.hour_index, live.HOUR_INDEX_SQL),
    "trending_tags": (ft.trending_tags, live.TRENDING_TAGS_SQL),
    "trending_tags_arrival_time": (ft.trending_tags_arrival_time, live.TRENDING_TAGS_ARRIVAL_TIME_SQL),
    "trending_tags_split_tags": (ft.trending_tags_split_tags, live.TRENDING_TAGS_SPLIT_TAGS_SQL),
    "live_tag_counts_with_zero": (ft.live_tag_counts_with_zero, live.LIVE_TAG_COUNTS_WITH_ZERO_SQL),
    "latest_routed": (ft.latest_routed, live.LATEST_ROUTED_SQL),
    "latest_archived": (ft.latest_archived, live.LATEST_ARCHIVED_SQL),
    "erase_users": (ft.erase_users, erasure.ERASE_USERS_SQL),
    "compact_live_archive": (ft.compact_live_archive, live.COMPACT_LIVE_ARCHIVE_SQL),
    "list_periods": (ft.list_periods, live.LIST_PERIODS_SQL),
    "replay_dump_as_stream": (ft.replay_dump_as_stream, live.replay_sql(feed.PUBLISH_POST_EVENTS_SQL)),
}


def check(spark, name, fn, sql, scale):
    tables = data_dir(scale)
    df = fn(spark, tables)
    got = spark_rows(df)
    cols, want = duckdb_rows(sql, tables)
    assert df.columns == cols
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", sorted(LIVE))
def test_live_query_matches_sql(spark, name):
    fn, sql = LIVE[name]
    check(spark, name, fn, sql, "odd")
