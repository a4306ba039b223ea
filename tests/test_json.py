"""JSON documents of the web API."""

import json

from helpers import data_dir

from tagwise.operators import lookups, trends
from tagwise.plans import from_tables as ft


def test_month_tags_json_follows_rank_order(spark):
    folder = data_dir("odd")
    doc = json.loads(ft.month_tags_json(spark, folder).first().json)
    ranked = ft.top_tags_for_month(spark, folder).orderBy("rank").collect()
    assert doc == {"tags": [{"name": r.name, "count": r["count"]} for r in ranked]}


def test_empty_month_gives_empty_array(spark):
    p = spark.read.parquet(f"{data_dir('odd')}/posts.parquet")
    doc = lookups.month_tags_json(trends.tag_counts_by_month(p), 1900, 1, 10).collect()
    assert [json.loads(r.json) for r in doc] == [{"tags": []}]


def test_api_documents(spark):
    folder = data_dir("sf0.001")
    counts = trends.tag_counts(spark.read.parquet(f"{folder}/tags.parquet"), trends.DEFAULT_RUN_TS)
    tags = json.loads(lookups.api_json("tags", tag_counts=counts, n=3).first().json)
    assert list(tags) == ["tags"] and len(tags["tags"]) == 3
    assert set(tags["tags"][0]) == {"id", "name", "count"}
    one = json.loads(lookups.api_json("tag", tag_counts=counts, arg=tags["tags"][0]["name"]).first().json)
    assert one["tags"][0]["name"] == tags["tags"][0]["name"]
    answered = ft.faq_answered(spark, folder)
    doc = json.loads(lookups.api_json("answered", faq_answered=answered, arg=tags["tags"][0]["name"], n=5).first().json)
    for item in doc["faq"]:
        assert set(item) == {"name", "creation_date", "count"}
        assert len(item["creation_date"]) == 23


def test_remaining_api_endpoints(spark):
    from tagwise.operators import experts, faq, live

    folder = data_dir("odd")
    p, u, f = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("posts", "users", "post_feed"))
    found = experts.tag_experts(p, u)
    tag = found.orderBy(found["ans_count"].desc(), found["expert_name"].desc()).first().tag

    doc = json.loads(lookups.api_json("experts", experts=found, arg=tag, n=2).first().json)
    want = [{"name": r.name, "count": r["count"]} for r in lookups.top_experts(found, tag, 2).orderBy("rank").collect()]
    assert doc == {"expert": want}

    unanswered = faq.faq_unanswered(p)
    doc = json.loads(lookups.api_json("unanswered", faq_unanswered=unanswered, arg=tag, n=3).first().json)
    assert [item["count"] for item in doc["faq"]] == sorted((item["count"] for item in doc["faq"]), reverse=True)

    months = trends.month_index(p)
    doc = json.loads(lookups.api_json("periods", index=months, arg="tag_counts_by_month", n=3).first().json)
    assert doc["table_data"] == sorted(doc["table_data"], key=lambda d: d["group_val"], reverse=True)
    assert len(doc["table_data"]) == 3

    decoded = live.decode_post_events(f)
    routed = live.route_live_questions(decoded, experts.expert_lists(found))
    doc = json.loads(lookups.api_json("live_posts", routed=routed, index=live.hour_index(routed), n=5).first().json)
    assert 0 < len(doc["posts"]) <= 5
    assert set(doc["posts"][0]) == {"id", "creation_date", "title", "experts", "tags"}
    newest = max(r.group_hour for r in routed.select("group_hour").distinct().collect())
    assert all(item["creation_date"].replace("-", ".")[:13] == newest for item in doc["posts"])

    empty = lookups.api_json("live_posts", routed=routed.limit(0), index=live.hour_index(routed.limit(0)))
    assert json.loads(empty.first().json) == {"posts": []}


def test_missing_times_stay_and_live_tags(spark):
    rows = spark.sql("SELECT 'sql' AS tags, '1' AS id, 'Q' AS title, cast(null AS timestamp) AS creation_date, 3L AS view_count")
    doc = json.loads(lookups.api_json("answered", faq_answered=rows, arg="sql", n=5).first().json)
    assert doc == {"faq": [{"name": "Q", "creation_date": None, "count": 3}]}
    counts = spark.sql("SELECT name, n AS count FROM VALUES ('a', 1L), ('b', 1L), ('c', 2L) AS t(name, n)")
    doc = json.loads(lookups.api_json("live_tags", live_counts=counts, n=2).first().json)
    assert doc == {"tags": [{"name": "c", "count": 2}, {"name": "b", "count": 1}]}
    assert json.loads(lookups.api_json("live_tags", live_counts=counts.limit(0)).first().json) == {"tags": []}
