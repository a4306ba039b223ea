"""The batch jobs: ingestion, analysis and the dump-to-dashboard run."""

import uuid

import pytest
from helpers import data_dir, spark_rows

from tagwise.operators import experts, live, trends
from tagwise.plans import jobs, tables
from tagwise.session import new_run_dir, shared_root


def dump_lines(spark, scale, name):
    return spark.read.parquet(f"{data_dir(scale)}/{name}_xml.parquet").select("line")


def test_analysis_twice_leaves_the_same_tables(spark):
    folder = data_dir("odd")
    p, u, t = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("posts", "users", "tags"))
    out = f"{shared_root(spark)}/test-serving-{uuid.uuid4().hex}"
    first = spark_rows(jobs.analyze_dump(spark, p, u, t, out, trends.DEFAULT_RUN_TS))
    snapshot = {n: spark_rows(jobs.read_serving(spark, out, n)) for n in jobs.SERVING_TABLES}
    index = spark_rows(jobs.read_period_index(spark, out))
    second = spark_rows(jobs.analyze_dump(spark, p, u, t, out, trends.DEFAULT_RUN_TS))
    assert first == second
    assert snapshot == {n: spark_rows(jobs.read_serving(spark, out, n)) for n in jobs.SERVING_TABLES}
    assert index == spark_rows(jobs.read_period_index(spark, out))
    assert index == spark_rows(trends.month_index(p))
    assert snapshot["tag_experts"] == spark_rows(experts.tag_experts(p, u))


def test_live_questions_join_the_monthly_counts(spark):
    root = f"{shared_root(spark)}/test-history-{uuid.uuid4().hex}"
    posts = spark.read.parquet(f"{data_dir('odd')}/posts.parquet")
    known = posts.where("post_type_id = '1'").first().id
    archive = spark.sql(f"""SELECT id, '1' AS post_type_id, timestamp'2031-02-03 00:00:00' AS creation_date, tags
        FROM VALUES ('x1', 'new;;new;b'), ('x2', ''), ('{known}', 'new') AS t(id, tags)""")
    for _ in range(2):
        jobs.add_live_to_history(spark, posts, archive, root)
        found = jobs.read_serving(spark, root, "tag_counts_by_month")
        assert sorted((r.name, r["count"]) for r in found.where("year = 2031").collect()) == [("", 1), ("b", 1), ("new", 2)]
        assert found.where("year < 2031").exceptAll(trends.tag_counts_by_month(posts)).isEmpty()


def test_export_to_another_format_twice(spark):
    root = f"{shared_root(spark)}/test-export-{uuid.uuid4().hex}"
    posts, users, tags = (spark.read.parquet(f"{data_dir('odd')}/{n}.parquet") for n in ("posts", "users", "tags"))
    results = jobs.serving_results(posts, users, tags, trends.DEFAULT_RUN_TS)
    want = {name: df.count() for name, df in results.items()} | {"period_index": trends.month_index(posts).count()}
    for _ in range(2):
        sizes = jobs.export_serving_tables(spark, results, "orc", lambda name: {"path": f"{root}/{name}"})
        assert {r.table_name: r.n_rows for r in sizes.collect()} == want


def test_erasing_stores_no_names_with_questions(spark):
    posts, users, feed = (spark.read.parquet(f"{data_dir('odd')}/{n}.parquet") for n in ("posts", "users", "post_feed"))
    root = new_run_dir(spark, "test-erased")
    jobs.erase_users(spark, {"posts": posts, "users": users}, live.decode_post_events(feed), root, ["3"])
    kept = tables.snapshot(spark, root)
    routed, lists = kept.read(live.HOURLY_TABLE), kept.read("expert_lists")
    assert "experts" not in routed.columns
    assert live.name_experts(routed, lists).count() == routed.count() > 0
