"""Plan properties that matter at scale."""

from helpers import data_dir

from tagwise.operators import experts, lookups, trends
from tagwise.plans import from_tables as ft


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_analyses_never_read_bodies(spark):
    tables = data_dir("sf0.001")
    for fn in (ft.tag_experts, ft.faq_answered, ft.faq_unanswered, ft.tag_counts_by_month,
               ft.stage_counts, ft.accepted_answers, ft.tag_profiles):
        text = plan(fn(spark, tables))
        for part in text.split("ReadSchema:")[1:]:
            assert "body:" not in part.split("\n")[0], fn.__name__


def test_top_k_per_tag_is_limited_before_the_shuffle(spark):
    text = plan(ft.faq_answered(spark, data_dir("sf0.001")))
    assert text.count("WindowGroupLimit") >= 1


def test_limited_reads_are_top_k(spark):
    counts = trends.tag_counts(spark.read.parquet(f"{data_dir('sf0.001')}/tags.parquet"))
    assert "TakeOrderedAndProject" in plan(lookups.top_tags(counts, 10))


def test_rank_without_limit_matches_limited(spark):
    p = spark.read.parquet(f"{data_dir('odd')}/posts.parquet")
    monthly = trends.tag_counts_by_month(p)
    full = [tuple(r) for r in lookups.ranked(monthly, [monthly["count"].desc(), monthly["name"].desc(),
                                                       monthly["year"].desc(), monthly["month"].desc()]).orderBy("rank").collect()]
    top = [tuple(r) for r in lookups.ranked(monthly, [monthly["count"].desc(), monthly["name"].desc(),
                                                      monthly["year"].desc(), monthly["month"].desc()], 25).orderBy("rank").collect()]
    assert [r[-1] for r in full] == list(range(1, len(full) + 1))
    assert full[:25] == top


def test_expert_counts_are_pre_aggregated(spark):
    p = spark.read.parquet(f"{data_dir('sf0.001')}/posts.parquet")
    u = spark.read.parquet(f"{data_dir('sf0.001')}/users.parquet")
    text = plan(experts.tag_experts(p, u))
    assert text.count("HashAggregate") >= 4
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_no_python_evaluation(spark):
    tables = data_dir("sf0.001")
    for fn in (ft.tag_experts, ft.faq_answered, ft.tag_profiles, ft.stage_counts, ft.route_questions,
               ft.decode_post_events, ft.month_tags_json, ft.dump_line_rejects):
        text = plan(fn(spark, tables))
        for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
            assert node not in text, (fn.__name__, node)


def test_newest_hour_is_filtered_in_the_scan(spark):
    out = ft.live_run(spark, data_dir("odd"), outputs=ft.ROUTING)
    routed, index = ft._newest_routed(spark, out)
    text = plan(lookups.latest_routed(routed, index, 10))
    assert "EqualTo(group_hour," in text.split("PushedFilters:", 1)[1]


def test_tags_are_chosen_before_ranking_and_counting(spark):
    tables = data_dir("sf0.001")

    for fn in (ft.top_answered, ft.top_unanswered):
        text = fn(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
        # The window over tags stands above a semi-join with the wanted tags.
        below = text[text.index("Window [dense_rank"):]
        assert "LeftSemi" in below, fn.__name__
    text = ft.top_experts(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in text.split("\n") if "Join " in line]
    assert "LeftSemi" in text[text.index(joins[-2]):]
